"""Units over the years: yearly scores, ranks and trends, and a forecast.

The yearly estimates have one row per unit and indicator and one column per year.
One aggregate turns them into one row per unit, with an array of years for each
measure; everything else follows from that row without another shuffle, but for
what compares units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.functions import unit_key
from spendscore.operators.ranking import exact_median, rank_within
from spendscore.operators.scoring import score_units
from spendscore.plans.gold import SPEC, efficiency_order
from spendscore.plans.units import KEY, MORTALITY_COLUMNS, sql_unit_key
from spendscore.session import materialize, storage_dir
from spendscore.sources.tables import read_table, table_overwrite

YEARLY = "yearly_indicators"
FACILITIES = "Health Facilities Per 100,000 Population"
WORKERS = "Health Workers Per 100,000 Population"
NATIONAL_UNIT = "nadora"
YEARS = tuple(range(2016, 2022))
# Indicator texts -> columns of the score: spending, and the three rates in the order of the result.
SCORED = {"Health Spending Per Head": SPEC.cost} | {
    text: column for text, column in MORTALITY_COLUMNS.items() if column in {o.column for o in SPEC.outcomes}
}
MEASURES = list(SCORED.values())
# The last year with known scores that a forecast is tried on; the years before it set all bounds.
TRIAL_YEAR = 2021
# Share of a unit's spending trend that is expected to go on. Death rates waver about their mean instead.
TREND_SHARE = 0.6


def unit_years(yearly: DataFrame, indicators: dict[str, str], years: Sequence[int] = YEARS) -> DataFrame:
    """One row per unit, with an array over ``years`` for each of the ``indicators`` (text -> column).

    Where a unit repeats an indicator, the largest non-NULL value counts. Rows
    without a name and the national unit are left out.
    """
    keyed = yearly.withColumn(KEY, unit_key("Administrative_Unit")).filter(F.col(KEY) != NATIONAL_UNIT)
    return keyed.groupBy(KEY).agg(
        *[
            F.array(*[F.max(F.when(F.col("Indicator") == text, F.col(f"Y{year}").cast("double"))) for year in years]).alias(column)
            for text, column in indicators.items()
        ]
    )


def score_years(units: DataFrame) -> DataFrame:
    """One row per unit and year with its measures, scores, rank in the year, change of rank and trend.

    Bounds are taken over all units and years, so that years compare.
    """
    rows = units.select(KEY, F.posexplode(F.arrays_zip(*MEASURES)))
    rows = rows.select(KEY, (F.col("pos") + YEARS[0]).alias("year"), *[F.col(f"col.{m}") for m in MEASURES])
    # Ranking and comparing years move every row twice, so only columns of the result go along.
    kept = [KEY, "year", *MEASURES, SPEC.outcome_score, SPEC.index]
    scored = materialize(score_units(materialize(rows), SPEC).select(*kept))
    ranked = rank_within(scored, ["year"], efficiency_order(), "place")
    rank = F.when(F.col(SPEC.index).isNotNull(), F.col("place"))
    of_unit = Window.partitionBy(KEY)
    trend = F.when(F.count(SPEC.index).over(of_unit) >= 2, F.regr_slope(F.col(SPEC.index), F.col("year")).over(of_unit))
    ranked = ranked.withColumns({"efficiency_rank": rank, "score_trend": trend})
    change = F.lag("efficiency_rank").over(of_unit.orderBy("year")) - F.col("efficiency_rank")
    return ranked.withColumn("rank_change", change).select(*kept, "efficiency_rank", "rank_change", "score_trend")


def efficiency_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit scored and ranked in every year."""
    return score_years(unit_years(read_table(spark, data_dir, YEARLY), SCORED))


def expected(values: str, years: int, trend: float) -> Column:
    """The next value of a series after its first ``years``: their mean, plus a share of the straight line's way from it.

    NULL if one of them is missing.
    """
    middle = (years - 1) / 2
    spread = sum((t - middle) ** 2 for t in range(years))
    shares = [1 / years + trend * (t - middle) * (years - middle) / spread for t in range(years)]
    total = F.lit(0.0)
    for t, share in enumerate(shares):
        total = total + F.get(values, F.lit(t)) * share
    return total


def forecast_scores(units: DataFrame) -> DataFrame:
    """Scores of the last known years beside forecasts, for units scored in every year before the trial year.

    The measures are forecast, not the scores: spending follows part of its trend,
    but not below the unit's own lowest, and death rates return to their mean. Bounds
    come from the years before the trial year only, so a forecast for it knows
    nothing of it.
    """
    known = TRIAL_YEAR - YEARS[0]

    def row(year: int, forecast: bool, measures: list[Column]) -> Column:
        named = [c.alias(m) for m, c in zip(MEASURES, measures, strict=True)]
        return F.struct(F.lit(year).alias("year"), F.lit(forecast).alias("forecast"), *named)

    rows = [row(year, False, [F.get(m, F.lit(i)) for m in MEASURES]) for i, year in enumerate(YEARS)]
    for years in (known, known + 1):
        ahead = expected(SPEC.cost, years, TREND_SHARE)
        spending = F.when(ahead.isNotNull(), F.greatest(ahead, F.array_min(F.slice(SPEC.cost, 1, years))))
        rates = [expected(m, years, 0.0) for m in MEASURES if m != SPEC.cost]
        rows.append(row(YEARS[0] + years, True, [spending, *rates]))
    long = materialize(units.select(KEY, F.explode(F.array(*rows)).alias("row")).select(KEY, "row.*"))
    scored = score_units(long, SPEC, within=~F.col("forecast") & (F.col("year") < TRIAL_YEAR))

    def score(year: int, forecast: bool = False) -> Column:
        return F.max(F.when((F.col("year") == year) & (F.col("forecast") == forecast), F.col(SPEC.index)))

    wide = scored.groupBy(KEY).agg(
        F.count(F.when(~F.col("forecast") & (F.col("year") < TRIAL_YEAR), F.col(SPEC.index))).alias("scores"),
        score(TRIAL_YEAR - 1).alias(f"score_{TRIAL_YEAR - 1}"),
        score(TRIAL_YEAR).alias(f"actual_{TRIAL_YEAR}"),
        score(TRIAL_YEAR, True).alias(f"forecast_{TRIAL_YEAR}"),
        score(TRIAL_YEAR + 1, True).alias(f"forecast_{TRIAL_YEAR + 1}"),
    )
    return wide.filter(F.col("scores") == known).drop("scores")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """The median error for the trial year, of the forecast and of repeating the last score."""
    actual = F.col(f"actual_{TRIAL_YEAR}")
    methods = {"forecast": f"forecast_{TRIAL_YEAR}", "last score repeated": f"score_{TRIAL_YEAR - 1}"}
    rows = [(name, exact_median(forecasts.select(F.abs(F.col(c) - actual).alias("error")), "error")) for name, c in methods.items()]
    return forecasts.sparkSession.createDataFrame(rows, "method string, median_error double")


def efficiency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's score forecast for the coming year, and for the last known year as proof.

    Both median errors of the proof are stored as ``gold.efficiency_forecast_errors``.
    """
    forecasts = materialize(forecast_scores(unit_years(read_table(spark, data_dir, YEARLY), SCORED)))
    table_overwrite(forecast_errors(forecasts), storage_dir(spark), "gold", "efficiency_forecast_errors")
    return forecasts


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same result stated in SQL, which the tests compare with the job.

_VALUES = ",\n    ".join(f"max(v) FILTER (Indicator = '{text}') AS {column}" for text, column in SCORED.items())


def _sql_norm(column: str) -> str:
    return f"({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0)"


EFFICIENCY_PANEL_SQL = f"""WITH long AS (
  SELECT {sql_unit_key('Administrative_Unit')} AS county_clean, Indicator, unnest([{', '.join(map(str, YEARS))}]) AS year,
    unnest([{', '.join(f'Y{year}' for year in YEARS)}]) AS v
  FROM yearly_indicators WHERE Administrative_Unit IS NOT NULL
),
years AS (SELECT county_clean, year,
    {_VALUES}
  FROM long WHERE county_clean <> '{NATIONAL_UNIT}' GROUP BY 1, 2
),
outcomes AS (
  SELECT *, ((1 - {_sql_norm('infant_mortality_rate')}) + (1 - {_sql_norm('maternal_mortality_rate')})
    + (1 - {_sql_norm('under_5_mortality_rate')})) / 3 AS outcome_score, {_sql_norm('health_spend_per_capita')} AS spend FROM years
),
efficiency AS (SELECT *, outcome_score / (spend + 0.01::DOUBLE) AS e FROM outcomes),
scored AS (SELECT *, {_sql_norm('e')} * 100 AS efficiency_score FROM efficiency),
ranked AS (
  SELECT *, CASE WHEN efficiency_score IS NOT NULL THEN
    row_number() OVER (PARTITION BY year ORDER BY efficiency_score DESC NULLS LAST, county_clean) END AS efficiency_rank
  FROM scored
)
SELECT county_clean, year, {', '.join(MEASURES)}, outcome_score, efficiency_score, efficiency_rank,
  lag(efficiency_rank) OVER (PARTITION BY county_clean ORDER BY year) - efficiency_rank AS rank_change,
  CASE WHEN count(efficiency_score) OVER (PARTITION BY county_clean) >= 2
    THEN regr_slope(efficiency_score, year) OVER (PARTITION BY county_clean) END AS score_trend
FROM ranked"""
