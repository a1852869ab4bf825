"""Report views over the scored and clustered units.

Each view is an operator with fixed arguments. Views that do not need the
global rank read the unranked scores, so they skip the ranking sort; top-k
lists are planned as per-partition top-k plus a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.operators.aggregates import histogram, pearson
from spendscore.operators.ranking import rank_rows, rank_within, ranks_of_rows, top_k
from spendscore.operators.reshape import unpivot
from spendscore.operators.scoring import complete_rows
from spendscore.operators.segments import (
    classify_quadrants,
    fit_centres,
    label_segments,
    min_max_features,
    nearest_centre,
    segment_profile,
)
from spendscore.plans.gold import (
    SCORED_CTES_SQL,
    SEGMENT_FEATURES,
    efficiency_order,
    gold_efficiency,
    scored_from_dir,
    segment,
    segment_all,
)
from spendscore.plans.silver import MASTER_CTES_SQL, master_from_dir
from spendscore.plans.units import KEY
from spendscore.session import materialize

TOP_K = 10
BEST_WORST_K = 15
HIST_BINS = 10


def _with_place(rows: DataFrame, order, place_col: str = "place") -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k; the window sees only those rows."""
    return rows.withColumn(place_col, F.row_number().over(Window.orderBy(*order)))


def _scored_ranked_top(scored: DataFrame, k: int) -> DataFrame:
    """The first k rows in rank order (NULL scores last); their efficiency_rank is their place."""
    order = efficiency_order()
    first = top_k(scored, order, k)
    return _with_place(first, order, "efficiency_rank").withColumn(
        "efficiency_rank", F.col("efficiency_rank").cast("bigint")
    )


def top_k_efficiency(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k units with the highest efficiency scores (ties by key)."""
    scored = scored_from_dir(spark, data_dir).filter(F.col("efficiency_score").isNotNull())
    rows = _scored_ranked_top(scored, k)
    return rows.select(KEY, "efficiency_score", "efficiency_rank", "health_spend_per_capita", "outcome_score")


def bottom_k_efficiency(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k units with the lowest efficiency scores (ties by key), with their global rank.

    The k rows come from a per-partition top-k; their ranks from one counting
    pass (see ``ranks_of_rows``), so no unit but these k is sorted.
    """
    scored = scored_from_dir(spark, data_dir)
    cols = [KEY, "efficiency_score", "health_spend_per_capita", "outcome_score"]
    rows = top_k(scored.filter(F.col("efficiency_score").isNotNull()).select(*cols),
                 [F.col("efficiency_score").asc(), F.col(KEY).asc()], k)
    bottom = materialize(rows)
    ranks = ranks_of_rows(scored, "efficiency_score", KEY, [(r[KEY], r.efficiency_score) for r in bottom.collect()])
    rank = F.lit(None).cast("bigint")
    for key, value in ranks.items():
        rank = F.when(F.col(KEY) == F.lit(key), F.lit(value).cast("bigint")).otherwise(rank)
    return bottom.select(KEY, "efficiency_score", rank.alias("efficiency_rank"), "health_spend_per_capita",
                         "outcome_score")


def best_worst_15(spark: SparkSession, data_dir: str, k: int = BEST_WORST_K) -> DataFrame:
    """The k best and k worst units side by side; a unit in both lists gives two rows."""
    scored = scored_from_dir(spark, data_dir).filter(F.col("efficiency_score").isNotNull())
    sides = []
    for side, order in (
        ("best", [F.col("efficiency_score").desc(), F.col(KEY).asc()]),
        ("worst", [F.col("efficiency_score").asc(), F.col(KEY).asc()]),
    ):
        first = top_k(scored.select(KEY, "efficiency_score"), order, k)
        sides.append(_with_place(first, order).select(F.lit(side).alias("side"), KEY, "efficiency_score", "place"))
    return sides[0].unionByName(sides[1])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A quick look at n scored units: the first n in rank order, which needs no global sort."""
    return _scored_ranked_top(scored_from_dir(spark, data_dir), n).select(KEY, "efficiency_score", "efficiency_rank")


def league_table_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All units by spend per head (descending, NULL last), with budget, outcome, score, rank, cluster."""
    gold = gold_efficiency(spark, data_dir)
    clustered = segment_all(gold)
    order = [F.col("health_spend_per_capita").desc_nulls_last(), F.col(KEY).asc()]
    cols = [KEY, "Total_Budget", "population_2019", "health_spend_per_capita", "outcome_score",
            "efficiency_score", "efficiency_rank", "prediction"]
    return rank_rows(clustered.select(*cols), order, "position")


def spend_histogram(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Spend per head in equal-width bins."""
    return histogram(master_from_dir(spark, data_dir), "health_spend_per_capita", bins)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """The 0-100 efficiency score in equal-width bins."""
    return histogram(scored_from_dir(spark, data_dir), "efficiency_score", bins)


CORRELATION_PAIRS = [
    ("health_spend_per_capita", "outcome_score"),
    ("health_share", "outcome_score"),
    ("health_spend_per_capita", "infant_mortality_rate"),
    ("efficiency_rank", "health_spend_per_capita"),
]


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r for spend/outcome, share/outcome, spend/infant mortality and rank/spend."""
    return pearson(gold_efficiency(spark, data_dir), CORRELATION_PAIRS)


def spending_composition_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurrent and development spending of each unit as two rows."""
    master = master_from_dir(spark, data_dir)
    return unpivot(
        master, [KEY, "County"], {"Recurrent": "Health_Recurrent", "Development": "Health_Development"},
        "Spending_Type", "Amount",
    )


def mortality_breakdown_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infant, maternal and under-5 rates of each unit as rows, all per 1,000 births."""
    master = master_from_dir(spark, data_dir)
    return unpivot(
        master,
        [KEY, "County"],
        {
            "Infant": F.col("infant_mortality_rate"),
            "Maternal": F.col("maternal_mortality_rate") / F.lit(10.0),
            "Under-5": F.col("under_5_mortality_rate"),
        },
        "Mortality_Type",
        "Rate",
    )


# --- Segments -----------------------------------------------------------------


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered complete units (the rows of the stored gold table, computed without ranks)."""
    return segment(scored_from_dir(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per cluster."""
    return _segments(spark, data_dir).groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))


def segment_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean spend, outcome and efficiency per cluster."""
    means = {"mean_spend": "health_spend_per_capita", "mean_outcome": "outcome_score",
             "mean_efficiency": "efficiency_score"}
    return segment_profile(_segments(spark, data_dir), "prediction", means)


def label_segments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster named from its mean spend and outcome against the overall means."""
    members = materialize(_segments(spark, data_dir).select(KEY, "prediction", *SEGMENT_FEATURES))
    return label_segments(members, "prediction", "health_spend_per_capita", "outcome_score")


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by cluster, then score, both descending, with their position."""
    seg = _segments(spark, data_dir).select(KEY, "prediction", "efficiency_score")
    order = [F.col("prediction").desc(), F.col("efficiency_score").desc_nulls_last(), F.col(KEY).asc()]
    return rank_rows(seg, order, "position")


def rank_within_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each unit inside its own cluster by efficiency score."""
    seg = _segments(spark, data_dir).select(KEY, "prediction", "efficiency_score")
    return rank_within(seg, ["prediction"], efficiency_order(), "segment_rank")


def kmeans_scaled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of complete units on min-max scaled spend per head and outcome score.

    The units are those of the gold segments (complete spend and outcome); the
    unscaled clusters themselves are not needed, so only the scaled fit runs.
    """
    complete = complete_rows(scored_from_dir(spark, data_dir), SEGMENT_FEATURES).select(KEY, *SEGMENT_FEATURES)
    scaled = materialize(
        min_max_features(complete, {"health_spend_per_capita": "scaled_spend", "outcome_score": "scaled_outcome"})
        .select(KEY, "scaled_spend", "scaled_outcome")
    )
    features = ["scaled_spend", "scaled_outcome"]
    centres = fit_centres(scaled, features, KEY)
    return scaled.withColumn("prediction", nearest_centre(features, centres))


def _complete_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(scored_from_dir(spark, data_dir), SEGMENT_FEATURES)


def classify_quadrants_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete unit in a low/high spend by low/high outcome quadrant."""
    rows = _complete_scored(spark, data_dir).select(KEY, *SEGMENT_FEATURES)
    return classify_quadrants(rows, "health_spend_per_capita", "outcome_score")


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per quadrant."""
    return classify_quadrants_view(spark, data_dir).groupBy("quadrant").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB): the same results stated in SQL, which the tests compare with the jobs.

TOP_K_EFFICIENCY_SQL = f"""WITH {SCORED_CTES_SQL}
SELECT county_clean, efficiency_score, efficiency_rank, health_spend_per_capita, outcome_score
FROM gold WHERE efficiency_score IS NOT NULL
ORDER BY efficiency_score DESC, county_clean LIMIT {TOP_K}"""

BOTTOM_K_EFFICIENCY_SQL = f"""WITH {SCORED_CTES_SQL}
SELECT county_clean, efficiency_score, efficiency_rank, health_spend_per_capita, outcome_score
FROM gold WHERE efficiency_score IS NOT NULL
ORDER BY efficiency_score ASC, county_clean LIMIT {TOP_K}"""

PREVIEW_ROWS_SQL = f"""WITH {SCORED_CTES_SQL}
SELECT county_clean, efficiency_score, efficiency_rank FROM gold WHERE efficiency_rank <= 10"""

BEST_WORST_15_SQL = f"""WITH {SCORED_CTES_SQL},
ranked AS (
  SELECT county_clean, efficiency_score,
         row_number() OVER (ORDER BY efficiency_score DESC, county_clean) AS best_place,
         row_number() OVER (ORDER BY efficiency_score ASC, county_clean) AS worst_place
  FROM scored WHERE efficiency_score IS NOT NULL
)
SELECT 'best' AS side, county_clean, efficiency_score, CAST(best_place AS INTEGER) AS place
FROM ranked WHERE best_place <= {BEST_WORST_K}
UNION ALL
SELECT 'worst', county_clean, efficiency_score, CAST(worst_place AS INTEGER) FROM ranked WHERE worst_place <= {BEST_WORST_K}"""


def _histogram_sql(source_ctes: str, table: str, column: str, bins: int = HIST_BINS) -> str:
    return f"""WITH {source_ctes},
v AS (SELECT {column} AS x FROM {table} WHERE {column} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * {float(bins)}), {bins - 1}) END
              AS INTEGER) AS bin, lo, hi
  FROM v, b
)
SELECT bin, lo + bin * (hi - lo) / {float(bins)} AS lower, lo + (bin + 1) * (hi - lo) / {float(bins)} AS upper,
       count(*) AS n_units
FROM binned GROUP BY bin, lo, hi"""


SPEND_HISTOGRAM_SQL = _histogram_sql(MASTER_CTES_SQL, "master", "health_spend_per_capita")
SCORE_HISTOGRAM_SQL = _histogram_sql(SCORED_CTES_SQL, "scored", "efficiency_score")

METRIC_CORRELATIONS_SQL = f"""WITH {SCORED_CTES_SQL},
pairs AS (
{' UNION ALL '.join(
    f"SELECT '{x}' AS x, '{y}' AS y, CAST({x} AS DOUBLE) AS xv, CAST({y} AS DOUBLE) AS yv FROM gold "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL" for x, y in CORRELATION_PAIRS)}
),
all_pairs AS (
{' UNION ALL '.join(f"SELECT '{x}' AS x, '{y}' AS y" for x, y in CORRELATION_PAIRS)}
),
stats AS (
  SELECT x, y, count(*) AS n, covar_pop(xv, yv) AS c, stddev_pop(xv) AS sx, stddev_pop(yv) AS sy
  FROM pairs GROUP BY x, y
)
SELECT a.x, a.y, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.sx <> 0 AND s.sy <> 0 THEN s.c / (s.sx * s.sy) END AS r
FROM all_pairs a LEFT JOIN stats s ON a.x = s.x AND a.y = s.y"""

SPENDING_COMPOSITION_LONG_SQL = f"""WITH {MASTER_CTES_SQL}
SELECT county_clean, County, 'Recurrent' AS Spending_Type, Health_Recurrent AS Amount FROM master
UNION ALL
SELECT county_clean, County, 'Development', Health_Development FROM master"""

MORTALITY_BREAKDOWN_LONG_SQL = f"""WITH {MASTER_CTES_SQL}
SELECT county_clean, County, 'Infant' AS Mortality_Type, infant_mortality_rate AS Rate FROM master
UNION ALL SELECT county_clean, County, 'Maternal', maternal_mortality_rate / 10.0 FROM master
UNION ALL SELECT county_clean, County, 'Under-5', under_5_mortality_rate FROM master"""

_QUADRANTS_CTES_SQL = f"""{SCORED_CTES_SQL},
complete AS (
  SELECT county_clean, health_spend_per_capita, outcome_score FROM scored
  WHERE health_spend_per_capita IS NOT NULL AND outcome_score IS NOT NULL
),
means AS (SELECT avg(health_spend_per_capita) AS ms, avg(outcome_score) AS mo FROM complete),
quadrants AS (
  SELECT county_clean, health_spend_per_capita, outcome_score,
    CASE WHEN health_spend_per_capita >= ms AND outcome_score >= mo THEN 'Efficient'
         WHEN health_spend_per_capita >= ms THEN 'Inefficient'
         WHEN outcome_score >= mo THEN 'Highly efficient'
         ELSE 'Under-resourced' END AS quadrant
  FROM complete, means
)"""

CLASSIFY_QUADRANTS_SQL = f"WITH {_QUADRANTS_CTES_SQL}\nSELECT * FROM quadrants"
QUADRANT_COUNTS_SQL = f"WITH {_QUADRANTS_CTES_SQL}\nSELECT quadrant, count(*) AS n FROM quadrants GROUP BY quadrant"


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_spend_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of spend per head (Greenwald-Khanna sketches merged across partitions).

    The rank error is at most N / ``accuracy`` and the sketch size does not
    grow with N, so this stays one pass with a bounded final merge.
    """
    master = master_from_dir(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in DECILES])
    agg = master.agg(F.percentile_approx("health_spend_per_capita", qs, accuracy).alias("v"))
    zipped = agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value"))
