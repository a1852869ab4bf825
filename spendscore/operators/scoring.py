"""Min-max scaling and the composite efficiency score.

The model, per unit::

    norm(x)          = (x - min x) / (max x - min x)
    outcome_score    = sum over outcomes of (1 - norm(outcome)) / n      (lower is better)
    cost_efficiency  = outcome_score / (norm(cost) + epsilon)
    efficiency_score = norm(cost_efficiency) * 100

Bounds are global. They are taken as scalar subqueries over the same input, so
Spark computes them in one merged aggregate (partial aggregation on every
partition, one tiny final step) and ships the values to the tasks as literals:
no join, no ``collect`` per column, and nothing held on the driver. A zero
range or a NULL value gives a NULL norm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Outcome:
    """One outcome column: its name, the names of its norm and score columns, its direction."""

    column: str
    norm: str
    score: str
    lower_is_better: bool = True


@dataclass(frozen=True)
class ScoreSpec:
    """Which columns the score reads and writes.

    ``weights`` (one per outcome) turn the equal-weight mean into a weighted
    mean; ``None`` keeps the plain mean, summed left to right and divided once.
    """

    key: str = "county_clean"
    cost: str = "health_spend_per_capita"
    cost_norm: str = "spend_norm"
    outcomes: tuple[Outcome, ...] = field(
        default_factory=lambda: (
            Outcome("infant_mortality_rate", "infant_mortality_norm", "infant_score"),
            Outcome("maternal_mortality_rate", "maternal_mortality_norm", "maternal_score"),
            Outcome("under_5_mortality_rate", "under5_mortality_norm", "under5_score"),
        )
    )
    outcome_score: str = "outcome_score"
    efficiency: str = "cost_efficiency"
    index: str = "efficiency_score"
    epsilon: float = 0.01
    weights: tuple[float, ...] | None = None

    @property
    def score_columns(self) -> list[str]:
        """The ten columns :func:`score_units` appends, in order."""
        return (
            [self.cost_norm]
            + [o.norm for o in self.outcomes]
            + [o.score for o in self.outcomes]
            + [self.outcome_score, self.efficiency, self.index]
        )


def bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Global (min, max) of a column, ignoring NULL, as scalar-subquery Columns."""
    return df.select(F.min(column)).scalar(), df.select(F.max(column)).scalar()


def scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo); NULL for a zero range or a NULL value."""
    return F.try_divide(value - lo, hi - lo)


def min_max_scale(df: DataFrame, columns: dict[str, str], within: Column | None = None) -> DataFrame:
    """Append ``out = norm(in)`` for each ``in -> out``; bounds over all of ``df``'s rows, or those ``within``."""
    exprs = {}
    for src, out in columns.items():
        lo, hi = bounds(df if within is None else df.filter(within), src)
        exprs[out] = scaled(F.col(src), lo, hi)
    return df.withColumns(exprs)


def composite(scores: Sequence[Column], weights: Sequence[float] | None = None) -> Column:
    """Mean of the scores; NULL when any is NULL. Weighted when weights are given."""
    if weights is None:
        total = scores[0]
        for s in scores[1:]:
            total = total + s
        return total / F.lit(float(len(scores)))
    total = scores[0] * F.lit(float(weights[0]))
    for s, w in zip(scores[1:], weights[1:]):
        total = total + s * F.lit(float(w))
    return F.try_divide(total, F.lit(float(sum(weights))))


def score_units(df: DataFrame, spec: ScoreSpec = ScoreSpec(), within: Column | None = None) -> DataFrame:
    """Append the ten score columns of ``spec`` to ``df`` (one row in, one row out).

    Bounds of every input come from all rows, incomplete ones included; the
    bounds of ``cost_efficiency`` come from the rows it is defined on. With
    ``within``, only rows that it holds for set bounds; all others are measured by
    them and may fall outside.
    """
    norms = {spec.cost: spec.cost_norm}
    norms.update({o.column: o.norm for o in spec.outcomes})
    normed = min_max_scale(df, norms, within)
    scores = {}
    for o in spec.outcomes:
        scores[o.score] = (F.lit(1.0) - F.col(o.norm)) if o.lower_is_better else F.col(o.norm)
    with_scores = normed.withColumns(scores)
    outcome = composite([F.col(o.score) for o in spec.outcomes], spec.weights)
    with_outcome = with_scores.withColumn(spec.outcome_score, outcome).withColumn(
        spec.efficiency,
        F.try_divide(F.col(spec.outcome_score), F.col(spec.cost_norm) + F.lit(float(spec.epsilon))),
    )
    lo, hi = bounds(with_outcome if within is None else with_outcome.filter(within), spec.efficiency)
    return with_outcome.withColumn(spec.index, scaled(F.col(spec.efficiency), lo, hi) * F.lit(100.0))


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every given column is neither NULL nor NaN."""
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.filter(cond)
