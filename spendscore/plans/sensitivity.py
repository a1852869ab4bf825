"""Sensitivity of the efficiency ranks to the spend offset and the outcome weights.

Each scenario changes the offset added to the scaled spend (0.01 by default) or
weights one outcome double. The input norms do not depend on the scenario, so
they are computed once; every unit row is then expanded into one row per
scenario with a generator (no join), the per-scenario efficiency bounds come
from one grouped aggregate (one row per scenario, broadcast back), and the
ranks of all scenarios come from one distributed ranking over (scenario, score).
Each row's base-scenario rank is a grouped aggregate joined back by unit key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.operators.ranking import rank_within
from spendscore.operators.scoring import ScoreSpec, min_max_scale
from spendscore.plans.gold import efficiency_order
from spendscore.plans.silver import master_from_dir
from spendscore.plans.units import KEY
from spendscore.session import materialize

# (name, spend offset, infant weight, maternal weight, under-5 weight)
SCENARIOS = (
    ("base", 0.01, 1.0, 1.0, 1.0),
    ("offset_0.001", 0.001, 1.0, 1.0, 1.0),
    ("offset_0.05", 0.05, 1.0, 1.0, 1.0),
    ("offset_0.1", 0.1, 1.0, 1.0, 1.0),
    ("infant_x2", 0.01, 2.0, 1.0, 1.0),
    ("maternal_x2", 0.01, 1.0, 2.0, 1.0),
    ("under5_x2", 0.01, 1.0, 1.0, 2.0),
)
BASE = "base"


def scenario_scores(master: DataFrame, scenarios=SCENARIOS, spec: ScoreSpec = ScoreSpec()) -> DataFrame:
    """One row per unit and scenario with its outcome score, efficiency and efficiency score."""
    norms = {spec.cost: spec.cost_norm}
    norms.update({o.column: o.norm for o in spec.outcomes})
    normed = min_max_scale(master, norms).select(KEY, spec.cost_norm, *[o.norm for o in spec.outcomes])
    grid = F.array(
        *[
            F.struct(
                F.lit(name).alias("scenario"),
                F.lit(eps).alias("spend_offset"),
                F.lit(wi).alias("infant_weight"),
                F.lit(wm).alias("maternal_weight"),
                F.lit(wu).alias("under5_weight"),
            )
            for name, eps, wi, wm, wu in scenarios
        ]
    )
    expanded = normed.select("*", F.explode(grid).alias("s")).select("*", "s.*").drop("s")
    weights = ["infant_weight", "maternal_weight", "under5_weight"]
    weighted = None
    for o, w in zip(spec.outcomes, weights):
        term = (F.lit(1.0) - F.col(o.norm)) * F.col(w)
        weighted = term if weighted is None else weighted + term
    total_weight = F.col(weights[0]) + F.col(weights[1]) + F.col(weights[2])
    outcome = F.try_divide(weighted, total_weight)
    scored = expanded.withColumn("outcome_score", outcome).withColumn(
        "cost_efficiency", F.try_divide(F.col("outcome_score"), F.col(spec.cost_norm) + F.col("spend_offset"))
    )
    bounds = scored.groupBy("scenario").agg(
        F.min("cost_efficiency").alias("__lo"), F.max("cost_efficiency").alias("__hi")
    )
    with_bounds = scored.join(F.broadcast(bounds), "scenario")
    score = F.try_divide(F.col("cost_efficiency") - F.col("__lo"), F.col("__hi") - F.col("__lo")) * F.lit(100.0)
    return with_bounds.withColumn("efficiency_score", score).drop("__lo", "__hi")


def efficiency_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every unit under every scenario, with its base rank and the change.

    ``rank_change`` is base rank minus scenario rank: positive when the unit
    moves up under the scenario.
    """
    master = materialize(master_from_dir(spark, data_dir))
    scores = scenario_scores(master).select(
        "scenario", "spend_offset", "infant_weight", "maternal_weight", "under5_weight", KEY,
        "outcome_score", "efficiency_score",
    )
    ranked = rank_within(scores, ["scenario"], efficiency_order(), "efficiency_rank")
    # The base rank is an aggregate joined back rather than a window per unit,
    # so a unit key repeated many times is split by the join, not held by one task.
    base = ranked.filter(F.col("scenario") == F.lit(BASE)).groupBy(F.col(KEY).alias("__b_key")).agg(
        F.max("efficiency_rank").alias("base_rank")
    )
    joined = ranked.join(base, ranked[KEY].eqNullSafe(base["__b_key"]), "left")
    return joined.select(*ranked.columns, "base_rank").withColumn(
        "rank_change", F.col("base_rank") - F.col("efficiency_rank")
    )
