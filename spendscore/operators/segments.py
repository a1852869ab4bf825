"""Segmentation: K-Means clusters, cluster labels and spend/outcome quadrants.

Clusters are fitted with MLlib's distributed K-Means (each iteration broadcasts
the centres and sums partial statistics per partition). Before fitting, the
feature rows are hash-partitioned by key into a configured number of
partitions and sorted by key, so a seeded fit gives the same centres whatever
layout the input arrived in. Cluster ids are renumbered by ascending centre (first feature, then
the next), which makes them stable and meaningful. Only the centres, at most
``k`` small vectors, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscore.operators.scoring import bounds

# Number of clusters and random seed of the segmentation.
DEFAULT_K = 4
DEFAULT_SEED = 42
# Rounds run until no centre moves more than the tolerance, however many that
# takes; every round brings rows nearer their centres, so the fit always ends.
# MLlib's default of 20 rounds can leave rows nearer another group's mean.
MAX_ROUNDS = 2**31 - 1
# Partitions of the fit input, by key hash: so many at least, and one for so many
# rows. Seeded starts depend on the layout, so it depends on the data only.
FIT_PARTITIONS = 8
FIT_PARTITION_ROWS = 1_000_000


def _feature_vector(df: DataFrame, features: Sequence[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; NULL if a feature is NULL.

    A plain expression over literal centres, so the assignment stays inside
    generated code and needs no model object on the executors. Ties go to the
    lower index.
    """
    if not centres:
        return F.lit(None).cast("int")
    dists = []
    for centre in centres:
        d = None
        for f, c in zip(features, centre):
            term = F.pow(F.col(f).cast("double") - F.lit(float(c)), 2)
            d = term if d is None else d + term
        dists.append(d)
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return F.when(best_d.isNotNull(), best).cast("int")


def fit_centres(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    tol: float = 1e-4,
) -> list[tuple[float, ...]]:
    """K-Means centres of the rows of ``df``, sorted ascending (first feature, then the next).

    Every feature must be non-NULL and finite. Fewer than ``k`` centres come back
    when there are fewer distinct points; none for an empty input. The rows are
    laid out by key hash, in as many partitions as their number calls for, and
    sorted by key, so the seeded fit depends on the data only.
    """
    vec_col = "__features"
    points = df.select(key, *features)
    rows = points.count()
    if not rows:
        return []
    fit_input = points.repartition(max(FIT_PARTITIONS, math.ceil(rows / FIT_PARTITION_ROWS)), key).sortWithinPartitions(key)
    fit_input = _feature_vector(fit_input, features, vec_col)
    model = KMeans(k=k, seed=seed, maxIter=MAX_ROUNDS, tol=tol, featuresCol=vec_col).fit(fit_input)
    return sorted(tuple(float(v) for v in c) for c in model.clusterCenters())


def kmeans_segments(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    tol: float = 1e-4,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Fit K-Means on the complete rows of ``df`` and append ``prediction_col`` to all rows.

    Complete means every feature non-NULL and not NaN; other rows get NULL.
    Ids 0.. follow the ascending order of the centres.
    """
    cond = None
    for f in features:
        ok = F.col(f).isNotNull() & ~F.isnan(F.col(f))
        cond = ok if cond is None else cond & ok
    centres = fit_centres(df.filter(cond), features, key, k, seed, tol)
    return df.withColumn(prediction_col, F.when(cond, nearest_centre(features, centres)))


def min_max_features(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Scale each column to [0, 1] over ``df``'s rows; a zero range gives 0."""
    exprs = {}
    for src, out in columns.items():
        lo, hi = bounds(df, src)
        exprs[out] = F.coalesce(F.try_divide(F.col(src) - lo, hi - lo), F.lit(0.0))
    return df.withColumns(exprs)


def quadrant_label(high_spend: Column, high_outcome: Column) -> Column:
    """Name a spend/outcome quadrant (high means at or above the threshold)."""
    return (
        F.when(high_spend & high_outcome, F.lit("Efficient"))
        .when(high_spend & ~high_outcome, F.lit("Inefficient"))
        .when(~high_spend & high_outcome, F.lit("Highly efficient"))
        .otherwise(F.lit("Under-resourced"))
    )


def classify_quadrants(df: DataFrame, spend: str, outcome: str, out: str = "quadrant") -> DataFrame:
    """Quadrant of each row against the means of ``spend`` and ``outcome`` over ``df``.

    The means are scalar subqueries, computed once and shipped as literals.
    """
    mean_spend = df.select(F.avg(spend)).scalar()
    mean_outcome = df.select(F.avg(outcome)).scalar()
    return df.withColumn(
        out, quadrant_label(F.col(spend) >= mean_spend, F.col(outcome) >= mean_outcome)
    )


def segment_profile(
    df: DataFrame, segment: str, means: dict[str, str]
) -> DataFrame:
    """Unweighted mean of each column per segment (``out -> source column``)."""
    return df.groupBy(segment).agg(*[F.avg(src).alias(out) for out, src in means.items()])


def label_segments(
    members: DataFrame, segment: str, spend: str, outcome: str
) -> DataFrame:
    """Label each segment from its mean spend and outcome against the overall means."""
    overall_spend = members.select(F.avg(spend)).scalar()
    overall_outcome = members.select(F.avg(outcome)).scalar()
    prof = segment_profile(members, segment, {"mean_spend": spend, "mean_outcome": outcome})
    label = quadrant_label(F.col("mean_spend") >= overall_spend, F.col("mean_outcome") >= overall_outcome)
    return prof.withColumn("label", label)
