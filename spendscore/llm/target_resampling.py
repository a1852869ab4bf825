"""Documents drawn by how much they read like a target corpus.

Every run of one to three words falls into one of a fixed number of buckets. How
much more frequent a bucket is in the target than in the corpus gives its gain;
a document's weight is the sum of its features' gains, looked up in one array.
Noise that depends on the document's id only is added to the weight, and the
highest scores are drawn: that is drawing without replacement, with
probabilities in proportion to the importance weights.

The highest scores are found by parallel sorting with regular samples. Every
task sorts its own run of scores; samples at regular distances from all runs are
the splitters between segments; each segment is brought together and merged, and
the number of rows in the segments before it gives exact ranks. Segments beyond
the last rank drawn aren't moved at all.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.llm.textscan import in_small_batches
from spendscore.session import materialize
from spendscore.sources.tables import read_table

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST_RUN = 3
#: Documents with fewer words are never drawn; of the others, so many per cent are.
LEAST_WORDS = 20
SHARE = 5
SEED = 42
#: Splitters' samples for each shuffle partition. More make segments more equal.
SAMPLES = 32

# Words of a lower-cased UTF-8 text: ASCII letters and digits, and all signs beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: About how many bytes of a long text are looked at together.
STRETCH = 1 << 20


def _stretches(text: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size, cut between words."""
    start = 0
    while start < len(text):
        found = _BETWEEN.search(text, start + STRETCH)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a UTF-8 text, its number of words and the buckets of the runs that end there."""
    last: list[list[int]] = [[] for _ in range(LONGEST_RUN - 1)]  # the runs of each length that ended just before
    for stretch in _stretches(text):
        words = _WORD.findall(stretch.lower())  # bytes are lower-cased from A to Z only
        if not words:
            continue
        joined = [b" " + word for word in words]
        codes = list(map(crc32, words))
        found = codes
        for k in range(LONGEST_RUN - 1):
            shorter, last[k] = last[k] + codes[:-1], codes[-1:]
            # A run's checksum goes on from that of the run without its last word.
            codes = list(map(crc32, joined[len(joined) - len(shorter) :], shorter))
            found = found + codes
        yield len(words), np.array(found, dtype=np.int64) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def bucket_counts(df: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket occurs in all texts of ``df``.

    Each task counts its own texts and passes on one row per bucket, so that what
    reaches the driver has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, buckets in features(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    parts = in_small_batches(df.select(text_col)).mapInArrow(count, "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums["bucket"].to_numpy(dtype=np.int64)] = sums["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs])


def noise(key: str) -> int:
    """Thousandths of a Gumbel variate that depends on ``key`` only."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_texts(df: DataFrame, id_col: str, text_col: str, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """One row per row of ``df``: the id, n_words, n_features, weight and score of its text.

    NULL and empty texts have weight 0; a NULL id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), _texts(batch.column(2)), strict=True):
                parts = [(words, len(buckets), int(gain[buckets].sum())) for words, buckets in features(text)]
                words, number, weight = map(sum, zip(*parts, strict=True)) if parts else (0, 0, 0)
                rows.append((words, number, weight, weight + noise(f"{seed}:{key or ''}")))
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers)], [id_col, "n_words", "n_features", "weight", "score"]
            )

    schema = f"`{id_col}` {dict(df.dtypes)[id_col]}, n_words long, n_features long, weight long, score long"
    picked = df.select(F.col(id_col), F.col(id_col).cast("string").alias("__key"), F.col(text_col).alias("__text"))
    return in_small_batches(picked).mapInArrow(run, schema)


def _segment(splitters: pd.DataFrame, first: str, second: str) -> Column:
    """The number of splitters that come before a row, in the order of two whole numbers."""
    kind = [("first", np.int64), ("second", np.int64)]

    def ordered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.empty(len(a), dtype=kind)
        out["first"], out["second"] = a, b
        return out

    cuts = ordered(splitters[first].to_numpy(dtype=np.int64), splitters[second].to_numpy(dtype=np.int64))

    def place(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ordered(a.to_numpy(), b.to_numpy()), side="left"))

    return F.pandas_udf(place, "int")(first, second)


def highest_ranks(df: DataFrame, score_col: str, id_col: str, eligible: Column, wanted: int) -> DataFrame:
    """``df`` with column ``rank``: 1 to ``wanted`` for the eligible rows with the highest scores, else NULL.

    Ties go to the smaller id; rows equal in both have ranks next to each other,
    and NULL ids come last. ``df`` is read several times, so it should be stored.
    """
    spark = df.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    biggest = (1 << 63) - 1
    keyed = df.withColumns({"__down": -F.col(score_col), "__up": F.coalesce(F.col(id_col).cast("long"), F.lit(biggest))})
    keyed = keyed.withColumn("__in", F.coalesce(eligible, F.lit(False)))
    order = ["__down", "__up"]
    chosen = keyed.filter("__in").select(*order)
    step = max(1, chosen.count() // (segments * SAMPLES))
    # Sorted runs, one for each task; the lower 33 bits of the increasing number are the place in the run.
    runs = chosen.coalesce(segments).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    samples = runs.filter(F.expr(f"(__at & {(1 << 33) - 1}) % {step} = {step // 2}")).select(*order).toPandas().sort_values(order)
    splitters = samples.iloc[SAMPLES - 1 :: SAMPLES].drop_duplicates()
    placed = keyed.withColumn("__segment", F.when(F.col("__in"), _segment(splitters, *order)))
    placed = materialize(placed)
    sizes = placed.filter("__in").groupBy("__segment").count().toPandas().sort_values("__segment")
    before = sizes["count"].cumsum() - sizes["count"]
    drawn = before < wanted  # the segments that hold the ranks asked for
    names, offsets = sizes["__segment"][drawn].tolist(), before[drawn].tolist()
    if not names:
        return df.withColumn("rank", F.lit(None).cast("long"))
    moved = F.coalesce(F.col("__segment") <= names[-1], F.lit(False))
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in zip(names, offsets, strict=True) for x in pair]), F.col("__segment"))
    merged = F.row_number().over(Window.partitionBy("__segment").orderBy(*order)) + offset
    ranked = placed.filter(moved).withColumn("rank", merged.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.filter(~moved).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*df.columns, "rank")


def resample(docs: DataFrame, id_col: str, text_col: str, target: DataFrame, target_col: str, share: int = SHARE) -> DataFrame:
    """One row per document with n_words, n_features, weight, score and rank, the draw's order.

    ``share`` per cent, rounded down, of the documents with at least 20 words are
    drawn; all others have no rank. The target is any table of texts; an empty one
    draws by noise and rarity alone, and no documents give no rows. Repeated
    documents are drawn each by themselves. Other columns are left out.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    scored = materialize(score_texts(docs, id_col, text_col, gain))
    enough = F.col("n_words") >= LEAST_WORDS
    return highest_ranks(scored, "score", id_col, enough, share * scored.filter(enough).count() // 100)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five per cent of all documents, drawn by how much they read like the benchmark's texts."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return resample(docs, "doc_id", "text", target, "text").select("doc_id", "n_features", "weight", "score", "rank")
