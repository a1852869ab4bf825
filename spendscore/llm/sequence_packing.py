"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the lengths of the pieces matter to a packing, and there are no more
lengths than a sequence has places. So the packing is worked out on the number
of pieces of each length, a table of fixed size however large the corpus is:

1. Dominance reduction after Martello and Toth: a set of pieces that fills a
   sequence at least as well as anything else that could go with its largest
   piece is fixed for good, and the instance shrinks.
2. What is left is packed best-fit, longest pieces first.

Either step handles all pieces of equal length at once. The result is a list of
patterns, each with the number of sequences that follow it. Pieces are then
numbered within their length, across all tasks, and take the places that the
patterns offer that length, in order.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscore.llm.bpe import VOCABULARY_FILE, WordEncoder, read_ranks
from spendscore.llm.textscan import chunks, in_small_batches, values
from spendscore.session import materialize
from spendscore.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_ID = 2
#: The split pattern of the byte-level vocabularies as the tokenizer library writes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class LibraryEncoder(WordEncoder):
    """Token ids by the tokenizer library, which is called once for all new words of a run.

    Line feeds keep the words apart: the split pattern never joins one to a word
    that has other signs than white space, nor is it part of such a word.
    """

    def __init__(self, ranks: dict[bytes, int]):
        library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__(library.encode_ordinary)
        self.line_feed = ranks[b"\n"]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        solid = np.array([not word.isspace() for word in words])
        ids = np.array(self.encode_word("".join(f"{word}\n" for word in compress(words, solid))), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.line_feed)
        ids, counts = np.delete(ids, ends), np.zeros(len(words), dtype=np.int64)
        counts[solid] = np.diff(ends, prepend=-1) - 1
        if not solid.all():  # white space would merge with the line feeds
            blank, own = super().encode_words(list(compress(words, ~solid)))
            ids = np.insert(ids, np.repeat(np.cumsum(counts)[~solid], own), blank)
            counts[~solid] = own
        return ids, counts


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences, but the first may be shorter."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *((start, capacity) for start in range(first, length, capacity))]


def _dominating(counts: dict[int, int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fixes the sets that provably dominate all others; takes their pieces from ``counts``."""

    def fix(pattern: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
        times = min(counts[length] // pattern.count(length) for length in set(pattern))
        for length in pattern:
            counts[length] -= times
            if not counts[length]:
                del counts[length]
        return pattern, times

    # A sequence filled by two pieces dominates: whatever else went with one could take the other's place.
    for length in sorted(counts, reverse=True):
        rest = capacity - length
        if length in counts and (length == capacity or rest in counts and (rest != length or counts[length] > 1)):
            yield fix((length,) if length == capacity else (length, rest))
    while counts:
        lengths = sorted(counts)
        largest, rest = lengths[-1], capacity - lengths[-1]
        others = [x for x in lengths if x <= rest and (x != largest or counts[x] > 1)]
        if not others:  # nothing goes with the largest piece
            yield fix((largest,))
            continue
        smallest = [x for x in lengths for _ in range(min(counts[x], 3))][:3]
        pair = 0  # the most that two pieces fill of what the largest leaves
        low, high = 0, len(others) - 1
        while low <= high:
            both = others[low] + others[high]
            if both > rest or low == high and counts[others[low]] < 2:
                high -= 1
            else:
                pair, low = max(pair, both), low + 1
        if others[-1] < pair or sum(smallest) <= rest and len(smallest) == 3:
            return  # two or more small pieces might do better than the best single one
        yield fix((largest, others[-1]))


def pack(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, for ``counts`` pieces by length."""
    counts = {length: n for length, n in counts.items() if n}
    patterns = list(_dominating(counts, capacity))
    open_bins: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by the room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_bins if r >= length), default=None)
            if room is None:  # new sequences, each with as many pieces of this length as fit
                fits = min(left, capacity // length)
                pattern, times, room = (length,) * fits, left // fits, capacity
                left -= fits * times
            else:  # the tightest sequences first
                bins = open_bins[room]
                before, there = bins.popitem()
                fits = min(left, room // length)
                times = min(there, left // fits)
                pattern = before + (length,) * fits
                left -= fits * times
                if there > times:
                    bins[before] = there - times
                if not bins:
                    del open_bins[room]
            room -= fits * length
            open_bins[room][pattern] = open_bins[room].get(pattern, 0) + times
    return patterns + [item for bins in open_bins.values() for item in bins.items()]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first, last, sequence, offset): pieces first to last of a length go to sequences from that one on."""
    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, given[length], given[length] + times - 1, sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    return rows


def document_pieces(df: DataFrame, id_col: str, text_col: str, vocabulary: str, capacity: int) -> DataFrame:
    """Every document's pieces, numbered within their length by each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = LibraryEncoder(read_ranks(vocabulary)), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, run in chunks(values(batch.column(1))):
                rows = []
                for doc, tokens in zip(ids[first:], encoder.encode(run), strict=False):
                    tokens = np.append(tokens, np.uint32(END_ID)).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(tokens), capacity)):
                        crc = zlib.crc32(tokens[start : start + length].tobytes())
                        rows.append((doc, piece, start, length, crc, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
    id_type = dict(df.dtypes)[id_col]
    types = [pa.string() if id_type == "string" else pa.int64(), pa.int32(), *[pa.int64()] * 5]
    schema = f"doc_id {'string' if id_type == 'string' else 'long'}, piece int, " + ", ".join(f"{n} long" for n in names[2:])
    return in_small_batches(df).select(id_col, text_col).mapInArrow(run, schema)


def pack_documents(
    df: DataFrame, id_col: str, text_col: str, vocabulary: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    Documents of up to ``capacity`` tokens (the end id counts) stay whole;
    longer ones are cut into full sequences, the first piece being the shorter
    one. A NULL or empty text is a document of the end id alone. Repeated ids
    are documents of their own. Columns: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.
    """
    spark = df.sparkSession
    pieces = materialize(document_pieces(df, id_col, text_col, vocabulary, capacity))
    counts = pieces.groupBy("part", "length").count()
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    # The slots' number is bounded by that of the lengths, not by the corpus. As an Arrow table they need no Python
    # workers, where rows would start further ones beside those of the tokenizer.
    columns = np.array(places(pack(totals, capacity)), dtype=np.int64).reshape(-1, 5).T
    slots = spark.createDataFrame(pa.table(list(map(pa.array, columns)), ["length", "first", "last", "sequence", "offset"]))
    numbered = pieces.join(offsets, ["part", "length"]).withColumn("nth", F.col("earlier") + F.col("nth"))
    placed = numbered.join(F.broadcast(slots), "length").filter(F.col("nth").between(F.col("first"), F.col("last")))
    sequence = (F.col("sequence") + F.col("nth") - F.col("first")).alias("sequence_id")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, "offset")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary)
