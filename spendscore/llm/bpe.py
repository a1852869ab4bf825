"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by the vocabulary's split pattern. A word starts as an
array of single bytes, and ranked merges are folded over it: the adjacent pair
of lowest rank becomes one piece until no adjacent pair is in the vocabulary.
The pieces left are the tokens. Every task folds each distinct word once and
remembers its ids. The rank map travels with the plan; its size is that of the
vocabulary, whatever the corpus holds.

Decoding looks up the bytes of every id and concatenates them, in Spark
expressions alone.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.textscan import bpe_words, chunks, code_points, in_small_batches, run_hashes, values
from spendscore.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Most words whose ids a task remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with one ``base64-piece rank`` line per token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: ranked merges folded over its bytes, the leftmost first among equal ranks."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = [*range(1, size + 1), size + 1]  # where the piece that starts here ends; past the word: none starts here
    begins = list(range(-1, size))  # where the piece that ends here starts
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if middle >= end or ends[middle] != end:
            continue  # one of the two has been merged with another piece
        ends[start], ends[middle], begins[end] = end, size + 1, start
        for a, b in ((begins[start], end), (start, ends[end])):
            if a >= 0 and b <= size and word[a:b] in ranks:
                heappush(pairs, (ranks[word[a:b]], a, b))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class WordEncoder:
    """Token ids of whole texts; ``encode_word`` is asked once for each distinct word."""

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self.encode_word = encode_word
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.filled = 0

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        found = [self.encode_word(word) for word in words]
        return np.array([i for word in found for i in word], dtype=np.uint32), np.array([len(word) for word in found])

    def _remember(self, codes: list[int], words: list[str]) -> None:
        ids, counts = self.encode_words(words)
        known = len(self.place)
        while self.filled + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(words) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[self.filled : self.filled + len(ids)] = ids
        self.starts[known + 1 : known + 1 + len(words)] = self.filled + np.cumsum(counts)
        self.filled += len(ids)
        self.place.update(zip(codes, range(known, known + len(codes)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        points, bounds = code_points(texts)
        if not len(points):
            return [np.zeros(0, dtype=np.uint32) for _ in texts]
        starts = bpe_words(points, bounds)
        ends = np.append(starts[1:], len(points))
        codes, first, which = np.unique(run_hashes(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        codes = codes.tolist()
        place = np.fromiter(map(self.place.get, codes, repeat(-1)), dtype=np.int64, count=len(codes))
        new = np.flatnonzero(place < 0)
        if len(new):
            joined = "".join(texts)
            place[new] = len(self.place) + np.arange(len(new))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._remember([codes[i] for i in new.tolist()], [joined[a:b] for a, b in spans])
        place = place[which]
        begin = self.starts[place]
        count = self.starts[place + 1] - begin
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, bounds)]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encode(df: DataFrame, text_col: str, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``df`` with the token ids of each whole text in ``ids_col`` (array<int>).

    A NULL or empty text has an empty array. No special tokens: their strings
    are ordinary text. Other columns stay as they are, but one named ``ids_col``
    is replaced.
    """
    encoder = WordEncoder(lambda word: fold_word(word.encode(), ranks))

    def ids_of(texts: pa.Array) -> pa.Array:
        found = [ids for _, run in chunks(values(texts)) for ids in encoder.encode(run)]
        bounds = np.cumsum([0, *map(len, found)])
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    return in_small_batches(df).withColumn(ids_col, F.arrow_udf(ids_of, "array<int>")(F.col(text_col)))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for: their pieces, concatenated."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex().upper()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text encoded and decoded again, with a digest of either.

    ``ids_sha256`` is that of the decimal ids joined by one space, and
    ``decoded_sha256`` that of the decoded bytes. The vocabulary lies in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, "text", ranks).select(
        F.col("doc_id").cast("long"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
