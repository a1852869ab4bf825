"""Whole batches of texts scanned at once as arrays of code points.

The operators that look at every character of a corpus work on these arrays
with numpy, inside the tasks that Spark hands them, instead of looping over
characters or words in Python.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE, LETTER, NUMBER, OTHER = range(4)
#: The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: An odd multiplier for hashes of runs, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: About how many characters are scanned at once.
CHUNK = 250_000
#: Rows with whole texts that go to a Python worker at once.
BATCH_ROWS = 500


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose texts reach Python workers in small batches from now on.

    Spark's usual batch of 10,000 rows is too large for rows with whole texts; this
    lowers the session's setting, and leaves it where it is lower already.
    """
    name, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    conf.set(name, str(min(BATCH_ROWS, int(conf.get(name)))))
    return df


def values(column: pa.Array) -> Iterator[str | None]:
    """The values of an Arrow column one by one, so that only the texts at hand are copied."""
    return (value.as_py() for value in column)


def chunks(texts: Iterable[str | None], size: int = CHUNK) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``size`` characters with the place of their first; NULL counts as empty."""
    first, run, held = 0, [], 0
    for text in texts:
        run.append(text or "")
        held += len(run[-1])
        if held >= size:
            yield first, run
            first, run, held = first + len(run), [], 0
    if run:
        yield first, run


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts on end, and where each text starts (with the end as last entry)."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points, np.cumsum([0, *map(len, texts)])


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(x: int) -> np.ndarray:
        out = np.full(1 << bits, x, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(BASE), powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """The values with their bits mixed well (a one-to-one map of 64 bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``values[start:end]``; equal runs have equal hashes wherever they lie."""
    powers, inverses = _powers(max(18, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def spaced_words(points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space; no word crosses from one text into the next."""
    solid = classes()[points] != SPACE
    edge = np.zeros(len(points) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def bpe_words(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words start that the byte-level vocabularies' split pattern cuts.

    Words are runs of letters, numbers or other signs, each with one plain space
    before it if there is one; further white space stands alone; and the English
    endings 's 't 'm 'd 're 've 'll are words where a run starts with them.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = classes()[points]
    opens = np.zeros(n + 1, dtype=bool)  # where a text starts or ends
    opens[bounds] = True
    start = opens[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands apart, and a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:n])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    quotes = np.flatnonzero((points == 39) & start)
    if len(quotes):
        padded = np.concatenate([points, np.zeros(2, dtype=points.dtype)])
        a, b = padded[quotes + 1], padded[quotes + 2]
        inside = ~opens[np.minimum(quotes + 1, n)]
        one = inside & np.isin(a, [ord(c) for c in "stmd"])
        two = inside & ~opens[np.minimum(quotes + 2, n)]
        two &= ((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))
        for found, length in ((quotes[one], 2), (quotes[two], 3)):
            start[found + 1] = False
            ends = found + length
            start[ends[ends < n]] = True
    return np.flatnonzero(start)
