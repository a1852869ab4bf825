"""Fill-in-the-middle examples, cut and arranged as piece tables.

A model learns to fill gaps from documents whose middle was moved to the end:
prefix, suffix and middle, each behind a sentinel. No text is cut or joined for
that. A document is a list of pieces, each a stretch of one of two buffers that
never change: the text, or the sentinels. Cutting splits a piece, an arrangement
permutes the pieces, and the inverse permutation gives the document back. Output
and hashes are streamed from the pieces without further copies.

A text's units are its words, each with the white space before it, and any white
space at its end. Cuts fall between units only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.textscan import in_small_batches
from spendscore.sources.tables import read_table

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The parts of a document (0 prefix, 1 middle, 2 suffix) in the order of each form, with their sentinels.
FORMS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
PLAIN = "plain"
#: Per cent of documents that are rearranged, and per cent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
#: About how many bytes of output leave a Python worker at once.
OUTPUT_BYTES = 32 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True


class Piece(NamedTuple):
    """The bytes ``start`` to ``end`` of one buffer."""

    buffer: memoryview
    start: int
    end: int


def cut(pieces: Sequence[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at`` of the document; a piece around it is split."""
    before: list[Piece] = []
    for i, piece in enumerate(pieces):
        length = piece.end - piece.start
        if at < length:
            middle = piece.start + at
            return [*before, piece._replace(end=middle)], [piece._replace(start=middle), *pieces[i + 1 :]]
        before.append(piece)
        at -= length
    return before, []


def arrange(parts: Sequence[list[Piece]], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    out = []
    for sentinel, part in FORMS[form]:
        at = SENTINELS.index(sentinel)
        out += [Piece(memoryview(SENTINELS), at, at + len(sentinel)), *parts[part]]
    return out


def restore(output: bytes, form: str) -> list[Piece]:
    """The original document as pieces of a rearranged one, by the inverse permutation."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == PLAIN:
        return [whole]
    parts: dict[int, Piece] = {}
    at = 0
    order = FORMS[form]
    for (sentinel, part), (following, _) in zip(order, [*order[1:], (b"", None)], strict=True):
        start = at + len(sentinel)
        at = output.index(following, start) if following else len(output)
        parts[part] = whole._replace(start=start, end=at)
    return [parts[part] for part in sorted(parts)]


def stream(pieces: Sequence[Piece]) -> Iterator[memoryview]:
    """The document's bytes, piece by piece, without copies."""
    return (piece.buffer[piece.start : piece.end] for piece in pieces)


def digest(pieces: Sequence[Piece]) -> str:
    """Lowercase hex SHA-256 of the document."""
    state = hashlib.sha256()
    for part in stream(pieces):
        state.update(part)
    return state.hexdigest()


def unit_edges(text: bytes) -> np.ndarray:
    """0, and the byte at which each unit of a UTF-8 text ends."""
    blank = _BLANK[np.frombuffer(text, dtype=np.uint8)]
    words = np.flatnonzero(~blank[:-1] & blank[1:]) + 1  # where a word ends and white space begins
    return np.concatenate([[0], words, [len(blank)] if len(blank) else []]).astype(np.int64)


def _characters(text: bytes, start: int, end: int) -> int:
    """Code points between two bytes of a UTF-8 text: all bytes but those that go on with a character."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8)[start:end] & 0xC0 != 0x80))


class Example(NamedTuple):
    """A document after the transformation; the counts are None where it stayed as it was."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def transform(text: bytes, key: str, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> Example:
    """The example made of a UTF-8 text. All choices follow from ``key``."""
    edges = unit_edges(text)
    n, whole = len(edges) - 1, [Piece(memoryview(text), 0, len(text))]
    seeds = hashlib.sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(seeds[i : i + 8], 16) for i in range(0, 32, 8))
    # A sentinel that the text brings along couldn't be told from those put in.
    if not n or chosen % 100 >= rearranged or any(sentinel in text for sentinel in (PREFIX, SUFFIX, MIDDLE)):
        return Example(n, PLAIN, None, None, whole)
    a, b = (int(edges[k]) for k in sorted((first % (n + 1), second % (n + 1))))
    head, suffix = cut(whole, b)
    prefix, middle = cut(head, a)
    form = "spm" if order % 100 < suffix_first else "psm"
    return Example(n, form, _characters(text, 0, a), _characters(text, a, b), arrange((prefix, middle, suffix), form))


def _bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text of an Arrow column, one by one; NULL is empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def fill_in_middle(df: DataFrame, id_col: str, text_col: str, seed: int = SEED) -> DataFrame:
    """One example per row of ``df``, whose form and cuts follow from ``seed`` and the row's id.

    A text stays as it is ("plain") if it is empty, NULL or holds a sentinel
    already, and for half of all ids. Columns: the id, n (units), form ("plain",
    "psm" or "spm"), prefix_chars and middle_chars (code points, NULL if plain),
    output (the text to learn from) and output_sha256. Repeated rows give equal
    examples, a NULL id counts as an empty one, other columns are left out, and
    an empty table stays empty.
    """
    schema = f"`{id_col}` {dict(df.dtypes)[id_col]}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rows, held = 0, [], 0
            keys = batch.column(1).to_pylist()
            for i, (text, key) in enumerate(zip(_bytes(batch.column(2)), keys, strict=True)):
                example = transform(text, f"{seed}:{key or ''}")
                rows.append((*example[:4], b"".join(stream(example.pieces)), digest(example.pieces)))
                held += len(rows[-1][4])
                if held >= OUTPUT_BYTES or i + 1 == len(keys):
                    yield pack(batch.column(0).slice(first, len(rows)), rows)
                    first, rows, held = i + 1, [], 0

    def pack(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
        columns[4] = columns[4].cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, *columns], [id_col, "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    picked = df.select(F.col(id_col), F.col(id_col).cast("string").alias("__key"), F.col(text_col).alias("__text"))
    return in_small_batches(picked).mapInArrow(run, schema)


def restored_texts(examples: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``examples`` with column ``restored``, the original text rebuilt from output and form alone.

    A NULL output counts as empty. A column of that name is replaced.
    """

    def rebuild(outputs, forms):
        texts = [
            b"".join(stream(restore((output or "").encode(), form or PLAIN))).decode()
            for output, form in zip(outputs, forms, strict=True)
        ]
        return type(outputs)(texts, index=outputs.index, dtype=object)

    return in_small_batches(examples).withColumn("restored", F.pandas_udf(rebuild, "string")(output_col, form_col))


def transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle example, with digests of the output and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    examples = restored_texts(fill_in_middle(docs, "doc_id", "text"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("restored", 256).alias("restored_sha256")
    )
