"""Fill-in-the-middle examples, resampling and exact search against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscore.llm import exact_search, fill_in_middle, target_resampling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Odd texts made up for the tests: white space of every kind, signs of many scripts, texts with sentinels.
ODD = [None, "", " ", "\n\t", " a", "a ", "été 漢字 🙂 x\r\n", "<P", "a <P> b", "<M>", "P> <S", "\x00 \x1f b", "x" * 5000]


def _texts(n: int) -> list[str | None]:
    rnd = random.Random(6)
    signs = ["a", "Bc", "é", "漢", "🙂", "<", "<S", ">", " ", "\n", "\t ", "word", "12"]
    return ODD + ["".join(rnd.choices(signs, k=rnd.randint(0, 60))) for _ in range(n)]


def _example(text: str, key: str) -> tuple:
    units = UNITS.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_and_can_be_undone(spark):
    rows = [*enumerate(_texts(300)), (None, "an id that is missing"), (5, "a ")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("output", F.lit("clashing name"))
    examples = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(df, "id", "text")).collect()
    assert len(examples) == len(rows)
    texts = {None: "an id that is missing", **{i: text or "" for i, text in rows if i is not None}}
    for r in examples:
        expected = _example(texts[r.id], "" if r.id is None else str(r.id))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored == texts[r.id]
    assert {r.form for r in examples} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(df.limit(0), "id", "text").count() == 0


def test_cutting_splits_the_piece_around_the_cut():
    text, more = memoryview(b"abcdef"), memoryview(b"xyz")
    pieces = [fill_in_middle.Piece(text, 1, 4), fill_in_middle.Piece(more, 0, 3)]
    for at in range(7):
        parts = fill_in_middle.cut(pieces, at)
        before, after = (b"".join(fill_in_middle.stream(part)) for part in parts)
        assert (before, after) == (b"bcdxyz"[:at], b"bcdxyz"[at:])


def _buckets(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


@pytest.mark.parametrize("stretch", [1, 7, 1 << 20])
def test_features_do_not_depend_on_stretches(monkeypatch, stretch):
    monkeypatch.setattr(target_resampling, "STRETCH", stretch)
    for text in _texts(80):
        parts = list(target_resampling.features((text or "").encode()))
        words, buckets = _buckets(text)
        assert sum(n for n, _ in parts) == words
        assert Counter(int(b) for _, part in parts for b in part) == Counter(buckets)


def test_resampling_matches_a_plain_sort(spark):
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([0, 5, 19, 20, 40]))) for _ in range(900)]
    ids = [*range(len(texts)), *range(-len(ODD), 0)]
    texts += ODD
    target = ["w1 w2 w3 w1 w2 W3", None, "w7, w8"]
    df = spark.createDataFrame(list(zip(ids, texts)), "id long, text string").withColumn("rank", F.lit(1)).repartition(7)
    out = target_resampling.resample(df, "id", "text", spark.createDataFrame([(t,) for t in target], "t string"), "t", 30).collect()

    s, t = (Counter(b for text in table for b in _buckets(text)[1]) for table in (texts, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    expected = {}
    for i, text in zip(ids, texts):
        n, buckets = _buckets(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        expected[i] = (n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(able[: 30 * len(able) // 100])}
    assert {r.id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in out} == {
        i: (*expected[i], ranks.get(i)) for i in ids
    }
    assert target_resampling.resample(df.limit(0), "id", "text", df.limit(0), "text").count() == 0


def test_ranks_with_many_ties(spark):
    rows = [(i, i % 3, i % 5 > 0) for i in range(2000)] + [(None, 2, True), (7, None, None)]
    df = spark.createDataFrame(rows, "id long, score long, able boolean").repartition(5)
    out = target_resampling.highest_ranks(df, "score", "id", F.col("able"), 900).filter("rank is not null").collect()
    order = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] is None, r[0]))[:900]
    assert [r.id for r in sorted(out, key=lambda r: r.rank)] == [r[0] for r in order]
    assert sorted(r.rank for r in out) == list(range(1, 901))


def _nearest(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int, int]]:
    scores = {i: sum(a * b for a, b in zip(v, vectors[query])) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    return [(rank + 1, i, scores[i]) for rank, i in enumerate(best)]


def test_exact_search_finds_all(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", 600)
    monkeypatch.setattr(exact_search, "GROUP_NUMBERS", 200)
    rng = np.random.default_rng(8)
    rows = (rng.standard_normal((700, 6)) * rng.lognormal(3, 1, (700, 1))).astype(int).tolist()
    rows[100:160] = [rows[100]] * 60  # more equal vectors than a query has neighbours
    rows += [[0] * 6, [1, 2], [3, 4], [], [2**30, -(2**30), 5, 0, 0, 1], [2**30, 2**29, 7, 0, 0, 1]]
    vectors = dict(enumerate(rows))
    odd = [(9000, None), (9001, [1, None, 0, 0, 0, 0]), (None, [1] * 6), (9002, [2**40] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<long>").withColumn("square", F.lit("clashing name"))
    asked = df.filter("id % 25 = 0 or id >= 700 or id = 130")
    found: dict[int, list] = {}
    for r in exact_search.exact_nearest(df, "id", "vector", asked.union(asked.limit(3)), 10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = [i for i in vectors if i % 25 == 0 or i >= 700 or i == 130]
    assert {i: sorted(rows) for i, rows in found.items()} == {i: best for i in queries if (best := _nearest(vectors, i, 10))}
    assert exact_search.exact_nearest(df.limit(0), "id", "vector", asked, 10).count() == 0


def test_whole_numbers_round_down(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan"), 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(exact_search.whole_numbers("v").alias("w"))
    assert [r.w for r in df.collect()] == [[32, -1], None, None, None, []]
