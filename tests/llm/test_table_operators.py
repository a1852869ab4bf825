"""Vector search and joins, sharding, archives and preference pairs on small rows."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscore.llm import collision_join, components, hnsw, preference_format, shard_packing, warc_revisits

ODD_VECTORS = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def _vectors(spark, vectors, labels=None):
    labels = labels or [1] * len(vectors)
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], y) for i, (v, y) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, "id long, vector array<double>, label int")


def test_components_of_chains_and_stars(spark):
    links = [(1, 2), (3, 2), (4, 3), (5, 4), (6, 5), (10, 11), (12, 10), (20, 20), (2, 1)]
    out = components.components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in out} == {2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 11: 10, 12: 10}
    assert components.components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("cell_rows, block", [(8, 1024), (1000, 20), (10, 7)])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell_rows, block):
    monkeypatch.setattr(collision_join, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(collision_join, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 8))
    vectors = np.concatenate([centres + 0.08 * rng.standard_normal((12, 8)) for _ in range(12)])
    vectors[100:120] = vectors[3]  # equal vectors
    vectors[120:124] *= 1e-200  # too short to square
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    df = _vectors(spark, [*vectors.tolist(), *ODD_VECTORS, vectors[0].tolist()], [*labels, 0, 0, 0, 0, 0, None])
    out = {r.vec_id: r for r in collision_join.near_duplicate_vectors(df, "id", "vector", "label").collect()}
    vectors[120:124] *= 1e200
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (units @ units.T >= 0.98) & np.equal.outer(labels, labels)
    assert [out[i].n_links for i in range(len(vectors))] == (close.sum(axis=1) - 1).tolist()
    reach = close
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert [out[i].component_id for i in range(len(vectors))] == reach.argmax(axis=1).tolist()
    assert all(out[i].kept and out[i].n_links == 0 for i in range(len(vectors), len(vectors) + 6))
    assert collision_join.near_duplicate_vectors(df.limit(0), "id", "vector", "label").count() == 0


def test_a_longer_vector_leaves_the_links_of_others(spark):
    vectors = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.01]]
    df = _vectors(spark, vectors, [1, 1, 1, 2, 2])
    out = collision_join.near_duplicate_vectors(df, "id", "vector", "label").collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3)}


def test_search_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_GROWTH", 12)
    monkeypatch.setattr(hnsw, "QUERY_GROUP", 15)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1000, 8)) * rng.uniform(0.5, 2, (1000, 1))
    vectors[500:530] = vectors[500]  # more equal vectors than a query has neighbours
    vectors[50] *= 1e-200  # too short to square
    df = _vectors(spark, [*vectors.tolist(), *ODD_VECTORS])
    out = hnsw.nearest(df, "id", "vector", df.filter("id % 25 = 0"), 10).collect()
    found: dict[int, dict] = {}
    for r in out:
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query, ranked in found.items():
        score = vectors @ vectors[query]
        order = sorted((i for i in range(1000) if i != query), key=lambda i: (-score[i], i))[:10]
        assert sorted(ranked) == list(range(1, 11))
        assert all(abs(score[i] - s) < 1e-9 for i, s in ranked.values())
        hits += len(set(order) & {i for i, _ in ranked.values()})
    assert len(found) == 40 and hits >= 0.95 * 400
    assert hnsw.nearest(df.limit(0), "id", "vector", df).count() == 0


def test_shards_are_balanced_and_keep_equal_texts(spark):
    rng = np.random.default_rng(3)
    texts = ["x" * int(n) for n in rng.lognormal(5, 1, 1500)] + ["hot text"] * 900 + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    df = df.withColumns({c: F.lit("clashing name") for c in ("hash", "cell", "own", "cell_shard", "rows")})
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    out = shard_packing.assign_shards(df, F.col("text"), {"bytes": size}, F.col("id"), 4).withColumn("size", size)
    sums = out.groupBy("shard").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    assert len(sums) == 4 and max(r.b for r in sums) < 1.05 * min(r.b for r in sums)
    split = out.filter("text <> 'hot text'").groupBy("text").agg(F.count_distinct("shard").alias("n"))
    assert split.agg(F.max("n")).first()[0] == 1
    assert out.columns[:-1] == [*df.columns, "shard"]
    assert shard_packing.assign_shards(df.limit(0), F.col("text"), {"bytes": size}, F.col("id"), 4).count() == 0


def test_archives_round_trip(spark):
    payloads = ["<p>one</p>", "<p>one</p>", None, "", "WARC/1.1\r\n\r\n\r\n\r\nContent-Length: 5\r\n\r\n", "été 漢", "<p>one</p>"]
    df = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", p) for i, p in enumerate(payloads)], "id long, url string, html string")
    path = f"{tempfile.mkdtemp(prefix='warc-')}/out"
    warc_revisits.write_archives(df, "id", "url", "html", path)
    rows = {r.page_id: r for r in warc_revisits.read_archives(spark, path).collect()}
    last = {p or "": i for i, p in enumerate(payloads)}
    for i, p in enumerate(payloads):
        data = (p or "").encode()
        response = last[p or ""]
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if response == i else ("revisit", response))
    # By the letter of the format: each record is a gzip member, has all mandatory headers and ends with two line breaks.
    members = []
    for file in glob.glob(f"{path}/part-*"):
        rest = open(file, "rb").read()
        while rest:
            unpacker = zlib.decompressobj(wbits=31)
            members.append(unpacker.decompress(rest))
            assert unpacker.eof
            rest = unpacker.unused_data
    assert len(members) == len(payloads)
    for text in members:
        head, body = text.split(b"\r\n\r\n", 1)
        headers = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert {b"WARC-Record-ID", b"WARC-Date", b"WARC-Type", b"Content-Length"} <= set(headers) and head.startswith(b"WARC/1.1\r\n")
        assert len(body) == int(headers[b"Content-Length"]) + 4 and body.endswith(b"\r\n\r\n") and body.startswith(b"HTTP/1.1 200")
    empty = f"{tempfile.mkdtemp(prefix='warc-')}/out"
    warc_revisits.write_archives(df.limit(0), "id", "url", "html", empty)
    assert warc_revisits.read_archives(spark, empty).count() == 0


def test_a_record_of_16_megabytes_is_whole():
    content = b"x" * (1 << 24)
    assert gzip.decompress(warc_revisits.member(content) + b"\0") == content


def test_preferences_share_a_prompt_and_mask_the_rest(spark):
    # Chat turns made up for the test.
    schema = "k int, turn int, role string, text string, prompt string"
    chosen = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "hello", "x"), (1, 2, "user", "more", "x"), (2, 0, "user", None, "x")]
    rejected = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "go away", "x"), (None, 0, "user", "a", "x")]
    out = preference_format.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema), "k")
    rows = {r.pair_id: r for r in out.collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert one.shared_turns == 1 and one.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [one.chosen[a:b] for a, b in one.chosen_learnt] == ["hello<|im_end|>"]
    assert [one.rejected[a:b] for a, b in one.rejected_learnt] == ["go away<|im_end|>"]
    assert rows[2].prompt == "" and rows[2].rejected == "" and rows[2].chosen.startswith("<|im_start|>user\n")
