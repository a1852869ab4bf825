"""The corpus pipeline and each of its stages on small rows, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LANGUAGES = {"aa": "ka lo mi tu pe sa", "bb": "xor wyn zhe qua gru vle"}


def _text(rnd: random.Random, language: str, words: int = 60) -> str:
    return " ".join("".join(rnd.choices(LANGUAGES[language].split(), k=rnd.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """120 texts in two invented languages; then an exact copy, a near copy, a made-up key, texts without letters, a repeated row."""
    rnd = random.Random(5)
    rows = [(i, _text(rnd, x), x) for i, x in enumerate(["aa", "bb"] * 60)]
    near = rows[1][1].split()
    near[10] = near[40] = "kalo"
    key = "".join(rnd.choices("0123456789abcdef", k=40))
    rows += [(200, rows[0][1], "aa"), (201, " ".join(near), "bb"), (202, f'{_text(rnd, "aa")} token = "{key}"', "aa"), (203, None, "aa"),
             (204, "", None), (205, "12 34 !", "bb"), rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashing = {c: F.lit(f"own {c}") for c in ("language", "accepted", "id", "hash", "count", "piece")}
    return df.withColumns({"source": F.lit("host"), **clashing})


def test_language_stage_drops_texts_without_a_language_only(spark, documents):
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert {r["language"] for r in rows} == {"own language"}
    assert sorted(r.doc_id for r in rows) == sorted([*range(120), 5, 200, 201, 202])


def test_near_duplicate_stage_keeps_one_of_each_class(spark, documents):
    kept = corpus_pipeline.keep_one_of_each_class(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(120), 202, 203, 205]


def test_secret_stage_hides_secrets_and_keeps_all_rows(spark, documents):
    hidden = corpus_pipeline.hide_secrets(spark, documents, "")
    assert hidden.columns == documents.columns
    before = {r.doc_id: r.text for r in documents.collect()}
    rows = hidden.collect()
    assert len(rows) == documents.count()
    assert all((r.text == before[r.doc_id]) == (r.doc_id != 202) for r in rows)


def test_packing_stage_places_every_document(spark, documents):
    pieces = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in documents.collect()}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_leave_an_empty_table_empty(spark, documents, stage):
    assert stage(spark, documents.limit(0), "").count() == 0


def test_run_applies_all_stages(spark, documents, tmp_path):
    documents.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(120), 202}
