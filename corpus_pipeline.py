"""A training corpus from raw documents: language, near-duplicates, secrets, packing.

``STAGES`` lists the steps. Each takes the session, the documents that its
predecessor left and the data folder, and returns a DataFrame; ``run`` applies
them in order, every result being written to the shared folder and read again.

All stages take any documents: NULL and empty texts, repeated rows, further
columns under any name, and empty tables, which stay empty. What becomes of them
is said at each stage. All but the last return the columns that they were given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendscore.llm.bpe import VOCABULARY_FILE
from spendscore.llm.language_fusion import identify_documents
from spendscore.llm.order_minhash import drop_near_duplicates
from spendscore.llm.secret_tagger import fit_secret_model, mask_secrets
from spendscore.llm.sequence_packing import pack_documents
from spendscore.session import checkpoint_dir
from spendscore.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is found, those without any letter (NULL, empty) among them.

    Repeated rows are judged alike and all stay.
    """
    own = {c: f"__own_{c}" for c in ("language", "probability", "accepted") if c in docs.columns}
    found = identify_documents(docs.withColumnsRenamed(own)).filter("accepted")
    return found.drop("language", "probability", "accepted").withColumnsRenamed({new: c for c, new in own.items()}).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops all but one of each class of equal and nearly equal documents, that with the smallest id.

    Of a repeated row one stays. NULL and empty texts are equal to each other; rows without an id all stay.
    """
    return drop_near_duplicates(docs, "doc_id", "text")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and keeps every document; NULL and empty texts stay as they are."""
    return mask_secrets(docs, "text", fit_secret_model(docs, "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of equal length.

    A NULL or empty text is its end mark only, and of repeated rows each has a place of its own.
    """
    return pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
