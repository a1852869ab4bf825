"""Language identification by Bayesian fusion of several kinds of evidence.

For each document these are multiplied and normalised:

* the likelihood of its text: three-character sequences, counted over the whole
  text, under a model of each language;
* the language that its markup declares, which is right most of the time;
* a prior for its host. Hosts are smoothed towards all hosts with the same
  address suffix, and suffixes towards the whole corpus, so that a host with few
  documents hardly moves the result. Grouped sums over all documents give the
  priors.

A text may be in none of the known languages. They compete with one more class,
whose likelihood lies halfway between that of held-out texts in the language that
fits best and that of the same texts with their letters in random order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.textscan import LETTER, chunks, classes, code_points, in_small_batches
from spendscore.session import materialize
from spendscore.sources.tables import read_table

#: About how many labelled texts the model is fitted on, and how many a language gets however many languages there are.
TRAINING_ROWS = 4000
LANGUAGE_SHARE = 50
#: Fewest different texts that a language needs.
LANGUAGE_ROWS = 5
#: Every so many texts one is held out of the model, and so many at most are scored for a language's least likelihood.
HELD_OUT, SCORED = 5, 50
BUCKETS = 1 << 16
#: A text counts as this many independent sequences at most, since neighbours overlap.
TEXT_WEIGHT = 100
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: How many documents' worth of its parent's prior a host or suffix starts with.
SMOOTHING = 20.0
#: Least probability of the best language for a document to be accepted.
LEAST_PROBABILITY = 0.5
#: Most host priors that are sent to every task; more are joined by shuffle.
BROADCAST_HOSTS = 200_000


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each character's sequence, whether it counts, which characters are letters, and where texts start."""
    points, bounds = code_points(texts)
    letters = classes()[points] == LETTER
    # Sequences end at their place, so the first two of a text reach into the one before; they are not counted.
    codes = np.where(letters, points | 32, 1).astype(np.uint32)
    codes[2:] = codes[2:] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[:-2]
    counted = letters.copy()
    starts = bounds[:-1]
    for skip in (0, 1):
        places = starts + skip
        counted[places[places < len(points)]] = False
    return (codes * np.uint32(2654435761)) >> np.uint32(16), counted, letters, bounds


def _shuffled(text: str, rng: np.random.Generator) -> str:
    """The text with its letters in random order, and all else in place."""
    signs = np.array(list(text))
    places = np.flatnonzero([sign.isalpha() for sign in text])
    signs[places] = signs[rng.permutation(places)]
    return "".join(signs)


class TextModel:
    """Log-probabilities of letter sequences in each language, and the least of a text on average (``floors``)."""

    def __init__(self, texts: list[str], languages: list[str]):
        labelled: dict[str, list[str]] = {}
        for text, language in zip(texts, languages, strict=True):
            labelled.setdefault(language, []).append(text)
        labelled = {language: own for language, own in sorted(labelled.items()) if len(own) >= LANGUAGE_ROWS}
        self.languages = list(labelled)
        counts = np.full((len(self.languages), BUCKETS), 0.5)
        for row, own in zip(counts, labelled.values(), strict=True):
            for text in (text for i, text in enumerate(own) if i % HELD_OUT):
                buckets, counted, *_ = _sequences([text])
                row += np.bincount(buckets[counted], minlength=BUCKETS)
        self.weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        rng = np.random.default_rng(5)
        self.floors = np.array([self._floor(w, own[::HELD_OUT][:SCORED], rng) for w, own in zip(self.weights, labelled.values(), strict=True)])

    @staticmethod
    def _floor(weights: np.ndarray, texts: list[str], rng: np.random.Generator) -> float:
        def typical(texts: list[str]) -> float:
            scored = [weights[buckets[counted]].mean() for buckets, counted, *_ in (_sequences([x]) for x in texts) if counted.any()]
            return float(np.median(scored)) if scored else float(weights.min())

        return (typical(texts) + typical([_shuffled(text, rng) for text in texts])) / 2

    def probabilities(self, texts: pd.Series) -> pd.Series:
        """Each text's probability of every language and, last, of none of them, all being equally likely before.

        None without letters.
        """
        out: list[list[float] | None] = []
        for _, run in chunks(texts):
            buckets, counted, letters, bounds = _sequences(run)

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])

            scores = np.stack([by_text(np.where(counted, weights[buckets], 0)) for weights in self.weights], axis=1)
            number = by_text(counted)
            scores = np.column_stack([scores, self.floors[scores.argmax(axis=1)] * number])
            scores *= np.minimum(1, TEXT_WEIGHT / np.maximum(number, 1))[:, None]
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            scores /= scores.sum(axis=1, keepdims=True)
            out += [row if n else None for row, n in zip(scores.tolist(), by_text(letters), strict=True)]
        return pd.Series(out, index=texts.index, dtype=object)


def fit_text_model(labelled: DataFrame, text_col: str, language_col: str, rows: int = TRAINING_ROWS) -> TextModel:
    """A model fitted on about ``rows`` different texts with a language, as many of each language as far as there are.

    Rows are counted by language first, so that a rare language is in the model however large the table is.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    known = known.withColumn("hash", F.xxhash64("text"))
    seen = known.groupBy("language").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("hash").alias("texts"))
    seen = seen.filter(F.col("rows") >= LANGUAGE_ROWS).collect()
    if not seen:
        return TextModel([], [])
    each = max(rows // len(seen), LANGUAGE_SHARE)
    # A choice by hash is the same in every run.
    limits = F.create_map(*[F.lit(x) for row in seen for x in (row.language, int(min(1.0, each / max(row.texts, 1)) * (1 << 20)) + 1)])
    picked = known.filter(F.pmod("hash", F.lit(1 << 20)) < F.try_element_at(limits, F.col("language")))
    picked = sorted(picked.dropDuplicates(["language", "hash"]).collect(), key=lambda row: (row.language, row.hash))
    return TextModel([row.text for row in picked], [row.language for row in picked])


def host_priors(scored: DataFrame, languages: int) -> DataFrame:
    """The smoothed prior of every (suffix, host): column ``prior``, an array with one number per class of ``mass``."""

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        sums = F.array(*[F.sum(F.get("mass", F.lit(i))) for i in range(languages)])
        return df.groupBy(*keys).agg(sums.alias("mass"))

    def smoothed(parent: str) -> Column:
        total = F.aggregate("mass", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with("mass", parent, lambda own, above: (own + SMOOTHING * above) / (total + SMOOTHING))

    # Texts without any mass add nothing. Hosts that have no others go after the sums: a filter on the texts would be
    # pushed below the model, which would then score every text twice, by two Python workers for each task.
    hosts = materialize(summed(scored, "suffix", "host").filter(F.get("mass", F.lit(0)).isNotNull()))
    suffixes = summed(hosts, "suffix")
    corpus = summed(suffixes).first()
    mass = np.array([x or 0.0 for x in corpus["mass"]]) + 1
    overall = F.array(*[F.lit(float(x)) for x in mass / mass.sum()])
    suffixes = suffixes.withColumn("above", overall).select("suffix", smoothed("above").alias("suffix_prior"))
    return hosts.join(suffixes, "suffix").select("suffix", "host", smoothed("suffix_prior").alias("prior"))


def identify_language(
    df: DataFrame, model: TextModel, text: Column, declared: Column, suffix: Column, host: Column
) -> DataFrame:
    """``df`` with columns ``language``, ``probability`` and ``accepted``.

    A text without any letter (NULL and empty ones too) or in none of the model's
    languages has no language and is not accepted. NULL as declared language, suffix or host is no evidence: such rows
    share one host. Columns of ``df`` with these three names are replaced.
    """
    columns = [c for c in df.columns if c not in ("language", "probability", "accepted")]
    if not model.languages:
        return df.select(*columns, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    probabilities = F.pandas_udf(model.probabilities, "array<double>")
    keys = [F.coalesce(suffix, F.lit("")).alias("suffix"), F.coalesce(host, F.lit("")).alias("host")]
    scored = in_small_batches(df).select(*keys, probabilities(text).alias("mass"))
    names = F.array(*[F.lit(x) for x in model.languages])
    languages = F.array(*[F.lit(x) for x in model.languages], F.lit(None).cast("string"))  # the last stands for all others
    priors = materialize(host_priors(scored, len(model.languages) + 1))
    small = priors.count() <= BROADCAST_HOSTS
    wrong = (1 - DECLARED_RIGHT) / len(model.languages)
    known = F.array_contains(names, declared)
    stated = F.transform(languages, lambda x: F.when(known & (x == declared), DECLARED_RIGHT).when(known, wrong).otherwise(1.0))
    rows = df.select(
        F.struct(*[F.col(c) for c in columns]).alias("row"), *keys, probabilities(text).alias("mass"), stated.alias("stated")
    )
    rows = rows.join(F.broadcast(priors) if small else priors, ["suffix", "host"], "left")
    even = F.array_repeat(F.lit(1.0), len(model.languages) + 1)
    fused = F.zip_with(F.zip_with("mass", "stated", lambda a, b: a * b), F.coalesce("prior", even), lambda a, b: a * b)
    rows = rows.select("row", fused.alias("fused"))
    best = F.array_max("fused")
    probability = best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)
    rows = rows.select(
        *[F.col("row")[c].alias(c) for c in columns],
        F.get(languages, (F.array_position("fused", best) - 1).cast("int")).alias("language"),
        F.coalesce(probability, F.lit(0.0)).alias("probability"),
    )
    return rows.withColumn("accepted", F.col("language").isNotNull() & (F.col("probability") >= LEAST_PROBABILITY))


def identify_documents(docs: DataFrame) -> DataFrame:
    """``identify_language`` for the columns of the documents table: ``lang`` is declared, ``source`` the host."""
    model = fit_text_model(docs, "text", "lang")
    return identify_language(docs, model, F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"))


def page_evidence(html: Column, url: Column) -> dict[str, Column]:
    """A web page's text, the language that its markup declares, and its host with the address suffix; NULL where missing."""

    def found(column: Column, pattern: str) -> Column:
        return F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))

    host = found(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)")
    return {
        "text": F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " "),
        "declared": found(html, r"(?is)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*[\"']?\s*([a-z]+)"),
        "suffix": found(host, r"\.([a-z][a-z0-9-]*)\.?$"),
        "host": host,
    }


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``identify_language`` for the columns ``html`` and ``url`` of web pages."""
    return identify_language(pages, model, **page_evidence(F.col("html"), F.col("url")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, how sure it is, and whether the page is accepted.

    The text model is fitted on the labelled documents, so the pages' own declarations are evidence apart from it.
    """
    model = fit_text_model(read_table(spark, data_dir, "documents"), "text", "lang")
    found = identify_pages(read_table(spark, data_dir, "pages"), model)
    return found.select("page_id", "language", "probability", "accepted")
