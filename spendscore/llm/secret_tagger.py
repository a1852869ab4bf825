"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

Three patterns find secrets of known form. A conditional random field (CRF) finds
those that stand in other places or have other forms, such as a password in a
sentence. It tags every token as outside a secret, its begin or its inside, from the
token's shape, the words before it and what kind of file it is in; Viterbi decoding
picks the best sequence of tags. Its finds add to those of the patterns.

The field learns from texts of the corpus: from what the patterns find there, and
from random secrets of many forms that are put into copies of the texts. Ordinary
words are put behind the same cue words, so that a cue alone makes no secret, and
names, numbers and dates around them.

Tokens are runs of letters and digits, or runs of other signs, between white
space. Viterbi runs only where a tag other than "outside" could win at all; all
other tokens are certainly outside and part the text, which leaves the result as it was.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.textscan import LETTER, NUMBER, SPACE, chunks, classes, code_points, in_small_batches, run_hashes, values
from spendscore.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # a run of these signs is one match, so only long runs matter
KINDS = ("assign", "access", "hex", "model")
LEAST_VALUE, LEAST_ACCESS = 8, 16
MASK = "[SECRET]"
#: Words after which a secret is likely.
CUES = ("password", "passwd", "passphrase", "pwd", "secret", "token", "apikey", "api", "key", "auth", "bearer", "credential", "credentials")
#: What stands around the random secrets of the training texts, and what stands before ordinary words there.
PHRASES = (
    "Authorization: Bearer {}", "the password is {}", "password {}", "api key {}", "the token {} expires", "a secret key: {}",
    "--token {}", "credentials user / {}", "https://user:{}@host/", "key ({})", "{}",
)
PLAIN_PHRASES = ("the password is {} and", "a secret {}", "the token {} was", "api {}", "key {}, {}", "bearer of {}", "password: {}")
#: Most texts with and without pattern finds that the model is fitted on, and tokens around a find that it sees.
TRAINING_ROWS = 400
CONTEXT = 8
SAMPLE_CHARS = 10_000
#: Tokens whose hashes are made at once; these take much memory for each character, and the training texts are one run.
HASHED_TOKENS = 50_000
OUTSIDE, BEGIN, INSIDE = range(3)
#: Shortest secret that the model may add, in characters; the patterns have the same.
LEAST_MODEL = LEAST_VALUE


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns find, in code points; ordered by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def random_secret(rnd: random.Random, least: int = 10) -> str:
    """A secret of one of the usual forms, in at least ``least`` characters."""
    letters = string.ascii_letters + string.digits
    alphabet = rnd.choice([letters, letters, letters + "-_", "0123456789abcdef", letters + "!$%&#*+?"])
    return "".join(rnd.choices(alphabet, k=rnd.choice([least, least + 2, least + 6, 24, 32, 40])))


def harmless_word(rnd: random.Random, words: list[str]) -> str:
    """A word that looks a little like a secret but is none: a name in mixed capitals, a number, a version, a date."""
    a, b = rnd.choice(words), rnd.choice(words)
    number = str(rnd.randrange(10 ** rnd.randint(1, 13)))
    date = f"20{rnd.randint(10, 29)}-{rnd.randint(10, 12)}-{rnd.randint(10, 28)}"
    names = [a.capitalize() + b.capitalize(), a.lower() + b.capitalize(), a.upper(), f"{a}_{b}", f"{a}{number[:3]}"]
    return rnd.choice([*names, number, f"v{number[:1]}.{number[-2:]}", date, f"{date}T{number[:2]}:{number[-2:]}Z", f"{a}@{b}.{number[:2]}.com"])


def training_texts(texts: list[str], seed: int = 3) -> tuple[list[str], list[list[tuple[int, int]]]]:
    """Training texts with the start and end of each secret: the given ones, and copies with secrets put in."""
    rnd = random.Random(seed)
    out, spans = [], []
    for text in texts:
        found = []
        for start, kind, end in base_spans(text):
            found.append((end - len(ASSIGN.match(text, start)[2]) if kind == 0 else start, end))
        out.append(text)
        spans.append(found)
        words = text.split()[:1000]
        plain = [w for w in words if w.isalpha()] or ["nothing"]
        copy, found = "", []
        for _ in range(3):
            around = rnd.choices(words or plain, k=CONTEXT // 2) + [harmless_word(rnd, plain) for _ in range(CONTEXT // 2)]
            rnd.shuffle(around)
            copy += " ".join([*around, rnd.choice(PLAIN_PHRASES).replace("{}", rnd.choice(plain)), ""])
            phrase = rnd.choice(PHRASES)
            secret = random_secret(rnd, 24 if phrase == "{}" else 10)
            start = len(copy) + phrase.index("{}")
            found.append((start, start + len(secret)))
            copy += phrase.replace("{}", secret) + rnd.choice(["", "", ".", ","]) + " "
        # Secrets that came along with the words aren't marked, so such copies would teach the wrong thing.
        if all(any(a < end and start < b for a, b in found) for start, _, end in base_spans(copy)):
            out.append(copy + " ".join(rnd.choices(plain, k=CONTEXT)))
            spans.append(found)
    return out, spans


class Tokens:
    """The tokens of a run of texts with their features."""

    #: How many values each feature has.
    SIZES = (8, 5, 5, 3, 4, 4, 7, 24)

    def __init__(self, texts: list[str]):
        points, self.bounds = code_points(texts)
        kind = classes()[points]
        word = (kind == LETTER) | (kind == NUMBER)
        group = np.where(kind == SPACE, np.int8(0), np.where(word, np.int8(1), np.int8(2)))
        edge = np.ones(len(points) + 1, dtype=bool)
        edge[1:-1] = group[1:] != group[:-1]
        edge[self.bounds] = True
        cuts = np.flatnonzero(edge)
        solid = group[cuts[:-1]] != 0
        self.starts, self.ends = cuts[:-1][solid], cuts[1:][solid]
        self.first = np.searchsorted(self.starts, self.bounds)  # each text's first token
        length = self.ends - self.starts

        def count(flags: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(flags) + 1, dtype=np.int32)
            np.cumsum(flags, out=sums[1:])
            return sums[self.ends] - sums[self.starts]

        def share(number: np.ndarray) -> np.ndarray:
            return np.ceil(4 * number / np.maximum(length, 1)).astype(np.int8)

        digits, upper = count(kind == NUMBER), count((points >= 65) & (points <= 90))
        is_word = word[self.starts] if len(points) else np.zeros(0, dtype=bool)
        changes = np.zeros(len(points), dtype=bool)  # from letter to digit or back, which words don't have
        changes[1:] = word[1:] & word[:-1] & (kind[1:] != kind[:-1])
        turns = count(changes)
        lowered = points | np.where((points >= 65) & (points <= 90), np.uint32(32), np.uint32(0))
        cue_points, cue_bounds = code_points(CUES)
        cue_codes = run_hashes(cue_points, cue_bounds[:-1], cue_bounds[1:])
        short = np.flatnonzero(length <= max(map(len, CUES)))
        cue = np.zeros(len(length), dtype=bool)
        for i in range(0, len(short), HASHED_TOKENS):
            some = short[i : i + HASHED_TOKENS]
            begin, end = self.starts[some[0]], self.ends[some[-1]]
            cue[some] = np.isin(run_hashes(lowered[begin:end], self.starts[some] - begin, self.ends[some] - begin), cue_codes)
        near = np.zeros(len(length), dtype=np.int8)  # 1 to 3: how near before it a cue stands
        for back in (3, 2, 1):
            near[back:][cue[:-back]] = 4 - back
        texts_of = np.repeat(np.arange(len(texts)), np.diff(self.first))
        sign = np.where(is_word, 0, 1)
        symbols = np.bincount(texts_of, weights=sign, minlength=len(texts)) / np.maximum(np.diff(self.first), 1)
        before = np.zeros(len(length), dtype=np.int8)  # what the token before is, and whether it touches this one
        if len(length) > 1:
            touches = self.starts[1:] == self.ends[:-1]
            assigns = np.isin(points[self.ends[:-1] - 1], [ord(c) for c in ":="])
            quotes = np.isin(points[self.ends[:-1] - 1], [ord(c) for c in "\"'`"])
            before[1:] = np.where(quotes, 1, np.where(assigns, 2, np.where(is_word[:-1], 3, 4))) 
            before[1:] += np.where(touches & (before[1:] >= 3), 2, 0).astype(np.int8)
        # Mixed letters and digits, or mixed capitals, mean the more the nearer a cue is.
        capitals = np.zeros(len(points), dtype=bool)
        big = (points >= 65) & (points <= 90)
        capitals[1:] = (kind[1:] == LETTER) & (kind[:-1] == LETTER) & (big[1:] != big[:-1])
        mixed = (turns > 0) | (count(capitals) > 2)
        shape = np.where(~is_word, 0, np.where(mixed, np.where(length >= 8, 5, 4), np.where(digits == length, 3, np.where(length >= 8, 2, 1))))
        self.features = np.stack(
            [
                np.minimum(np.log2(np.maximum(length, 1)).astype(np.int8), 7),
                share(digits),
                share(upper),
                np.where(is_word, np.where(turns > 2, 2, 1), 0),
                np.minimum(turns, 3),
                near,
                before,
                shape * 4 + near,
            ]
        )
        self.file = np.minimum((symbols * 8).astype(np.int8), 3)[texts_of]  # prose has few signs, code has many


class SecretModel:
    """A linear-chain CRF over tokens with three tags."""

    def __init__(self) -> None:
        self.offsets = np.concatenate([[0], np.cumsum(Tokens.SIZES)])
        self.weights = np.zeros((self.offsets[-1] + 4, 3))
        self.weights[-4:, OUTSIDE] = 2.0  # an unfitted model tags nothing
        self.moves = np.zeros((3, 3))

    def columns(self, tokens: Tokens) -> np.ndarray:
        """The rows of ``weights`` that each token adds up."""
        own = tokens.features.astype(np.int64) + self.offsets[:-1, None]
        return np.vstack([own, tokens.file + self.offsets[-1]])

    def fit(self, texts: list[str], steps: int = 120, rate: float = 0.5) -> SecretModel:
        """Learns from ``texts`` and the secrets put into their copies, by gradient ascent on windows of tokens."""
        texts, spans = training_texts(texts)
        tokens = Tokens(texts)
        tags = np.zeros(len(tokens.starts), dtype=np.int64)
        for i, found in enumerate(spans):
            for start, end in found:
                a, b = np.searchsorted(tokens.starts, [start + tokens.bounds[i], end + tokens.bounds[i]])
                tags[a:b] = INSIDE
                tags[a : a + 1] = BEGIN
        hits = np.flatnonzero(tags == BEGIN)
        width = 2 * CONTEXT
        if not len(hits) or len(tags) <= width:
            return self
        plain = np.linspace(0, len(tags) - width, 4 * TRAINING_ROWS).astype(np.int64)
        begins = np.concatenate([np.clip(hits - CONTEXT, 0, len(tags) - width), plain])
        window = begins[:, None] + np.arange(width)
        gold = tags[window]
        n = gold.size
        # Many tokens have the same features, so these are scored and counted once for all.
        columns, kinds = np.unique(self.columns(tokens)[:, window.ravel()], axis=1, return_inverse=True)
        kinds = kinds.reshape(window.shape)

        def by_weight(counts: np.ndarray) -> np.ndarray:
            """Sums over the windows' tokens, given as one row of three numbers per token, for every weight."""
            by_kind = np.stack([np.bincount(kinds.ravel(), counts[..., k].ravel(), columns.shape[1]) for k in range(3)], axis=1)
            out = np.zeros_like(self.weights)
            for column in columns:
                np.add.at(out, column, by_kind)
            return out

        seen = by_weight(np.eye(3)[gold])
        seen_moves = np.zeros((3, 3))
        np.add.at(seen_moves, (gold[:, :-1], gold[:, 1:]), 1)
        step, step_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(steps):
            score = self.weights[columns].sum(axis=0)[kinds]
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, width):
                ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.moves, 1)
                s = width - 1 - t
                behind[:, s] = _log_sum(self.moves + (score[:, s + 1] + behind[:, s + 1])[:, None, :], 2)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            share = np.exp(ahead + behind - total)
            pairs = ahead[:, :-1, :, None] + self.moves + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
            change = (seen - by_weight(share)) / n - 1e-4 * self.weights
            change_moves = (seen_moves - np.exp(pairs - total[..., None]).sum(axis=(0, 1))) / n - 1e-4 * self.moves
            step, step_moves = step + change**2, step_moves + change_moves**2
            self.weights += rate * change / np.sqrt(step)
            self.moves += rate * change_moves / np.sqrt(step_moves)
        return self

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of the secrets that the best tags of each text mark."""
        tokens = Tokens(texts)
        out: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not len(tokens.starts):
            return out
        columns = self.columns(tokens)
        score = self.weights[columns[0]]
        for column in columns[1:]:
            score += self.weights[column]
        # What a run of other tags could gain at most over "outside", token by token; a token is open if any run
        # around it could gain at all.
        gain = self.moves - self.moves[OUTSIDE, OUTSIDE]
        most = (score[:, 1:] - score[:, OUTSIDE, None] + np.maximum(gain[:, 1:].max(axis=0), 0)).max(axis=1)
        sums = np.concatenate([[0], np.cumsum(most)])
        best_end = np.maximum.accumulate(sums[:0:-1])[::-1]
        open_tokens = best_end - np.minimum.accumulate(sums[:-1]) + max(gain[1:, OUTSIDE].max(), 0) > -1e-6
        padded = np.concatenate([[False], open_tokens, [False]])
        cut = np.zeros(len(padded), dtype=bool)
        cut[tokens.first + 1] = True  # a text's first token is no neighbour of the last one before
        begins = np.flatnonzero(padded[1:-1] & (~padded[:-2] | cut[1:-1]))
        ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | cut[2:])) + 1
        edges = set(tokens.first.tolist())
        for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
            left = None if a in edges else OUTSIDE
            right = None if b in edges else OUTSIDE
            tags = _viterbi(score[a:b], self.moves, left, right)
            i = 0
            while i < len(tags):
                j = i + 1
                if tags[i] != OUTSIDE:
                    while j < len(tags) and tags[j] == INSIDE and tokens.starts[a + j] == tokens.ends[a + j - 1]:
                        j += 1
                    text = int(np.searchsorted(tokens.bounds, tokens.starts[a + i], side="right")) - 1
                    offset = tokens.bounds[text]
                    out[text].append((int(tokens.starts[a + i] - offset), int(tokens.ends[a + j - 1] - offset)))
                i = j
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _viterbi(score: np.ndarray, moves: np.ndarray, left: int | None, right: int | None) -> list[int]:
    """The best tags for a stretch whose neighbours have the given tags (None: there is no neighbour)."""
    best = score[0] + (0 if left is None else moves[left])
    back = []
    for own in score[1:]:
        through = best[:, None] + moves
        back.append(through.argmax(axis=0))
        best = own + through.max(axis=0)
    tags = [int((best if right is None else best + moves[:, right]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def fit_secret_model(df: DataFrame, text_col: str, rows: int = TRAINING_ROWS) -> SecretModel:
    """A model fitted on at most ``rows`` texts that name a secret and as many of any kind.

    Texts are chosen by their hash, whatever their order, and of long ones only a
    stretch of 10,000 characters is used, around the first secret where there is one.
    """
    texts = df.select(F.col(text_col).alias("text")).dropna()
    secret = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA"
    at = F.greatest(F.length(F.regexp_extract("text", rf"(?s)\A(.*?)(?:{secret})", 1)) - SAMPLE_CHARS // 2, F.lit(0)) + 1
    named = texts.filter(F.col("text").rlike(secret)).select(F.xxhash64("text").alias("hash"), F.substring(F.col("text"), at, F.lit(SAMPLE_CHARS)).alias("text"))
    plain = texts.select(F.xxhash64("text").alias("hash"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    picked = []
    for part in (named, plain):  # the hashes are small, so every task may send its own; the texts come after
        hashes = [row.hash for row in part.select("hash").distinct().orderBy("hash").limit(rows).collect()]
        picked += sorted(row.text for row in part.filter(F.col("hash").isin(hashes)).limit(2 * rows).collect()) if hashes else []
    return SecretModel().fit(picked)


def secret_spans(model: SecretModel, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, int]]]:
    """Start, kind and end of all secrets in each text; the model's are those that no pattern's find overlaps."""
    for _, run in chunks(texts):
        for text, tagged in zip(run, model.spans(run), strict=True):
            base = base_spans(text)
            extra = [
                (a, 3, b) for a, b in tagged if b - a >= LEAST_MODEL and not any(a < end and start < b for start, _, end in base)
            ]
            yield sorted(base + extra)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(df: DataFrame, id_col: str, text_col: str, model: SecretModel) -> DataFrame:
    """One row per row of ``df``: counts of the patterns' finds, their digest, and all spans.

    Spans are written kind:start:end in code points, ordered by start and kind.
    A NULL or empty text has none. Columns: doc_id (as ``id_col``), n_assign,
    n_access, n_hex, base_sha256, spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(secret_spans(model, values(batch.column(1))))
            base = [[span for span in spans if span[1] < 3] for spans in found]
            counts = [pa.array([sum(span[1] == kind for span in spans) for spans in base], pa.int64()) for kind in range(3)]
            digests = pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in base], pa.string())
            columns = [batch.column(0), *counts, digests, pa.array(map(_written, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = f"doc_id {dict(df.dtypes)[id_col]}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return in_small_batches(df).select(id_col, text_col).mapInArrow(run, schema)


def mask_secrets(df: DataFrame, text_col: str, model: SecretModel) -> DataFrame:
    """``df`` with every secret in ``text_col`` replaced by a mark; NULL stays NULL."""

    def masked(texts):
        out = []
        for text, spans in zip(texts, secret_spans(model, texts), strict=True):
            done, parts = 0, []
            for start, _, end in spans:
                if end > done:
                    parts += [text[done:start], MASK] if start >= done else []
                    done = end
            out.append("".join([*parts, text[done:]]) if spans else text)
        return type(texts)(out, index=texts.index, dtype=object)

    return in_small_batches(df).withColumn(text_col, F.pandas_udf(masked, "string")(F.col(text_col)))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document's whole text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, "doc_id", "text", fit_secret_model(docs, "text"))
