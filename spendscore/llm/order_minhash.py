"""Near-duplicate documents by Order MinHash and banded alignment.

A text is a sequence of k-mers, here runs of five words, each labelled with how
often it came before. An Order MinHash sketch samples the few k-mers of smallest
hash and retains their order in the text, so it agrees for texts that are close
in edit distance, not just in vocabulary. Texts that agree on any of several
sketches are candidates.

A bucket of candidates may be large. Its members are compared by short
signatures, in tiles of bounded size, and the links of a maximum spanning forest
go on first. They are verified by an alignment of the words inside the band that
the similarity allows, and the connected components of the verified links are the
first classes. Signatures only estimate the similarity, so a link that fails may
have taken the place of a true one. Where a tree of the forest still spans several
classes, all pairs of its texts between different classes are therefore compared,
and those that align join their classes. Equal texts are one node all along.

Two texts are near-duplicates if at least 0.8 of their words align, in order. One
changed word spoils five k-mers, so such texts may have far fewer k-mers in common;
candidates are looked for down to that share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscore.llm.components import components
from spendscore.llm.textscan import chunks, code_points, in_small_batches, mix, run_hashes, spaced_words, values
from spendscore.session import materialize
from spendscore.sources.tables import read_table

WORDS = 5
LEAST_SIMILARITY = 0.8
#: The share of common k-mers down to which candidates are looked for. One changed word in ten leaves 0.42.
LEAST_SHARED = 0.4
#: Sketches, and k-mers in each. Of pairs with so few common k-mers, nine in ten agree on a sketch; of others, nearly all.
SKETCHES = 16
SAMPLED = 2
#: Bytes of a signature, and how far its estimate may fall below the share of common k-mers.
SIGNATURE = 128
MARGIN = 0.12
#: Most members of a bucket that are compared in one tile.
TILE = 2048
#: The same where whole texts are compared, and most bytes of their words.
POOL = 1024
POOL_BYTES = 32 << 20
#: Most pools that a text remembers, so that no pair is aligned in each of them.
FIRST_POOLS = 64
#: Columns of a matrix of texts and their k-mers.
BLOCK = 4096
#: Most ids that are sent to every task to pick out rows; more are joined by shuffle.
BROADCAST_IDS = 2_000_000


def labelled_kmers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' k-mers, each with its number of earlier occurrences, in order; and where the texts start.

    A text of fewer words than a k-mer has is one k-mer; one without words has none.
    """
    points, bounds = code_points(texts)
    starts, ends = spaced_words(points, bounds)
    words = run_hashes(points, starts, ends)
    first = np.searchsorted(starts, bounds)
    number = np.diff(first)
    count = np.where(number >= WORDS, number - WORDS + 1, np.minimum(number, 1))
    cuts = np.concatenate([[0], np.cumsum(count)])
    begin = np.repeat(first[:-1] - cuts[:-1], count) + np.arange(cuts[-1])
    end = np.minimum(begin + WORDS, np.repeat(first[1:], count))
    kmers = run_hashes(words, begin, end)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), count)
    keyed = mix(kmers + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed, kind="stable")
    same = np.concatenate([[False], keyed[order][1:] == keyed[order][:-1]])
    place = np.arange(len(order))
    earlier = np.empty(len(order), dtype=np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(kmers + earlier * np.uint64(0xD1342543DE82EF95)), cuts


def sketch(kmers: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sketch keys and its signature. Texts without k-mers have keys of 0."""
    full = np.flatnonzero(np.diff(cuts))
    keys = np.zeros((len(cuts) - 1, SKETCHES), dtype=np.int64)
    signatures = np.zeros((len(cuts) - 1, SIGNATURE), dtype=np.uint8)
    if not len(full):
        return keys, signatures
    begins, counts = cuts[full], np.diff(cuts)[full]
    text = np.repeat(np.arange(len(full)), counts)
    odd = np.random.default_rng(3).integers(1, 1 << 62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for s, factor in enumerate(odd):
        drawn = kmers * factor
        drawn ^= drawn >> np.uint64(32)
        drawn *= np.uint64(0xBF58476D1CE4E5B9)
        places = []
        for _ in range(SAMPLED):
            least = np.minimum.reduceat(drawn, begins)
            at = np.flatnonzero(drawn == least[text])
            at = at[np.concatenate([[True], text[at][1:] != text[at][:-1]])]  # short texts run out of values
            drawn[at] = top
            places.append(at)
        ordered = np.sort(np.stack(places, axis=1), axis=1)
        code = np.full(len(full), s, dtype=np.uint64)
        for column in ordered.T:
            code = mix(code * np.uint64(31) + kmers[column])
        keys[full, s] = code.view(np.int64)
    # One permutation: the smallest k-mer of each part of the hash range.
    part = (kmers >> np.uint64(57)).astype(np.int64)
    least = np.full(len(full) * SIGNATURE, top, dtype=np.uint64)
    np.minimum.at(least, text * SIGNATURE + part, kmers)
    least = least.reshape(len(full), SIGNATURE)
    signatures[full] = np.where(least == top, 0, 1 + (mix(least) % np.uint64(255))).astype(np.uint8)
    return keys, signatures


def _resemblance(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The estimated similarity of one signature and each of many, the columns of ``many``."""
    has = one != 0
    own, others = (many, many[:0]) if has.all() else (many[has], many[~has])
    same = (own == one[has, None]).sum(axis=0, dtype=np.uint8)  # a signature has fewer than 256 bytes
    filled = len(own) + (others != 0).sum(axis=0, dtype=np.uint8).astype(np.int64)
    return same / np.maximum(filled, 1)


def spanning_links(signatures: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """The links of a maximum spanning forest over all pairs that resemble each other by ``least``.

    Each is the place of a text in the tree, that of the text it adds, and the
    tree's number. Links of a tree follow each other.
    """
    columns = np.ascontiguousarray(signatures.T)
    best, nearest = np.full(len(signatures), -1.0), np.zeros(len(signatures), dtype=np.int64)
    at, tree, links = 0, 0, []
    done = np.zeros(len(signatures), dtype=bool)
    for _ in range(len(signatures) - 1):
        done[at] = True
        now = _resemblance(signatures[at], columns)
        nearer = now > best
        best[nearer], nearest[nearer] = now[nearer], at
        best[done] = -2.0
        k = int(best.argmax())
        if best[k] >= least:
            links.append((int(nearest[k]), k, tree))
        else:
            tree += 1
        at = k
    return links


def _features(texts: DataFrame) -> DataFrame:
    """Sketch keys and signature for each row (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(values(batch.column(1))):
                keys, signatures = sketch(*labelled_kmers(part))
                columns = [
                    batch.column(0).slice(first, len(part)),
                    batch.column(2).slice(first, len(part)),
                    pa.array(keys.tolist(), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in signatures], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "keys", "signature"])

    return in_small_batches(texts).mapInArrow(run, "id long, digest binary, keys array<long>, signature binary")


def _pools(ids: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For each link of a forest, a number that stands for the set of texts in its tree; 0 for a tree of two."""
    first = np.concatenate([[True], found[1:, 2] != found[:-1, 2]])
    hashes = mix(ids.astype(np.uint64))
    added = hashes[found[:, 1]] + np.where(first, hashes[found[:, 0]], np.uint64(0))
    starts = np.flatnonzero(first)
    links = np.diff(np.append(starts, len(found)))
    return np.repeat(np.where(links > 1, np.add.reduceat(added, starts), np.uint64(0)), links).view(np.int64)


def _tiles(node: Column, parts: Column) -> Column:
    """The tiles that a node belongs to when a group is cut into ``parts`` and every two parts meet in one."""
    own = F.pmod(F.xxhash64(node), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))


def _candidates(members: DataFrame) -> DataFrame:
    """Links (a, b) within each group of (key, tile), whose rows come one after the other, and the pool of their tree."""

    def links(ids: np.ndarray, groups: np.ndarray, signatures: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        size = np.diff(cuts)
        pairs = cuts[:-1][size == 2]
        filled = ((signatures[pairs] | signatures[pairs + 1]) != 0).sum(axis=1)
        same = ((signatures[pairs] == signatures[pairs + 1]) & (signatures[pairs] != 0)).sum(axis=1)
        pairs = pairs[same >= (LEAST_SHARED - MARGIN) * filled]
        a, b, pools = [ids[pairs]], [ids[pairs + 1]], [np.zeros(len(pairs), dtype=np.int64)]
        for start, n in zip(cuts[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
            found = spanning_links(signatures[start : start + n], LEAST_SHARED - MARGIN)
            if found:
                own, forest = ids[start : start + n], np.array(found)
                a.append(own[forest[:, 0]])
                b.append(own[forest[:, 1]])
                pools.append(_pools(own, forest))
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "pool": np.concatenate(pools)}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            groups = rows["tile"].to_numpy()
            whole = int(np.searchsorted(groups == groups[-1], True))  # the last group may go on in the next batch
            held = rows.iloc[whole:]
            if whole:
                yield matched(rows.iloc[:whole])
        if held is not None:
            yield matched(held)

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows), SIGNATURE)
        return links(rows["id"].to_numpy(), rows["tile"].to_numpy(), signatures)

    laid = members.repartition("tile").sortWithinPartitions("tile", "id")
    return laid.mapInPandas(run, "a long, b long, pool long").distinct()


def _kmers_of(words: np.ndarray) -> np.ndarray:
    """A hash of every run of k words, none for fewer words."""
    number = max(len(words) - WORDS + 1, 0)
    total = np.zeros(number, dtype=np.uint64)
    for k in range(WORDS):
        total = mix(total + words[k : k + number])
    return total


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence of two short sequences.

    The bits of one whole number stand for the places in ``a``; each word of ``b``
    moves them in one step.
    """
    at: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        at[word] = at.get(word, 0) | 1 << i
    free = every = (1 << len(a)) - 1
    for word in b.tolist():
        met = free & at.get(word, 0)
        free = (free + met | free - met) & every
    return len(a) - free.bit_count()


def single_kmers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k-mers that a text has once, sorted, and where they stand."""
    kmers, at, number = np.unique(_kmers_of(words), return_index=True, return_counts=True)
    return kmers[number == 1], at[number == 1]


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY, single: Callable = single_kmers) -> float:
    """Aligned words as a share of all words of two texts; 0 where it can't reach ``least``.

    K-mers that both texts have once are the fixed points: the longest run of them
    in the order of both texts, inside the band around the diagonal that the least
    similarity allows. The words between two fixed points are aligned by themselves.
    ``single`` gives a text's ``single_kmers``, for callers that keep them.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least) - 1e-9
    if min(len(a), len(b)) < needed:
        return 0.0
    (keys_a, at_a), (keys_b, at_b) = single(a), single(b)
    _, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    i, j = at_a[i], at_b[j]
    near = np.abs(i - j) <= total - 2 * needed + 1
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if not np.all(np.diff(j) > 0):
        kept = _longest_rise(j)
        i, j = i[kept], j[kept]
    # Fixed points one after the other on one diagonal are one stretch of equal words.
    new = np.flatnonzero(np.concatenate([[True], (np.diff(i) > WORDS) | (np.diff(i) != np.diff(j))])) if len(i) else np.zeros(0, dtype=int)
    last = np.append(new[1:] - 1, len(i) - 1) if len(i) else new
    aligned, gaps, done_a, done_b = 0, [], 0, 0
    for x, y, end in zip(i[new].tolist(), j[new].tolist(), (i[last] + WORDS).tolist(), strict=True):
        late = max(done_a - x, done_b - y, 0)  # words that the stretch before has taken
        if x + late >= end:
            continue
        gaps.append((done_a, x + late, done_b, y + late))
        aligned += end - x - late
        done_a, done_b = end, y + end - x
    gaps.append((done_a, len(a), done_b, len(b)))
    possible = aligned + sum(min(q - p, s - r) for p, q, r, s in gaps)
    for p, q, r, s in gaps:
        if possible < needed:
            return 0.0
        if p < q and r < s:
            found = common_words(a[p:q], b[r:s])
            aligned += found
            possible += found - min(q - p, s - r)
    return aligned / max(total - aligned, 1)


def _longest_rise(places: np.ndarray) -> list[int]:
    """Where the members of a longest rising subsequence of distinct numbers stand."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for at, place in enumerate(places.tolist()):
        k = bisect_left(tails, place)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [place], [at]
    out, at = [], ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def shared_items(sequences: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many items of every sequence (columns) are in each of those at ``rows``, too.

    Items that many sequences have are counted by products of matrices, a block of items at a time,
    the others by lists of who has them.
    """
    n = len(sequences)
    owners = np.repeat(np.arange(n), [len(x) for x in sequences])
    codes = np.unique(np.concatenate(sequences), return_inverse=True)[1]
    held, times = np.unique(codes * n + owners, return_counts=True)
    codes, owners = held // n, held % n
    holders = np.bincount(codes)
    shared = np.zeros((len(rows), n), dtype=np.float32)
    common = np.flatnonzero(holders > max(n // 16, 1))
    starts = np.concatenate([[0], np.cumsum(holders)])
    for first in range(0, len(common), BLOCK):
        block = common[first : first + BLOCK]
        count = holders[block]
        places = np.repeat(starts[block] - np.cumsum(count) + count, count) + np.arange(count.sum())
        table = np.zeros((n, len(block)), dtype=np.float32)
        table[owners[places], np.repeat(np.arange(len(block)), count)] = times[places]
        shared += (table[rows] > 0).astype(np.float32) @ table.T
    rare = np.flatnonzero((holders[codes] > 1) & (holders[codes] <= max(n // 16, 1)))
    rare = rare[np.argsort(owners[rare], kind="stable")]
    cuts = np.searchsorted(owners[rare], np.arange(n + 1))
    for row, i in enumerate(rows.tolist()):
        own = codes[rare[cuts[i] : cuts[i + 1]]]
        count = holders[own]
        places = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared[row] += np.bincount(owners[places], times[places], minlength=n)
    return shared


def joining_links(sequences: list[np.ndarray], classes: np.ndarray, elsewhere: list[set]) -> list[tuple[int, int]]:
    """Links of aligned sequences that join all classes with such a pair between them.

    Only pairs are aligned that have enough words in common, in whatever order, and enough k-mers.
    Two sequences with a common entry in ``elsewhere`` are left to another call.
    """
    kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def single(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if id(words) not in kept:
            kept[id(words)] = single_kmers(words)
        return kept[id(words)]

    root = np.unique(classes, return_inverse=True)[1]
    kmers = [_kmers_of(x) if len(x) >= WORDS else x.astype(np.uint64) for x in sequences]
    lengths, numbers = (np.array([len(x) for x in items]) for items in (sequences, kmers))
    # Of two texts in different classes, one at least is outside the largest.
    outside, links = np.flatnonzero(root != np.bincount(root).argmax()), []
    for i, shared in zip(outside.tolist(), shared_items(kmers, outside), strict=True):
        words, least = (share * (x + x[i]) / (1 + share) - 1e-9 for share, x in ((LEAST_SIMILARITY, lengths), (LEAST_SHARED, numbers)))
        enough = (root != root[i]) & (np.minimum(lengths, lengths[i]) >= words) & (shared >= least)
        for j in np.flatnonzero(enough).tolist():
            if root[j] == root[i] or not elsewhere[i].isdisjoint(elsewhere[j]):
                continue
            if np.isin(sequences[j], sequences[i]).sum() < words[j]:
                continue
            if alignment_similarity(sequences[i], sequences[j], single=single) >= LEAST_SIMILARITY:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def _sequences(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The words (id, words), as 32-bit hashes, of all texts that have a link."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(values(batch.column(1))):
                points, bounds = code_points(part)
                starts, ends = spaced_words(points, bounds)
                hashes = (run_hashes(points, starts, ends) >> np.uint64(32)).astype(np.uint32)
                rows = [run.tobytes() for run in np.split(hashes, np.searchsorted(starts, bounds[1:-1]))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(rows, pa.binary())], ["id", "words"])

    ends = materialize(links.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    ends = F.broadcast(ends) if ends.count() <= BROADCAST_IDS else ends
    return materialize(texts.join(ends, "id", "left_semi").mapInArrow(words, "id long, words binary"))


def _verified(links: DataFrame, sequences: DataFrame) -> DataFrame:
    """The links (a, b) whose texts align by the least similarity."""

    def align(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(a, b, strict=True)
        return pd.Series([alignment_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in pairs], dtype=float)

    both = links.join(sequences.toDF("a", "words_a"), "a").join(sequences.toDF("b", "words_b"), "b")
    return both.filter(F.pandas_udf(align, "double")("words_a", "words_b") >= LEAST_SIMILARITY).select("a", "b")


def _displaced(links: DataFrame, classes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes (id, component) which a pool still spans, wherever two of its texts align.

    Pools overlap, since similar texts agree on several sketches. A pair is aligned in the first of the pools that
    it shares, and there in one tile. A text carries the numbers of its first pools only, so some pairs are aligned
    again, but none is left out: in the first pool that two texts share, neither has an earlier one in common.
    """
    members = links.filter("pool <> 0").select("pool", F.explode(F.array("a", "b")).alias("id")).distinct()
    members = members.join(classes, "id", "left").select("pool", "id", F.coalesce("component", "id").alias("class"))
    members = materialize(members.join(sequences.select("id", F.octet_length("words").alias("bytes")), "id"))
    pools = members.groupBy("pool").agg(
        F.count(F.lit(1)).alias("count"), F.sum("bytes").alias("bytes"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    parts = F.ceil(F.greatest(F.col("count") / POOL, F.col("bytes") / POOL_BYTES)).cast("int")
    spread = pools.filter("low < high").select("pool", parts.alias("parts"))
    met = materialize(members.drop("bytes").join(spread, "pool"))
    first = met.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("pool")), 1, FIRST_POOLS).alias("pools"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    met = met.select("pool", "id", "class", part, F.explode(_tiles(F.col("id"), F.col("parts"))).alias("pair"))
    met = met.select("*", (F.col("pair.col1") < F.col("pair.col2")).alias("across"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        pool = group["pool"].iloc[0]
        elsewhere = [{p for p in pools if p < pool} for pools in group["pools"]]
        if group["across"].iloc[0]:  # the pairs within either part have a tile of their own
            for entries, own in zip(elsewhere, group["part"], strict=True):
                entries.add(("part", own))
        found = joining_links([np.frombuffer(x, np.uint32) for x in group["words"]], group["class"].to_numpy(), elsewhere)
        i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
        ids = group["id"].to_numpy()
        return pd.DataFrame({"a": ids[i], "b": ids[j]})

    return met.join(sequences.join(first, "id"), "id").groupBy("pool", "pair").applyInPandas(join, "a long, b long")


def classify_documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``df`` with an id: doc_id, class_id, whether it is ``kept``, and how many have its text.

    A class is named by its smallest id, the one that is kept. Equal texts are
    always in one class; NULL counts as empty. Rows with a NULL id are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).filter("id is not null")
    features = materialize(_features(texts.select("id", "text", F.unhex(F.md5("text")).alias("digest"))))
    nodes = features.groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys"), F.any_value("signature").alias("signature")
    )
    nodes = materialize(nodes)
    keyed = nodes.select("id", F.explode("keys").alias("key")).filter("key <> 0")
    sizes = keyed.groupBy("key").count().filter("count > 1")
    # Large buckets are compared in tiles: every two parts of the bucket meet in one.
    parts = F.ceil(F.col("count") / TILE).cast("int")
    members = keyed.join(sizes, "key").select("id", "key", F.explode(_tiles(F.col("id"), parts)).alias("pair"))
    members = members.select("id", F.xxhash64("key", "pair").alias("tile"))
    links = materialize(_candidates(members.join(nodes.select("id", "signature"), "id")))
    sequences = _sequences(links, texts)
    classes = components(_verified(links.select("a", "b").distinct(), sequences)).toDF("id", "component")
    displaced = materialize(_displaced(links, classes, sequences))
    if not displaced.isEmpty():
        classes = components(classes.union(displaced)).toDF("id", "component")
    named = nodes.select("digest", "copies", "id").join(classes, "id", "left")
    named = named.select("digest", "copies", F.coalesce("component", "id").alias("class_id"))
    rows = features.select(F.col("id").alias("doc_id"), "digest").join(named, "digest")
    return rows.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"), "copies")


def drop_near_duplicates(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``df`` with one row of every class of near-duplicates; rows with a NULL id stay.

    Of a row that is repeated with id and text, one stays. An empty table stays empty.
    """
    dropped = materialize(classify_documents(df, id_col, text_col).filter("not kept").select(F.col("doc_id").alias("dropped_id")))
    dropped = F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped
    kept = df.join(dropped, F.col(id_col) == F.col("dropped_id"), "left_anti")
    repeated = kept.groupBy(F.col(id_col).alias("repeated_id")).count().filter("count > 1 and repeated_id is not null").select("repeated_id")
    repeated = materialize(repeated)
    if repeated.isEmpty():
        return kept
    again = F.col(id_col) == F.col("repeated_id")
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates([id_col, text_col]))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classify_documents(read_table(spark, data_dir, "documents"), "doc_id", "text")
