"""Near-duplicate texts by the Jaccard similarity of their word shingles, exactly.

Shingles are ordered by hash. Two texts that are similar enough share a number of shingles
within the first part of both, the prefix, and the longer the prefixes, the more they share.
So only prefixes are indexed, in two ways. Shingles that few texts have in their prefix are
keys of their own and give pairs of texts. Texts whose prefix is full of frequent shingles
must also share several of these, so they are indexed by pairs of them: shingles are dealt
into one class less than must be shared, and then two shared ones lie in one class.
A bound on the overlap thins out the pairs. What is left hangs together in small groups, in
which the whole sets are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourspark.llm.store import beside, keep
from tourspark.operators.graph import connected

# A shingle is frequent if more texts than this have it in their prefix.
FREQUENT = 24
# Prefixes are longer than needed by this share of the set, so that similar texts share more.
EXTENSION = 0.05
# Shingles that one task compares at once.
GROUP_SHINGLES = 4_000_000

BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, up to n."""
    if len(_POWERS[0]) <= n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; of the whole text if it has fewer.

    ASCII letters count as lower case. All hashes come from one running sum over the text.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.int64)
    width = min(width, len(words))
    data = np.frombuffer(b" ".join(words), np.uint8)
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], dtype=np.uint64, out=sums[1:])
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[:len(words) - width + 1], ends[width - 1:]
    hashes = (sums[last] - sums[first]) * inverse[first]
    # Spread the bits, so that the order of hashes is a random one.
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((hashes ^ (hashes >> np.uint64(29))).view(np.int64))


def must_share(n: Column | int, percent: int) -> Column | int:
    """Shingles that a set of n shares at least with any similar set."""
    return (n * percent + 99) // 100 if isinstance(n, int) else F.floor((n * percent + 99) / 100)


def extra(n: Column | int) -> Column | int:
    return int(n * EXTENSION) if isinstance(n, int) else F.floor(n * EXTENSION)


def prefix_length(n: Column | int, percent: int) -> Column | int:
    return n - must_share(n, percent) + 1 + extra(n)


def _sets(docs: DataFrame, width: int, percent: int | None) -> DataFrame:
    """Shingle sets: (doc_id, n, set_key, shingles); with ``percent``, only the prefix of the shingles."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # so that few texts are in memory twice
                rows = batch.slice(at, 500)
                found = [shingles(t, width) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n": pa.array([len(s) for s in found], pa.int64()),
                    "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary()),
                    "shingles": pa.array([s[:prefix_length(len(s), percent)] if percent else s for s in found], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, set_key binary, shingles array<long>")


def band(n: int, percent: int) -> int:
    """Size class: similar sets lie in the same or in neighbouring ones."""
    return int(math.log(n) / (math.log(100 / percent) + 1e-9))


def combination_keys(tokens: list[int], size_class: int, percent: int) -> Iterator[int]:
    """Keys under which a set with these frequent shingles meets every similar one that shares only such."""
    for shared_class in (size_class, size_class + 1):
        smallest = int((100 / percent) ** (shared_class - 1))
        classes = extra(smallest)
        if not classes:
            yield from (hash((shared_class, t)) for t in tokens)
            continue
        dealt = defaultdict(list)
        for t in tokens:
            dealt[t % classes].append(t)
        for members in dealt.values():
            yield from (hash((shared_class, *pair)) for pair in combinations(members, 2))


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a group; pairs that are joined already are passed over."""
    if len(ids) < 2:
        return []
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(np.argsort(count, kind="stable"))[place]  # rarest first within the group
    ranked = [np.sort(x) for x in np.split(order, np.cumsum([len(s) for s in sets])[:-1])]
    singles = int((count == 1).sum())
    above = list(range(len(ids)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    index: dict[int, list[int]] = defaultdict(list)
    links = []
    for i, own in enumerate(ranked):
        n = len(own)
        prefix = [t for t in own[:n - must_share(n, percent) + 1].tolist() if t >= singles]
        for j in dict.fromkeys(j for t in prefix for j in index[t]):
            m = len(ranked[j])
            if top(i) == top(j) or 100 * min(n, m) < percent * max(n, m):
                continue
            both = len(np.intersect1d(own, ranked[j], assume_unique=True))
            if 100 * both >= percent * (n + m - both):
                above[top(j)] = top(i)
                links.append((ids[i], ids[j]))
        for t in prefix:
            index[t].append(i)
    return links


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold all similar sets together, and some others."""
    prefixes = sets.select("doc_id", "n", F.explode("shingles").alias("token"))
    counts = keep(prefixes.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > 1), "shared-shingles")
    hits = keep(prefixes.join(counts, "token"), "shingle-hits")
    many = hits.where(F.col("texts") > FREQUENT)
    full = keep(many.groupBy("doc_id").agg(F.first("n").alias("n"), F.sort_array(F.collect_list("token")).alias("tokens")), "frequent-shingles")

    rare = hits.where(F.col("texts") <= FREQUENT)
    side = lambda name: rare.select("token", F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"))
    frequent = lambda name: full.select(F.col("doc_id").alias(name), F.size("tokens").alias(f"frequent_{name}"))
    pairs = (side("a").join(side("b"), "token").where(
        (F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
        .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared")))
    # What two sets share lies in both prefixes or behind the one that ends first.
    behind = lambda n: F.col(n) - prefix_length(F.col(n), percent)
    most = (F.col("shared") + F.least(F.coalesce("frequent_a", F.lit(0)), F.coalesce("frequent_b", F.lit(0)))
            + F.greatest(behind("n_a"), behind("n_b")))
    pairs = (pairs.join(frequent("a"), "a", "left").join(frequent("b"), "b", "left")
             .where(most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))

    crowded = full.where(F.size("tokens") > extra(must_share(F.col("n"), percent)))
    crowded = crowded.withColumn("size_class", F.floor(F.log(F.col("n")) / F.lit(math.log(100 / percent) + 1e-9)).cast("int"))
    # Texts with the same frequent shingles, such as all that carry one notice, are indexed once.
    crowded = keep(crowded.withColumn("alike", F.xxhash64("tokens", "size_class")), "crowded-sets")
    heads = crowded.groupBy("alike").agg(F.min("doc_id").alias("head"), F.first("tokens").alias("tokens"), F.first("size_class").alias("size_class"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"head": batch["head"], "keys": [
                list(set(combination_keys(t.tolist(), c, percent))) for t, c in zip(batch["tokens"], batch["size_class"])]})

    keys = keep(heads.select("head", "tokens", "size_class").mapInPandas(index, "head long, keys array<long>").select(
        "head", F.explode("keys").alias("key")), "combination-keys")
    first = keys.groupBy("key").agg(F.min("head").alias("first"))
    return (pairs.unionByName(crowded.join(heads.select("alike", "head"), "alike").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
            .unionByName(keys.join(first, "key").select(F.col("head").alias("a"), F.col("first").alias("b"))))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` %: (doc_id, n_shingles, component_id).

    Takes a numeric doc_id and text. A text's set are its distinct runs of ``width`` words, or
    the whole text if it has fewer. component_id is the smallest doc_id that links lead to,
    the text's own included. Returns one row per input row; texts under one repeated doc_id
    count as parts of one document. Null and empty texts have no shingles and link with
    nothing. An empty table gives an empty result. Other columns are ignored.
    """
    read = keep(_sets(docs, width, percent), "shingle-prefixes")
    # Equal texts are one set, known by the smallest id among them.
    sets = keep(read.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("shingles").alias("shingles")), "distinct-sets")
    groups = connected(candidate_links(sets, percent))

    members = keep(groups.join(sets.select(F.col("doc_id").alias("node"), "n"), "node"), "group-members")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    members = keep(members.join(sizes, "component").select("component", "blocks", F.col("node").alias("doc_id")).distinct(), "group-blocks")
    whole = _sets(docs.select("doc_id", "text").join(beside(members.select("doc_id")), "doc_id", "left_semi"), width, None)
    # A group too large for one task is cut into blocks, and every two blocks meet.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = whole.join(members, "doc_id").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "shingles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        return pd.DataFrame(link_sets(rows["doc_id"].tolist(), rows["shingles"].tolist(), percent), columns=["a", "b"])

    found = connected(dealt.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long"))
    named = sets.select("set_key", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return read.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
