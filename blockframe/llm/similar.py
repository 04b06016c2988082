"""Group documents whose sets of word shingles are nearly equal.

A size-aware join: small sets meet over enumerated subsets, large ones over the
inverted lists of their shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, gathered, gram_hashes, slices, staged, texts, word_hashes
from blockframe.llm.components import connected

ROWS = 5            # minima that make up one key of a large set
MISSED = 1e-7       # chance that two linked large sets share no key
BLOCK = 1000        # sets that a task compares with as many others


def shingles(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct ``length``-word shingles; fewer words make one."""
    words = word_hashes(text.lower().split())
    return np.unique(gram_hashes(words, min(length, len(words)))) if len(words) else words


def overlap(a: int, b: int, similarity: float) -> int:
    """Shingles that sets of these sizes share at least if they are linked."""
    return math.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def key_count(similarity: float) -> int:
    """Keys of a large set, enough for two linked sets to share one."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** ROWS))


def small_size(similarity: float) -> int:
    """Largest size whose subsets, and those of its larger partners, cost no more than a large set's keys."""
    size, most = 1, key_count(similarity)
    while all(math.comb(b, overlap(size + 1, b, similarity)) <= most
              for b in range(size + 1, math.floor((size + 1) / similarity + 1e-9) + 1)):
        size += 1
    return size


class SetKeys:
    """Keys by which similar sets find each other."""

    def __init__(self, similarity: float):
        self.similarity, self.small = similarity, small_size(similarity)
        random = np.random.default_rng(7)
        self.masks = random.integers(1 << 63, size=(key_count(similarity) * ROWS, 1), dtype=np.uint64)
        self.factors = random.integers(1 << 63, size=self.masks.shape, dtype=np.uint64) | np.uint64(1)

    def subsets(self, found: np.ndarray) -> np.ndarray:
        """A number for each subset as large as the overlap with a small set of some size.

        Two linked sets, one of them small, have all of some such subset in common."""
        size, keys = len(found), []
        for a in range(1, self.small + 1):
            for b in range(a, math.floor(a / self.similarity + 1e-9) + 1):
                if size in (a, b):
                    shared = overlap(a, b, self.similarity)
                    sums = np.array([sum(c) for c in combinations(found.tolist(), shared)], dtype=object)
                    keys += [(int(s) * 0x9E3779B97F4A7C15 + a * 64 + b) & 0x7FFFFFFFFFFFFFFF for s in sums]
        return np.array(keys, np.int64)

    def minima(self, found: np.ndarray) -> np.ndarray:
        """Numbers made of ``ROWS`` minima each, under as many random orders of all shingles."""
        least = np.full(len(self.masks), np.iinfo(np.uint64).max)
        for start in range(0, len(found), 4096):
            part = (found[start:start + 4096] ^ self.masks) * self.factors
            least = np.minimum(least, part.min(axis=1))
        rows = least.reshape(-1, ROWS)
        keys = np.arange(len(rows), dtype=np.uint64)
        for column in rows.T:
            keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys.view(np.int64)

    def of(self, found: np.ndarray) -> np.ndarray:
        if not len(found):
            return np.zeros(0, np.int64)
        parts = []
        if len(found) <= self.small / self.similarity:
            parts.append(self.subsets(found))
        if len(found) > self.small:
            parts.append(self.minima(found))
        return np.unique(np.concatenate(parts))


def _set_number(found: np.ndarray) -> int | None:
    """Number of a set of shingles: equal sets have equal numbers."""
    if not len(found):
        return None
    mixed = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return int((mixed.sum() ^ np.uint64(len(found))).view(np.int64))


def _sets(docs: DataFrame, kept: list[str], length: int, similarity: float) -> DataFrame:
    """Set number, size and keys of each document.

    Documents of one task that share a key are joined at once (``near``), and one of
    them carries the key on, so a key that a third of all documents have stays
    a small group."""
    made = ["n_shingles", "_set", "_keys", "_near"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = SetKeys(similarity)
        for batch in slices(batches, "_text"):
            leaders: dict[int, int] = {}
            seen, rows = set(), []
            for body in texts(batch, "_text"):
                found = shingles(body, length)
                number = _set_number(found)
                keys, near = [], set()
                if number not in seen:
                    seen.add(number)
                    for k in keys_of.of(found).tolist():
                        leader = leaders.setdefault(k, number)
                        if leader == number:
                            keys.append(k)
                        else:
                            near.add(leader)
                rows.append((len(found), number, keys, list(near)))
            size, number, keys, near = zip(*rows, strict=True)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(size, pa.int64()), pa.array(number, pa.int64()),
                 pa.array(keys, longs), pa.array(near, longs)], names=[*kept, *made])

    zero, none = F.lit(0).cast("long"), F.array().cast("array<long>")
    return docs.mapInArrow(read, docs.select(*kept, zero.alias(made[0]), F.lit(None).cast("long").alias(made[1]),
                                             none.alias(made[2]), none.alias(made[3])).schema)


def links_within(sets: list[np.ndarray], similarity: float, first: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links would, found by scanning inverted lists.

    Only pairs whose second set stands at or behind ``first`` are compared."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    lists, ends = owner[order], np.cumsum(np.bincount(token))
    starts = np.concatenate([[0], ends[:-1]])
    tokens = np.split(token, np.cumsum(sizes)[:-1])
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, own in enumerate(tokens):
        shared = np.bincount(np.concatenate([lists[starts[t]:ends[t]] for t in own]), minlength=len(sets))
        alike = shared >= similarity * (sizes[i] + sizes - shared) - 1e-9
        alike[:max(first, i + 1)] = False
        for j in np.flatnonzero(alike).tolist():
            if top(i) != top(j):
                root[top(j)] = top(i)
                links.append((i, j))
    return links


def _verified(groups: DataFrame, length: int, similarity: float) -> DataFrame:
    """True links ``a`` - ``b`` among the texts of each group, compared block by block."""
    blocks = (groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks")))
    placed = (groups.join(blocks, "component")
              .withColumn("_block", F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_block", "_set"])
        apart = rows["_low"].iloc[0] != rows["_high"].iloc[0]
        first = int((rows["_block"] == rows["_low"]).sum()) if apart else 0
        sets = [shingles(t.encode(), length) for t in rows["_text"]]
        found = links_within(sets, similarity, first)
        number = rows["_set"].to_numpy()
        return pd.DataFrame({"a": [number[i] for i, _ in found], "b": [number[j] for _, j in found]}, dtype="int64")

    return (placed.select("component", "_low", "_high", "_block", "_set", "_text")
            .groupBy("component", "_low", "_high").applyInPandas(compare, "a long, b long"))


@carries_other_columns
def similar_groups(docs: DataFrame, length: int = 5, similarity: float = 0.8, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to the rows of ``docs``, without the text.

    Two documents are linked if their sets of distinct ``length``-word shingles, in lower case, have
    a Jaccard similarity of ``similarity`` or more; ``component_id`` is the smallest ``key`` that links
    lead to.  Documents with equal sets, copies above all, are joined first and then count as one set.
    Sets that share a key are candidates: small sets are keyed by all their subsets of the size that
    a link takes, which misses nothing, and larger ones by minima of random orders, where a link
    goes unseen with a chance of one in ten million.  Candidates are compared exactly over inverted lists.
    Documents without words form groups of their own."""
    own = {"n_shingles", "component_id"}
    kept = [c for c in docs.columns if c != text and c.lower() not in own]
    body = docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text")).withColumn("_copy", F.xxhash64("_text"))
    rows = staged(_sets(body, [*kept, "_copy"], length, similarity), "shingle-sets")

    keyed = rows.select("_set", F.explode("_keys").alias("k")).withColumn("lead", F.min("_set").over(Window.partitionBy("k")))
    candidates = (keyed.select(F.col("_set").alias("a"), F.col("lead").alias("b"))
                  .union(rows.select(F.col("_set").alias("a"), F.explode("_near").alias("b"))))
    groups = staged(gathered(connected(candidates)), "candidate-groups")
    # One text stands for each set.
    chosen = (rows.join(groups, F.col("_set") == F.col("node")).groupBy("_set", "component")
              .agg(F.min("_copy").alias("_copy")))
    members = (body.select("_copy", "_text").join(chosen, "_copy").dropDuplicates(["_set"]))
    linked = connected(_verified(members, length, similarity))

    rows = rows.drop("_keys", "_near", "_copy").join(linked, F.col("_set") == F.col("node"), "left")
    rows = staged(rows.withColumn("_class", F.coalesce("component", "_set")).drop("node", "component", "_set"), "classes")
    # Stored, so that Spark can split the join with a class of very many copies.
    least = staged(gathered(rows.where("_class is not null").groupBy("_class").agg(F.min(key).alias("component_id"))), "smallest-keys")
    return (rows.join(least, "_class", "left").drop("_class")
            .withColumn("component_id", F.coalesce("component_id", key)))
