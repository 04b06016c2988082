"""Rank all documents for each item of a query set by the words they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from blockframe.llm.common import slices, staged, texts

# Digits, letters and bytes outside ASCII make up terms; A-Z become a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_TERMS = 1_000_000     # terms of the items that are searched for at once
CELLS = 4_000_000           # scores that a task holds at once


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _items(queries: DataFrame, text: str, key: str) -> Iterator[list[tuple]]:
    """Items with their distinct terms, in blocks of bounded size."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [list(set(terms(t))) for t in texts(batch, text)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, pa.list_(pa.binary()))], names=[key, "terms"])

    found = queries.select(key, text).mapInArrow(read, queries.select(key, F.array().cast("array<binary>").alias("terms")).schema)
    block, size = [], 0
    for row in found.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).toLocalIterator():
        if block and size + len(row["terms"]) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row[key], [bytes(t) for t in row["terms"]]))
        size += len(row["terms"])
    if block:
        yield block


def _bags(docs: DataFrame, numbers: dict[bytes, int], text: str, key: str) -> DataFrame:
    """Each document's number of terms, and how often it holds which of the numbered ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            lengths, held, times = [], [], []
            for body in texts(batch, text):
                words = terms(body)
                bag = sorted((numbers[t], n) for t, n in Counter(words).items() if t in numbers)
                lengths.append(len(words))
                held.append([t for t, _ in bag])
                times.append([n for _, n in bag])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], names=["doc", "length", "terms", "times"])

    none = F.array().cast("array<int>")
    return docs.select(key, text).mapInArrow(read, docs.select(
        F.col(key).alias("doc"), F.lit(0).cast("long").alias("length"), none.alias("terms"), none.alias("times")).schema)


def _best_classes(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """Of each task, the ``k`` classes that score highest for each item, numbered from 0."""
    holders: list[list[int]] = [[] for _ in weights]
    for item, held in enumerate(items):
        for term in held:
            holders[term].append(item)
    columns = ["bag", "m", "terms", "times", "first"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_term = [np.array(h) for h in holders]
        best: list[list[tuple]] = [[] for _ in items]
        least = np.ones(len(items), np.int64)  # what a class needs to be among the best
        rows_at_once = max(1, CELLS // len(items))
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                sizes = np.array(batch.column("terms").value_lengths())
                row = np.repeat(np.arange(batch.num_rows), sizes)
                term, times = (np.asarray(batch.column(c).flatten()).astype(np.int64) for c in ("terms", "times"))
                m = np.asarray(batch.column("m"))[row]
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m))
                scores = np.zeros((batch.num_rows, len(items)), np.int64)
                order = np.argsort(term, kind="stable")
                cuts = np.flatnonzero(np.diff(term[order], prepend=-1))
                for own in np.split(order, cuts[1:]) if len(order) else []:
                    scores[row[own][:, None], with_term[term[own[0]]]] += value[own][:, None]
                if batch.num_rows > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                firsts = batch.column("first").to_pylist()
                at, item = np.nonzero(scores >= least)
                for i, j in zip(at.tolist(), item.tolist(), strict=True):
                    best[j].append((-int(scores[i, j]), firsts[i] is not None, firsts[i], batch, i))
                for j in np.unique(item).tolist():
                    best[j] = sorted(best[j], key=lambda x: x[:3])[:k]
                    if len(best[j]) == k:
                        least[j] = max(least[j], -best[j][-1][0])
        for j, chosen in enumerate(best):
            if chosen:
                rows = pa.concat_batches([b.slice(i, 1).select(columns) for *_, b, i in chosen])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([j] * len(chosen), pa.int32()), pa.array([-x[0] for x in chosen], pa.int64()), *rows.columns],
                    names=["item", "score", *columns])

    return classes.select(columns).mapInArrow(score, classes.select(
        F.lit(0).alias("item"), F.lit(0).cast("long").alias("score"), *columns).schema)


def _search(docs: DataFrame, block: list[tuple], k: int, text: str, key: str) -> tuple[DataFrame, list]:
    numbers = {t: i for i, t in enumerate(sorted({t for _, held in block for t in held}))}
    bags = staged(_bags(docs, numbers, text, key).where("length > 0"), "term-bags")
    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.sum("length")).first()
    # Documents that no score can tell apart form a class.
    m = F.expr(f"10 + (90 * length * {n_docs}L) div {n_terms or 1}L")
    bags = bags.where(F.size("terms") > 0).withColumn("m", m).withColumn("bag", F.xxhash64("m", "terms", "times"))
    same = ["bag", "m", "terms", "times"]
    classes = staged(bags.groupBy(*same).agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies")), "term-classes")
    # At most one row for each term of the block.
    holding = {r["term"]: r["n"] for r in classes.select(F.explode("terms").alias("term"), "copies")
               .groupBy("term").agg(F.sum("copies").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)
    chosen = _best_classes(classes, [np.array([numbers[t] for t in held], np.int64) for _, held in block], weights, k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    chosen = staged(chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k), "best-classes")
    # The first members of a class are enough, however many it has.
    members = (bags.join(chosen.select(*same), same, "left_semi")
               .withColumn("_place", F.row_number().over(Window.partitionBy(*same).orderBy("doc"))).where(F.col("_place") <= k))
    ranked = (chosen.drop("_place").join(members.select(*same, "doc"), same)
              .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc")))
              .where(F.col("rank") <= k))
    return ranked.select("item", "rank", F.col("doc").alias(key), "score"), [item for item, _ in block]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                   query_key: str = "item_id") -> DataFrame:
    """The ``k`` documents of highest ``score`` above 0 for each row of ``queries``, with their ``rank`` from 1.

    A term counts more the fewer documents hold it, and less the longer the document.  Scores are whole numbers;
    equal ones rank by ascending ``key``.  Documents are first cut down to the terms of the items.
    Those left with equal terms, frequencies and length weight are scored once, as a class; the
    first members of the best classes then take the places.  Null and empty texts have no
    terms and are never found; repeated rows are documents of their own, and items
    that repeat a key count as one text."""
    spark = docs.sparkSession
    found = None
    for block in _items(queries, text, query_key):
        if not any(held for _, held in block):
            continue
        ranked, names = _search(docs, block, k, text, key)
        keys = spark.createDataFrame([Row(item=i, name=n) for i, n in enumerate(names)],
                                     queries.select(F.lit(0).alias("item"), F.col(query_key).alias("name")).schema)
        ranked = ranked.join(F.broadcast(keys), "item").select(F.col("name").alias(query_key), "rank", key, "score")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        schema = [queries.schema[query_key], StructField("rank", IntegerType()), docs.schema[key], StructField("score", LongType())]
        return spark.createDataFrame([], StructType(schema))
    return found
