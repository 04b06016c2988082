"""Steps that several corpus jobs share: staged tables, row numbers and word hashes."""

from __future__ import annotations

import functools
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blockframe.session import new_work_dir

T = TypeVar("T")

# Shuffle files of a finished write serve nobody; Spark can drop them at once.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    What follows starts from files that outlive any executor, so lost tasks
    never recompute the steps before."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def gathered(df: DataFrame) -> DataFrame:
    """``df`` in an eighth of the usual shuffle partitions, without another shuffle.

    For tables of a few numbers per row, which would otherwise be written as many tiny files."""
    return df.coalesce(max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8))


OTHERS = "_other_columns"


def carries_other_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keep the columns that an operator doesn't use away from the names it gives its own.

    They travel in one struct and come back as they were, except those named like a column
    of the result."""
    @functools.wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        given = inspect.signature(operator).bind(docs, *args, **options)
        given.apply_defaults()
        used = {"doc_id", *(given.arguments.get(name) for name in ("text", "key", "lang"))}
        others = [c for c in docs.columns if c not in used]
        if not others:
            return operator(docs, *args, **options)
        packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias(OTHERS)
        out = operator(docs.select(*[c for c in docs.columns if c in used], packed), *args, **options)
        made = {c.lower() for c in out.columns}
        return out.select(*[F.col(f"`{c}`") for c in out.columns if c != OTHERS],
                          *[F.col(OTHERS).getField(c).alias(c) for c in others if c.lower() not in made])

    return run


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``row_in_group``: gapless numbers from 0 within each ``group``.

    Rows are range-partitioned by group and order, so a group of any size
    spreads over many tasks; each task numbers its own rows, and the counts of
    the tasks (one small row per task and group) give the offsets."""
    placed = staged(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)
    runs = (placed.groupBy(group, task.alias("_task"))
            .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_task", "_first",
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (placed.withColumn("_task", task).join(runs, [group, "_task"])
            .withColumn("row_in_group", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_task", "_first", "_before"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def letter_words(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

    Letters outside ASCII keep their case, so ``lower`` serves pure ASCII texts only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; a null is an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def kept_by_worker(key: tuple, make: Callable[[], T]) -> T:
    """What ``make`` gave this worker process first; later tasks find it again.

    It hangs on ``sys``, as the globals of functions that travel with a task
    are new for every task."""
    store = sys.__dict__.setdefault("_kept_by_worker", {})
    if key not in store:
        store[key] = make()
    return store[key]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, length: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; none if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= np.uint64(factor)
        out += hashes[j:j + n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        size = np.cumsum([len(t) for t in texts(batch, column)])
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
