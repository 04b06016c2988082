"""A ledger of corrections to tables whose rows are already written.

Written batches never change.  A correction puts its rows into folders of its own,
and an entry in the ledger, written last, makes them count in all tables at once.  A run
that stops before leaves nothing that readers see, and its successor writes the same
folders again.  An entry names, per table, the block range that it replaces and the last
batch that it has seen: batches that arrive later are not touched by it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from blockframe.session import committed

LEDGER = "_corrections"
ENTRY = "table string, first_block long, last_block long, through long, failures_through long"
FAILED = "failed_transactions"


@dataclass(frozen=True)
class Correction:
    """What one ledger entry says about one table."""

    number: int
    table: str
    first_block: int | None
    last_block: int | None
    through: int
    failures_through: int


def corrections(spark: SparkSession, root: str) -> list[Correction]:
    """All entries of the ledger, in order; there are a few for each correction."""
    entries = committed(spark, f"{root}/{LEDGER}", "correction")
    return [Correction(n, **r.asDict()) for n in sorted(entries)
            for r in spark.read.schema(ENTRY).parquet(entries[n]).collect()]


def next_number(spark: SparkSession, root: str) -> int:
    return max(committed(spark, f"{root}/{LEDGER}", "correction"), default=-1) + 1


def commit(spark: SparkSession, root: str, number: int, entries: list[tuple]) -> None:
    """Make the rows of correction ``number`` count, in all tables at once."""
    spark.createDataFrame(entries, ENTRY).coalesce(1).write.mode("overwrite").parquet(f"{root}/{LEDGER}/correction={number}")


def correction_path(root: str, table: str, number: int) -> str:
    """Where correction ``number`` keeps its rows of a table."""
    return f"{root}/{LEDGER}_rows/{table}/correction={number}"


def failures_through(known: list[Correction]) -> int:
    """The last batch of failed transactions that is settled."""
    return max((c.failures_through for c in known), default=-1)


def failed_hashes(spark: SparkSession, root: str, after: int, through: int) -> DataFrame:
    """Hashes of transactions whose failure became known in batches behind ``after``, up to ``through``."""
    paths = [p for n, p in committed(spark, f"{root}/{FAILED}", "batch_id").items() if after < n <= through]
    schema = "transaction_hash binary"
    return spark.read.schema(schema).parquet(*paths).distinct() if paths else spark.createDataFrame([], schema)


def visible_rows(spark: SparkSession, root: str, table: str, schema, hide_failed: bool = True) -> DataFrame:
    """Rows of a table with a block number that count: those written last for their block,
    without those of failed transactions unless ``hide_failed`` is off.  ``batch_id`` is NULL for rows of corrections."""
    known = corrections(spark, root)
    batches = committed(spark, f"{root}/{table}", "batch_id")
    ranges = [c for c in known if c.table == table and c.first_block is not None]
    columns = [*schema.names, "batch_id", "correction"]
    parts = []
    if batches:
        with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", f"{root}/{table}").parquet(*batches.values())
                     .withColumn("correction", F.lit(-1)))
    if ranges:
        paths = [correction_path(root, table, c.number) for c in ranges]
        with_number = StructType([*schema.fields, StructField("correction", IntegerType())])
        parts.append(spark.read.schema(with_number).option("basePath", f"{root}/{LEDGER}_rows/{table}").parquet(*paths)
                     .withColumn("batch_id", F.lit(None).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    rows = reduce(DataFrame.unionByName, parts)
    for c in ranges:
        replaced = F.col("block_number").between(c.first_block, c.last_block) & (F.col("correction") < c.number) & (
            F.coalesce("batch_id", F.lit(-1)) <= c.through)
        rows = rows.where(~replaced)
    settled = failures_through(known)
    if hide_failed and settled >= 0:
        rows = rows.join(failed_hashes(spark, root, -1, settled), "transaction_hash", "left_anti").select(columns)
    return rows.drop("correction")
