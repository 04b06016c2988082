"""Writing tables: clustered appends, whole-table refreshes, read-backs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blockframe.session import new_work_dir, path_exists


def append_clustered(df: DataFrame, path: str, sort_by: Sequence[str],
                     partition_by: Sequence[str] = (), files: int | None = None) -> None:
    """Append ``df`` to a table kept in sort-key order.

    Rows are range-partitioned on the partition and sort keys (sampled
    boundaries, so a busy month or token is split over many tasks), sorted
    within each task and written per partition folder.  Row-group min/max
    statistics on the sort keys then let later filters skip data."""
    keys = [*partition_by, *sort_by]
    out = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    writer = out.sortWithinPartitions(*keys).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def refresh_table(df: DataFrame, path: str) -> None:
    """Replace the whole content of a table with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A written table, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("recursiveFileLookup", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, sort_by: Sequence[str] = (),
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new table under the work folder and read it back."""
    path = new_work_dir(spark, name)
    if sort_by or partition_by:
        append_clustered(df, path, sort_by, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
