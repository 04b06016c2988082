"""Readers for the raw extracts and lookup tables of one chain.

A chain's raw data lives under one root folder, one Parquet table per
dataset: ``<root>/raw_<dataset>.parquet`` (a file or a folder of files).
Lookups sit beside them as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.schemas import LOOKUPS, RAW_DATASETS


def raw_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/raw_{dataset}.parquet"


def raw_scan(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Every Parquet file of one raw dataset, read with its declared schema.

    Repeats and out-of-order rows are returned as stored; files that are not
    Parquet are skipped.  An unknown dataset name is an error."""
    if dataset not in RAW_DATASETS:
        raise ValueError(
            f"unknown raw dataset {dataset!r}; expected one of {sorted(RAW_DATASETS)}"
        )
    schema, _ = RAW_DATASETS[dataset]
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def read_raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return raw_scan(spark, raw_path(root, dataset), dataset)


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lookup table (labels, entities, view-call results); empty if absent."""
    schema = LOOKUPS[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    from blockframe.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def dedup(df: DataFrame, dataset: str) -> DataFrame:
    """One row per extracted row: copies share the dataset's key columns.

    Keyed de-duplication lets Catalyst drop columns a job never reads (wide
    ones such as calldata or contract code) before the shuffle."""
    _, key = RAW_DATASETS[dataset]
    return df.dropDuplicates(key)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Exact repeats once, for rows whose every column is used anyway.

    Plans as a hash aggregation (map-side and final), cheaper than the sort
    that keyed de-duplication of binary columns needs."""
    return df.distinct()


WRAPPED_NATIVE_LABEL = "Wrapped Native Token"


def wrapped_native_token(labels: DataFrame) -> bytes | None:
    """The address labelled exactly 'Wrapped Native Token', if any.

    More than one such address is an error: events of the others would be lost."""
    rows = (
        labels.where(F.col("label") == WRAPPED_NATIVE_LABEL)
        .select("address").distinct().limit(2).collect()
    )
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError(f"more than one address is labelled {WRAPPED_NATIVE_LABEL!r}")
    return bytes(rows[0]["address"])
