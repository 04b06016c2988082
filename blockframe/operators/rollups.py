"""Mergeable rollups, their backfill in block ranges, and their merge.

Each rollup has a partial form that adds across disjoint inputs (block
ranges, micro-batches), a merge that re-aggregates partial rows per key and
a finish step that renders the result.  ``backfill_in_ranges`` fills a
rollup table chunk by chunk: every chunk is one committed folder, so a
stopped backfill resumes with the blocks that no committed chunk covers and
never counts a block twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators import accounts, amm, balances
from blockframe.session import list_dirs, path_exists

ROLLUPS = {
    # name: (partial builder, merge, finish)
    "erc20_balances": (
        balances.balance_partials,
        lambda p: balances.merge_partials(p, ["contract", "address"]),
        lambda m: balances.finalize(m),
    ),
    "amm_v3_stats": (amm.amm_v3_stats_partials, amm.merge_v3_stats, amm.finalize_v3_stats),
    "active_eoa_summary": (
        accounts.eoa_partial_states, lambda p: p, accounts.merge_eoa_states,
    ),
}


def backfill_range(df: DataFrame, rollup: str, lo: int, hi: int) -> DataFrame:
    """Partial rows of ``rollup`` over ``lo <= block_number <= hi``."""
    partial, _, _ = ROLLUPS[rollup]
    return partial(df.where(F.col("block_number").between(lo, hi)))


def merge(partials: DataFrame, rollup: str) -> DataFrame:
    """Merge partial rows from any set of disjoint ranges and finish them."""
    _, merge_rows, finish = ROLLUPS[rollup]
    return finish(merge_rows(partials))


def _committed(spark: SparkSession, path: str) -> list[str]:
    return [d for d in list_dirs(spark, path) if path_exists(spark, f"{path}/{d}/_SUCCESS")]


def backfill_in_ranges(spark: SparkSession, df: DataFrame, rollup: str, path: str,
                       lo: int, hi: int, step: int) -> list[tuple[int, int]]:
    """Append partial rows of ``[lo, hi]`` to ``path`` in chunks of ``step`` blocks,
    one folder per chunk, leaving out blocks that a chunk committed there covers.
    Returns the chunks written in this call."""
    written = []
    done = sorted(tuple(map(int, d.split("_")[1:])) for d in _committed(spark, path))
    gaps, after = [], lo
    for first, last in [*done, (hi + 1, hi + 1)]:
        gaps.append((after, min(first - 1, hi)))
        after = max(after, last + 1)
    for start, end in [(at, min(at + step - 1, last)) for first, last in gaps for at in range(first, last + 1, step)]:
        folder = f"{path}/blocks_{start:012d}_{end:012d}"
        backfill_range(df, rollup, start, end).write.mode("overwrite").parquet(folder)
        written.append((start, end))
    return written


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """All committed chunks of a backfilled rollup table."""
    return spark.read.parquet(*[f"{path}/{d}" for d in _committed(spark, path)])
