"""Inputs of the jobs for one chain folder, read once and shared.

``ChainInputs`` reads the raw extracts of a chain with their declared
schemas, removes copies of the same extracted row (rows that share a
dataset's key are copies), and exposes the typed tables every job starts
from.  The readers only describe plans; nothing is computed until a job's
result is written or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.functions import evm, u256
from blockframe.functions.evm import hex_lower
from blockframe.operators import events
from blockframe.sources.raw import dedup, exact_distinct, read_lookup, read_raw, wrapped_native_token


class ChainInputs:
    """Typed tables of one chain, from the raw extracts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, weth: bytes | None | str = "label"):
        self.spark = spark
        self.root = root
        self._weth = weth

    def raw(self, dataset: str) -> DataFrame:
        return read_raw(self.spark, self.root, dataset)

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.root, name)

    @cached_property
    def weth(self) -> bytes | None:
        """Wrapped native token: given, or the address labelled as such."""
        if self._weth == "label":
            return wrapped_native_token(self.lookup("address_labels"))
        return self._weth

    # --- logs and events -------------------------------------------------

    def logs_of(self, topics: list[bytes] | None = None, distinct: bool = True,
                extracts: tuple[str, ...] = ("logs",)) -> DataFrame:
        """Distinct logs, optionally only those with the given ``topic0``.

        The topic filter is applied before the de-duplication shuffle, so only
        matching logs move; it reaches the Parquet scan as a pushed filter.
        ``distinct=False`` skips de-duplication for uses that copies cannot
        change, such as finding the set of emitting contracts."""
        raw = reduce(DataFrame.unionByName, map(self.raw, extracts))
        if topics is not None:
            raw = raw.where(F.col("topic0").isin(*[F.lit(t) for t in topics]))
        logs = to_logs(raw)
        return exact_distinct(logs) if distinct else logs

    def _events(self, decode: Callable[[DataFrame], DataFrame], topics: list[bytes],
                distinct: bool = True) -> DataFrame:
        """Decoded logs; copies go after decoding, so topics and data stay out of the shuffle."""
        rows = decode(self.logs_of(topics, distinct=False))
        return exact_distinct(rows) if distinct else rows

    def erc20_transfers(self, distinct: bool = True) -> DataFrame:
        return self._events(lambda logs: events.erc20_transfers(logs, self.weth),
                            [evm.TRANSFER, evm.DEPOSIT, evm.WITHDRAWAL], distinct)

    def erc721_transfers(self, distinct: bool = True) -> DataFrame:
        return self._events(events.erc721_transfers, [evm.TRANSFER], distinct)

    def erc1155_transfers(self) -> DataFrame:
        return self._events(events.erc1155_transfers, [evm.TRANSFER_SINGLE])

    def amm_v2_pools(self) -> DataFrame:
        return self._events(events.amm_v2_pools, [evm.PAIR_CREATED])

    def amm_v2_swaps(self) -> DataFrame:
        return self._events(events.amm_v2_swaps, [evm.V2_SWAP])

    def amm_v3_swaps(self, distinct: bool = True) -> DataFrame:
        return self._events(events.amm_v3_swaps, [evm.V3_SWAP], distinct)

    # --- transactions, transfers, blocks -------------------------------

    def blocks(self) -> DataFrame:
        from blockframe.operators.ingest import ingest_blocks

        return ingest_blocks(self.raw("blocks"))

    def transactions(self) -> DataFrame:
        """Distinct successful transactions with a valid value (u256 ``value``),
        without calldata."""
        from blockframe.operators.ingest import ingest_transactions

        return ingest_transactions(self.raw("transactions"), keep_input=False)

    def all_transactions(self) -> DataFrame:
        """Distinct transactions, failed ones included, value text untouched."""
        return dedup(self.raw("transactions"), "transactions")

    def native_transfers(self) -> DataFrame:
        from blockframe.operators.ingest import ingest_native_transfers

        return ingest_native_transfers(
            self.raw("native_transfers"), self.raw("blocks"), self.raw("transactions")
        )

    def contracts(self) -> DataFrame:
        """Distinct contract creations without code bodies."""
        from blockframe.operators.ingest import ingest_contracts

        return ingest_contracts(self.raw("contracts"), keep_code=False)


def to_logs(raw_logs: DataFrame) -> DataFrame:
    """Raw log rows to the logs table: UTC timestamps, chain id dropped."""
    return raw_logs.select(
        "block_number", F.timestamp_seconds("timestamp").alias("timestamp"),
        "transaction_hash", "transaction_index", "log_index", "address",
        "topic0", "topic1", "topic2", "topic3", "data",
    )


def present(df: DataFrame, hex_cols=(), unsigned=(), signed=(), upper_hex=()) -> DataFrame:
    """Render binary columns as lower-case hex and 32-byte numbers as text."""
    for c in unsigned:
        df = u256.render_u256(df, c)
    for c in signed:
        df = u256.render_u256(df, c, signed=True)
    repl = {c: hex_lower(F.col(f"`{c}`")) for c in hex_cols}
    repl.update({c: F.hex(F.col(f"`{c}`")) for c in upper_hex})
    if repl:
        df = df.withColumns(repl)
    return df


# Reference SQL (DuckDB, tables registered as views under their names) for
# the shared inputs: distinct successful transactions with a valid value,
# distinct blocks, and timestamps as UTC.
VALID_VALUE_SQL = (
    "coalesce(regexp_full_match({col}, '[0-9]+') AND "
    "TRY_CAST({col} AS BIGNUM) < CAST('" + str(1 << 256) + "' AS BIGNUM), false)"
)
TRANSACTIONS_CTE_SQL = (
    "tx AS (SELECT DISTINCT ON (transaction_hash) *, TRY_CAST(value_string AS BIGNUM) AS v "
    "FROM raw_transactions WHERE success AND " + VALID_VALUE_SQL.format(col="value_string") + ")"
)
BLOCKS_CTE_SQL = "b AS (SELECT DISTINCT ON (block_number) * FROM raw_blocks)"
FAILED_CTE_SQL = "failed AS (SELECT DISTINCT transaction_hash FROM raw_transactions WHERE NOT success)"


def ts_sql(col: str) -> str:
    return f"make_timestamp(CAST({col} AS BIGINT) * 1000000)"


def date_sql(col: str) -> str:
    return f"CAST({ts_sql(col)} AS DATE)"
