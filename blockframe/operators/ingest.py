"""Raw extracts to typed chain tables.

Each job removes copies of the same extracted row (rows that share a
dataset's key are copies, so de-duplicating on the key alone shuffles only
the key's hash), converts epoch seconds to UTC timestamps and parses native
values from decimal text into exact 32-byte integers.  Failed transactions
and their rows are dropped; malformed value text is set aside in a
quarantine instead of failing the load or turning into a wrong number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.functions import u256
from blockframe.sources.raw import dedup, exact_distinct

BLOCK_COLS = ["block_number", "timestamp", "block_hash", "author", "gas_used",
              "base_fee_per_gas", "extra_data"]

TRANSACTION_COLS = [
    "block_number", "timestamp", "transaction_hash", "transaction_index", "nonce",
    "from_address", "to_address", "contract_address", "value", "input", "gas_limit",
    "gas_used", "gas_price", "transaction_type", "max_priority_fee_per_gas",
    "max_fee_per_gas", "success", "n_input_bytes", "n_input_zero_bytes", "n_input_nonzero_bytes",
]

NATIVE_TRANSFER_COLS = ["block_number", "timestamp", "transaction_hash", "transaction_index",
                        "transfer_index", "from_address", "to_address", "value"]

CONTRACT_COLS = ["block_number", "transaction_hash", "create_index", "contract_address",
                 "deployer", "factory", "init_code", "code", "init_code_hash",
                 "n_init_code_bytes", "n_code_bytes", "code_hash"]

LOG_COLS = ["block_number", "timestamp", "transaction_hash", "transaction_index", "log_index",
            "address", "topic0", "topic1", "topic2", "topic3", "data"]


def ingest_blocks(raw_blocks: DataFrame) -> DataFrame:
    """One row per block with a UTC timestamp; NULL base fees stay NULL."""
    return dedup(raw_blocks, "blocks").select(
        "block_number", F.timestamp_seconds("timestamp").alias("timestamp"),
        "block_hash", "author", "gas_used", "base_fee_per_gas", "extra_data",
    )


def failed_hashes(raw_transactions: DataFrame) -> DataFrame:
    """Hashes of failed transactions (distinct)."""
    return raw_transactions.where(~F.col("success")).select("transaction_hash").distinct()


def exclude_failed(df: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Drop rows whose transaction failed; rows with no transaction row stay."""
    return df.join(failed_hashes(raw_transactions), "transaction_hash", "left_anti")


def with_parsed_value(df: DataFrame) -> DataFrame:
    """Add ``value`` (32-byte u256) parsed from ``value_string``; NULL if malformed."""
    return u256.parse_decimal(df, "value_string", "value")


def ingest_transactions(raw_transactions: DataFrame, keep_input: bool = True) -> DataFrame:
    """Distinct successful transactions with a valid value, value as u256.

    ``keep_input=False`` leaves out the calldata, which no analysis reads;
    the remaining narrow columns are then de-duplicated as exact rows with a
    hash aggregate instead of a keyed sort."""
    ok = raw_transactions.where(F.col("success") & u256.is_valid_decimal(F.col("value_string")))
    if keep_input:
        cols, rows = TRANSACTION_COLS, dedup(ok, "transactions")
    else:
        cols = [c for c in TRANSACTION_COLS if c != "input"]
        rows = exact_distinct(ok.drop("input", "chain_id"))
    parsed = with_parsed_value(rows)
    return parsed.select(
        *[F.timestamp_seconds("timestamp").alias("timestamp") if c == "timestamp" else F.col(c)
          for c in cols]
    )


def ingest_logs(raw_logs: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Distinct logs of transactions that did not fail, with UTC timestamps."""
    logs = exact_distinct(raw_logs.select(
        *[F.timestamp_seconds("timestamp").alias("timestamp") if c == "timestamp" else F.col(c)
          for c in LOG_COLS]
    ))
    return exclude_failed(logs, raw_transactions).select(*LOG_COLS)


def attach_block_time(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner join on ``block_number`` giving each row its block's timestamp.

    ``blocks`` holds one row per block; rows of blocks missing there vanish."""
    return df.join(blocks.select("block_number", "timestamp"), "block_number", "inner")


def native_transfers_with_blocks(raw_transfers: DataFrame, blocks: DataFrame,
                                 raw_transactions: DataFrame) -> DataFrame:
    """Distinct positive native transfers of successful transactions, timed
    by an already loaded blocks table (one row per block)."""
    # Valid and non-zero are read off the text, so jobs that never use the
    # value (graphs, counts) skip parsing it altogether.
    text = F.col("value_string")
    valid = raw_transfers.where(
        u256.is_valid_decimal(text) & (F.regexp_replace(text, "^0+", "") != "")
    ).drop("chain_id")
    rows = with_parsed_value(exact_distinct(valid))
    rows = exclude_failed(rows, raw_transactions)
    return attach_block_time(rows, blocks).select(*NATIVE_TRANSFER_COLS)


def ingest_native_transfers(raw_transfers: DataFrame, raw_blocks: DataFrame,
                            raw_transactions: DataFrame) -> DataFrame:
    """Distinct positive native transfers of successful transactions in present blocks."""
    return native_transfers_with_blocks(raw_transfers, ingest_blocks(raw_blocks), raw_transactions)


def ingest_contracts(raw_contracts: DataFrame, keep_code: bool = True) -> DataFrame:
    """Distinct contract creations with their twelve declared columns.

    ``keep_code=False`` leaves out the init and runtime code bodies (their
    hashes and sizes stay) and de-duplicates the narrow rows exactly."""
    if keep_code:
        return dedup(raw_contracts, "contracts").select(*CONTRACT_COLS)
    cols = [c for c in CONTRACT_COLS if c not in ("init_code", "code")]
    return exact_distinct(raw_contracts.select(*cols))


def malformed_values(raw: DataFrame, dataset: str) -> DataFrame:
    """Extracted rows whose value text is malformed, each once, failed transactions included."""
    bad = dedup(raw.where(~u256.is_valid_decimal(F.col("value_string"))), dataset)
    index = F.col("transfer_index") if dataset == "native_transfers" else F.lit(None).cast("bigint")
    return bad.select(F.lit(dataset).alias("dataset"), "transaction_hash", index.alias("transfer_index"),
                      "value_string", "block_number")


def value_quarantine(raw_transactions: DataFrame, raw_transfers: DataFrame) -> DataFrame:
    """Malformed rows of both datasets with native values."""
    return malformed_values(raw_transactions, "transactions").unionByName(
        malformed_values(raw_transfers, "native_transfers"))


def incomplete_blocks(blocks: DataFrame, transactions: DataFrame, logs: DataFrame, transfers: DataFrame,
                      contracts: DataFrame) -> DataFrame:
    """Blocks without a header, or with gaps in their transaction or log numbers.

    Each table shrinks to one row per block before the tables meet."""
    last_tx = F.max("transaction_index").alias("last_tx")
    found = [
        blocks.groupBy("block_number").agg(F.lit(True).alias("has_header")),
        transactions.groupBy("block_number").agg(last_tx, F.count_distinct("transaction_index").alias("n_tx")),
        logs.groupBy("block_number").agg(last_tx, F.max("log_index").alias("last_log"),
                                         F.count_distinct("log_index").alias("n_logs")),
        transfers.groupBy("block_number").agg(last_tx),
        contracts.select("block_number").distinct(),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    merged = rows.groupBy("block_number").agg(
        *[F.max(c).alias(c) for c in ("has_header", "last_tx", "n_tx", "last_log", "n_logs")])

    def gaps(last: str, n: str) -> Column:
        return F.coalesce(F.col(last) + 1, F.lit(0)) - F.coalesce(n, F.lit(0))

    return merged.select("block_number", F.col("has_header").isNull().alias("block_missing"),
                         gaps("last_tx", "n_tx").alias("missing_transactions"),
                         gaps("last_log", "n_logs").alias("missing_logs"),
                         ).where("block_missing or missing_transactions != 0 or missing_logs != 0")


def table_extent(tables: dict[str, DataFrame]) -> DataFrame:
    """Lowest block, highest block and stored row count of each table."""
    parts = [
        df.agg(F.min("block_number").alias("min_block"), F.max("block_number").alias("max_block"),
               F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table"), "min_block", "max_block", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def block_range(loaded: DataFrame, head: int, margin: int = 100) -> DataFrame:
    """The next reorg-safe range ``[from_block, to_block)`` to load.

    ``from_block`` follows the highest loaded block (0 when nothing is
    loaded, so a table holding only block 0 is not empty); ``to_block`` is
    ``head - margin``.  One row, or none when the range is empty."""
    m = loaded.agg(F.max("block_number").alias("m"))
    return m.select(
        F.when(F.col("m").isNull(), F.lit(0)).otherwise(F.col("m") + 1).cast("bigint").alias("from_block"),
        F.lit(head - margin).cast("bigint").alias("to_block"),
    ).where(F.col("from_block") < F.col("to_block"))
