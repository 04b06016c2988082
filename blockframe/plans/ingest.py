"""Loading raw extracts into a chain's tables, incrementally and restartably.

``load_range`` loads one dataset's rows of a block range into its table,
clustered by block order; ``raw_incremental_load`` chooses each dataset's
next reorg-safe range from what its table already holds and loads the five
datasets in order, blocks first.  Each range is written into its own folder
with an all-or-nothing commit, so a stopped run leaves no half range behind
and a rerun recomputes the same range and overwrites the same folder: no
block is ever loaded twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockframe.operators import ingest
from blockframe.plans.chain import NATIVE_TRANSFERS_CTE_SQL
from blockframe.plans.inputs import (
    BLOCKS_CTE_SQL, FAILED_CTE_SQL, TRANSACTIONS_CTE_SQL, VALID_VALUE_SQL, ChainInputs, present, ts_sql,
)
from blockframe.schemas import LOAD_ORDER
from blockframe.session import list_dirs, new_work_dir, path_exists
from blockframe.sources.raw import raw_path, raw_scan

CLUSTER = {
    "blocks": ["block_number"],
    "transactions": ["block_number", "transaction_index"],
    "logs": ["block_number", "log_index"],
    "native_transfers": ["block_number", "transaction_index", "transfer_index"],
    "contracts": ["block_number", "transaction_hash", "create_index"],
}

QUARANTINE = "value_quarantine"

LOAD_REPORT = StructType([
    StructField("dataset", StringType()), StructField("from_block", LongType()),
    StructField("to_block", LongType()), StructField("rows_loaded", LongType()),
])


def read_loaded(spark: SparkSession, target: str) -> DataFrame | None:
    """All committed ranges of a dataset's table, or None when nothing is loaded."""
    ranges = [d for d in list_dirs(spark, target) if d.startswith("blocks_")]
    ranges = [f"{target}/{d}" for d in ranges if path_exists(spark, f"{target}/{d}/_SUCCESS")]
    if not ranges:
        return None
    return spark.read.parquet(*ranges)


def _ingest(spark: SparkSession, raw_root: str, target_root: str, dataset: str,
            lo: int, hi: int) -> DataFrame:
    def raw(name):
        df = raw_scan(spark, raw_path(raw_root, name), name)
        return df.where((F.col("block_number") >= lo) & (F.col("block_number") < hi))

    if dataset == "blocks":
        return ingest.ingest_blocks(raw("blocks"))
    if dataset == "transactions":
        return ingest.ingest_transactions(raw("transactions"))
    if dataset == "logs":
        return ingest.ingest_logs(raw("logs"), raw("transactions"))
    if dataset == "native_transfers":
        blocks = read_loaded(spark, f"{target_root}/blocks")
        if blocks is None:
            raise RuntimeError("native transfers need the blocks table; load blocks first")
        in_range = blocks.where((F.col("block_number") >= lo) & (F.col("block_number") < hi))
        return ingest.native_transfers_with_blocks(raw("native_transfers"), in_range, raw("transactions"))
    if dataset == "contracts":
        return ingest.ingest_contracts(raw("contracts"))
    raise ValueError(f"unknown dataset {dataset!r}")


def load_range(spark: SparkSession, raw_root: str, target_root: str, dataset: str,
               lo: int, hi: int) -> int:
    """Load ``lo <= block_number < hi`` of one dataset; returns rows loaded.

    Rows with malformed value text go to ``value_quarantine/<dataset>`` first.
    Range folders are overwritten as a whole, so repeating a load of the
    same range (after a crash, say) never duplicates rows."""
    df = _ingest(spark, raw_root, target_root, dataset, lo, hi)
    span = f"blocks_{lo:012d}_{hi:012d}"
    if dataset in ("transactions", "native_transfers"):
        raw = raw_scan(spark, raw_path(raw_root, dataset), dataset)
        in_range = raw.where((F.col("block_number") >= lo) & (F.col("block_number") < hi))
        ingest.malformed_values(in_range, dataset).write.mode("overwrite").parquet(
            f"{target_root}/{QUARANTINE}/{dataset}/{span}")
    path = f"{target_root}/{dataset}/{span}"
    keys = CLUSTER[dataset]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def raw_incremental_load(spark: SparkSession, raw_root: str, target_root: str | None = None,
                         head: int | None = None, margin: int = 100,
                         datasets: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Load the next reorg-safe range of the chosen ``datasets`` in the folder, blocks first.

    ``head`` is the chain's latest block.  Without it the extracts are taken
    as final and everything extracted is eligible.  Datasets that were not
    extracted are left out.  Returns one report row for each other dataset; a
    failed load raises."""
    target_root = target_root or new_work_dir(spark, "raw_load")
    unknown = set(datasets) - set(LOAD_ORDER)
    if unknown:
        raise ValueError(f"unknown datasets {sorted(unknown)}")
    report = []
    for dataset in LOAD_ORDER:
        if dataset not in datasets or not path_exists(spark, raw_path(raw_root, dataset)):
            continue
        loaded = read_loaded(spark, f"{target_root}/{dataset}")
        if loaded is None:
            loaded = spark.createDataFrame([], "block_number bigint")
        if head is None:
            top = raw_scan(spark, raw_path(raw_root, dataset), dataset).agg(
                F.max("block_number")).collect()[0][0]
            eff_head, eff_margin = ((top + 1) if top is not None else 0), 0
        else:
            eff_head, eff_margin = head, margin
        rng = ingest.block_range(loaded.select("block_number"), eff_head, eff_margin).collect()
        if not rng:
            report.append((dataset, None, None, 0))
            continue
        lo, hi = rng[0]["from_block"], rng[0]["to_block"]
        rows = load_range(spark, raw_root, target_root, dataset, lo, hi)
        report.append((dataset, lo, hi, rows))
    return spark.createDataFrame(report, LOAD_REPORT)


def _loaded_table(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    target = new_work_dir(spark, "raw_load")
    if dataset == "native_transfers":
        raw_incremental_load_one(spark, root, target, "blocks")
    raw_incremental_load_one(spark, root, target, dataset)
    return read_loaded(spark, f"{target}/{dataset}")


def raw_incremental_load_one(spark: SparkSession, raw_root: str, target_root: str, dataset: str) -> int:
    """Load everything extracted of one dataset that its table does not hold yet."""
    loaded = read_loaded(spark, f"{target_root}/{dataset}")
    top = raw_scan(spark, raw_path(raw_root, dataset), dataset).agg(F.max("block_number")).collect()[0][0]
    if top is None:
        return 0
    loaded = loaded if loaded is not None else spark.createDataFrame([], "block_number bigint")
    rng = ingest.block_range(loaded.select("block_number"), top + 1, 0).collect()
    if not rng:
        return 0
    return load_range(spark, raw_root, target_root, dataset, rng[0]["from_block"], rng[0]["to_block"])


def raw_scan_dataset(spark: SparkSession, root: str, dataset: str = "logs") -> DataFrame:
    """Every stored row of one raw dataset, as extracted."""
    return raw_scan(spark, raw_path(root, dataset), dataset)


def ingest_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The blocks table: one row per block, UTC timestamps, stored in block order."""
    out = _loaded_table(spark, root, "blocks")
    return present(out, hex_cols=["block_hash", "author", "extra_data"])


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table: distinct successful transactions with valid values."""
    out = _loaded_table(spark, root, "transactions").select(
        "block_number", "timestamp", "transaction_hash", "transaction_index", "nonce",
        "from_address", "to_address", "contract_address", "value", "gas_limit", "gas_used",
        "gas_price", "transaction_type", "success",
    )
    return present(out, hex_cols=["transaction_hash", "from_address", "to_address", "contract_address"],
                   unsigned=["value"])


def ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    """The logs table: distinct logs of transactions that did not fail."""
    out = _loaded_table(spark, root, "logs")
    return present(out, hex_cols=["transaction_hash", "address", "topic0", "topic1", "topic2",
                                  "topic3", "data"])


def ingest_native_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The native transfers table: positive values of successful transactions
    in loaded blocks, with the block's time."""
    out = _loaded_table(spark, root, "native_transfers")
    return present(out, hex_cols=["transaction_hash", "from_address", "to_address"], unsigned=["value"])


def ingest_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contracts table; code bodies are stored but not shown."""
    out = _loaded_table(spark, root, "contracts").select(
        "block_number", "transaction_hash", "create_index", "contract_address", "deployer",
        "factory", "init_code_hash", "code_hash", "n_init_code_bytes", "n_code_bytes",
    )
    return present(out, hex_cols=["transaction_hash", "contract_address", "deployer", "factory",
                                  "init_code_hash", "code_hash"])


def value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with malformed value text, written to the quarantine table."""
    chain = ChainInputs(spark, root)
    bad = ingest.value_quarantine(chain.raw("transactions"), chain.raw("native_transfers"))
    path = new_work_dir(spark, "value_quarantine")
    bad.write.mode("append").parquet(path)
    out = spark.read.parquet(path).select("dataset", "transaction_hash", "transfer_index", "value_string")
    return present(out, hex_cols=["transaction_hash"])


def exclude_failed(spark: SparkSession, root: str) -> DataFrame:
    """Native transfers without those of failed transactions."""
    chain = ChainInputs(spark, root)
    rows = ingest.dedup(chain.raw("native_transfers"), "native_transfers")
    out = ingest.exclude_failed(rows, chain.raw("transactions")).select(
        "transaction_hash", "transfer_index", "block_number", "value_string")
    return present(out, hex_cols=["transaction_hash"])


def attach_block_time(spark: SparkSession, root: str) -> DataFrame:
    """Native transfers (as stored) with the time of their block."""
    chain = ChainInputs(spark, root)
    out = ingest.attach_block_time(chain.raw("native_transfers"), chain.blocks()).select(
        "transaction_hash", "transfer_index", "block_number", "timestamp")
    return present(out, hex_cols=["transaction_hash"])


def table_extent(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest block and row count of each raw table."""
    chain = ChainInputs(spark, root)
    return ingest.table_extent({f"raw_{d}": chain.raw(d) for d in LOAD_ORDER})


def incomplete_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose extract lacks the header, transactions or logs, to load them again."""
    chain = ChainInputs(spark, root)
    return ingest.incomplete_blocks(*map(chain.raw, LOAD_ORDER[:3]), chain.raw("native_transfers"),
                                    chain.raw("contracts"))


def incremental_block_range(spark: SparkSession, root: str, head: int, margin: int = 100) -> DataFrame:
    """Next reorg-safe range to load after the blocks already in ``raw_blocks``."""
    return ingest.block_range(ChainInputs(spark, root).raw("blocks"), head, margin)



# Reference SQL (DuckDB) of the load and scan jobs.
RAW_LOGS_SCAN_SQL = "SELECT * FROM raw_logs"

INGEST_BLOCKS_SQL = (
    f"WITH {BLOCKS_CTE_SQL} SELECT block_number, {ts_sql('timestamp')} AS timestamp, "
    "lower(hex(block_hash)) AS block_hash, lower(hex(author)) AS author, gas_used, base_fee_per_gas, "
    "lower(hex(extra_data)) AS extra_data FROM b"
)

INGEST_TRANSACTIONS_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL} SELECT block_number, {ts_sql('timestamp')} AS timestamp, "
    "lower(hex(transaction_hash)) AS transaction_hash, transaction_index, nonce, "
    "lower(hex(from_address)) AS from_address, lower(hex(to_address)) AS to_address, "
    "lower(hex(contract_address)) AS contract_address, CAST(v AS VARCHAR) AS value, gas_limit, gas_used, "
    "gas_price, transaction_type, success FROM tx"
)

INGEST_LOGS_SQL = (
    f"WITH {FAILED_CTE_SQL}, l AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM raw_logs) "
    f"SELECT block_number, {ts_sql('timestamp')} AS timestamp, lower(hex(transaction_hash)) AS transaction_hash, "
    "transaction_index, log_index, lower(hex(address)) AS address, lower(hex(topic0)) AS topic0, "
    "lower(hex(topic1)) AS topic1, lower(hex(topic2)) AS topic2, lower(hex(topic3)) AS topic3, "
    "lower(hex(data)) AS data FROM l WHERE transaction_hash NOT IN (SELECT transaction_hash FROM failed)"
)

INGEST_NATIVE_TRANSFERS_SQL = (
    f"WITH {NATIVE_TRANSFERS_CTE_SQL} SELECT block_number, {ts_sql('ts')} AS timestamp, "
    "lower(hex(transaction_hash)) AS transaction_hash, transaction_index, transfer_index, "
    "lower(hex(from_address)) AS from_address, lower(hex(to_address)) AS to_address, "
    "CAST(v AS VARCHAR) AS value FROM nt"
)

INGEST_CONTRACTS_SQL = (
    "WITH c AS (SELECT DISTINCT ON (transaction_hash, create_index) * FROM raw_contracts) "
    "SELECT block_number, lower(hex(transaction_hash)) AS transaction_hash, create_index, "
    "lower(hex(contract_address)) AS contract_address, lower(hex(deployer)) AS deployer, "
    "lower(hex(factory)) AS factory, lower(hex(init_code_hash)) AS init_code_hash, "
    "lower(hex(code_hash)) AS code_hash, n_init_code_bytes, n_code_bytes FROM c"
)

VALUE_QUARANTINE_SQL = (
    "SELECT DISTINCT 'transactions' AS dataset, lower(hex(transaction_hash)) AS transaction_hash, "
    "CAST(NULL AS BIGINT) AS transfer_index, value_string FROM raw_transactions "
    f"WHERE NOT {VALID_VALUE_SQL.format(col='value_string')} "
    "UNION ALL SELECT DISTINCT 'native_transfers', lower(hex(transaction_hash)), transfer_index, "
    f"value_string FROM raw_native_transfers WHERE NOT {VALID_VALUE_SQL.format(col='value_string')}"
)

EXCLUDE_FAILED_SQL = (
    f"WITH {FAILED_CTE_SQL}, nt AS (SELECT DISTINCT ON (transaction_hash, transfer_index) * "
    "FROM raw_native_transfers) SELECT lower(hex(transaction_hash)) AS transaction_hash, transfer_index, "
    "block_number, value_string FROM nt WHERE transaction_hash NOT IN (SELECT transaction_hash FROM failed)"
)

ATTACH_BLOCK_TIME_SQL = (
    f"WITH {BLOCKS_CTE_SQL} SELECT lower(hex(n.transaction_hash)) AS transaction_hash, n.transfer_index, "
    f"n.block_number, {ts_sql('b.timestamp')} AS timestamp FROM raw_native_transfers n "
    "JOIN b ON b.block_number = n.block_number"
)

TABLE_EXTENT_SQL = " UNION ALL ".join(
    f"SELECT 'raw_{d}' AS \"table\", min(block_number) AS min_block, max(block_number) AS max_block, "
    f"count(*) AS row_count FROM raw_{d}"
    for d in LOAD_ORDER
)

NEXT_BLOCK_RANGE_SQL = (
    "SELECT * FROM (SELECT CAST(CASE WHEN max(block_number) IS NULL THEN 0 ELSE max(block_number) + 1 END "
    "AS BIGINT) AS from_block, CAST(21000000 - 100 AS BIGINT) AS to_block FROM raw_blocks) "
    "WHERE from_block < to_block"
)
