"""Multi-chain runs: load each chain's raw data and keep its derived tables.

For every configured chain, the raw datasets are loaded incrementally into
``<out_root>/raw`` (blocks first, reorg-safe, restartable).  The rows of each
newly loaded block range then feed the derived tables in ``<out_root>/derived``
exactly like a micro-batch of the streaming jobs: event tables and partial
rollups get one folder per range (overwritten on a rerun, so a repeated run
never double counts), metadata is fetched once per new key, and reports are
refreshed in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockframe.functions.evm import ETHEREUM_WETH
from blockframe.operators import accounts, enrich
from blockframe.operators.events import EVENT_TABLES
from blockframe.plans import ingest as ingest_plans
from blockframe.plans.accounts import end_of_data_day
from blockframe.plans.inputs import ChainInputs
from blockframe.plans.storage import read_table, refresh_table
from blockframe.schemas import LOAD_ORDER
from blockframe.session import list_dirs, new_work_dir, path_exists
from blockframe.sources.raw import raw_path
from blockframe.streaming import jobs

GROUPS = ("token", "amm", "account")

# Tables that each group derives from logs.
LOG_TABLES = {
    "token": ("erc20_transfers", "erc721_transfers", "erc1155_transfers", jobs.PARTIALS_BALANCES),
    "amm": ("amm_v2_pools", "amm_v2_swaps", "amm_v3_swaps", jobs.PARTIALS_V3_STATS),
}

RUN_REPORT = StructType([
    StructField("chain", StringType()), StructField("step", StringType()),
    StructField("from_block", LongType()), StructField("to_block", LongType()),
    StructField("rows", LongType()),
])


@dataclass
class ChainConfig:
    """One chain: where its raw extracts are and where its tables go.

    ``weth`` is the wrapped native token; by default the ethereum address on
    the chain named ``ethereum`` and none elsewhere.  ``head`` is the chain's
    latest block (None takes the extracts as final).  ``datasets`` names the raw
    datasets to load, by default all that were extracted."""

    name: str
    raw_root: str
    out_root: str
    head: int | None = None
    margin: int = 100
    datasets: tuple[str, ...] = tuple(LOAD_ORDER)
    weth: bytes | None | str = "default"
    report_days: int = 7
    report_limit: int = 1000
    # Time that reports look back from; by default now, or the last day of final extracts.
    as_of: dt.datetime | None = None
    # A view-call client (e.g. ``enrich.JsonRpcTransport(url)``); without one
    # call results come from the chain folder's stored ``contract_calls``.
    transport: object | None = None
    call_partitions: int = 16


def _weth(spark: SparkSession, cfg: ChainConfig) -> bytes | None:
    if cfg.weth == "label":
        return ChainInputs(spark, cfg.raw_root).weth
    if cfg.weth == "default":
        return ETHEREUM_WETH if cfg.name == "ethereum" else None
    return cfg.weth


def new_ranges(spark: SparkSession, loaded: str, derived: str, tables: tuple[str, ...]) -> Iterator[tuple]:
    """First and last block, rows and lacking tables of each loaded range that some of ``tables`` lack.

    Ranges without rows are left out: the next load starts at the same block, as
    its rows may only be extracted later, and then stands for that range."""
    names = [d for d in list_dirs(spark, loaded) if d.startswith("blocks_") and path_exists(spark, f"{loaded}/{d}/_SUCCESS")]
    for name in names:
        lo, hi = map(int, name.split("_")[1:3])
        lacking = tuple(t for t in tables if not path_exists(spark, f"{derived}/{t}/batch_id={lo}/_SUCCESS"))
        if lacking:
            rows = spark.read.parquet(f"{loaded}/{name}")
            if not rows.isEmpty():
                yield lo, hi, rows, lacking


def run_chain(spark: SparkSession, cfg: ChainConfig, groups=GROUPS) -> list[tuple]:
    unknown = set(groups) - set(GROUPS)
    if unknown:
        raise ValueError(f"unknown groups {sorted(unknown)}")
    report = []
    raw_out, derived = f"{cfg.out_root}/raw", f"{cfg.out_root}/derived"
    loads = ingest_plans.raw_incremental_load(spark, cfg.raw_root, raw_out, cfg.head, cfg.margin, cfg.datasets).collect()
    for r in loads:
        report.append((cfg.name, f"load:{r['dataset']}", r["from_block"], r["to_block"], r["rows_loaded"]))
    weth = _weth(spark, cfg)
    # Every loaded range goes into every chosen table that lacks it, whenever
    # it was loaded, so a group added later and a run cut short both catch up.
    tables = tuple(t for g in groups for t in LOG_TABLES.get(g, ()))
    for lo, hi, rows, lacking in new_ranges(spark, f"{raw_out}/logs", derived, tables):
        # The loaded logs carry UTC timestamps already; the batch handler
        # expects raw epoch seconds, as files arriving in a stream do.
        as_raw = rows.withColumn("timestamp", F.unix_seconds("timestamp"))
        jobs.process_log_batch(as_raw, lo, derived, weth, lacking)
        report.append((cfg.name, "derive:events", lo, hi, None))
    stored_calls = ChainInputs(spark, cfg.raw_root).lookup("contract_calls")

    def meta_job(table, events, key, functions, build):
        # Each part of a metadata table covers the event batches up to its number.
        parts = jobs.committed(spark, f"{derived}/{table}", "batch_id")
        batches = jobs.committed(spark, f"{derived}/{events}", "batch_id")
        fresh = [path for n, path in batches.items() if n > max(parts, default=-1)]
        added = 0
        if fresh:
            stored = spark.read.parquet(*parts.values()) if parts else None
            seen = spark.read.schema(jobs.event_schemas(spark, weth)[events]).parquet(*fresh)
            keys = enrich.new_keys(seen, key, stored)
            calls = stored_calls
            if cfg.transport is not None:
                # Call results are written before use: recomputing them would
                # repeat the calls against the node.
                calls_path = f"{derived}/contract_calls"
                enrich.fetch_contract_calls(keys, key, functions, cfg.transport,
                                            cfg.call_partitions).write.mode("append").parquet(calls_path)
                calls = spark.read.parquet(calls_path)
            jobs.write_batch(build(keys, calls), f"{derived}/{table}", max(batches))
            added = spark.read.parquet(f"{derived}/{table}/batch_id={max(batches)}").count()
        report.append((cfg.name, f"derive:{table}", None, None, added))

    if "token" in groups:
        meta_job("erc20_meta", "erc20_transfers", "contract",
                 enrich.ERC20_FUNCTIONS, enrich.erc20_meta)
        meta_job("erc721_meta", "erc721_transfers", "contract",
                 enrich.ERC721_FUNCTIONS, enrich.erc721_meta)
    if "amm" in groups:
        meta_job("amm_v3_pools", "amm_v3_swaps", "pool",
                 enrich.POOL_FUNCTIONS, enrich.amm_v3_pools)
    if "account" in groups:
        for lo, hi, rows, _ in new_ranges(spark, f"{raw_out}/transactions", derived, (jobs.PARTIALS_EOA,)):
            jobs.write_batch(accounts.eoa_partial_states(rows), f"{derived}/{jobs.PARTIALS_EOA}", lo)
            report.append((cfg.name, "derive:active_eoa_summary", lo, hi, None))
        all_tx = ingest_plans.read_loaded(spark, f"{raw_out}/transactions")
        if all_tx is not None and not all_tx.isEmpty():
            meta = read_table(spark, f"{derived}/erc20_meta")
            if meta is None:
                meta = enrich.erc20_meta(spark.createDataFrame([], "contract binary"), stored_calls)
            inputs = ChainInputs(spark, cfg.raw_root)
            labels, entities = inputs.lookup("address_labels"), inputs.lookup("entities")
            # Live chains report as of now; final extracts as of their last day.
            as_of = cfg.as_of or (dt.datetime.now(dt.timezone.utc) if cfg.head is not None else end_of_data_day(all_tx))
            hot = accounts.hot_contracts(all_tx, meta, labels, entities, as_of,
                                         cfg.report_days, cfg.report_limit)
            path = f"{derived}/hot_contracts_{cfg.report_days}d"
            refresh_table(hot.hint("rebalance"), path)
            report.append((cfg.name, f"refresh:hot_contracts_{cfg.report_days}d", None, None,
                           spark.read.parquet(path).count()))
    return report


def read_chain_table(spark: SparkSession, cfg: ChainConfig, name: str) -> DataFrame:
    """A loaded dataset or a derived table of a chain by its name, with rollups merged.

    A table that no run has written yet raises a KeyError."""
    derived = f"{cfg.out_root}/derived"
    if name in LOAD_ORDER:
        found = ingest_plans.read_loaded(spark, f"{cfg.out_root}/raw/{name}")
        if found is None:
            raise KeyError(name)
        return found
    rollups = {"erc20_balances": (jobs.PARTIALS_BALANCES, jobs.read_erc20_balances),
               "amm_v3_stats": (jobs.PARTIALS_V3_STATS, jobs.read_amm_v3_stats),
               "active_eoa_summary": (jobs.PARTIALS_EOA, jobs.read_eoa_summary)}
    stored, read = rollups.get(name, (name, None))
    if not path_exists(spark, f"{derived}/{stored}"):
        raise KeyError(name)
    if read:
        return read(spark, derived)
    if name in EVENT_TABLES:
        return jobs.read_event_table(spark, derived, name, _weth(spark, cfg))
    return spark.read.parquet(f"{derived}/{name}").drop("batch_id")


def chain_tables(cfg: ChainConfig, groups=GROUPS) -> dict[str, str]:
    """Names of the derived tables of the chosen groups, and the group of each."""
    tables = {
        "token": ("erc20_transfers", "erc20_meta", "erc20_balances", "erc721_transfers", "erc721_meta", "erc1155_transfers"),
        "amm": ("amm_v2_swaps", "amm_v2_pools", "amm_v3_swaps", "amm_v3_pools", "amm_v3_stats"),
        "account": ("active_eoa_summary", f"hot_contracts_{cfg.report_days}d"),
    }
    return {name: group for group in groups for name in tables[group]}


def run_chains(spark: SparkSession, chains: list[ChainConfig], groups=GROUPS) -> DataFrame:
    """Run every configured chain; a chain whose raw folder is unreachable is
    skipped and reported as such.  Returns one report row per step."""
    report = []
    for cfg in chains:
        if not path_exists(spark, raw_path(cfg.raw_root, "blocks")):
            report.append((cfg.name, "skipped: raw data unreachable", None, None, None))
            continue
        report.extend(run_chain(spark, cfg, groups))
    return spark.createDataFrame(report, RUN_REPORT)


def run_chain_folder(spark: SparkSession, root: str) -> DataFrame:
    """One chain read from ``root`` (its wrapped token found by label), all
    groups, written to a fresh output folder; the run is repeated to show
    that a second run with nothing new loads nothing."""
    out = new_work_dir(spark, "chains")
    cfg = ChainConfig(name="chain", raw_root=root, out_root=out, weth="label")
    first = run_chains(spark, [cfg])
    second = run_chains(spark, [cfg])
    return first.unionByName(second)
