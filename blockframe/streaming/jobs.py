"""Structured Streaming jobs that keep event tables and rollups current.

Raw files arrive in a folder; a file stream reads them with the declared
schema.  Spark drops copies of an extracted row (same key) with state of its own in each
stream, kept in RocksDB and under the stream's checkpoint.  There is no
watermark, so a late row of an old block always counts and a repeat never
counts twice; the state grows with the number of keys.

Every target table gets the rows of a micro-batch in its own ``batch_id=N``
folder, written in overwrite mode, so a batch replayed after a failure replaces
its own output instead of adding to it.  Rollups (balances, daily pool
stats, sender states) are written as partial rows per batch and merged when
read.  Checkpoints record progress, so a stopped job resumes with the
files it has not processed.  A table is written by one stream only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockframe.operators import accounts, amm, balances, events, ingest
from blockframe.plans.inputs import to_logs
from blockframe.schemas import RAW_LOGS, RAW_TRANSACTIONS
from blockframe.session import committed, list_dirs, path_exists
from blockframe.sources.raw import raw_scan
from blockframe.streaming.corrections import (
    FAILED, commit, correction_path, corrections, failed_hashes, failures_through, next_number, visible_rows,
)

PARTIALS_BALANCES = "erc20_balance_partials"
PARTIALS_V3_STATS = "amm_v3_stats_partials"
PARTIALS_EOA = "eoa_state_partials"
LOGS_TABLE = "logs"
QUARANTINE = "value_quarantine"
SNAPSHOTS = "_snapshots"   # stands behind a rollup's name

# How the partial rows of each rollup become one mergeable row per key.
MERGES = {
    PARTIALS_BALANCES: lambda rows: balances.merge_partials(rows, ["contract", "address"]),
    PARTIALS_V3_STATS: amm.merge_v3_stats,
    PARTIALS_EOA: accounts.merge_partial_states,
}

# The event table that each rollup of logs sums up, and how.
ROLLUPS = {
    PARTIALS_BALANCES: ("erc20_transfers", balances.balance_partials),
    PARTIALS_V3_STATS: ("amm_v3_swaps", amm.amm_v3_stats_partials),
}

FILES_PER_TRIGGER = 1000  # a long history is worked off in batches
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, source_dir: str, schema) -> DataFrame:
    # New files anywhere under the folder are picked up on later triggers.
    return (spark.readStream.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
            .parquet(source_dir))


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent on replay)."""
    df.hint("rebalance").write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def _snapshots(spark: SparkSession, root: str, table: str) -> dict[tuple[int, int], str]:
    """Snapshots of a rollup by the last batch and the number of corrections that they hold."""
    path = f"{root}/{table}{SNAPSHOTS}"
    names = [d for d in list_dirs(spark, path) if path_exists(spark, f"{path}/{d}/_SUCCESS")]
    return {tuple(map(int, d.partition("=")[2].split("."))): f"{path}/{d}" for d in names}


def read_partials(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Partial rows of a rollup: its newest snapshot and the batches and corrections after it."""
    schema = partial_schemas(spark)[table]
    snapshots = _snapshots(spark, root, table)
    through, corrected = max(snapshots, default=(-1, 0))
    paths = [snapshots[through, corrected]] if snapshots else []
    paths += [path for n, path in committed(spark, f"{root}/{table}", "batch_id").items() if n > through]
    paths += [correction_path(root, table, c.number) for c in corrections(spark, root)
              if c.table == table and c.number >= corrected]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def compact(spark: SparkSession, root: str, table: str) -> int | None:
    """Merge a rollup's partial rows into a snapshot with one row per key.

    The snapshot's name says which batch it covers last and how many corrections, and
    it counts once it is written to the end, so a stopped run changes nothing.  Returns that
    batch, or None if there is nothing to merge.  Batches it covers are no longer read."""
    through = max(committed(spark, f"{root}/{table}", "batch_id"), default=None)
    corrected = next_number(spark, root)
    if through is None or (through, corrected) in _snapshots(spark, root, table):
        return None
    merged = MERGES[table](read_partials(spark, root, table))
    merged.write.mode("overwrite").parquet(f"{root}/{table}{SNAPSHOTS}/through={through}.{corrected}")
    return through


def await_stream(query: StreamingQuery) -> StreamingQuery:
    """Wait for a run to end (an availableNow trigger ends by itself); raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


# --- event tables and token/pool rollups -----------------------------------


def event_schemas(spark: SparkSession, weth: bytes | None) -> dict:
    empty = to_logs(spark.createDataFrame([], RAW_LOGS))
    tables = events.decode_all(empty, weth)
    out = {name: df.schema for name, df in tables.items()} | {LOGS_TABLE: empty.select(*ingest.LOG_COLS).schema}
    out[PARTIALS_BALANCES] = balances.balance_partials(tables["erc20_transfers"]).schema
    out[PARTIALS_V3_STATS] = amm.amm_v3_stats_partials(tables["amm_v3_swaps"]).schema
    return out


ALL_LOG_TABLES = (*events.EVENT_TABLES, PARTIALS_BALANCES, PARTIALS_V3_STATS)


def derived_tables(logs: DataFrame, weth: bytes | None) -> dict[str, DataFrame]:
    """The logs table, all event tables and the partial rollups of some logs."""
    tables = events.decode_all(logs, weth) | {LOGS_TABLE: logs.select(*ingest.LOG_COLS)}
    return tables | {name: partial(tables[source]) for name, (source, partial) in ROLLUPS.items()}


def process_log_batch(batch: DataFrame, batch_id: int, root: str, weth: bytes | None,
                      tables: tuple[str, ...] = ALL_LOG_TABLES) -> None:
    """Decode one micro-batch of distinct logs into the chosen event tables
    and partial rollups."""
    logs = to_logs(batch).persist()
    try:
        decoded = derived_tables(logs, weth)
        for name in tables:
            write_batch(decoded[name], f"{root}/{name}", batch_id)
    finally:
        logs.unpersist()


def start_event_stream(spark: SparkSession, source_dir: str, root: str, weth: bytes | None,
                       checkpoint: str | None = None, available_now: bool = True,
                       processing_time: str | None = None,
                       tables: tuple[str, ...] = ALL_LOG_TABLES) -> StreamingQuery:
    """Maintain event tables and partial rollups (by default the six event
    tables, partial balances and partial daily pool stats) under ``root``
    from raw log files arriving in ``source_dir``.  Only logs with a decoded
    event signature are kept and de-duplicated, unless the logs table is asked for too."""
    relevant = _source(spark, source_dir, RAW_LOGS)
    if LOGS_TABLE not in tables:
        relevant = relevant.where(F.col("topic0").isin(*[F.lit(t) for t in events.EVENT_TOPICS]))
    name = "events" if tables == ALL_LOG_TABLES else "-".join(sorted(tables))
    return _start(relevant.dropDuplicates(["transaction_hash", "log_index"]),
                  lambda df, bid: process_log_batch(df, bid, root, weth, tables),
                  checkpoint or f"{root}/_checkpoints/{name}", name, available_now, processing_time)


def run_event_stream(spark: SparkSession, source_dir: str, root: str, weth: bytes | None,
                     checkpoint: str | None = None,
                     tables: tuple[str, ...] = ALL_LOG_TABLES) -> StreamingQuery:
    """Process every file not processed yet, then stop (catch-up run)."""
    return await_stream(start_event_stream(spark, source_dir, root, weth, checkpoint, tables=tables))


def read_event_table(spark: SparkSession, root: str, name: str, weth: bytes | None = None) -> DataFrame:
    """Rows of an event table as corrected since."""
    return visible_rows(spark, root, name, event_schemas(spark, weth)[name]).drop("batch_id")


def read_erc20_balances(spark: SparkSession, root: str) -> DataFrame:
    """Merged balances (binary keys, text balance), zero balances left out."""
    parts = read_partials(spark, root, PARTIALS_BALANCES)
    return balances.finalize(balances.merge_partials(parts, ["contract", "address"]))


def read_amm_v3_stats(spark: SparkSession, root: str) -> DataFrame:
    parts = read_partials(spark, root, PARTIALS_V3_STATS)
    return amm.finalize_v3_stats(amm.merge_v3_stats(parts))


# --- corrections of written tables -------------------------------------------


def _negative(partials: DataFrame) -> DataFrame:
    """Partial rows that take others back: all their sums with the opposite sign."""
    return partials.select(*[(-F.col(c)).cast(t).alias(c) if t == "bigint" else F.col(c) for c, t in partials.dtypes])


def _kept_tables(spark: SparkSession, root: str) -> dict[str, int]:
    """The tables of logs under ``root`` and the last batch of each.

    A rollup can only be corrected from its event table, in which the rows that it
    counted must stand."""
    last = {t: max(committed(spark, f"{root}/{t}", "batch_id"), default=None) for t in (LOGS_TABLE, *ALL_LOG_TABLES)}
    for rollup, (source, _) in ROLLUPS.items():
        if last[rollup] is not None and last[rollup] != last[source]:
            raise ValueError(f"{rollup} and {source} hold different batches; bring both up to date in one stream")
    return {t: n for t, n in last.items() if n is not None}


def reload_blocks(spark: SparkSession, root: str, raw_logs: DataFrame, first: int, last: int, weth: bytes | None) -> int:
    """Replace what all tables hold of blocks ``first`` to ``last`` by ``raw_logs`` of these blocks.

    For extracts that were faulty or that a reorganisation made void; no stream may run
    meanwhile, nor find these logs in its folder later.  Event tables and the logs table get the new rows.  Balances and pool
    statistics get the difference to the rows replaced, so only this range is read.
    All tables switch at once, when the entry in the ledger is written.  Returns its number."""
    settle_failures(spark, root, weth)
    kept, number = _kept_tables(spark, root), next_number(spark, root)
    settled = failures_through(corrections(spark, root))
    in_range = ingest.dedup(raw_logs.where(F.col("block_number").between(first, last)), "logs")
    logs = to_logs(in_range).join(failed_hashes(spark, root, -1, settled), "transaction_hash", "left_anti").persist()
    try:
        new = derived_tables(logs, weth)
        for table in kept:
            rows = new[table]
            if table in ROLLUPS:
                source, partial = ROLLUPS[table]
                old = read_event_table(spark, root, source, weth).where(F.col("block_number").between(first, last))
                rows = rows.unionByName(_negative(partial(old)))
            rows.write.mode("overwrite").parquet(correction_path(root, table, number))
    finally:
        logs.unpersist()
    commit(spark, root, number, [(t, None if t in ROLLUPS else first, None if t in ROLLUPS else last, n, settled)
                                 for t, n in kept.items()])
    return number


def start_failure_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str | None = None,
                         available_now: bool = True, processing_time: str | None = None,
                         failed: Column | None = None) -> StreamingQuery:
    """Collect the hashes of failed transactions from raw transaction files.

    ``settle_failures`` then takes their logs out of the tables.  ``failed`` says which
    transactions count as failed, by default those without success."""
    raw = _source(spark, source_dir, RAW_TRANSACTIONS).where(~F.col("success") if failed is None else failed)
    return _start(raw.select("transaction_hash").dropDuplicates(),
                  lambda df, bid: write_batch(df, f"{root}/{FAILED}", bid),
                  checkpoint or f"{root}/_checkpoints/{FAILED}", FAILED, available_now, processing_time)


def settle_failures(spark: SparkSession, root: str, weth: bytes | None) -> int | None:
    """Take the logs of failed transactions, and all that was derived from them, out of the tables.

    Logs and failures may arrive in any order.  Each pair of a batch of logs and a batch of failures is settled once:
    new logs against all failures known, older ones against the new failures.  Rollups get the
    opposite of the rows that go.  Returns the number of the correction, or None if there is nothing to settle."""
    kept, known, number = _kept_tables(spark, root), corrections(spark, root), next_number(spark, root)
    before, now = failures_through(known), max(committed(spark, f"{root}/{FAILED}", "batch_id"), default=-1)
    settled = {t: max((c.through for c in known if c.table == t), default=-1) for t in kept}
    if now < 0 or (now == before and settled == kept):
        return None
    for rollup, (source, partial) in ROLLUPS.items():
        if rollup in kept:
            # Rows of failures settled before are not visible, except in batches that came later.
            rows = visible_rows(spark, root, source, event_schemas(spark, weth)[source], hide_failed=False)
            is_new = F.coalesce(F.col("batch_id") > settled[source], F.lit(False))
            gone = rows.where(is_new).join(failed_hashes(spark, root, -1, now), "transaction_hash", "left_semi").unionByName(
                rows.where(~is_new).join(failed_hashes(spark, root, before, now), "transaction_hash", "left_semi"))
            _negative(partial(gone)).write.mode("overwrite").parquet(correction_path(root, rollup, number))
    commit(spark, root, number, [(t, None, None, n, now) for t, n in kept.items()])
    return number


# --- per-sender states ------------------------------------------------------


def partial_schemas(spark: SparkSession) -> dict:
    """Columns of the partial rows of each rollup."""
    empty = ingest.ingest_transactions(spark.createDataFrame([], RAW_TRANSACTIONS))
    return event_schemas(spark, None) | {PARTIALS_EOA: accounts.eoa_partial_states(empty).schema}


def process_transaction_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add sender states of the valid rows; rows with malformed values go to the quarantine."""
    rows = batch.persist()
    try:
        write_batch(ingest.malformed_values(rows, "transactions"), f"{root}/{QUARANTINE}", batch_id)
        tx = ingest.ingest_transactions(rows)
        write_batch(accounts.eoa_partial_states(tx), f"{root}/{PARTIALS_EOA}", batch_id)
    finally:
        rows.unpersist()


def start_eoa_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str | None = None,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain partial per-sender states from raw transaction files: the
    ingest rules apply per batch (failed and repeated rows out, malformed ones
    to the quarantine)."""
    raw = _source(spark, source_dir, RAW_TRANSACTIONS)
    return _start(raw.dropDuplicates(["transaction_hash"]),
                  lambda df, bid: process_transaction_batch(df, bid, root), checkpoint or f"{root}/_checkpoints/eoa", "eoa_states",
                  available_now, processing_time)


def read_eoa_summary(spark: SparkSession, root: str) -> DataFrame:
    parts = read_partials(spark, root, PARTIALS_EOA)
    return accounts.merge_eoa_states(parts)


# --- raw log ingest -------------------------------------------------------


def process_raw_log_batch(batch: DataFrame, batch_id: int, root: str, transactions: str) -> None:
    """Store logs whose transaction has not failed, by the transaction files present when the batch runs."""
    failed = ingest.failed_hashes(raw_scan(batch.sparkSession, transactions, "transactions"))
    logs = to_logs(batch).join(failed, "transaction_hash", "left_anti").select(*ingest.LOG_COLS)
    write_batch(logs, f"{root}/{LOGS_TABLE}", batch_id)


def start_raw_log_ingest(spark: SparkSession, source_dir: str, root: str, raw_transactions: str,
                         checkpoint: str | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append arriving raw log files to the logs table, exactly once per log;
    logs of failed transactions are left out.  ``raw_transactions`` is the path of the
    transaction files, which every batch lists anew.  ``settle_failures`` takes out logs
    whose transactions turn out later to have failed."""
    raw = _source(spark, source_dir, RAW_LOGS)
    return _start(raw.dropDuplicates(["transaction_hash", "log_index"]),
                  lambda df, bid: process_raw_log_batch(df, bid, root, raw_transactions),
                  checkpoint or f"{root}/_checkpoints/raw_logs", "raw_log_ingest",
                  available_now, processing_time)


def read_logs_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the logs table as corrected since."""
    return visible_rows(spark, root, LOGS_TABLE, event_schemas(spark, None)[LOGS_TABLE]).drop("batch_id")


def _streams(spark: SparkSession, root: str) -> list[tuple[str, ...]]:
    """The tables of each event stream that has run under ``root`` before."""
    every = {LOGS_TABLE, *ALL_LOG_TABLES}
    found = [ALL_LOG_TABLES if name == "events" else tuple(name.split("-")) for name in list_dirs(spark, f"{root}/_checkpoints")]
    return [tables for tables in found if every.issuperset(tables)]


def catch_up(spark: SparkSession, source_dir: str, root: str, weth: bytes | None,
             tables: tuple[str, ...] = ALL_LOG_TABLES) -> int:
    """Bring the derived token tables up to date with the raw files.

    Tables first asked for together share one stream: its first run reads the history
    once for all of them, later ones handle only files that arrived since.  A table asked
    for later gets its whole history in a stream of its own.  Streams bring all their tables up
    to date, whichever were asked for.  Returns the number of micro-batches run."""
    streams = [s for s in _streams(spark, root) if not set(s).isdisjoint(tables)]
    new = tuple(t for t in tables if not any(t in s for s in streams))
    batches = 0
    for group in [*streams, new] if new else streams:
        query = run_event_stream(spark, source_dir, root, weth, tables=group)
        batches += len([p for p in query.recentProgress if p["numInputRows"] > 0])
    return batches
