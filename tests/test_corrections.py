"""Corrections of written tables end like tables built from the right rows at once."""

import pytest
from pyspark.sql import functions as F

from blockframe.operators import amm, balances, events
from blockframe.plans.inputs import ChainInputs, to_logs
from blockframe.sources.raw import dedup
from blockframe.streaming import jobs

TABLES = (jobs.LOGS_TABLE, *jobs.ALL_LOG_TABLES)


def _rows(df):
    return sorted(map(str, df.collect()))


def _assert_tables(spark, root, raw_logs, weth):
    """All tables under ``root`` hold what ``raw_logs`` give."""
    logs = to_logs(dedup(raw_logs, "logs")).cache()
    decoded = events.decode_all(logs, weth)
    assert _rows(jobs.read_logs_table(spark, root)) == _rows(logs)
    for name in ("erc20_transfers", "amm_v3_swaps", "erc721_transfers"):
        assert _rows(jobs.read_event_table(spark, root, name, weth)) == _rows(decoded[name]), name
    assert _rows(jobs.read_erc20_balances(spark, root)) == _rows(balances.erc20_balances(decoded["erc20_transfers"]))
    assert _rows(jobs.read_amm_v3_stats(spark, root)) == _rows(amm.amm_v3_stats(decoded["amm_v3_swaps"]))


def test_a_reloaded_range_leaves_nothing_of_the_old_rows(spark, data_dir, tmp_path, monkeypatch):
    chain = ChainInputs(spark, f"{data_dir}/odd")
    logs, source, root = chain.raw("logs").cache(), str(tmp_path / "in"), str(tmp_path / "tables")
    lo, hi = map(int, logs.approxQuantile("block_number", [0.3, 0.6], 0.0))
    inside = F.col("block_number").between(lo, hi)
    # Made-up faults: some logs are missing and others have sender and receiver exchanged.
    faulty = logs.where(inside & (F.col("log_index") % 2 == 0)).withColumns({"topic1": F.col("topic2"), "topic2": F.col("topic1")})
    logs.where(~inside).unionByName(faulty).write.parquet(f"{source}/first")
    jobs.catch_up(spark, source, root, chain.weth, TABLES)
    before = _rows(jobs.read_erc20_balances(spark, root))

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(jobs, "commit", stop)
        jobs.reload_blocks(spark, root, logs, lo, hi, chain.weth)
    assert _rows(jobs.read_erc20_balances(spark, root)) == before
    jobs.reload_blocks(spark, root, logs, lo, hi, chain.weth)
    _assert_tables(spark, root, logs, chain.weth)
    jobs.compact(spark, root, jobs.PARTIALS_BALANCES)
    jobs.reload_blocks(spark, root, logs, lo, hi, chain.weth)  # once more changes nothing
    _assert_tables(spark, root, logs, chain.weth)


def test_failures_count_whenever_they_arrive(spark, data_dir, tmp_path):
    chain = ChainInputs(spark, f"{data_dir}/odd")
    logs, transactions = chain.raw("logs").cache(), chain.raw("transactions").cache()
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    # Real failures have no logs, so some others are made to count as failed.
    failed = ~F.col("success") | (F.col("nonce") % 2 != 0)
    median = logs.approxQuantile("block_number", [0.5], 0.0)[0]
    early = F.col("block_number") <= median

    def arrive(name, rows):
        rows.write.parquet(f"{source}/{name}/{rows.count()}")
        if name == "logs":
            jobs.catch_up(spark, f"{source}/logs", root, chain.weth, TABLES)
        else:
            jobs.await_stream(jobs.start_failure_stream(spark, f"{source}/transactions", root, failed=failed))

    arrive("logs", logs.where(early))
    arrive("transactions", transactions.where(F.col("nonce") % 3 == 0))
    jobs.settle_failures(spark, root, chain.weth)
    arrive("logs", logs.where(~early))          # some of these have failed already
    arrive("transactions", transactions)        # repeats rows, and brings new ones
    jobs.settle_failures(spark, root, chain.weth)
    assert jobs.settle_failures(spark, root, chain.weth) is None
    left = logs.join(transactions.where(failed).select("transaction_hash"), "transaction_hash", "left_anti")
    _assert_tables(spark, root, left.select(logs.columns), chain.weth)


def test_history_is_read_once_for_all_tables(spark, data_dir, tmp_path):
    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    chain.raw("logs").repartition(1).write.parquet(source)
    assert jobs.catch_up(spark, source, root, chain.weth, ("erc20_transfers", jobs.PARTIALS_BALANCES)) == 1
    assert jobs.catch_up(spark, source, root, chain.weth) == 1  # the tables that are new
    assert jobs.catch_up(spark, source, root, chain.weth, TABLES[:3]) == 1
    _assert_tables(spark, root, chain.raw("logs"), chain.weth)
