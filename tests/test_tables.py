"""Loading and table upkeep: incremental ranges, appends, refreshes, metadata."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockframe.operators import enrich
from blockframe.plans import accounts, enrichment, ingest
from blockframe.plans.inputs import ChainInputs
from blockframe.plans.storage import append_clustered, refresh_table
from blockframe.session import new_work_dir


def test_incremental_load_resumes_without_repeats(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = new_work_dir(spark, "load-test")
    blocks = ChainInputs(spark, root).raw("blocks")
    lo, hi = blocks.agg(F.min("block_number"), F.max("block_number")).collect()[0]
    mid = (lo + hi) // 2
    first = {r["dataset"]: r for r in ingest.raw_incremental_load(spark, root, target, head=mid + 100).collect()}
    assert first["blocks"]["from_block"] == 0 and first["blocks"]["to_block"] == mid
    again = ingest.raw_incremental_load(spark, root, target, head=mid + 100).collect()
    assert all(r["rows_loaded"] == 0 for r in again)
    later = {r["dataset"]: r for r in ingest.raw_incremental_load(spark, root, target, head=hi + 101).collect()}
    assert later["blocks"]["to_block"] == hi + 1 and later["blocks"]["rows_loaded"] > 0
    loaded = ingest.read_loaded(spark, f"{target}/transactions")
    assert loaded.count() == loaded.select("transaction_hash").distinct().count()
    assert loaded.count() == ChainInputs(spark, root).transactions().count()
    logs = ingest.read_loaded(spark, f"{target}/logs")
    assert logs.count() == logs.select("transaction_hash", "log_index").distinct().count()


def test_append_doubles_and_refresh_replaces(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 202407), (2, "b", 202408)], "k int, v string, month int")
    path = str(tmp_path / "appended")
    append_clustered(df, path, ["k"], partition_by=["month"])
    append_clustered(df, path, ["k"], partition_by=["month"])
    assert spark.read.parquet(path).count() == 4
    target = str(tmp_path / "report")
    refresh_table(spark.range(10).toDF("n"), target)
    refresh_table(spark.range(3).toDF("n"), target)
    assert sorted(r["n"] for r in spark.read.parquet(target).collect()) == [0, 1, 2]


def test_hot_contracts_table_holds_only_the_latest_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    tables = str(tmp_path / "reports")
    as_of = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
    big = accounts.hot_contracts(spark, root, limit=1000, as_of=as_of - dt.timedelta(days=2),
                                 table_root=tables).count()
    small = accounts.hot_contracts(spark, root, limit=50, as_of=as_of, table_root=tables)
    assert big > 50 and small.count() == 50


def test_metadata_is_fetched_once(spark, data_dir):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    path = new_work_dir(spark, "meta-test")
    first = enrichment.update_meta(spark, enrichment.erc20_meta_table, chain, path)
    second = enrichment.update_meta(spark, enrichment.erc20_meta_table, chain, path)
    assert first > 0 and second == 0
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("contract").distinct().count()


def test_chunked_backfill_merges_to_the_one_shot_rollups(spark, data_dir, tmp_path):
    from blockframe.operators import rollups

    chain = ChainInputs(spark, f"{data_dir}/odd")
    inputs = {"erc20_balances": chain.erc20_transfers(), "amm_v3_stats": chain.amm_v3_swaps(),
              "active_eoa_summary": chain.transactions()}
    lo, hi = chain.raw("logs").agg(F.min("block_number"), F.max("block_number")).collect()[0]
    for name, df in inputs.items():
        path = str(tmp_path / name)
        first = rollups.backfill_in_ranges(spark, df, name, path, lo, hi, step=(hi - lo) // 3 + 1)
        again = rollups.backfill_in_ranges(spark, df, name, path, lo, hi, step=(hi - lo) // 3 + 1)
        assert len(first) == 3 and again == []
        merged = rollups.merge(rollups.read_partials(spark, path), name)
        one_shot = rollups.merge(rollups.backfill_range(df, name, lo, hi), name)
        cols = [c for c in merged.columns if c != "number_of_unique_to"]
        assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, one_shot.select(*cols).collect()))


def test_backfill_fills_every_gap_once(spark, data_dir, tmp_path):
    from blockframe.operators import rollups

    none = ChainInputs(spark, f"{data_dir}/odd").erc20_transfers().limit(0)
    path = str(tmp_path / "balances")

    def fill(lo, hi, step):
        return rollups.backfill_in_ranges(spark, none, "erc20_balances", path, lo, hi, step)

    assert fill(1000, 1999, 500) == [(1000, 1499), (1500, 1999)]
    assert fill(3000, 3099, 100) == [(3000, 3099)]
    assert fill(0, 999, 600) == [(0, 599), (600, 999)]
    assert fill(500, 3499, 700) == [(2000, 2699), (2700, 2999), (3100, 3499)]
    assert fill(0, 3499, 100) == []


def test_chunks_without_commit_marker_are_not_read(spark, data_dir, tmp_path):
    from blockframe.operators import rollups

    df = ChainInputs(spark, f"{data_dir}/odd").erc20_transfers()
    path = str(tmp_path / "balances")
    lo, hi = df.agg(F.min("block_number"), F.max("block_number")).collect()[0]
    stopped = rollups.backfill_range(df, "erc20_balances", lo, hi - 1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    stopped.parquet(f"{path}/blocks_{lo:012d}_{hi - 1:012d}")
    assert rollups.backfill_in_ranges(spark, df, "erc20_balances", path, lo, hi, hi - lo + 1) == [(lo, hi)]
    expected = rollups.backfill_range(df, "erc20_balances", lo, hi).count()
    assert rollups.read_partials(spark, path).count() == expected > 0


class FalteringNode:
    """Answers a share of the calls; the answers are made up for the test."""

    def __init__(self, answers):
        self.answers = answers

    def try_many(self, requests):
        return [self.answers(address, selector) for address, selector in requests]


def test_unanswered_calls_alone_are_asked_again(spark, tmp_path):
    path = str(tmp_path / "answers")
    calls = spark.createDataFrame([(bytes([i]) * 20, f) for i in range(30) for f in ("name", "token0")] * 2, "address binary, function string")
    none = enrich.stored_answers(spark, path)
    assert none.count() == 0
    with pytest.raises(RuntimeError, match="20 of 60 calls unanswered"):
        enrich.store_answers(calls, path, FalteringNode(lambda a, s: OSError("down") if a[0] % 3 == 0 else None if a[0] % 3 == 1 else a), chunk=25)
    assert enrich.stored_answers(spark, path).count() == 40
    # A second run must not repeat the calls that have an answer, reverted ones included.
    assert enrich.store_answers(calls, path, FalteringNode(lambda a, s: s if a[0] % 3 == 0 else OSError("asked again"))) == 20
    got = {(r["address"][0], r["function"]): r["result"] and bytes(r["result"]) for r in enrich.stored_answers(spark, path).collect()}
    assert got == {(i, f): (enrich.SELECTORS[f], None, bytes([i]) * 20)[i % 3] for i in range(30) for f in ("name", "token0")}
    assert enrich.store_answers(calls, path, FalteringNode(lambda a, s: OSError("asked again"))) == 0
