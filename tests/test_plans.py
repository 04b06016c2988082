"""Shapes of the physical plans that matter at scale."""

import datetime as dt
import re

from pyspark.sql import functions as F

from blockframe.operators import accounts, balances, chain as chain_ops, events, markets
from blockframe.plans.inputs import ChainInputs


def _plan(df):
    df.collect()  # adaptive plans show their final form after a run
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, data_dir):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    df = balances.balance_partials(chain.erc20_transfers())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(topic0", plan)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "chain_id" not in columns


def test_balances_shuffle_once_over_a_distinct_logs_table(spark, data_dir, tmp_path):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    path = str(tmp_path / "logs")
    chain.logs_of().write.parquet(path)
    logs = spark.read.parquet(path)
    plan = _plan(balances.balance_partials(events.erc20_transfers(logs, chain.weth)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert {e.split(",")[0].split("#")[0] for e in exchanges} == {"contract"}
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_is_cut_before_the_shuffle(spark, data_dir):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    plan = _plan(balances.erc20_top_holders(balances.signed_balances(chain.erc20_transfers()), 10))
    assert "WindowGroupLimit" in plan
    plan = _plan(chain_ops.top_gas_consumers(chain.transactions(), 10))
    assert "WindowGroupLimit" in plan


def test_a_page_is_not_gathered_in_one_task(spark):
    rows = spark.range(0, 4000, numPartitions=8).select(
        F.floor(F.col("id") / 10).alias("block_number"), F.timestamp_seconds("id").alias("timestamp"),
        F.col("id").cast("string").cast("binary").alias("transaction_hash"), (F.col("id") % 10).alias("transaction_index"))
    page = accounts.transactions_page(rows, 2995)
    assert not re.search("SinglePartition|TakeOrdered|GlobalLimit", _plan(page)) and page.count() == 2995


def test_daily_worth_is_summed_after_its_shuffle(spark):
    day = dt.date(2024, 7, 1)
    history = spark.createDataFrame([(b"t", b"a", day, "5"), (b"u", b"a", day, "-1")], "contract binary, address binary, date date, balance string")
    prices = spark.createDataFrame([(b"t", day, 2.0)], "contract binary, date date, price double")
    decimals = spark.createDataFrame([(b"t", 0)], "contract binary, decimals int")
    worth = markets.wallet_daily_worth(history, prices, decimals, None)
    assert re.search(r"hashpartitioning\(address#\d+, date#\d+, \d+\), REPARTITION_BY_COL", _plan(worth))
    assert [tuple(r)[1:] for r in worth.collect()] == [(day, 1, 1, 10.0)]


def test_distinct_senders_count_in_two_steps(spark, data_dir):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    plan = _plan(accounts.destination_activity(chain.transactions()))
    keys = [e.split(", ") for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]
    names = [[k.split("#")[0] for k in ks[:-1]] for ks in keys]
    assert ["to_address", "from_address"] in names and ["address"] in names


def test_sums_stay_in_whole_stage_codegen(spark, data_dir):
    chain = ChainInputs(spark, f"{data_dir}/sf0.01")
    df = balances.balance_partials(chain.erc20_transfers()).select(F.sum("s0"))
    plan = _plan(df)
    assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().treeString() or "*(" in plan
