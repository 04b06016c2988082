"""Streams over files that arrive in pieces equal the batch jobs."""

from pyspark.sql import functions as F

from blockframe.operators import amm, balances
from blockframe.plans.inputs import ChainInputs
from blockframe.sources.raw import raw_path
from blockframe.streaming import jobs


def _split_write(df, folder):
    median = int(df.approxQuantile("block_number", [0.5], 0.0)[0])
    df.where(F.col("block_number") <= median).write.parquet(f"{folder}/older")
    return lambda: df.where(F.col("block_number") > median).write.parquet(f"{folder}/newer")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_event_stream_catches_up_and_resumes(spark, data_dir, tmp_path):
    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    publish_newer = _split_write(chain.raw("logs"), source)
    tables = (jobs.PARTIALS_BALANCES, "erc20_transfers")
    jobs.catch_up(spark, source, root, chain.weth, tables)
    publish_newer()
    assert jobs.catch_up(spark, source, root, chain.weth, tables) >= 1
    assert jobs.catch_up(spark, source, root, chain.weth, tables) == 0
    # A table asked for only now still gets its whole history.
    jobs.catch_up(spark, source, root, chain.weth, (jobs.PARTIALS_V3_STATS,))
    transfers = chain.erc20_transfers()
    want = balances.erc20_balances(transfers).select("contract", "address", "balance")
    got = jobs.read_erc20_balances(spark, root).select("contract", "address", "balance")
    assert _rows(got) == _rows(want)
    assert _rows(jobs.read_amm_v3_stats(spark, root)) == _rows(amm.amm_v3_stats(chain.amm_v3_swaps()))
    stored = jobs.read_event_table(spark, root, "erc20_transfers", chain.weth)
    assert stored.count() == transfers.count()


def test_transaction_stream_equals_batch_summary(spark, data_dir, tmp_path):
    from blockframe.operators import accounts

    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    publish_newer = _split_write(chain.raw("transactions"), source)
    jobs.await_stream(jobs.start_eoa_stream(spark, source, root))
    publish_newer()
    jobs.await_stream(jobs.start_eoa_stream(spark, source, root))
    cols = ["eoa", "number_of_transactions", "total_value_transferred", "max_transaction_value",
            "min_transaction_value", "total_gas_used", "number_of_contracts_created"]
    got = jobs.read_eoa_summary(spark, root).select(*cols)
    want = accounts.active_eoa_summary(chain.transactions()).select(*cols)
    assert _rows(got) == _rows(want)


def test_raw_log_stream_equals_batch_ingest(spark, data_dir, tmp_path):
    from blockframe.operators import ingest

    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    publish_newer = _split_write(chain.raw("logs"), source)
    jobs.await_stream(jobs.start_raw_log_ingest(spark, source, root, raw_path(f"{data_dir}/odd", "transactions")))
    publish_newer()
    jobs.await_stream(jobs.start_raw_log_ingest(spark, source, root, raw_path(f"{data_dir}/odd", "transactions")))
    want = ingest.ingest_logs(chain.raw("logs"), chain.raw("transactions"))
    assert _rows(jobs.read_logs_table(spark, root)) == _rows(want)


def test_streams_share_a_root_and_drop_repeats(spark, data_dir, tmp_path):
    from blockframe.operators import ingest

    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root = str(tmp_path / "in"), str(tmp_path / "tables")
    _split_write(chain.raw("logs"), source)
    balances_only = (jobs.PARTIALS_BALANCES,)
    jobs.catch_up(spark, source, root, chain.weth, balances_only)
    chain.raw("logs").write.parquet(f"{source}/again")  # copies of the older half and the newer half
    jobs.catch_up(spark, source, root, chain.weth, balances_only)
    jobs.await_stream(jobs.start_raw_log_ingest(spark, source, root, raw_path(f"{data_dir}/odd", "transactions")))
    want = balances.erc20_balances(chain.erc20_transfers()).select("contract", "address", "balance")
    assert _rows(jobs.read_erc20_balances(spark, root).select("contract", "address", "balance")) == _rows(want)
    want = ingest.ingest_logs(chain.raw("logs"), chain.raw("transactions"))
    assert _rows(jobs.read_logs_table(spark, root)) == _rows(want)


def test_log_stream_sees_transactions_that_arrive_later(spark, data_dir, tmp_path):
    chain = ChainInputs(spark, f"{data_dir}/odd")
    source, root, transactions = (str(tmp_path / name) for name in ("in", "tables", "transactions"))
    publish_newer = _split_write(chain.raw("logs"), source)
    chain.raw("transactions").limit(0).write.parquet(f"{transactions}/none")
    query = jobs.start_raw_log_ingest(spark, source, root, f"{transactions}/*", available_now=False)
    try:
        query.processAllAvailable()
        before = jobs.read_logs_table(spark, root).count()
        # Made up: every transaction is said to have failed.
        chain.raw("transactions").withColumn("success", F.lit(False)).write.parquet(f"{transactions}/all")
        publish_newer()
        query.processAllAvailable()
    finally:
        query.stop()
    assert before == jobs.read_logs_table(spark, root).count() > 0
