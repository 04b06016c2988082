"""Hand-built rows covering the odd cases of decoding, sums and windows.

Addresses, hashes and amounts here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from blockframe.functions import evm
from blockframe.functions.u256 import render_u256
from blockframe.operators import accounts, amm, balances, events, ingest
from blockframe.operators.enrich import decode_call_results
from blockframe.plans.inputs import to_logs
from blockframe.schemas import RAW_LOGS
from blockframe.streaming import jobs

A = bytes.fromhex("aa" * 20)
B = bytes.fromhex("bb" * 20)
C = bytes.fromhex("cc" * 20)
TOKEN = bytes.fromhex("11" * 20)
WETH = bytes.fromhex("22" * 20)
Z = bytes(20)
DAY = 1720000000 - 1720000000 % 86400  # a UTC midnight


def topic(a):
    return bytes(12) + a


def w(v):
    return (v % (1 << 256)).to_bytes(32, "big")


def log(i, address, t0, t1=None, t2=None, t3=None, data=b"", block=1, ts=DAY + 100):
    return (block, ts, bytes([i]) * 32, 0, i, address, t0, t1, t2, t3, data, 1)


def logs_df(spark, rows):
    return to_logs(spark.createDataFrame(rows, RAW_LOGS))


def balances_of(spark, rows, weth=None):
    out = balances.erc20_balances(events.erc20_transfers(logs_df(spark, rows), weth))
    return {(r["contract"], r["address"]): r["balance"] for r in out.collect()}


def test_transfer_topic_count_decides_the_standard(spark):
    rows = [
        log(1, TOKEN, evm.TRANSFER, topic(A), topic(B), None, bytes.fromhex("0de0b6b3a7640000")),
        log(2, TOKEN, evm.TRANSFER, topic(A), topic(B), b"\xff" * 32, b""),
        log(3, TOKEN, evm.TRANSFER),
        log(4, TOKEN, None, topic(A), topic(B)),
    ]
    df = logs_df(spark, rows)
    e20 = render_u256(events.erc20_transfers(df, None), "value").collect()
    e721 = render_u256(events.erc721_transfers(df), "tokenId").collect()
    assert [(r["log_index"], r["value"]) for r in e20] == [(1, str(10**18))]
    assert [(r["log_index"], r["tokenId"]) for r in e721] == [(2, str((1 << 256) - 1))]


def test_short_and_long_data_words(spark):
    rows = [log(1, TOKEN, evm.TRANSFER, topic(A), topic(B), None, b""),
            log(2, TOKEN, evm.TRANSFER, topic(A), topic(B), None, b"\x01"),
            log(3, TOKEN, evm.TRANSFER, topic(A), topic(B), None, w(1) + w(2))]
    got = render_u256(events.erc20_transfers(logs_df(spark, rows), None), "value").collect()
    assert sorted((r["log_index"], r["value"]) for r in got) == [(1, "0"), (2, "1"), (3, "2")]


def test_wrapped_token_mints_and_burns(spark):
    rows = [log(1, WETH, evm.DEPOSIT, topic(A), data=w(5)),
            log(2, WETH, evm.WITHDRAWAL, topic(A), data=w(2)),
            log(3, TOKEN, evm.DEPOSIT, topic(A), data=w(9))]
    assert balances_of(spark, rows, WETH) == {(WETH, A): "3", (WETH, Z): "-3"}
    assert balances_of(spark, rows, None) == {}


def test_round_trips_and_self_transfers_leave_no_balance(spark):
    rows = [log(1, TOKEN, evm.TRANSFER, topic(A), topic(B), None, w(7)),
            log(2, TOKEN, evm.TRANSFER, topic(B), topic(A), None, w(7)),
            log(3, TOKEN, evm.TRANSFER, topic(A), topic(A), None, w(7))]
    assert balances_of(spark, rows) == {}


def test_wrap_around_and_carries(spark):
    rows = [log(1, TOKEN, evm.TRANSFER, topic(A), topic(B), None, w((1 << 256) - 1)),
            log(2, TOKEN, evm.TRANSFER, topic(C), topic(A), None, w((1 << 32) - 1)),
            log(3, TOKEN, evm.TRANSFER, topic(C), topic(A), None, w(1))]
    got = balances_of(spark, rows)
    assert got[(TOKEN, B)] == "-1"
    assert got[(TOKEN, A)] == str(1 + (1 << 32))
    assert got[(TOKEN, C)] == str(-(1 << 32))


def test_v2_swap_with_missing_topic_and_one_word(spark):
    rows = [log(1, TOKEN, evm.V2_SWAP, None, topic(B), data=w(5))]
    out = events.amm_v2_swaps(logs_df(spark, rows))
    for c in ["amount0In", "amount1In", "amount0Out", "amount1Out"]:
        out = render_u256(out, c)
    r = out.collect()[0]
    assert r["sender"] == Z and r["recipient"] == B
    assert (r["amount0In"], r["amount1In"], r["amount0Out"], r["amount1Out"]) == ("5", "0", "0", "0")


def test_v3_swap_tick_and_liquidity(spark):
    data = w(-5) + w(3) + w(1 << 96) + w((1 << 128) - 1) + bytes.fromhex("00" * 28 + "fff27618")
    out = events.amm_v3_swaps(logs_df(spark, [log(1, TOKEN, evm.V3_SWAP, topic(A), topic(B), data=data)]))
    out = render_u256(render_u256(render_u256(out, "amount0", signed=True), "amount1", signed=True), "liquidity")
    r = out.collect()[0]
    assert (r["amount0"], r["amount1"], r["liquidity"], r["tick"]) == ("-5", "3", str((1 << 128) - 1), -887272)


def test_daily_pool_stats_split_at_utc_midnight(spark):
    rows = [log(1, TOKEN, evm.V3_SWAP, topic(A), topic(B), data=w(-5) + w(0), ts=DAY + 10),
            log(2, TOKEN, evm.V3_SWAP, topic(A), topic(B), data=w(3) + w(0), ts=DAY + 86399),
            log(3, TOKEN, evm.V3_SWAP, topic(A), topic(B), data=w(4) + w(-(1 << 255)), ts=DAY + 86400)]
    out = amm.amm_v3_stats(events.amm_v3_swaps(logs_df(spark, rows))).orderBy("date").collect()
    assert [(r["swap_count"], r["volume0"], r["volume1"]) for r in out] == [
        (2, "8", "0"), (1, "4", str(1 << 255))]


def test_block_range_choice(spark):
    def rng(loaded):
        df = spark.createDataFrame([(b,) for b in loaded], "block_number bigint")
        return [tuple(r) for r in ingest.block_range(df, 1000, 100).collect()]

    assert rng([]) == [(0, 900)]
    assert rng([0]) == [(1, 900)]
    assert rng([5, 898]) == [(899, 900)]
    assert rng([899]) == []


def test_failed_calls_decode_to_null(spark):
    name = w(32) + w(4) + b"Coin".ljust(32, b"\0")
    rows = [(TOKEN, "name", None), (TOKEN, "symbol", name), (TOKEN, "decimals", w(300)),
            (A, "decimals", w(6)), (A, "name", b"Fixed32ByteName".ljust(32, b"\0")),
            (B, "token0", bytes(12) + C), (B, "token1", w(1 << 200)),
            (C, "name", w(32) + w(2) + b"\xff\xfe".ljust(32, b"\0"))]
    got = {(r["address"], r["function"]): (r["text_value"], r["int_value"], r["address_value"])
           for r in decode_call_results(spark.createDataFrame(rows, "address binary, function string, result binary")).collect()}
    assert got[(TOKEN, "name")] == (None, None, None)
    assert got[(TOKEN, "symbol")] == ("Coin", None, None)
    assert got[(TOKEN, "decimals")] == (None, None, None)
    assert got[(A, "decimals")] == (None, 6, None)
    assert got[(A, "name")] == (None, None, None)
    assert got[(B, "token0")] == (None, None, C)
    assert got[(B, "token1")] == (None, None, None)
    assert got[(C, "name")] == (None, None, None)


def test_scaled_amounts(spark):
    rows = [("1500000", 6), ("-1500000", 6), ("5", 3), ("0", 18), ("120", 0), ("7", None), ("-100", 2)]
    df = spark.createDataFrame(rows, "balance string, decimals smallint")
    got = [r[0] for r in df.select(balances.scale_amount(F.col("balance"), F.col("decimals"))).collect()]
    assert got == ["1.5", "-1.5", "0.005", "0", "120", None, "-1"]


def test_trailing_window_is_inclusive(spark):
    as_of = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
    start = as_of - dt.timedelta(days=7)
    df = spark.createDataFrame([(start,), (start - dt.timedelta(seconds=1),), (as_of + dt.timedelta(days=1),)],
                               "timestamp timestamp")
    assert accounts.trailing_days(df, 7, as_of).count() == 2


def test_sender_average_is_not_a_mean_of_means(spark):
    def tx(v, h):
        return (A, B, None, w(v), 21000, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), bytes([h]) * 32)

    schema = "from_address binary, to_address binary, contract_address binary, value binary, " \
             "gas_used bigint, timestamp timestamp, transaction_hash binary"
    first = accounts.eoa_partial_states(spark.createDataFrame([tx(1, 1), tx(2, 2)], schema))
    second = accounts.eoa_partial_states(spark.createDataFrame([tx(9, 3)], schema))
    r = accounts.merge_eoa_states(first.unionByName(second)).collect()[0]
    assert r["average_transaction_value"] == 4.0
    assert r["total_value_transferred"] == "12" and r["number_of_unique_to"] == 1


def test_creation_counts_as_zero_destination(spark):
    schema = "from_address binary, to_address binary, contract_address binary, value binary, " \
             "gas_used bigint, timestamp timestamp, transaction_hash binary"
    t = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(A, None, C, w(0), 1, t, b"\x01" * 32), (A, Z, None, w(0), 1, t, b"\x02" * 32)]
    r = accounts.active_eoa_summary(spark.createDataFrame(rows, schema), exact=True).collect()[0]
    assert (r["number_of_unique_to"], r["number_of_contracts_created"]) == (1, 1)


def test_replayed_micro_batch_counts_once(spark, tmp_path):
    rows = [log(1, TOKEN, evm.TRANSFER, topic(A), topic(B), None, w(7)),
            log(2, TOKEN, evm.TRANSFER, topic(B), topic(C), None, w(2))]
    batch = spark.createDataFrame(rows, RAW_LOGS)
    root = str(tmp_path / "tables")
    jobs.process_log_batch(batch, 0, root, None)
    jobs.process_log_batch(batch, 0, root, None)
    late = spark.createDataFrame([log(3, TOKEN, evm.TRANSFER, topic(C), topic(A), None, w(1), block=0)], RAW_LOGS)
    jobs.process_log_batch(late, 1, root, None)
    got = {(r["contract"], r["address"]): r["balance"] for r in jobs.read_erc20_balances(spark, root).collect()}
    assert got == {(TOKEN, A): "-6", (TOKEN, B): "5", (TOKEN, C): "1"}


def test_pages_by_offset_and_by_cursor_agree(spark):
    schema = "block_number bigint, timestamp timestamp, transaction_hash binary, transaction_index bigint"
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(b, t0 + dt.timedelta(seconds=12 * b), bytes([h]) * 32, i)
            for b in range(5) for h, i in ((3, 0), (1, 1), (2, 2))]
    df = spark.createDataFrame(rows, schema)
    by_offset = [accounts.transactions_page(df, 4, off).collect() for off in (0, 4, 8, 12, 16)]
    pages, after = [], None
    for _ in range(4):
        page = accounts.transactions_page(df, 4, after=after).collect()
        pages.append(page)
        last = page[-1]
        after = (last["block_number"], last["timestamp"], last["transaction_hash"], last["transaction_index"])
    flat = [tuple(r) for p in by_offset for r in p]
    assert flat == [tuple(r) for p in pages for r in p]
    assert len(flat) == 15 and len(set(flat)) == 15
    index = {r["block_number"]: (r["before"], r["in_block"]) for r in accounts.page_index(df, group=2).collect()}
    assert index == {b: (3 * b, 3) for b in range(5)}
    assert accounts.transactions_page(df, 4, 99).count() == 0
    unnumbered = df.limit(3).withColumn("block_number", F.lit(None).cast("bigint")).unionByName(df)
    pages = [accounts.transactions_page(unnumbered, 5, off).collect() for off in (0, 5, 10, 15)]
    assert [len(p) for p in pages] == [5, 5, 5, 3]
    assert [r["block_number"] for p in pages for r in p] == [None] * 3 + [b for b in range(5) for _ in range(3)]


def test_days_and_hours_do_not_follow_the_session_zone(spark):
    rows = [log(1, TOKEN, evm.V3_SWAP, topic(A), topic(B), data=w(1) + w(1), ts=DAY + 86400 - 1800)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        swaps = events.amm_v3_swaps(logs_df(spark, rows))
        stat = amm.amm_v3_stats(swaps).collect()[0]
        hour = amm.v3_pool_hourly_prices(swaps).select(F.unix_seconds("hour").alias("h")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert stat["date"] == dt.datetime.fromtimestamp(DAY, dt.timezone.utc).date()
    assert hour["h"] == DAY + 86400 - 3600
