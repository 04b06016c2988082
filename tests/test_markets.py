"""Trades, reserves, approvals, histories and cohorts against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from blockframe.plans import accounts, enrichment, ingest, markets, tokens
from blockframe.session import new_work_dir
from blockframe.streaming import jobs
from tests import brute

BATCH = bytes.fromhex("4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb")
APPROVAL = bytes.fromhex("8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925")
SYNC = bytes.fromhex("1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1")
V2_SWAP = bytes.fromhex("d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822")
CREATED = bytes.fromhex("0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def order(r):
    return r["block_number"], r["log_index"], r["transaction_hash"]


def hexed(b):
    return b.hex() if b is not None else None


def pools(root):
    created = sorted((r for r in brute.logs(root) if r["topic0"] == CREATED), key=order)
    return {r["data"][12:32].ljust(20, b"\0"): [brute.addr(r[t]) or bytes(20) for t in ("topic1", "topic2")] for r in created}


def test_open_approvals(spark, root):
    last = {}
    for r in sorted(brute.logs(root), key=order):
        if r["topic0"] == APPROVAL and r["topic1"] and r["topic2"] and r["topic3"] is None:
            last[r["address"].hex(), r["topic1"][-20:].hex(), r["topic2"][-20:].hex()] = brute.num(r["data"][-32:])
    got = {(r["contract"], r["owner"], r["spender"]): (r["amount"], r["unlimited"])
           for r in tokens.open_token_approvals(spark, root).collect()}
    assert got == {k: (str(v), v == brute.M - 1) for k, v in last.items() if v}


def test_pool_reserves(spark, root):
    last = {r["address"]: r for r in sorted(brute.logs(root), key=order) if r["topic0"] == SYNC}
    known = pools(root)
    got = {r["pool"]: (r["token0"], r["token1"], r["reserve0"], r["reserve1"], r["block_number"])
           for r in markets.v2_pool_reserves(spark, root).collect()}
    assert got == {p.hex(): (*map(hexed, known.get(p, (None, None))), str(brute.word(r["data"], 0)),
                             str(brute.word(r["data"], 1)), r["block_number"]) for p, r in last.items()}


def test_batch_transfers(spark, root):
    want = {}
    both = brute.rows(root, "raw_logs") + brute.rows(root, "raw_batch_logs")
    for r in both:
        data = r["data"]
        if r["topic0"] != BATCH or None in (r["topic1"], r["topic2"], r["topic3"]) or len(data) < 64:
            continue
        arrays = []
        for at in (brute.word(data, 0), brute.word(data, 1)):
            n = brute.num(data[at:at + 32]) if at + 32 <= len(data) else None
            if n is not None and at + 32 + 32 * n <= len(data):
                arrays.append([brute.num(data[at + 32 + 32 * i:at + 64 + 32 * i]) for i in range(n)])
        if len(arrays) == 2 and len(arrays[0]) == len(arrays[1]):
            for i, (a, b) in enumerate(zip(*arrays)):
                want[r["transaction_hash"].hex(), r["log_index"], i] = (str(a), str(b))
    rows = tokens.erc1155_batch_transfers(spark, root).collect()
    assert len(rows) == len(want) > 0
    assert {(r["transaction_hash"], r["log_index"], r["pair_index"]): (r["id"], r["value"]) for r in rows} == want


def test_trades(spark, root):
    trader = {r["transaction_hash"]: r["from_address"].hex() for r in brute.rows(root, "raw_transactions")}
    v2 = pools(root)
    v3 = {r["pool"]: (r["token0"], r["token1"]) for r in enrichment.amm_v3_pools(spark, root).collect()}
    want = {}
    for r in brute.logs(root):
        w = [brute.word(r["data"], i) for i in range(4)]
        if r["topic0"] == V2_SWAP:
            gains, known = (w[0] - w[2], w[1] - w[3]), [*map(hexed, v2.get(r["address"], (None, None)))]
        elif r["topic0"] == brute.V3_SWAP:
            gains, known = (brute.signed(w[0]), brute.signed(w[1])), v3.get(r["address"].hex(), (None, None))
        else:
            continue
        trade = (None,) * 4
        if min(gains) < 0 < max(gains):
            sold = gains.index(max(gains))
            trade = known[sold], str(gains[sold]), known[1 - sold], str(-gains[1 - sold])
        want[r["transaction_hash"].hex(), r["log_index"]] = (trader.get(r["transaction_hash"]), *trade)
    got = {(r["transaction_hash"], r["log_index"]): (r["trader"], r["token_sold"], r["amount_sold"], r["token_bought"],
                                                     r["amount_bought"]) for r in markets.dex_trades(spark, root).collect()}
    assert got == want


def test_history_ends_at_the_balance(spark, root):
    history = defaultdict(list)
    for r in tokens.erc20_balance_history(spark, root).collect():
        history[r["contract"], r["address"]].append((r["date"], int(r["change"]), int(r["balance"])))
    last = {}
    for key, days in history.items():
        before = 0
        for _, change, balance in sorted(days):
            assert (before + change - balance) % brute.M == 0
            before = balance
        last[key] = str(before)
    assert {k: v for k, v in last.items() if v != "0"} == brute.erc20_balances(root)


def test_retention(spark, root):
    weeks = defaultdict(set)
    for r in brute.transactions(root):
        day = dt.datetime.fromtimestamp(r["timestamp"], dt.timezone.utc).date()
        weeks[r["from_address"]].add(day - dt.timedelta(days=day.weekday()))
    want, size = defaultdict(int), defaultdict(int)
    for active in weeks.values():
        size[min(active)] += 1
        for week in active:
            want[min(active), (week - min(active)).days // 7] += 1
    got = {(r["cohort_week"], r["weeks_later"]): (r["senders"], r["cohort_size"], r["share"])
           for r in accounts.sender_retention(spark, root).collect()}
    assert got == {k: (n, size[k[0]], n / size[k[0]]) for k, n in want.items()}


def test_incomplete_blocks(spark, root):
    tx, logs, last, seen = defaultdict(set), defaultdict(set), defaultdict(lambda: -1), set()
    for table in ("transactions", "logs", "native_transfers", "contracts", "blocks"):
        for r in brute.rows(root, f"raw_{table}"):
            seen.add(r["block_number"])
            last[r["block_number"]] = max(last[r["block_number"]], r.get("transaction_index", -1))
            if table == "transactions":
                tx[r["block_number"]].add(r["transaction_index"])
            if table == "logs":
                logs[r["block_number"]].add(r["log_index"])
    headers = {r["block_number"] for r in brute.rows(root, "raw_blocks")}
    want = {(b, b not in headers, last[b] + 1 - len(tx[b]), max(logs[b], default=-1) + 1 - len(logs[b])) for b in seen}
    assert {tuple(r) for r in ingest.incomplete_blocks(spark, root).collect()} == {w for w in want if any(w[1:])}


def test_load_sets_malformed_values_aside(spark, data_dir):
    target = new_work_dir(spark, "quarantine-test")
    ingest.raw_incremental_load(spark, f"{data_dir}/odd", target)
    got = [ingest.read_loaded(spark, f"{target}/{ingest.QUARANTINE}/{d}") for d in ("transactions", "native_transfers")]
    found = {(r["dataset"], r["transaction_hash"].hex(), r["transfer_index"], r["value_string"])
             for df in got for r in df.collect()}
    assert found == {tuple(r) for r in ingest.value_quarantine(spark, f"{data_dir}/odd").collect()} and found


def test_snapshots_change_no_result(spark):
    root, table = new_work_dir(spark, "snapshots"), jobs.PARTIALS_BALANCES
    schema = jobs.partial_schemas(spark)[table]

    def batch(n, address, value):
        row = (b"c", address, value, *[0] * 15)
        jobs.write_batch(spark.createDataFrame([row], schema), f"{root}/{table}", n)

    def balances():
        return {bytes(r["address"]): r["balance"] for r in jobs.read_erc20_balances(spark, root).collect()}

    assert jobs.compact(spark, root, table) is None and balances() == {}
    batch(0, b"x", 5)
    batch(1, b"x", 7)
    assert jobs.compact(spark, root, table) == 1 and jobs.compact(spark, root, table) is None
    assert jobs.read_partials(spark, root, table).count() == 1
    batch(2, b"y", 1)
    # A snapshot that was cut off has no commit marker and does not count.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/{table}{jobs.SNAPSHOTS}/through=2")
    assert balances() == {b"x": "12", b"y": "1"}
    assert jobs.compact(spark, root, table) == 2 and balances() == {b"x": "12", b"y": "1"}
