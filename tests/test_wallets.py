"""Sandwiched trades, owners of deposit addresses, statements and daily worth against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from blockframe.operators import markets as market_ops
from blockframe.operators import statement as account_ops
from blockframe.plans import markets, statement, tokens
from tests import brute

TRADE = ("transaction_hash long, log_index long, block_number long, pool string, trader string, token_sold string, "
         "amount_sold string, amount_bought string, pool_gains int")


def sandwiched(trades):
    """Each victim with its attacker and their gain, by looking at all trades of its pool and block."""
    found = {}
    for v in trades:
        same = [t for t in trades if t[2:4] == v[2:4] and t[4] not in (v[4], None) and t[8] is not None]
        for f in sorted((t for t in same if t[1] < v[1] and t[8] == v[8]), key=lambda t: -t[1]):
            back = [t for t in same if t[1] > v[1] and t[8] == 1 - v[8] and t[4] == f[4]]
            if back and v[4] is not None:
                found[v[1]] = (f[4], str(int(min(back, key=lambda t: t[1])[7]) - int(f[6])))
                break
    return found


def test_sandwiched_trades(spark):
    rnd = random.Random(3)
    # One pool holds a third of the trades; some trades have no trader or no direction.
    trades = []
    for i in range(600):
        way = rnd.choice([0, 1, 0, 1, 0, 1, None])
        trades.append((i, i, i // 40, rnd.choice(["busy", "p", "q"]), rnd.choice(["a", "b", "c", "d", None]), None if way is None else f"t{way}",
                       *[None if way is None else str(rnd.choice([5, 1 << 200]) + rnd.randrange(99)) for _ in "sb"], way))
    got = market_ops.sandwich_attacks(spark.createDataFrame(trades, TRADE)).collect()
    want = sandwiched([t for t in trades if t[8] is not None])
    assert {r["log_index"]: (r["attacker"], r["gain"]) for r in got} == want and len(got) == len(want) > 50


def owners(pairs, exchanges, known):
    sends = defaultdict(set)
    for a, b in pairs:
        sends[a].add(b)
    deposits = {a for a, to in sends.items() if a not in known and to <= exchanges}
    used = {a: to & deposits for a, to in sends.items() if a not in known and to & deposits}
    group = {a: a for a in used}
    for a in used:
        for b in used:
            if used[a] & used[b] and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    members = defaultdict(list)
    for a, g in group.items():
        members[g].append(a)
    return {a: (min(members[g]), len(members[g]), len(used[a])) for a, g in group.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_statement_adds_up(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    rows = statement.account_statement(spark, root).collect()
    position = {r["transaction_hash"].hex(): r["transaction_index"]
                for table in ("transactions", "logs", "batch_logs", "native_transfers") for r in brute.rows(root, f"raw_{table}")}
    accounts = defaultdict(list)
    for r in rows:
        asset = "native" if r["kind"] == "fee" else r["kind"]
        accounts[r["address"], asset, r["contract"], r["id"]].append(r)
    last = {}
    for key, entries in accounts.items():
        total = 0
        # Within a transaction, fees come first and debits before credits.
        for r in sorted(entries, key=lambda r: (r["block_number"], position[r["transaction_hash"]], r["transaction_hash"],
                                                r["kind"] != "fee", r["item"], r["pair_index"], r["direction"] == "in")):
            total = brute.signed(total + int(r["change"]))
            assert r["balance"] == str(total)
        last[key] = str(total)
    assert {(k[2], k[0]): v for k, v in last.items() if k[1] == "erc20" and v != "0"} == brute.erc20_balances(root)
    fees = {r["transaction_hash"]: r["change"] for r in rows if r["kind"] == "fee"}
    assert fees == {r["transaction_hash"].hex(): str(-r["gas_used"] * r["gas_price"]) for r in brute.rows(root, "raw_transactions")}
    assert len({(r["address"], r["kind"], r["transaction_hash"], r["item"], r["pair_index"], r["direction"]) for r in rows}) == len(rows)


def test_statement_of_a_busy_account_in_address_order(spark, tmp_path):
    rnd = random.Random(5)
    time = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    values = [0, 1, 7, 1 << 200, (1 << 255) - 1, 1 << 255, (1 << 256) - 1]
    # Two thirds of the movements leave or reach one address.
    moved = [(i // 5, time, i % 5, b"%05d" % i, "erc20", b"t", None, 0, 0, *rnd.choice([(b"hub", other), (other, b"hub"), (other, b"x")]),
              rnd.choice(values).to_bytes(32, "big")) for i in range(900) for other in [b"%c" % rnd.randrange(97, 123)]]
    schema = ("block_number long, timestamp timestamp, transaction_index long, transaction_hash binary, kind string, contract binary, "
              "id binary, item long, pair_index int, `from` binary, `to` binary, value binary")

    def store(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = account_ops.account_statement(spark.createDataFrame(moved, schema), store).collect()
        assert spark.read.parquet(str(tmp_path / "statement-starts")).count() > 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, totals = [], defaultdict(int)
    for m in moved:
        for address, direction, sign in ((m[9], "out", -1), (m[10], "in", 1)):
            change = brute.signed(sign * int.from_bytes(m[11], "big"))
            totals[address] = brute.signed(totals[address] + change)
            want.append((address, m[3], direction, str(change), str(totals[address])))
    want.sort(key=lambda r: r[0])
    assert [(bytes(r["address"]), bytes(r["transaction_hash"]), r["direction"], r["change"], r["balance"]) for r in rows] == want


def worth_of(history, prices, decimals, weth):
    """Walk through the days with the balances and prices known so far."""
    last, changes, quotes = max(h[2] for h in history), defaultdict(dict), defaultdict(dict)
    for contract, address, day, balance in history:
        changes[day][address, contract] = int(balance)
    for contract, day, price in prices:
        quotes[day][contract] = price
    day, held, price, out = min(h[2] for h in history), {}, {}, {}
    while day <= last:
        held |= changes[day]
        price |= {c: p for c, p in quotes[day].items() if p is not None}
        for (address, contract), balance in held.items():
            n, priced, worth = out.get((address, day), (0, 0, 0.0))
            if balance > 0:
                each = 1 / 1e18 if contract == weth else price[contract] / 10 ** decimals[contract] if contract in price else None
                n, priced, worth = n + 1, priced + (each is not None), worth + balance * (each or 0)
            out[address, day] = n, priced, worth
        day += dt.timedelta(days=1)
    return out


def test_daily_worth(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    history = [tuple(r)[:3] + (r["balance"],) for r in tokens.erc20_balance_history(spark, root).collect()]
    prices = [(r["token"], r["date"], r["price"]) for r in markets.token_daily_prices(spark, root).collect()]
    decimals = {token: meta[2] for token, meta in brute.erc20_meta(root).items()}
    first = min(h[2] for h in history)
    want = worth_of(history, [(c, max(d, first), p) for c, d, p in sorted(prices, key=lambda p: p[1])], decimals, brute.weth_of(root).hex())
    got = {(r["address"], r["date"]): (r["tokens_held"], r["tokens_priced"], r["worth"]) for r in markets.wallet_daily_worth(spark, root).collect()}
    want = {k: v for k, v in want.items() if k[0] != "00" * 20}
    assert got.keys() == want.keys()
    for key, (held, priced, worth) in want.items():
        assert got[key][:2] == (held, priced) and got[key][2] == pytest.approx(worth, rel=1e-9)
