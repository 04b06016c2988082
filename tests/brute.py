"""Brute-force versions of the jobs in plain Python, for checking results.

Everything here reads the Parquet files with pyarrow and computes with
Python integers, row by row, directly from the definitions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

M = 1 << 256
ZERO20 = bytes(20)
TRANSFER = bytes.fromhex("ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
DEPOSIT = bytes.fromhex("e1fffcc4923d04b559f4d29a8bfc6cda04eb5b0d3c460751c2402c5c5cc9109c")
WITHDRAWAL = bytes.fromhex("7fcf532c15f0a6db0bd6d0e038bea71d30d808c7d98cb3bf7268a95bf5081b65")
SINGLE = bytes.fromhex("c3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62")
V3_SWAP = bytes.fromhex("c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67")


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def dedup(rs, key):
    seen, out = set(), []
    for r in rs:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def num(b):
    return int.from_bytes(b, "big") if b else 0


def signed(v):
    v %= M
    return v - M if v >= M // 2 else v


def word(data, i):
    return num(data[32 * i:32 * i + 32])


def addr(topic):
    return topic[-20:] if topic is not None else None


def weth_of(root):
    labels = [r["address"] for r in rows(root, "address_labels") if r["label"] == "Wrapped Native Token"]
    return min(labels) if labels else None


def logs(root):
    return dedup(rows(root, "raw_logs"), ["transaction_hash", "log_index"])


def erc20_transfers(root):
    weth = weth_of(root)
    out = []
    for r in logs(root):
        t0, t1, t2, t3 = r["topic0"], r["topic1"], r["topic2"], r["topic3"]
        value = num(r["data"][-32:])
        if t0 == TRANSFER and t1 is not None and t2 is not None and t3 is None:
            out.append((r, r["address"], addr(t1), addr(t2), value))
        elif weth is not None and r["address"] == weth and t0 == DEPOSIT:
            out.append((r, r["address"], ZERO20, addr(t1) or ZERO20, value))
        elif weth is not None and r["address"] == weth and t0 == WITHDRAWAL:
            out.append((r, r["address"], addr(t1) or ZERO20, ZERO20, value))
    return out


def erc20_balances(root):
    net = defaultdict(int)
    for _, c, f, t, v in erc20_transfers(root):
        net[(c, f)] -= v
        net[(c, t)] += v
    return {(c.hex(), a.hex()): str(signed(n)) for (c, a), n in net.items() if n % M}


def amm_v3_stats(root):
    acc = {}
    for r in logs(root):
        if r["topic0"] != V3_SWAP:
            continue
        d = dt.datetime.fromtimestamp(r["timestamp"], dt.timezone.utc).date()
        k = (r["address"].hex(), d)
        a0, a1 = signed(word(r["data"], 0)), signed(word(r["data"], 1))
        c, v0, v1 = acc.get(k, (0, 0, 0))
        acc[k] = (c + 1, v0 + abs(a0), v1 + abs(a1))
    return {k: (c, str(v0), str(v1)) for k, (c, v0, v1) in acc.items()}


def valid_text(s):
    return s is not None and s != "" and s.isascii() and s.isdigit() and int(s) < M


def transactions(root):
    raw = rows(root, "raw_transactions")
    return [r for r in dedup(raw, ["transaction_hash"]) if r["success"] and valid_text(r["value_string"])]


def eoa_summary_exact(root):
    groups = defaultdict(list)
    for r in transactions(root):
        groups[r["from_address"]].append(r)
    out = {}
    for eoa, rs in groups.items():
        vals = [int(r["value_string"]) for r in rs]
        out[eoa.hex()] = dict(
            number_of_transactions=len(rs),
            first=min(r["timestamp"] for r in rs), last=max(r["timestamp"] for r in rs),
            total_gas_used=sum(r["gas_used"] for r in rs), total=str(sum(vals)),
            average=sum(vals) / len(rs), max=str(max(vals)), min=str(min(vals)),
            unique_to=len({r["to_address"] or ZERO20 for r in rs}),
            created=sum(1 for r in rs if r["contract_address"] is not None),
        )
    return out


AS_OF = int(dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc).timestamp())


def destination_activity(root, days=7, as_of=AS_OF):
    window = [r for r in transactions(root) if r["timestamp"] >= as_of - days * 86400]
    acc = defaultdict(lambda: [0, set()])
    for r in window:
        a = acc[r["to_address"]]
        a[0] += 1
        a[1].add(r["from_address"])
    return {(k.hex().upper() if k is not None else None): (n, len(s)) for k, (n, s) in acc.items()}


def native_transfer_net(root):
    blocks = {r["block_number"] for r in rows(root, "raw_blocks")}
    failed = {r["transaction_hash"] for r in rows(root, "raw_transactions") if not r["success"]}
    net = defaultdict(int)
    cnt = defaultdict(lambda: [0, 0])
    for r in dedup(rows(root, "raw_native_transfers"), ["transaction_hash", "transfer_index"]):
        if not valid_text(r["value_string"]) or int(r["value_string"]) == 0:
            continue
        if r["transaction_hash"] in failed or r["block_number"] not in blocks:
            continue
        v = int(r["value_string"])
        net[r["from_address"]] -= v
        net[r["to_address"]] += v
        cnt[r["to_address"]][0] += 1
        cnt[r["from_address"]][1] += 1
    return {a.hex(): (str(n), cnt[a][0], cnt[a][1]) for a, n in net.items() if n != 0}


def decode_string(res):
    if res is None or len(res) < 64 or num(res[:32]) != 32:
        return None
    n = num(res[32:64])
    if n > len(res) - 64:
        return None
    try:
        return res[64:64 + n].decode("utf-8")
    except UnicodeDecodeError:
        return None


def decode_uint8(res):
    if res is None or len(res) != 32 or any(res[:31]):
        return None
    return res[31]


def erc20_meta(root):
    contracts = {c for _, c, _, _, _ in erc20_transfers(root)}
    calls = defaultdict(list)
    for r in rows(root, "contract_calls"):
        calls[(r["address"], r["function"])].append(r["result"])

    def best(c, fn, dec):
        vals = [v for v in (dec(x) for x in calls.get((c, fn), [])) if v is not None]
        return min(vals) if vals else None

    return {c.hex(): (best(c, "name", decode_string), best(c, "symbol", decode_string),
                      best(c, "decimals", decode_uint8)) for c in contracts}


def decode_address(res):
    return res[12:].hex() if res is not None and len(res) == 32 and not any(res[:12]) else None


def _call_values(root, keys, functions, decode):
    found = defaultdict(list)
    for r in rows(root, "contract_calls"):
        value = decode(r["result"])
        if value is not None:
            found[r["address"], r["function"]].append(value)
    return {k.hex(): tuple(min(found[k, f], default=None) for f in functions) for k in keys}


def erc721_meta(root):
    keys = {r["address"] for r in logs(root) if r["topic0"] == TRANSFER and None not in (r["topic1"], r["topic2"], r["topic3"])}
    return _call_values(root, keys, ("name", "symbol"), decode_string)


def amm_v3_pools(root):
    return _call_values(root, {r["address"] for r in logs(root) if r["topic0"] == V3_SWAP}, ("token0", "token1"), decode_address)


def components(root):
    """Union-find over native and fungible transfer edges (zero address excluded)."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(x):
        parent.setdefault(x, x)

    blocks = {r["block_number"] for r in rows(root, "raw_blocks")}
    failed = {r["transaction_hash"] for r in rows(root, "raw_transactions") if not r["success"]}
    edges = []
    for r in dedup(rows(root, "raw_native_transfers"), ["transaction_hash", "transfer_index"]):
        if valid_text(r["value_string"]) and int(r["value_string"]) > 0 and \
                r["transaction_hash"] not in failed and r["block_number"] in blocks:
            edges.append((r["from_address"], r["to_address"]))
    edges += [(f, t) for _, _, f, t, _ in erc20_transfers(root)]
    for f, t in edges:
        if f == ZERO20 or t == ZERO20:
            continue
        add(f)
        add(t)
        a, b = find(f), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {x.hex(): (c.hex(), size[c]) for x, c in comp.items()}


V2_SWAP = bytes.fromhex("d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822")
PAIR_CREATED = bytes.fromhex("0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9")


def day(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()


def signed_balances(root):
    net = defaultdict(int)
    for _, c, f, t, v in erc20_transfers(root):
        net[(c, f)] -= v
        net[(c, t)] += v
    return {k: signed(n) for k, n in net.items() if n % M}


def top_holders(root, k=10):
    per = defaultdict(list)
    for (c, a), b in signed_balances(root).items():
        if b > 0:
            per[c].append((-b, a))
    out = {}
    for c, lst in per.items():
        for rank, (nb, a) in enumerate(sorted(lst)[:k], start=1):
            out[(c.hex(), rank)] = (a.hex(), str(-nb))
    return out


def holder_counts(root):
    counts = defaultdict(lambda: [0, 0, 0])
    for _, c, _, _, _ in erc20_transfers(root):
        counts[c][2] += 1
    for (c, _), b in signed_balances(root).items():
        counts[c][0 if b > 0 else 1] += 1
    return {c.hex(): tuple(v) for c, v in counts.items()}


def erc1155_balances(root):
    net = defaultdict(int)
    for r in logs(root):
        if r["topic0"] == SINGLE and r["topic1"] and r["topic2"] and r["topic3"]:
            key = (r["address"], word(r["data"], 0))
            v = word(r["data"], 1)
            net[key + (addr(r["topic2"]),)] -= v
            net[key + (addr(r["topic3"]),)] += v
    return {(c.hex(), str(i), a.hex()): str(signed(n)) for (c, i, a), n in net.items() if n % M}


def nft_owners(root):
    last, count = {}, defaultdict(int)
    for r in logs(root):
        if r["topic0"] == TRANSFER and r["topic1"] and r["topic2"] and r["topic3"]:
            k = (r["address"].hex(), str(num(r["topic3"])))
            count[k] += 1
            cand = (r["block_number"], r["log_index"], addr(r["topic2"]).hex())
            if k not in last or cand > last[k]:
                last[k] = cand
    return {k: (v[2], v[0], count[k]) for k, v in last.items()}


def amm_v2_stats(root):
    acc = {}
    for r in logs(root):
        if r["topic0"] != V2_SWAP:
            continue
        k = (r["address"].hex(), day(r["timestamp"]))
        d = r["data"]
        c, v0, v1 = acc.get(k, (0, 0, 0))
        acc[k] = (c + 1, v0 + word(d, 0) + word(d, 2), v1 + word(d, 1) + word(d, 3))
    return {k: (c, str(a), str(b)) for k, (c, a, b) in acc.items()}


def token_daily_transfers(root):
    acc = defaultdict(lambda: [0, set(), set(), 0])
    for r, c, f, t, v in erc20_transfers(root):
        a = acc[(c.hex(), day(r["timestamp"]))]
        a[0] += 1
        a[1].add(f)
        a[2].add(t)
        a[3] += v
    return {k: (a[0], len(a[1]), len(a[2]), str(a[3])) for k, a in acc.items()}


def weth_daily_net_supply(root):
    weth = weth_of(root)
    per = defaultdict(lambda: [0, 0])
    for r in logs(root):
        if weth is None or r["address"] != weth:
            continue
        if r["topic0"] == DEPOSIT:
            per[day(r["timestamp"])][0] += num(r["data"][-32:])
        elif r["topic0"] == WITHDRAWAL:
            per[day(r["timestamp"])][1] += num(r["data"][-32:])
    out, running = {}, 0
    for d in sorted(per):
        dep, wd = per[d]
        running += dep - wd
        out[d] = (str(dep), str(wd), str(dep - wd), str(running))
    return out


def deployer_lineage(root):
    first = {}
    for r in dedup(rows(root, "raw_contracts"), ["transaction_hash", "create_index"]):
        k = r["contract_address"]
        cand = (r["block_number"], r["create_index"], r["factory"], r["deployer"])
        if k not in first or cand < first[k]:
            first[k] = cand
    out = {}
    for c in first:
        node, depth = c, 0
        while first[node][2] in first and first[node][2] != node:
            node, depth = first[node][2], depth + 1
        out[c.hex()] = (node.hex(), depth, first[node][3].hex())
    return out


def hot_contracts(root, limit=100, days=7, as_of=AS_OF):
    window = [r for r in transactions(root) if r["timestamp"] >= as_of - days * 86400]
    act = defaultdict(lambda: [0, set()])
    dep = {}
    for r in window:
        act[r["to_address"]][0] += 1
        act[r["to_address"]][1].add(r["from_address"])
        if r["contract_address"] is not None:
            dep[r["contract_address"]] = min(dep.get(r["contract_address"], r["timestamp"]), r["timestamp"])
    labels = {(r["address"], r["label"], r["entity_id"]) for r in rows(root, "address_labels")}
    ents = rows(root, "entities")
    meta = {bytes.fromhex(k): v for k, v in erc20_meta(root).items()}
    out = []
    for a, (n, senders) in act.items():
        lab = [(lb, e) for (ad, lb, e) in labels if a is not None and ad == a] or [(None, None)]
        for lb, e in lab:
            names = [x["entity_name"] for x in ents if e is not None and x["entity_id"] == e] or [None]
            for en in names:
                m = meta.get(a) if a is not None else None
                out.append((a.hex().upper() if a is not None else "", en, lb,
                            dep.get(a) if a is not None else None, n, len(senders),
                            m is not None, (m[0] or "") if m is not None else ""))

    def key(r):
        def nf(x):
            return (0, "") if x is None else (1, x)
        return (-r[5], -r[4], r[0], nf(r[2]), nf(r[1]), nf(r[3]))

    return sorted(out, key=key)[:limit]


def v3_pool_hourly_prices(root):
    acc = {}
    for r in logs(root):
        if r["topic0"] != V3_SWAP:
            continue
        hour = r["timestamp"] - r["timestamp"] % 3600
        k = (r["address"].hex(), hour)
        d = r["data"]
        w4 = d[128:160].rjust(32, b"\0")
        t = int.from_bytes(w4[28:32], "big", signed=True)
        cand = (r["block_number"], r["log_index"], str(word(d, 2)), t)
        n, last, lo, hi = acc.get(k, (0, None, t, t))
        acc[k] = (n + 1, max(last, cand) if last else cand, min(lo, t), max(hi, t))
    return {k: (n, last[2], last[3], lo, hi) for k, (n, last, lo, hi) in acc.items()}


def nft_collection_daily(root):
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for r in logs(root):
        if r["topic0"] == TRANSFER and r["topic1"] and r["topic2"] and r["topic3"]:
            a = acc[(r["address"].hex(), day(r["timestamp"]))]
            a[0] += 1
            a[1] += addr(r["topic1"]) == ZERO20
            a[2] += addr(r["topic2"]) == ZERO20
            a[3].add(addr(r["topic2"]))
    return {k: (a[0], a[1], a[2], len(a[3])) for k, a in acc.items()}


def address_counterparties(root):
    acc = defaultdict(lambda: [0, set(), 0, set()])
    for _, _, f, t, _ in erc20_transfers(root):
        acc[f][0] += 1
        acc[f][1].add(t)
        acc[t][2] += 1
        acc[t][3].add(f)
    return {a.hex(): (x[0], len(x[1]), x[2], len(x[3])) for a, x in acc.items()}
