"""Multi-chain runs with a stand-in node for view calls."""

import datetime as dt
from dataclasses import replace

import pytest

from blockframe.operators import enrich
from blockframe.plans import chains
from blockframe.session import new_work_dir


class StandInNode:
    """Answers view calls without a network; the answers are made up for the test."""

    def call_many(self, requests):
        out = []
        for addr, selector in requests:
            if selector == enrich.SELECTORS["decimals"]:
                out.append((6).to_bytes(32, "big"))
            elif selector in (enrich.SELECTORS["token0"], enrich.SELECTORS["token1"]):
                out.append(bytes(12) + addr)
            else:
                text = b"X" + addr[:2].hex().encode()
                out.append((32).to_bytes(32, "big") + len(text).to_bytes(32, "big") + text.ljust(32, b"\0"))
        return out


def test_two_chains_and_an_unreachable_one(spark, data_dir):
    out = new_work_dir(spark, "chains-test")
    cfgs = [
        chains.ChainConfig("alpha", f"{data_dir}/sf0.001", f"{out}/alpha", weth="label",
                           transport=StandInNode(), call_partitions=2),
        chains.ChainConfig("beta", f"{data_dir}/sf0.01", f"{out}/beta", weth="label"),
        chains.ChainConfig("gamma", f"{data_dir}/missing", f"{out}/gamma"),
    ]
    first = chains.run_chains(spark, cfgs).collect()
    steps = {(r["chain"], r["step"]): r for r in first}
    assert ("gamma", "skipped: raw data unreachable") in steps
    assert steps[("alpha", "load:blocks")]["rows"] > 0 and steps[("beta", "load:logs")]["rows"] > 0
    assert steps[("alpha", "derive:erc20_meta")]["rows"] > 0
    meta = spark.read.parquet(f"{out}/alpha/derived/erc20_meta")
    assert meta.where("decimals = 6").count() == meta.count()
    second = chains.run_chains(spark, cfgs[:2]).collect()
    assert all((r["rows"] or 0) == 0 for r in second if not r["step"].startswith("refresh"))


def test_a_group_added_later_gets_its_history_from_few_datasets(spark, data_dir):
    out = new_work_dir(spark, "chains-late")
    raw = f"{out}/raw-three"
    for name in ("blocks", "transactions", "logs"):
        spark.read.parquet(f"{data_dir}/sf0.001/raw_{name}.parquet").write.parquet(f"{raw}/raw_{name}.parquet")
    cfg = chains.ChainConfig("alpha", raw, f"{out}/alpha")
    chains.run_chains(spark, [cfg], groups=("amm",))
    assert not chains.path_exists(spark, f"{out}/alpha/derived/erc20_transfers")
    chains.run_chains(spark, [cfg], groups=("token",))
    late = chains.jobs.read_erc20_balances(spark, f"{out}/alpha/derived")
    whole = chains.ChainConfig("alpha", raw, f"{out}/whole")
    chains.run_chains(spark, [whole])
    once = chains.jobs.read_erc20_balances(spark, f"{out}/whole/derived")
    assert late.count() > 0 and late.exceptAll(once).count() == once.exceptAll(late).count() == 0


def _contents(spark, cfg):
    """Counts of all tables, and the rows of the rollups."""
    names = [*cfg.datasets, *chains.chain_tables(cfg)]
    counts = {n: chains.read_chain_table(spark, cfg, n).count() for n in names}
    merged = {n: sorted(map(str, chains.read_chain_table(spark, cfg, n).collect())) for n in ("erc20_balances", "amm_v3_stats")}
    return counts, merged


def test_runs_that_find_nothing_new_lose_no_blocks(spark, data_dir):
    """Datasets that arrive late, or not at all for a while, end like a single run."""
    out, whole = new_work_dir(spark, "chains-grow"), f"{data_dir}/odd"
    median = int(spark.read.parquet(f"{whole}/raw_blocks.parquet").approxQuantile("block_number", [0.5], 0.0)[0])
    for dataset in ("blocks", "transactions", "logs", "native_transfers", "contracts"):
        rows = spark.read.parquet(f"{whole}/raw_{dataset}.parquet")
        (rows if dataset == "blocks" else rows.limit(0)).write.parquet(f"{out}/blocks-only/raw_{dataset}.parquet")
    grown = chains.ChainConfig("grown", whole, f"{out}/grown", weth="label", as_of=dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc))
    for root, head in (("blocks-only", median), (None, median), (None, None)):
        cfg = replace(grown, raw_root=f"{out}/{root}" if root else whole, head=head, margin=0, weth=chains._weth(spark, grown))
        chains.run_chains(spark, [cfg])
    once = replace(grown, out_root=f"{out}/once")
    chains.run_chains(spark, [once])
    assert _contents(spark, grown) == _contents(spark, once)


def test_launcher_config():
    from blockframe.plans.launcher import load_config

    # Paths and node address are made up for the test; nothing is contacted.
    text = """
[output]
root = "/warehouse/"
[load]
safe_block_margin = 50
[chains.ethereum]
raw_root = "/x/eth"
head = 100
rpc_url = "http://node.invalid:8545"
groups = ["token"]
datasets = ["blocks", "logs"]
weth = "0x00ff"
report_days = 3
[chains.base]
raw_root = "/x/base"
"""
    cfgs, groups = load_config(text)
    eth, base = cfgs
    assert (eth.out_root, eth.head, eth.margin, groups["ethereum"]) == ("/warehouse/ethereum", 100, 50, ("token",))
    assert (eth.datasets, eth.weth, eth.report_days) == (("blocks", "logs"), b"\x00\xff", 3)
    assert (len(base.datasets), base.weth, base.report_days) == (5, "default", 7)
    assert eth.transport is not None and base.transport is None
    assert groups["base"] == ("token", "amm", "account")


def test_json_rpc_client_batches_and_maps_reverts(monkeypatch):
    import io
    import json
    import urllib.request

    sent = []

    class Reply(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        # Stands in for a node; the replies are made up for the test.
        body = json.loads(req.data)
        sent.append(len(body))
        answers = []
        for item in body:
            if item["params"][0]["data"] == "0x313ce567":
                answers.append({"jsonrpc": "2.0", "id": item["id"], "error": {"code": 3, "message": "revert"}})
            else:
                answers.append({"jsonrpc": "2.0", "id": item["id"], "result": "0x" + "00" * 31 + "12"})
        return Reply(json.dumps(answers).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    limited = json.dumps([{"id": 0, "error": {"code": -32005, "message": "limit exceeded"}}]).encode()
    client = enrich.JsonRpcTransport("http://node.invalid", chunk=2)
    reqs = [(bytes(20), enrich.SELECTORS[f]) for f in ("name", "decimals", "symbol")]
    out = client.call_many(reqs)
    assert sent == [2, 1]
    assert out == [bytes(31) + b"\x12", None, bytes(31) + b"\x12"]
    for reply in (limited, b"[]"):  # a busy node and a missing answer are no reverts
        monkeypatch.setattr(urllib.request, "urlopen", lambda req, timeout, reply=reply: Reply(reply))
        with pytest.raises(RuntimeError, match="node failed"):
            client.call_many(reqs[:1])
