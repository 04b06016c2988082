"""Command-line runs of several chains from a TOML file.

    python -m blockframe chains.toml

Example file::

    [output]
    root = "s3://warehouse/chains"      # one folder per chain below it

    [load]
    safe_block_margin = 100

    [chains.ethereum]
    raw_root = "s3://extracts/ethereum"
    head = 20500000                     # latest block; omit for final extracts
    rpc_url = "http://node:8545"        # optional: fetch view calls from a node
    groups = ["token", "amm", "account"]
    datasets = ["blocks", "transactions", "logs"]               # by default all
    weth = "0xc02aaa39b223fe8d0a0e5c4f27ead9083c756cc2"         # wrapped native token
    report_days = 7

    [chains.base]
    raw_root = "s3://extracts/base"

The Spark session comes from the launcher (``spark-submit``) and its
settings; ``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import sys
import tomllib

from blockframe.operators.enrich import JsonRpcTransport
from blockframe.plans.chains import GROUPS, ChainConfig, run_chain
from blockframe.schemas import LOAD_ORDER
from blockframe.session import build_session


def load_config(text: str) -> tuple[list[ChainConfig], dict[str, tuple[str, ...]]]:
    """Chain configurations and the groups to build for each chain."""
    conf = tomllib.loads(text)
    out_root = conf.get("output", {}).get("root")
    if not out_root:
        raise ValueError("[output] root is required")
    margin = int(conf.get("load", {}).get("safe_block_margin", 100))
    chains, groups = [], {}
    for name, c in conf.get("chains", {}).items():
        if "raw_root" not in c:
            raise ValueError(f"chain {name!r} needs raw_root")
        url, weth = c.get("rpc_url"), c.get("weth")
        chains.append(ChainConfig(
            name=name, raw_root=c["raw_root"], out_root=f"{out_root.rstrip('/')}/{name}",
            head=c.get("head"), margin=int(c.get("safe_block_margin", margin)),
            datasets=tuple(c.get("datasets", LOAD_ORDER)), report_days=int(c.get("report_days", 7)),
            weth=bytes.fromhex(weth.removeprefix("0x")) if weth else "default",
            transport=JsonRpcTransport(url) if url else None,
        ))
        groups[name] = tuple(c.get("groups", GROUPS))
    return chains, groups


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        print("usage: python -m blockframe <chains.toml>", file=sys.stderr)
        return 2
    with open(argv[0], encoding="utf-8") as fh:
        chains, groups = load_config(fh.read())
    spark = build_session(app="blockframe-chains")
    from blockframe.plans.chains import RUN_REPORT
    from blockframe.session import path_exists
    from blockframe.sources.raw import raw_path

    rows = []
    for cfg in chains:
        if not path_exists(spark, raw_path(cfg.raw_root, "blocks")):
            rows.append((cfg.name, "skipped: raw data unreachable", None, None, None))
            continue
        rows.extend(run_chain(spark, cfg, groups[cfg.name]))
    spark.createDataFrame(rows, RUN_REPORT).show(200, truncate=False)
    return 0
