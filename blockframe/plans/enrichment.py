"""Metadata jobs: token names, symbols, decimals and pool tokens.

New keys are the distinct contracts of the event tables with no stored row;
their call results come from the chain's stored view-call table, and each
job appends exactly one row per new key, so a second run adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockframe.operators import enrich
from blockframe.plans.inputs import ChainInputs, present
from blockframe.plans.storage import read_table
from blockframe.session import new_work_dir


def erc20_meta_table(chain: ChainInputs, stored: DataFrame | None = None) -> DataFrame:
    """Metadata rows (binary contract) for fungible tokens without a stored row."""
    # The set of token contracts does not depend on repeated log rows.
    keys = enrich.new_keys(chain.erc20_transfers(distinct=False), "contract", stored)
    return enrich.erc20_meta(keys, chain.lookup("contract_calls"))


def erc721_meta_table(chain: ChainInputs, stored: DataFrame | None = None) -> DataFrame:
    keys = enrich.new_keys(chain.erc721_transfers(distinct=False), "contract", stored)
    return enrich.erc721_meta(keys, chain.lookup("contract_calls"))


def amm_v3_pools_table(chain: ChainInputs, stored: DataFrame | None = None) -> DataFrame:
    keys = enrich.new_keys(chain.amm_v3_swaps(distinct=False), "pool", stored)
    return enrich.amm_v3_pools(keys, chain.lookup("contract_calls"))


def update_meta(spark: SparkSession, build, chain: ChainInputs, path: str) -> int:
    """Append metadata rows for keys not yet stored at ``path``; returns rows added."""
    stored = read_table(spark, path)
    rows = build(chain, stored)
    before = stored.count() if stored is not None else 0
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).count() - before


def _meta_job(spark: SparkSession, root: str, build, name: str) -> DataFrame:
    chain = ChainInputs(spark, root)
    path = new_work_dir(spark, name)
    update_meta(spark, build, chain, path)
    return spark.read.parquet(path)


def erc20_meta(spark: SparkSession, root: str) -> DataFrame:
    """name, symbol and decimals once per fungible token seen in transfers."""
    return present(_meta_job(spark, root, erc20_meta_table, "erc20_meta"), hex_cols=["contract"])


def erc721_meta(spark: SparkSession, root: str) -> DataFrame:
    """name and symbol once per NFT collection seen in transfers."""
    return present(_meta_job(spark, root, erc721_meta_table, "erc721_meta"), hex_cols=["contract"])


def amm_v3_pools(spark: SparkSession, root: str) -> DataFrame:
    """token0 and token1 once per concentrated-liquidity pool seen in swaps."""
    return present(_meta_job(spark, root, amm_v3_pools_table, "amm_v3_pools"),
                   hex_cols=["pool", "token0", "token1"])


def decode_call_results(spark: SparkSession, root: str) -> DataFrame:
    """Decoded text, small-integer and address values of the stored view calls."""
    out = enrich.decode_call_results(ChainInputs(spark, root).lookup("contract_calls"))
    return present(out, hex_cols=["address", "address_value"])
