"""AMM jobs over a chain folder: daily pool statistics and registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockframe.operators import amm
from blockframe.plans.enrichment import amm_v3_pools_table, erc20_meta_table
from blockframe.plans.inputs import ChainInputs, present
from blockframe.plans.storage import materialize


def amm_v3_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily swap count and exact absolute volumes per concentrated-liquidity
    pool, stored as mergeable partial rows and merged on read."""
    chain = ChainInputs(spark, root)
    stored = materialize(spark, amm.amm_v3_stats_partials(chain.amm_v3_swaps()), "amm_v3_stats")
    out = amm.finalize_v3_stats(amm.merge_v3_stats(stored))
    return present(out, hex_cols=["pool"])


def amm_v2_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily swap count and exact volumes per constant-product pool."""
    return present(amm.amm_v2_stats(ChainInputs(spark, root).amm_v2_swaps()), hex_cols=["pool"])


def amm_v3_stats_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Daily pool stats with the pool's tokens and their symbols."""
    chain = ChainInputs(spark, root)
    out = amm.amm_v3_stats_enriched(amm.amm_v3_stats(chain.amm_v3_swaps()),
                                    amm_v3_pools_table(chain), erc20_meta_table(chain))
    return present(out, hex_cols=["pool", "token0", "token1"])


def v2_pool_registry(spark: SparkSession, root: str) -> DataFrame:
    """Constant-product pools created in the data with symbols and swap counts."""
    chain = ChainInputs(spark, root)
    out = amm.v2_pool_registry(chain.amm_v2_pools(), chain.amm_v2_swaps(), erc20_meta_table(chain))
    return present(out, hex_cols=["pool", "factory", "token0", "token1"], unsigned=["pool_index"])


def v3_pool_hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Hourly closing price and tick range per concentrated-liquidity pool."""
    out = amm.v3_pool_hourly_prices(ChainInputs(spark, root).amm_v3_swaps())
    return present(out, hex_cols=["pool"], unsigned=["close_sqrt_price_x96"])
