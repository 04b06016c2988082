"""AMM rollups: daily pool statistics and pool registries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.functions import u256
from blockframe.functions.evm import utc_date

STATS_KEYS = ["pool", "date"]


def _abs_sum_aggs(col: str, prefix: str) -> list:
    # sum |x| of two's-complement values: negatives contribute 2^256 - u,
    # so add -u to the limbs and count one 2^256 for each of them.
    neg = u256.is_negative(F.col(col))
    sign = F.when(neg, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    return [*u256.limb_sum_aggs(F.col(col), prefix, sign),
            F.sum(F.when(neg, 1).otherwise(0)).cast("bigint").alias(f"{prefix}_top")]


def amm_v3_stats_partials(swaps: DataFrame) -> DataFrame:
    """Mergeable per-(pool, UTC date) swap counts and absolute-volume limb sums."""
    return swaps.groupBy("pool", utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("swap_count"),
        *_abs_sum_aggs("amount0", "a"), *_abs_sum_aggs("amount1", "b"),
    )


def merge_v3_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*STATS_KEYS).agg(
        F.sum("swap_count").alias("swap_count"),
        *u256.merge_limb_aggs("a"), F.sum("a_top").alias("a_top"),
        *u256.merge_limb_aggs("b"), F.sum("b_top").alias("b_top"),
    )


def finalize_v3_stats(merged: DataFrame) -> DataFrame:
    # Corrections may have taken all swaps of a day back.
    df = u256.render_limb_sums(merged.where("swap_count != 0"), "a", "volume0", mode="exact", top="a_top")
    df = u256.render_limb_sums(df, "b", "volume1", mode="exact", top="b_top")
    return df.select("pool", "date", "swap_count", "volume0", "volume1")


def amm_v3_stats(swaps: DataFrame) -> DataFrame:
    """Daily swap count and exact absolute volumes per concentrated-liquidity pool."""
    return finalize_v3_stats(amm_v3_stats_partials(swaps))


def amm_v2_stats(swaps: DataFrame) -> DataFrame:
    """Daily swap count and exact in+out volumes per constant-product pool."""
    l0in, l0out = u256.limbs(F.col("amount0In")), u256.limbs(F.col("amount0Out"))
    l1in, l1out = u256.limbs(F.col("amount1In")), u256.limbs(F.col("amount1Out"))
    agg = swaps.groupBy("pool", utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("swap_count"),
        *[F.sum(a + b).alias(f"a{i}") for i, (a, b) in enumerate(zip(l0in, l0out))],
        *[F.sum(a + b).alias(f"b{i}") for i, (a, b) in enumerate(zip(l1in, l1out))],
    )
    df = u256.render_limb_sums(agg, "a", "volume0", mode="exact")
    df = u256.render_limb_sums(df, "b", "volume1", mode="exact")
    return df.select("pool", "date", "swap_count", "volume0", "volume1")


def amm_v3_stats_enriched(stats: DataFrame, pools: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """Daily pool stats with the pool's token addresses and their symbols."""
    sym = erc20_meta.select("contract", "symbol")
    out = stats.join(pools.select("pool", "token0", "token1"), "pool", "left")
    out = out.join(sym.withColumnsRenamed({"contract": "token0", "symbol": "symbol0"}), "token0", "left")
    out = out.join(sym.withColumnsRenamed({"contract": "token1", "symbol": "symbol1"}), "token1", "left")
    return out.select("pool", "date", "token0", "token1", "symbol0", "symbol1",
                      "swap_count", "volume0", "volume1")


def v2_pool_registry(pools: DataFrame, swaps: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """Every pool creation with its tokens' symbols and its swap count."""
    counts = swaps.groupBy("pool").agg(F.count(F.lit(1)).alias("swaps"))
    sym = erc20_meta.select("contract", "symbol")
    out = pools.select("pool", "factory", "token0", "token1", "pool_index",
                       F.col("block_number").alias("created_block"))
    out = out.join(counts, "pool", "left")
    out = out.join(sym.withColumnsRenamed({"contract": "token0", "symbol": "symbol0"}), "token0", "left")
    out = out.join(sym.withColumnsRenamed({"contract": "token1", "symbol": "symbol1"}), "token1", "left")
    return out.select("pool", "factory", "token0", "token1", "pool_index", "created_block",
                      "symbol0", "symbol1", F.coalesce("swaps", F.lit(0)).cast("bigint").alias("swaps"))


def v3_pool_hourly_prices(swaps: DataFrame) -> DataFrame:
    """Per concentrated-liquidity pool and UTC hour: swaps, the price and tick
    after the hour's last swap (chain order) and the tick range.

    The last swap is a ``max`` over (block, log index) structs, so each hour
    reduces map-side and no hour's swaps gather in one task."""
    # Whole UTC hours from epoch seconds, whatever the session time zone.
    secs = F.unix_seconds(F.col("timestamp"))
    hour = F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    agg = swaps.groupBy("pool", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("swaps"),
        F.max(F.struct("block_number", "log_index", "sqrtPriceX96", "tick")).alias("__last"),
        F.min("tick").alias("min_tick"), F.max("tick").alias("max_tick"),
    )
    return agg.select("pool", "hour", "swaps", F.col("__last.sqrtPriceX96").alias("close_sqrt_price_x96"),
                      F.col("__last.tick").alias("close_tick"), "min_tick", "max_tick")
