"""Markets over both kinds of pool: trades, reserves and daily token prices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockframe.functions import u256
from blockframe.functions.evm import ZERO_ADDRESS, utc_date
from blockframe.functions.u256 import word
from blockframe.operators.events import ENVELOPE, latest

SWAP_KEYS = ["pool", *ENVELOPE]


def pool_tokens(v2_pools: DataFrame, v3_pools: DataFrame) -> DataFrame:
    """``version``, ``pool`` and its two tokens; of repeated creations the last counts."""
    v2 = latest(v2_pools, ["pool"], "token0", "token1").withColumn("version", F.lit(2))
    v3 = v3_pools.select("pool", "token0", "token1", F.lit(3).alias("version"))
    return v2.unionByName(v3)


def _gains(swaps: DataFrame, version: int) -> DataFrame:
    """What a pool gains of each token, exactly, as ``gain0`` and ``gain1``."""
    def gain(token: int) -> Column:
        if version == 3:
            amount = F.col(f"amount{token}")
            return u256.exact_value(u256.limbs(amount), F.when(u256.is_negative(amount), -1).otherwise(0))
        pairs = zip(u256.limbs(F.col(f"amount{token}In")), u256.limbs(F.col(f"amount{token}Out")), strict=True)
        return u256.exact_value([i - o for i, o in pairs], F.lit(0))

    return swaps.select(F.lit(version).alias("version"), *SWAP_KEYS, gain(0).alias("gain0"), gain(1).alias("gain1"))


def dex_trades(v2_swaps: DataFrame, v3_swaps: DataFrame, tokens: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per swap: who sold how much of which token for which other one.

    The token a pool gains is the one sold; ``pool_gains`` says which of its two, 0 or 1.
    Swaps that do not move one token in and the other out have no tokens and amounts;
    neither has an unknown pool tokens.
    ``transactions`` gives the trader and may hold copies and failed rows."""
    gains = _gains(v2_swaps, 2).unionByName(_gains(v3_swaps, 3))
    sender = transactions.select("transaction_hash", F.col("from_address").alias("trader")).dropDuplicates(
        ["transaction_hash"])
    rows = gains.join(tokens, ["version", "pool"], "left").join(sender, "transaction_hash", "left")

    opposite = F.col("gain0.sign") * F.col("gain1.sign") == -1

    def side(sign: int, first: str, second: str) -> Column:
        return F.when(opposite & (F.col("gain0.sign") == sign), F.col(first)).when(opposite, F.col(second))

    return rows.select(
        "version", "pool", "block_number", "timestamp", "transaction_hash", "log_index", "trader",
        side(1, "token0", "token1").alias("token_sold"), F.ltrim(side(1, "gain0.text", "gain1.text"), F.lit("-")).alias("amount_sold"),
        side(-1, "token0", "token1").alias("token_bought"),
        F.ltrim(side(-1, "gain0.text", "gain1.text"), F.lit("-")).alias("amount_bought"),
        F.when(opposite, (F.col("gain0.sign") == -1).cast("int")).alias("pool_gains"))


def token_daily_prices(trades: DataFrame, weth: bytes | None, erc20_meta: DataFrame) -> DataFrame:
    """Volume-weighted price of each token per UTC day, in the wrapped native token.

    Sums are exact; only the price itself is a floating-point number."""
    native = F.lit(weth).cast("binary")
    sold = F.col("token_sold") == native
    rows = trades.where(sold != (F.col("token_bought") == native)).select(
        F.when(sold, F.col("token_bought")).otherwise(F.col("token_sold")).alias("token"),
        utc_date(F.col("timestamp")).alias("date"),
        F.when(sold, F.col("amount_bought")).otherwise(F.col("amount_sold")).alias("_token"),
        F.when(sold, F.col("amount_sold")).otherwise(F.col("amount_bought")).alias("_weth"))
    rows = u256.parse_decimal(u256.parse_decimal(rows, "_token", "_token"), "_weth", "_weth")
    days = rows.groupBy("token", "date").agg(
        F.count(F.lit(1)).alias("trades"), *u256.limb_sum_aggs(F.col("_token"), "a"),
        *u256.limb_sum_aggs(F.col("_weth"), "b"))
    days = u256.render_limb_sums(days, "a", "token_volume", "exact")
    days = u256.render_limb_sums(days, "b", "weth_volume", "exact")
    decimals = erc20_meta.select(F.col("contract").alias("token"), "decimals")
    price = (F.col("weth_volume").cast("double") / 1e18) / (
        F.col("token_volume").cast("double") / F.pow(F.lit(10.0), F.col("decimals")))
    return days.join(decimals, "token", "left").select(
        "token", "date", "trades", "token_volume", "weth_volume", price.alias("price"))


def sandwich_attacks(trades: DataFrame) -> DataFrame:
    """Trades that another trader sandwiched between two of their own, and what these brought in.

    An attacker trades the same way before the victim and the other way after it, in one pool
    and block.  Of several, the one whose trade is nearest before the victim counts.
    ``gain`` is what the attacker's first trade back bought minus what the last one before sold.

    Each gap between two successive trades of one trader holds the trades that may be victims.
    Few traders go both ways within a block, so few gaps are left for the join, which
    spreads a busy pool over its blocks."""
    trades = trades.where("trader is not null and pool_gains is not null")
    own = Window.partitionBy("pool", "block_number", "trader").orderBy("log_index")
    so_far, later = own.rowsBetween(Window.unboundedPreceding, 0), own.rowsBetween(1, Window.unboundedFollowing)

    def way(side: int) -> Column:
        same = F.when(F.col("pool_gains") == side, F.struct("log_index", "amount_sold"))
        back = F.when(F.col("pool_gains") != side, F.struct("amount_bought"))
        return F.struct(F.lit(side).alias("pool_gains"), F.last(same, ignorenulls=True).over(so_far).alias("before"),
                        F.first(back, ignorenulls=True).over(later).alias("after"))

    gaps = (trades.select("pool", "block_number", F.col("trader").alias("attacker"), F.col("log_index").alias("opened"),
                          F.lead("log_index").over(own).alias("closed"), F.array(way(0), way(1)).alias("ways"))
            .select("pool", "block_number", "attacker", "opened", "closed", F.inline("ways"))
            .where("before is not null and after is not null"))
    victim = ["transaction_hash", "log_index", "block_number", "pool", "trader", "token_sold"]
    caught = (trades.join(gaps, ["pool", "block_number", "pool_gains"])
              .where("log_index > opened and log_index < closed and trader != attacker")
              .groupBy(*victim).agg(F.max(F.struct(
                  F.col("before.log_index").alias("at"), "attacker", F.col("before.amount_sold").alias("paid"),
                  F.col("after.amount_bought").alias("got"))).alias("by"))
              .select(*victim, "by.attacker", "by.paid", "by.got"))
    caught = u256.parse_decimal(u256.parse_decimal(caught, "paid", "paid"), "got", "got")
    gain = [g - p for g, p in zip(u256.limbs(F.col("got")), u256.limbs(F.col("paid")), strict=True)]
    return caught.select(*victim, "attacker", u256.exact_value(gain, F.lit(0))["text"].alias("gain"))


def _until_next(rows: DataFrame, keys: list[str], end: Column) -> DataFrame:
    """Repeat each dated row for the days up to the next one of its key, or to ``end``."""
    following = F.date_sub(F.lead("date").over(Window.partitionBy(*keys).orderBy("date")), 1)
    return (rows.withColumn("_last", F.coalesce(following, end))
            .withColumn("date", F.explode(F.sequence("date", "_last"))).drop("_last"))


def wallet_daily_worth(history: DataFrame, prices: DataFrame, decimals: DataFrame, weth: bytes | None,
                       store: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Tokens held by each address at the end of each day, and their worth in the wrapped native token.

    ``history`` has the closing balances of days with transfers, ``prices`` those of days with trades;
    both hold until the next such day.  Every address has a row for each day from its first one to
    the last of all.  Tokens never priced up to a day add to ``tokens_held`` only.
    Both tables are read more than once, so pass stored ones.  ``store`` writes a table under a
    name and reads it back; Spark then knows how small the prices are and joins them in place."""
    last = F.lit(history.agg(F.max("date")).first()[0]).cast("date")
    history = history.where(F.col("address") != F.lit(ZERO_ADDRESS))
    balance = F.when((F.col("balance") != "0") & ~F.col("balance").startswith("-"), F.col("balance").cast("double"))
    held = _until_next(history.select("contract", "address", "date", balance.alias("units")), ["contract", "address"], last).where(
        "units is not null")
    priced = prices.where("price is not null").join(decimals, "contract").select("contract", "date", "price", "decimals")
    priced = store(_until_next(priced.where(F.col("date") <= last), ["contract"], last), "daily_quotes")
    native = F.col("contract").eqNullSafe(F.lit(weth).cast("binary"))
    units = F.col("units")
    worth = F.when(native, units / 1e18).otherwise(units / F.pow(F.lit(10.0), "decimals") * F.col("price"))
    values = held.join(priced, ["contract", "date"], "left").select(
        "address", "date", F.lit(1).alias("held"), worth.isNotNull().cast("int").alias("priced"), worth.alias("worth"))
    days = history.groupBy("address").agg(F.min("date").alias("date")).select(
        "address", F.explode(F.sequence("date", last)).alias("date"), F.lit(0).alias("held"), F.lit(0).alias("priced"),
        F.lit(0.0).alias("worth"))
    # Most addresses hold few tokens, so sums before the shuffle would fill memory and merge little.
    return values.unionByName(days).repartition("address", "date").groupBy("address", "date").agg(
        F.sum("held").alias("tokens_held"), F.sum("priced").alias("tokens_priced"), F.sum("worth").alias("worth"))


def v2_pool_reserves(sync_logs: DataFrame, v2_pools: DataFrame) -> DataFrame:
    """Reserves of each constant-product pool after its last Sync log, with its tokens."""
    synced = sync_logs.select(F.col("address").alias("pool"), *ENVELOPE, word(F.col("data"), 0).alias("reserve0"),
                              word(F.col("data"), 1).alias("reserve1"))
    last = latest(synced, ["pool"], "reserve0", "reserve1", "block_number", "timestamp")
    return last.join(latest(v2_pools, ["pool"], "token0", "token1"), "pool", "left").select(
        "pool", "token0", "token1", "reserve0", "reserve1", "block_number", "timestamp")
