"""Market jobs over a chain folder: trades, prices and pool reserves."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blockframe.functions import evm
from blockframe.operators import balances, markets
from blockframe.plans.enrichment import amm_v3_pools_table, erc20_meta_table
from blockframe.plans.inputs import ChainInputs, present
from blockframe.plans.storage import materialize


TRADE_HEX = ["pool", "transaction_hash", "trader", "token_sold", "token_bought"]


def trades_table(spark: SparkSession, chain: ChainInputs) -> DataFrame:
    """All trades of a chain, stored with the pool first.

    The pools' tokens are stored as well, so that Spark can split the join with a busy pool."""
    tokens = materialize(spark, markets.pool_tokens(chain.amm_v2_pools(), amm_v3_pools_table(chain)), "pool_tokens")
    trades = markets.dex_trades(chain.amm_v2_swaps(), chain.amm_v3_swaps(), tokens, chain.raw("transactions"))
    return materialize(spark, trades, "dex_trades", sort_by=["pool", "block_number", "log_index"])


def dex_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades of both kinds of pool, written to one table and read back."""
    return present(trades_table(spark, ChainInputs(spark, root)).drop("pool_gains"), hex_cols=TRADE_HEX)


def sandwich_attacks(trades: DataFrame) -> DataFrame:
    """Sandwiched trades of a trades table, with the attacker and their gain."""
    return present(markets.sandwich_attacks(trades), hex_cols=["pool", "transaction_hash", "trader", "token_sold", "attacker"])


def wallet_daily_worth(spark: SparkSession, root: str) -> DataFrame:
    """What the tokens of every address are worth on each day, in the wrapped native token."""
    chain = ChainInputs(spark, root)
    meta = materialize(spark, erc20_meta_table(chain), "erc20_meta")
    prices = materialize(spark, markets.token_daily_prices(trades_table(spark, chain), chain.weth, meta), "token_daily_prices")
    history = materialize(spark, balances.erc20_balance_history(chain.erc20_transfers()), "erc20_balance_history")
    out = markets.wallet_daily_worth(history, prices.withColumnRenamed("token", "contract"),
                                     meta.select("contract", "decimals"), chain.weth, partial(materialize, spark))
    return present(out.select("address", "date", "tokens_held", "tokens_priced", "worth"), hex_cols=["address"])


def token_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price of each token in the wrapped native token, from all trades."""
    chain = ChainInputs(spark, root)
    out = markets.token_daily_prices(trades_table(spark, chain), chain.weth, erc20_meta_table(chain))
    return present(out, hex_cols=["token"])


def v2_pool_reserves(spark: SparkSession, root: str) -> DataFrame:
    """Latest token reserves of each constant-product pool, to value pools."""
    chain = ChainInputs(spark, root)
    # Only the last log and creation of a pool count, so copies do no harm.
    pools = markets.v2_pool_reserves(chain.logs_of([evm.V2_SYNC], distinct=False), chain.amm_v2_pools())
    return present(pools, hex_cols=["pool", "token0", "token1"], unsigned=["reserve0", "reserve1"])
