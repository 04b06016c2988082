"""Token jobs over a chain folder: event tables, balances and their reports.

Each function takes ``(spark, root)``, reads the chain's raw extracts under
``root`` and returns the job's result with addresses as lower-case hex and
256-bit numbers as decimal text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.functions import evm
from blockframe.functions.evm import month_key
from blockframe.operators import balances, chain as chain_ops, events
from blockframe.plans.enrichment import erc20_meta_table
from blockframe.plans.inputs import ChainInputs, present
from blockframe.plans.storage import append_clustered, materialize
from blockframe.session import new_work_dir

ENV = ["block_number", "timestamp", "transaction_hash", "transaction_index", "log_index"]
TRANSFER_SORT = ["contract", "timestamp", "transaction_hash", "log_index"]


def _present_event(df: DataFrame, table: str) -> DataFrame:
    _, numbers = events.EVENT_TABLES[table]
    binary = [f.name for f in df.schema.fields
              if f.dataType.typeName() == "binary" and f.name not in numbers]
    return present(df, hex_cols=binary,
                   unsigned=[c for c, k in numbers.items() if k == "u"],
                   signed=[c for c, k in numbers.items() if k == "i"])


def _write_event_table(spark, df, table, sort_first):
    return materialize(spark, df, table, sort_by=[sort_first, *ENV])


def erc20_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Fungible transfers plus wrapped-token mints and burns, written to the
    erc20_transfers table partitioned by month and read back."""
    chain = ChainInputs(spark, root)
    df = chain.erc20_transfers().withColumn("month", month_key(F.col("timestamp")))
    path = new_work_dir(spark, "erc20_transfers")
    append_clustered(df, path, TRANSFER_SORT, partition_by=["month"])
    out = spark.read.parquet(path).drop("month")
    return _present_event(out, "erc20_transfers")


def append_clustered_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Append the decoded fungible transfers to a month-partitioned table kept
    in (contract, timestamp, hash, log index) order; returns the table."""
    chain = ChainInputs(spark, root)
    df = chain.erc20_transfers().withColumn("month", month_key(F.col("timestamp")))
    path = new_work_dir(spark, "erc20_transfers")
    append_clustered(df, path, TRANSFER_SORT, partition_by=["month"])
    out = spark.read.parquet(path)
    cols = ["contract", *ENV, "from", "to", "value", "month"]
    return _present_event(out.select(*cols), "erc20_transfers")


def weth_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Wrapped-token deposits as mints from the zero address."""
    chain = ChainInputs(spark, root)
    df = events.weth_deposits(chain.logs_of([evm.DEPOSIT]), chain.weth)
    return _present_event(df, "erc20_transfers")


def weth_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Wrapped-token withdrawals as burns to the zero address."""
    chain = ChainInputs(spark, root)
    df = events.weth_withdrawals(chain.logs_of([evm.WITHDRAWAL]), chain.weth)
    return _present_event(df, "erc20_transfers")


def erc721_transfers(spark: SparkSession, root: str) -> DataFrame:
    """NFT transfers, written to the erc721_transfers table and read back."""
    df = _write_event_table(spark, ChainInputs(spark, root).erc721_transfers(), "erc721_transfers", "contract")
    return _present_event(df, "erc721_transfers")


def erc1155_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Multi-token single transfers, written to their table and read back."""
    df = _write_event_table(spark, ChainInputs(spark, root).erc1155_transfers(), "erc1155_transfers", "contract")
    return _present_event(df, "erc1155_transfers")


def amm_v2_pools(spark: SparkSession, root: str) -> DataFrame:
    """Constant-product pool creations from any factory."""
    df = _write_event_table(spark, ChainInputs(spark, root).amm_v2_pools(), "amm_v2_pools", "pool")
    return _present_event(df, "amm_v2_pools")


def amm_v2_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Constant-product pool swaps from any emitter."""
    df = _write_event_table(spark, ChainInputs(spark, root).amm_v2_swaps(), "amm_v2_swaps", "pool")
    return _present_event(df, "amm_v2_swaps")


def amm_v3_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Concentrated-liquidity pool swaps with signed amounts, price, liquidity, tick."""
    df = _write_event_table(spark, ChainInputs(spark, root).amm_v3_swaps(), "amm_v3_swaps", "pool")
    return _present_event(df, "amm_v3_swaps")


def transfer_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each fungible transfer as a debit leg (sign -1) and a credit leg (sign 1)."""
    legs = balances.transfer_legs(ChainInputs(spark, root).erc20_transfers())
    return present(legs, hex_cols=["contract", "address", "transaction_hash"], unsigned=["value"])


def _balance_partials_table(spark: SparkSession, chain: ChainInputs) -> DataFrame:
    """Write partial balances (limb sums) and return the stored table."""
    return materialize(spark, balances.balance_partials(chain.erc20_transfers()), "erc20_balances")


def erc20_balances(spark: SparkSession, root: str) -> DataFrame:
    """Net balance per (token, holder) from all fungible transfers, wrapped-token
    mints and burns included; stored as mergeable partial sums and merged on
    read, zero balances left out."""
    chain = ChainInputs(spark, root)
    stored = _balance_partials_table(spark, chain)
    out = balances.finalize(balances.merge_partials(stored, ["contract", "address"]))
    return present(out.select("contract", "address", "balance"), hex_cols=["contract", "address"])


def backfill_range_balances(spark: SparkSession, root: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Partial nets of the blocks ``lo..hi`` (inclusive; the whole span when
    unset), appended to the balances table; zero nets are kept."""
    chain = ChainInputs(spark, root)
    transfers = chain.erc20_transfers()
    if lo is not None or hi is not None:
        lo = lo if lo is not None else 0
        hi = hi if hi is not None else (1 << 62)
        transfers = transfers.where(F.col("block_number").between(lo, hi))
    path = new_work_dir(spark, "erc20_balances")
    balances.balance_partials(transfers).write.mode("append").parquet(path)
    out = balances.finalize(spark.read.parquet(path), out="net", keep_zero=True)
    return present(out.select("contract", "address", "net"), hex_cols=["contract", "address"])


def _signed_balances(chain: ChainInputs) -> DataFrame:
    return balances.signed_balances(chain.erc20_transfers())


def erc20_top_holders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest positive holders of each token."""
    out = balances.erc20_top_holders(_signed_balances(ChainInputs(spark, root)), k)
    return present(out, hex_cols=["contract", "address"])


def erc20_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per token: positive holders, negative balances and transfer rows."""
    chain = ChainInputs(spark, root)
    transfers = chain.erc20_transfers()
    out = balances.erc20_holder_counts(transfers, balances.signed_balances(transfers))
    return present(out, hex_cols=["contract"])


def erc1155_balances(spark: SparkSession, root: str) -> DataFrame:
    """Net multi-token balance per (contract, id, holder)."""
    out = balances.erc1155_balances(ChainInputs(spark, root).erc1155_transfers())
    return present(out, hex_cols=["contract", "address"], unsigned=["id"])


def nft_owners(spark: SparkSession, root: str) -> DataFrame:
    """Current owner of every NFT from its latest transfer."""
    out = balances.nft_owners(ChainInputs(spark, root).erc721_transfers())
    return present(out, hex_cols=["contract", "owner"], unsigned=["tokenId"])


def erc20_balances_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Balances in whole token units using each token's decimals."""
    chain = ChainInputs(spark, root)
    bal = balances.erc20_balances(chain.erc20_transfers()).select("contract", "address", "balance")
    meta = erc20_meta_table(chain)
    out = balances.erc20_balances_scaled(bal, meta)
    return present(out, hex_cols=["contract", "address"])


def token_daily_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Per token and UTC day: transfers, distinct senders, receivers and exact volume."""
    out = chain_ops.token_daily_transfers(ChainInputs(spark, root).erc20_transfers())
    return present(out, hex_cols=["contract"])


def weth_daily_net_supply(spark: SparkSession, root: str) -> DataFrame:
    """Daily wrapped-token deposits, withdrawals, net and running supply."""
    chain = ChainInputs(spark, root)
    logs = chain.logs_of([evm.DEPOSIT, evm.WITHDRAWAL])
    return balances.weth_daily_net_supply(events.weth_deposits(logs, chain.weth),
                                          events.weth_withdrawals(logs, chain.weth))


def nft_collection_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per NFT collection and UTC day: transfers, mints, burns, receivers."""
    out = balances.nft_collection_daily(ChainInputs(spark, root).erc721_transfers())
    return present(out, hex_cols=["contract"])


def address_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Per address: fungible transfers sent and received, distinct counterparties."""
    out = balances.address_counterparties(ChainInputs(spark, root).erc20_transfers())
    return present(out, hex_cols=["address"])


def erc20_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Change and closing balance of every token holder for each day with a transfer."""
    out = balances.erc20_balance_history(ChainInputs(spark, root).erc20_transfers())
    return present(out, hex_cols=["contract", "address"])


def open_token_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Token allowances still open, to find wallets at risk from a spender."""
    approvals = events.token_approvals(ChainInputs(spark, root).logs_of([evm.APPROVAL], distinct=False))
    return present(balances.open_token_approvals(approvals), hex_cols=["contract", "owner", "spender"],
                   unsigned=["amount"])


def erc1155_batch_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Multi-token batch transfers, one row per id and value, written to their table
    and read back; logs of the chain's extra batch extract are included."""
    logs = ChainInputs(spark, root).logs_of([evm.TRANSFER_BATCH], extracts=("logs", "batch_logs"))
    df = _write_event_table(spark, events.erc1155_batch_transfers(logs), "erc1155_batch_transfers", "contract")
    return present(df, hex_cols=["contract", "transaction_hash", "operator", "from", "to"], unsigned=["id", "value"])
