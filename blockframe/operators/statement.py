"""Account statements: every movement of an address with the running balance."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockframe.functions import u256

ACCOUNT = ["address", "asset", "contract", "id"]  # native value and fees share an asset
ORDER = ["block_number", "transaction_index", "transaction_hash", "is_transfer", "item", "pair_index", "is_credit"]
ENVELOPE = ["block_number", "timestamp", "transaction_index", "transaction_hash"]


def _movements(rows: DataFrame, kind: str, item: str | None, sender: str = "from",
               receiver: str | None = "to", contract: str | None = None, token: str | None = None,
               pair_index: str | None = None) -> DataFrame:
    def binary(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("binary")

    def number(name: str | None) -> Column:
        return F.col(name) if name else F.lit(0)

    return rows.select(
        *ENVELOPE, F.lit(kind).alias("kind"), binary(contract).alias("contract"), binary(token).alias("id"),
        number(item).cast("bigint").alias("item"), number(pair_index).cast("int").alias("pair_index"),
        F.col(sender).alias("from"), binary(receiver).alias("to"), "value")


def movements(native: DataFrame, erc20: DataFrame, erc721: DataFrame, erc1155: DataFrame, batches: DataFrame,
              transactions: DataFrame) -> DataFrame:
    """All movements of native value, tokens and NFTs, and the fee of every transaction, in one shape."""
    fee = F.col("gas_used").cast("decimal(17,0)") * F.col("gas_price").cast("decimal(20,0)")
    fees = u256.parse_decimal(transactions.withColumn("value", fee.cast("string")), "value", "value")
    nfts = erc721.withColumn("value", F.lit(bytes(31) + b"\x01"))
    return reduce(DataFrame.unionByName, [
        _movements(native, "native", "transfer_index", sender="from_address", receiver="to_address"),
        _movements(erc20, "erc20", "log_index", contract="contract"),
        _movements(nfts, "erc721", "log_index", contract="contract", token="tokenId"),
        _movements(erc1155, "erc1155", "log_index", contract="contract", token="id"),
        _movements(batches, "erc1155", "log_index", contract="contract", token="id", pair_index="pair_index"),
        _movements(fees, "fee", None, sender="from_address", receiver=None)])


def entries(moved: DataFrame) -> DataFrame:
    """A debit for the sender and a credit for the receiver; fees have no receiver."""
    def side(credit: bool) -> Column:
        own, other = ("to", "from") if credit else ("from", "to")
        return F.struct(F.col(own).alias("address"), F.col(other).alias("counterparty"), F.lit(int(credit)).alias("is_credit"))

    fee = F.col("kind") == "fee"
    rows = moved.select("*", F.inline(F.when(fee, F.array(side(False))).otherwise(F.array(side(False), side(True)))))
    return rows.withColumns({
        "asset": F.when(fee, "native").otherwise(F.col("kind")), "is_transfer": (~fee).cast("int"),
        # Keys of a join and of windows: an absent contract or id is empty.
        "contract": F.coalesce("contract", F.lit(b"")), "id": F.coalesce("id", F.lit(b""))}).drop("from", "to")


def _change(rows: DataFrame) -> DataFrame:
    """Add ``change``: the signed value of a credit, or its opposite modulo 2^256 for a debit."""
    text = F.col("_text")
    same = (F.col("is_credit") == 1) | (text == "0") | (F.col("value") == F.lit(u256.HALF.to_bytes(32, "big")))
    return rows.withColumn("_text", u256.to_text(F.col("value"), signed=True)).withColumn(
        "change", F.when(same, text).when(text.startswith("-"), F.ltrim(text, F.lit("-"))).otherwise(F.concat(F.lit("-"), text)))


def running_balances(rows: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``change`` and ``balance``, the sum of an account's changes up to each entry, as signed text.

    Entries are dealt in order over many tasks, so an account of any size, such as the zero
    address, is cut into parts.  Each part is summed by itself and starts from the total of the
    parts before it.  The result keeps the parts in order, each sorted by account.
    ``store`` writes a table under a name and reads it back."""
    parts = rows.repartitionByRange(*ACCOUNT, *ORDER).withColumn("_part", F.spark_partition_id())
    parts = store(parts, "statement-entries")
    limbs = u256.limb_names("v")
    changes = [limb * (F.col("is_credit") * 2 - 1) for limb in u256.limbs(F.col("value"))]
    # An account that goes on in a later part is the last one of its first part.
    cut = store(parts.groupBy("_part").agg(F.max(F.struct(*ACCOUNT)).alias("last")).select("last.*").distinct(), "statement-cut-accounts")
    before = Window.partitionBy(*ACCOUNT).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.join(cut, ACCOUNT).groupBy(*ACCOUNT, "_part").agg(*[F.sum(c).alias(n) for n, c in zip(limbs, changes, strict=True)])
    starts = store(totals.select(*ACCOUNT, "_part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"s{i}")
                                                      for i, n in enumerate(limbs)])
                   .where(" or ".join(f"s{i} != 0" for i in range(len(limbs)))), "statement-starts")
    so_far = Window.partitionBy(*ACCOUNT, "_part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    n_parts = (parts.agg(F.max("_part")).first()[0] or 0) + 1
    summed = parts.repartitionById(n_parts, F.col("_part")).withColumns(dict(zip(limbs, changes, strict=True)))
    summed = summed.select("*", *[F.sum(n).over(so_far).alias(f"r{i}") for i, n in enumerate(limbs)]).drop(*limbs)
    # Each part has at most one start, so every task can hold them all, and the order stays.
    summed = summed.join(F.broadcast(starts), [*ACCOUNT, "_part"], "left")
    summed = summed.withColumns({f"r{i}": F.col(f"r{i}") + F.coalesce(f"s{i}", F.lit(0)) for i in range(len(limbs))})
    return u256.render_limb_sums(_change(summed), "r", "balance")


def account_statement(moved: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every entry of every address with its running balance per asset, in address order."""
    def known(name: str) -> Column:
        return F.when(F.octet_length(name) > 0, F.col(name)).alias(name)

    return running_balances(entries(moved), store).select(
        "address", "kind", known("contract"), known("id"), "block_number", "timestamp", "transaction_index",
        "transaction_hash", "item", "pair_index", F.when(F.col("is_credit") == 1, "in").otherwise("out").alias("direction"),
        "counterparty", "change", "balance")
