"""Token balances as mergeable 256-bit limb sums.

Every transfer becomes a debit leg for the sender and a credit leg for the
receiver.  Legs are summed per holder as sixteen ``bigint`` limb sums: that
partial state adds across micro-batches, block ranges and partitions, and
Spark's map-side partial aggregation shrinks hot holders (the zero address,
an exchange) before the shuffle.  Values follow two's complement: a value of
2^255 or more counts negative and sums wrap modulo 2^256.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.functions import u256

PREFIX = "s"
SUM_COLS = u256.limb_names(PREFIX)


def transfer_legs(transfers: DataFrame, keys: Sequence[str] = ("contract",),
                  carry: Sequence[str] = ("transaction_hash", "log_index")) -> DataFrame:
    """Two rows per transfer: ``address=from, sign=-1`` and ``address=to, sign=1``.

    One pass over the transfers with ``inline``; a self-transfer gives both legs."""
    legs = F.array(
        F.struct(F.col("from").alias("address"), F.lit(-1).alias("sign")),
        F.struct(F.col("to").alias("address"), F.lit(1).alias("sign")),
    )
    return transfers.select(*keys, *carry, "value", F.inline(legs)).select(
        *keys, "address", *carry, "sign", "value"
    )


def balance_partials(transfers: DataFrame, keys: Sequence[str] = ("contract",),
                     value: str = "value") -> DataFrame:
    """Partial nets per ``(*keys, address)``: limb sums of credits minus debits.

    Limbs are extracted once per transfer, then split into the two legs."""
    limb_cols = u256.limbs(F.col(value))
    staged = transfers.select(
        *keys, "from", "to", *[c.alias(f"__v{i}") for i, c in enumerate(limb_cols)]
    )
    legs = F.array(
        F.struct(F.col("from").alias("address"), F.lit(-1).cast("bigint").alias("sign")),
        F.struct(F.col("to").alias("address"), F.lit(1).cast("bigint").alias("sign")),
    )
    exploded = staged.select(*keys, *[f"__v{i}" for i in range(u256.N_LIMBS)], F.inline(legs))
    return exploded.groupBy(*keys, "address").agg(
        *[F.sum(F.col(f"__v{i}") * F.col("sign")).alias(n) for i, n in enumerate(SUM_COLS)]
    )


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse partial rows to one row per key by re-summing the limb sums."""
    return partials.groupBy(*keys).agg(*u256.merge_limb_aggs(PREFIX))


def finalize(partials: DataFrame, out: str = "balance", keep_zero: bool = False,
             binary_col: str | None = None, sign_col: str | None = None) -> DataFrame:
    """Render merged limb sums as signed decimal text modulo 2^256.

    The carry pass, the sign and the zero filter are built-in expressions;
    only rows that are kept are turned into text.  Zero nets are dropped
    unless ``keep_zero`` (partial ranges keep them)."""
    bin_col, sgn = binary_col or "__bin", sign_col or "__sign"
    df = u256.wrap_limb_sums(partials, PREFIX, bin_col, sgn)
    if not keep_zero:
        df = df.where(F.col(sgn) != 0)
    df = df.withColumn(out, u256.to_text(F.col(bin_col), signed=True))
    return df.drop(*[c for c, keep in ((bin_col, binary_col), (sgn, sign_col)) if not keep])


def signed_balances(transfers: DataFrame) -> DataFrame:
    """Merged non-zero balances as 32-byte two's complement plus sign, no text."""
    df = u256.wrap_limb_sums(balance_partials(transfers), PREFIX, "balance_bin", "sign")
    return df.where(F.col("sign") != 0)


def erc20_balances(transfers: DataFrame, **kw) -> DataFrame:
    """Net balance of every holder of every token, without zero balances."""
    return finalize(balance_partials(transfers), **kw)


def backfill_range(transfers: DataFrame, lo: int, hi: int) -> DataFrame:
    """Partial nets of the transfers with ``lo <= block_number <= hi``."""
    return balance_partials(transfers.where(F.col("block_number").between(lo, hi)))


# --- reports built on balances --------------------------------------------


def balances_with_sign(transfers: DataFrame) -> DataFrame:
    """Merged balances with text, 32-byte two's-complement form and sign."""
    return finalize(balance_partials(transfers), binary_col="balance_bin", sign_col="sign")


def erc20_top_holders(balances_signed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positive holders of each token, ties by address.

    Positive two's-complement values order like their bytes.  The filter
    ``row_number() <= k`` lets Spark cut each task's rows to the top ``k``
    per token before the shuffle, so a token with millions of holders
    never lands whole in one task."""
    from pyspark.sql import Window

    pos = balances_signed.where(F.col("sign") > 0)
    w = Window.partitionBy("contract").orderBy(F.col("balance_bin").desc(), F.col("address").asc())
    ranked = pos.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Only the kept rows are turned into text.
    return ranked.select("contract", F.col("rank").cast("int").alias("rank"), "address",
                         u256.to_text(F.col("balance_bin"), signed=True).alias("balance"))


def erc20_holder_counts(transfers: DataFrame, balances_signed: DataFrame) -> DataFrame:
    """Per token: positive holders, negative balances and transfer rows."""
    counts = balances_signed.groupBy("contract").agg(
        F.sum(F.when(F.col("sign") > 0, 1).otherwise(0)).cast("bigint").alias("holders"),
        F.sum(F.when(F.col("sign") < 0, 1).otherwise(0)).cast("bigint").alias("negative_holders"),
    )
    tcount = transfers.groupBy("contract").agg(F.count(F.lit(1)).alias("transfer_count"))
    out = tcount.join(counts, "contract", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("contract", F.coalesce("holders", zero).alias("holders"),
                      F.coalesce("negative_holders", zero).alias("negative_holders"), "transfer_count")


def erc1155_balances(transfers: DataFrame) -> DataFrame:
    """Net multi-token balance per (contract, id, holder), without zeros."""
    return finalize(balance_partials(transfers, keys=("contract", "id"))).select(
        "contract", "id", "address", "balance"
    )


def nft_owners(transfers: DataFrame) -> DataFrame:
    """Owner of each NFT from its latest transfer in chain order."""
    latest = F.max(F.struct("block_number", "log_index", "to"))
    agg = transfers.groupBy("contract", "tokenId").agg(
        latest.alias("__last"), F.count(F.lit(1)).alias("transfers")
    )
    return agg.select("contract", "tokenId", F.col("__last.to").alias("owner"),
                      F.col("__last.block_number").alias("last_block"), "transfers")


def scale_amount(balance_text, decimals):
    """Signed integer text divided by 10^decimals, written exactly.

    Pure string work: pad the digits, split off ``decimals`` of them as the
    fraction and drop its trailing zeros."""
    neg = balance_text.startswith("-")
    digits = F.regexp_replace(balance_text, "^-", "")
    d = decimals.cast("int")
    padded = F.lpad(digits, F.greatest(F.length(digits), d + 1), "0")
    int_len = F.length(padded) - d
    int_part = F.regexp_replace(F.substring(padded, F.lit(1), int_len), r"^0+(?=.)", "")
    frac = F.regexp_replace(F.substring(padded, int_len + 1, d), "0+$", "")
    body = F.when(frac == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac))
    signed = F.when(neg & (body != "0"), F.concat(F.lit("-"), body)).otherwise(body)
    return F.when(decimals.isNotNull(), signed)


def erc20_balances_scaled(balances_df: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """Balances in whole token units using each token's decimals."""
    meta = erc20_meta.select("contract", "decimals")
    out = balances_df.join(meta, "contract", "left")
    return out.select("contract", "address", "balance", "decimals",
                      scale_amount(F.col("balance"), F.col("decimals")).alias("amount"))


def weth_daily_net_supply(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Daily wrapped-token deposits, withdrawals, net and running net supply.

    The per-day table is tiny (one row per day), so the running sum is a
    window over it; sums stay exact limb sums until rendered."""
    from pyspark.sql import Window

    from blockframe.functions.evm import utc_date

    rows = deposits.select("timestamp", "value", F.lit(1).cast("bigint").alias("s")).unionByName(
        withdrawals.select("timestamp", "value", F.lit(-1).cast("bigint").alias("s"))
    )
    lim = u256.limbs(F.col("value"))
    per_day = rows.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        *[F.sum(F.when(F.col("s") > 0, c).otherwise(0)).alias(f"d{i}") for i, c in enumerate(lim)],
        *[F.sum(F.when(F.col("s") < 0, c).otherwise(0)).alias(f"w{i}") for i, c in enumerate(lim)],
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = u256.N_LIMBS
    per_day = per_day.withColumns({
        **{f"n{i}": F.col(f"d{i}") - F.col(f"w{i}") for i in range(n)},
    }).withColumns({f"r{i}": F.sum(f"n{i}").over(w) for i in range(n)})
    out = per_day
    for prefix, name in (("d", "deposited"), ("w", "withdrawn"), ("n", "net"), ("r", "running")):
        out = u256.render_limb_sums(out, prefix, name, mode="exact")
    return out.select("date", "deposited", "withdrawn", "net", "running")


def nft_collection_daily(transfers: DataFrame) -> DataFrame:
    """Per NFT collection and UTC day: transfers, mints (from the zero
    address), burns (to the zero address) and distinct receivers."""
    from blockframe.functions.evm import ZERO_ADDRESS, utc_date
    from blockframe.operators.chain import distinct_count

    t = transfers.withColumn("date", utc_date(F.col("timestamp")))
    keys = ["contract", "date"]
    base = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(F.col("from") == F.lit(ZERO_ADDRESS), 1).otherwise(0)).cast("bigint").alias("mints"),
        F.sum(F.when(F.col("to") == F.lit(ZERO_ADDRESS), 1).otherwise(0)).cast("bigint").alias("burns"),
    )
    out = base.join(distinct_count(t, keys, "to", "receivers"), keys, "left")
    return out.select("contract", "date", "transfers", "mints", "burns",
                      F.coalesce("receivers", F.lit(0)).cast("bigint").alias("receivers"))


def address_counterparties(transfers: DataFrame) -> DataFrame:
    """Per address: fungible transfers sent and received and the number of
    distinct counterparties on each side (self-transfers count).

    Distinct counts go through (address, counterparty) pairs first, so an
    exchange or bot with a huge fan-out is spread over many tasks."""
    sent = transfers.select(F.col("from").alias("address"), F.col("to").alias("peer"))
    recv = transfers.select(F.col("to").alias("address"), F.col("from").alias("peer"))

    def side(df, n, peers):
        pairs = df.groupBy("address", "peer").agg(F.count(F.lit(1)).alias("n"))
        return pairs.groupBy("address").agg(F.sum("n").alias(n), F.count(F.lit(1)).alias(peers))

    out = side(sent, "sent", "sent_to").join(side(recv, "received", "received_from"), "address", "full")
    zero = F.lit(0).cast("bigint")
    return out.select("address", F.coalesce("sent", zero).alias("sent"),
                      F.coalesce("sent_to", zero).alias("sent_to"),
                      F.coalesce("received", zero).alias("received"),
                      F.coalesce("received_from", zero).alias("received_from"))


def erc20_balance_history(transfers: DataFrame) -> DataFrame:
    """Net change and closing balance per token, holder and UTC day with a transfer.

    Transfers shrink to one row per holder and day first, so the running sum
    sees a holder's days, however many transfers they had."""
    from pyspark.sql import Window

    from blockframe.functions.evm import utc_date

    days = balance_partials(transfers.withColumn("date", utc_date(F.col("timestamp"))), keys=("contract", "date"))
    so_far = Window.partitionBy("contract", "address").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = days.withColumns({f"t{i}": F.sum(c).over(so_far) for i, c in enumerate(SUM_COLS)})
    out = u256.wrap_limb_sums(out, PREFIX, "_change", "_change_sign")
    out = u256.wrap_limb_sums(out, "t", "_balance", "_balance_sign")
    return out.select("contract", "address", "date", u256.to_text(F.col("_change"), signed=True).alias("change"),
                      u256.to_text(F.col("_balance"), signed=True).alias("balance"))


def open_token_approvals(approvals: DataFrame) -> DataFrame:
    """The last approval of each (token, owner, spender) that is not zero."""
    from blockframe.operators.events import latest

    last = latest(approvals, ["contract", "owner", "spender"], "amount", "block_number", "timestamp")
    return last.where(F.col("amount") != F.lit(bytes(32))).select(
        "contract", "owner", "spender", "amount", (F.col("amount") == F.lit(b"\xff" * 32)).alias("unlimited"),
        "block_number", "timestamp")
