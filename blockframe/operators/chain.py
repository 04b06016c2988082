"""Chain-wide reports over blocks, transactions, transfers and contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockframe.functions import u256
from blockframe.functions.evm import ZERO_ADDRESS, utc_date
from blockframe.operators.graph import checkpointed


def daily_chain_activity(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day: blocks, successful transactions, active senders, gas and creations."""
    b = blocks.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("blocks")
    )
    per_sender = transactions.groupBy(utc_date(F.col("timestamp")).alias("date"), "from_address").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gas_used").alias("g"),
        F.count("contract_address").alias("c"),
    )
    t = per_sender.groupBy("date").agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("active_senders"),
        F.sum("g").alias("gas_used"), F.sum("c").alias("contracts_created"),
    )
    out = b.join(t, "date", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "date", F.coalesce("blocks", zero).alias("blocks"),
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("active_senders", zero).alias("active_senders"),
        F.coalesce("gas_used", zero).alias("gas_used"),
        F.coalesce("contracts_created", zero).alias("contracts_created"),
    )


def block_fee_summary(blocks: DataFrame, all_transactions: DataFrame) -> DataFrame:
    """Per block: transactions, their gas, base fee burned and priority fees.

    priority = sum((gas_price - base_fee) * gas_used)
             = sum(gas_price * gas_used) - base_fee * sum(gas_used),
    so transactions aggregate per block before meeting the block row."""
    per_block = all_transactions.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("gas_used").alias("tx_gas_used"),
        F.sum(F.col("gas_price").cast("decimal(38,0)") * F.col("gas_used")).alias("paid"),
    )
    out = blocks.select("block_number", "timestamp", "base_fee_per_gas").join(
        per_block, "block_number", "left"
    )
    gas = F.coalesce("tx_gas_used", F.lit(0).cast("bigint"))
    fee = F.col("base_fee_per_gas").cast("decimal(38,0)")
    burned = (fee * gas).cast("decimal(38,0)")
    return out.select(
        "block_number", "timestamp",
        F.coalesce("tx_count", F.lit(0).cast("bigint")).alias("tx_count"),
        gas.alias("tx_gas_used"),
        burned.alias("burned"),
        F.when(fee.isNotNull(), (F.coalesce("paid", F.lit(0)) - burned).cast("decimal(38,0)"))
        .alias("priority"),
    )


def distinct_count(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Distinct non-NULL ``col`` per ``keys``, in two skew-safe aggregation steps."""
    return (df.where(F.col(col).isNotNull()).select(*keys, col).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def token_daily_transfers(transfers: DataFrame) -> DataFrame:
    """Per token and UTC day: transfers, distinct senders and receivers, exact volume."""
    t = transfers.withColumn("date", utc_date(F.col("timestamp")))
    keys = ["contract", "date"]
    base = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transfer_count"), *u256.limb_sum_aggs(F.col("value"), "v")
    )
    out = (base.join(distinct_count(t, keys, "from", "senders"), keys, "left")
           .join(distinct_count(t, keys, "to", "receivers"), keys, "left"))
    out = u256.render_limb_sums(out, "v", "volume", mode="exact")
    return out.select("contract", "date", "transfer_count",
                      F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
                      F.coalesce("receivers", F.lit(0)).cast("bigint").alias("receivers"), "volume")


def deployments_by_deployer(contracts: DataFrame) -> DataFrame:
    """Per deployer: contracts created directly and via factories, distinct code."""
    direct = F.col("factory") == F.lit(ZERO_ADDRESS)
    base = contracts.groupBy("deployer").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.when(direct, 1).otherwise(0)).cast("bigint").alias("direct"),
        F.sum(F.when(direct, 0).otherwise(1)).cast("bigint").alias("via_factory"),
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
    )
    out = base.join(distinct_count(contracts, ["deployer"], "code_hash", "distinct_code"), "deployer", "left")
    return out.select("deployer", "contracts", "direct", "via_factory",
                      F.coalesce("distinct_code", F.lit(0)).cast("bigint").alias("distinct_code"),
                      "first_block", "last_block")


def code_clone_groups(contracts: DataFrame) -> DataFrame:
    """Contracts grouped by identical runtime code (clones share one hash)."""
    first = F.struct("block_number", "transaction_hash", "create_index", "contract_address")
    base = contracts.groupBy("code_hash").agg(
        F.count(F.lit(1)).alias("contracts"), F.max("n_code_bytes").alias("n_code_bytes"),
        F.min("block_number").alias("first_block"), F.min(first).alias("__first"),
    )
    out = (base.join(distinct_count(contracts, ["code_hash"], "deployer", "deployers"), "code_hash", "left")
           .join(distinct_count(contracts, ["code_hash"], "factory", "factories"), "code_hash", "left"))
    return out.select("code_hash", "contracts", "deployers", "factories", "n_code_bytes",
                      "first_block", F.col("__first.contract_address").alias("first_contract"))


def address_first_seen(transactions: DataFrame) -> DataFrame:
    """First block and time each address takes part in a transaction, and how many."""
    roles = F.array_distinct(F.filter(
        F.array("from_address", "to_address", "contract_address"), lambda x: x.isNotNull()
    ))
    rows = transactions.select("block_number", "timestamp", F.explode(roles).alias("address"))
    agg = rows.groupBy("address").agg(
        F.min(F.struct("block_number", "timestamp")).alias("__first"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    return agg.select("address", F.col("__first.block_number").alias("first_block"),
                      F.col("__first.timestamp").alias("first_timestamp"), "tx_count")


def gas_price_daily_quantiles(transactions: DataFrame) -> DataFrame:
    """Daily median and 90th percentile of gas price, exact at any size.

    Prices are counted once per day.  Four rounds then narrow the range that holds each
    rank, by five decimal digits at a time, so no task sorts the prices of a day."""
    date = utc_date(F.col("timestamp")).alias("date")
    counts = checkpointed(transactions.groupBy(date, "gas_price").agg(F.count(F.lit(1)).alias("n")))
    days = counts.groupBy("date").agg(F.sum("n").alias("transactions"),
                                      F.sum(F.when(F.col("gas_price").isNotNull(), F.col("n"))).alias("priced"))
    price = "decimal(20,0)"
    # The place of each rank among the prices from ``low`` on.
    sought = days.select("date", F.explode(F.array(F.lit(50), F.lit(90))).alias("percent"), F.lit(0).cast(price).alias("low"),
                         F.expr("(priced * percent + 99) div 100").alias("place"))
    for digits in (15, 10, 5, 0):
        def floor_to(zeros: int) -> Column:
            return (F.col("gas_price") - F.col("gas_price") % F.lit(10 ** zeros).cast(price)).cast(price)

        within = counts.join(sought, "date")
        if digits < 15:
            within = within.where(floor_to(digits + 5) == F.col("low"))
        found = within.groupBy("date", "percent", "place", floor_to(digits).alias("next")).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("date", "percent").orderBy("next"))
        sought = checkpointed(found.withColumn("upto", upto).where("upto >= place and upto - n < place").select(
            "date", "percent", F.col("next").alias("low"), (F.col("place") - F.col("upto") + F.col("n")).alias("place")))
    values = sought.groupBy("date").agg(*[F.max(F.when(F.col("percent") == p, F.col("low"))).alias(f"p{p}") for p in (50, 90)])
    return days.join(values, "date", "left").select("date", "transactions", "p50", "p90")


def top_gas_consumers(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` destinations with the most gas used.

    ``row_number() <= k`` lets Spark keep only the top rows of each day in
    every task before the shuffle, so a day's window stays small."""
    per = transactions.where(F.col("to_address").isNotNull()).groupBy(
        utc_date(F.col("timestamp")).alias("date"), F.col("to_address").alias("address")
    ).agg(F.sum("gas_used").alias("gas_used"), F.count(F.lit(1)).alias("transactions"))
    w = Window.partitionBy("date").orderBy(F.col("gas_used").desc(), F.col("address").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "address",
                         "gas_used", "transactions")


def native_transfer_net(transfers: DataFrame) -> DataFrame:
    """Per address: exact net native value received minus sent, and counts."""
    limb_cols = u256.limbs(F.col("value"))
    staged = transfers.select("from_address", "to_address",
                              *[c.alias(f"__v{i}") for i, c in enumerate(limb_cols)])
    legs = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(-1).cast("bigint").alias("sign")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).cast("bigint").alias("sign")),
    )
    rows = staged.select(*[f"__v{i}" for i in range(u256.N_LIMBS)], F.inline(legs))
    agg = rows.groupBy("address").agg(
        *[F.sum(F.col(f"__v{i}") * F.col("sign")).alias(f"n{i}") for i in range(u256.N_LIMBS)],
        F.sum(F.when(F.col("sign") > 0, 1).otherwise(0)).cast("bigint").alias("received_count"),
        F.sum(F.when(F.col("sign") < 0, 1).otherwise(0)).cast("bigint").alias("sent_count"),
    )
    out = u256.render_limb_sums(agg, "n", "net", mode="exact", sign_col="__sign")
    return out.where(F.col("__sign") != 0).select("address", "net", "received_count", "sent_count")
