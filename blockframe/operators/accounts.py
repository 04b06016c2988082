"""Account analytics: per-sender lifetime summaries and destination reports.

Distinct counts are computed in two explicit steps: first one row per
(key, member) pair, shuffled on the pair, then a count per key.  A hot key
(an automated sender, a popular contract) is thereby spread over many tasks
in the first step and shrunk by map-side partial aggregation in the second,
so no single task ever holds a hot key's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.functions import u256
from blockframe.functions.evm import ZERO_ADDRESS, utc_date

HLL_LG_K = 14  # about 0.8% relative error; small sets are kept exactly
VALUE_PREFIX = "v"


def trailing_days(df: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    """Rows with ``timestamp >= as_of - days``: inclusive, no upper bound."""
    start = as_of - dt.timedelta(days=days)
    return df.where(F.col("timestamp") >= F.lit(start))


def _destination(tx: DataFrame) -> DataFrame:
    # A creation has no destination and counts as the zero address.
    return tx.withColumn("__to", F.coalesce(F.col("to_address"), F.lit(ZERO_ADDRESS)))


def _state_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.min("timestamp").alias("first_transaction_time"),
        F.max("timestamp").alias("last_transaction_time"),
        F.sum("gas_used").alias("total_gas_used"),
        *u256.limb_sum_aggs(F.col("value"), VALUE_PREFIX),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.count("contract_address").alias("number_of_contracts_created"),
    ]


def _merge_aggs() -> list:
    return [
        F.sum("number_of_transactions").alias("number_of_transactions"),
        F.min("first_transaction_time").alias("first_transaction_time"),
        F.max("last_transaction_time").alias("last_transaction_time"),
        F.sum("total_gas_used").alias("total_gas_used"),
        *u256.merge_limb_aggs(VALUE_PREFIX),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.sum("number_of_contracts_created").alias("number_of_contracts_created"),
    ]


def eoa_partial_states(transactions: DataFrame) -> DataFrame:
    """Mergeable per-sender state with an HLL sketch of destinations.

    Columns: ``eoa``, counts, time bounds, gas, value limb sums, value
    bounds, created contracts and ``to_sketch`` (binary HLL sketch)."""
    tx = _destination(transactions).withColumnRenamed("from_address", "eoa")
    return tx.groupBy("eoa").agg(*_state_aggs(), F.hll_sketch_agg("__to", HLL_LG_K).alias("to_sketch"))


def eoa_exact_partial_states(transactions: DataFrame) -> DataFrame:
    """Mergeable per-(sender, destination) state: exact distinct counting
    keeps the pairs, which are re-counted after merging."""
    tx = _destination(transactions).withColumnRenamed("from_address", "eoa")
    return tx.groupBy("eoa", F.col("__to").alias("to")).agg(*_state_aggs())


def merge_eoa_states(partials: DataFrame) -> DataFrame:
    """Merge partial per-sender states (sketch form) from separate batches."""
    merged = merge_partial_states(partials)
    return _finalize(merged.withColumn("number_of_unique_to", F.hll_sketch_estimate("to_sketch")))


def merge_eoa_exact_states(pair_partials: DataFrame) -> DataFrame:
    """Merge (sender, destination) partial states and count destinations exactly."""
    pairs = pair_partials.groupBy("eoa", "to").agg(*_merge_aggs())
    merged = pairs.groupBy("eoa").agg(*_merge_aggs(), F.count(F.lit(1)).alias("number_of_unique_to"))
    return _finalize(merged)


def _finalize(merged: DataFrame) -> DataFrame:
    # The mean is the merged total over the merged count, never a mean of means.
    total = None
    for i, name in enumerate(u256.limb_names(VALUE_PREFIX)):
        term = F.col(name).cast("double") * F.lit(float(1 << (16 * i)))
        total = term if total is None else total + term
    df = merged.withColumn("average_transaction_value", total / F.col("number_of_transactions"))
    df = u256.render_limb_sums(df, VALUE_PREFIX, "total_value_transferred", mode="exact")
    df = u256.render_u256(df, "max_value", "max_transaction_value")
    df = u256.render_u256(df, "min_value", "min_transaction_value")
    return df.select(
        "eoa", "number_of_transactions", "first_transaction_time", "last_transaction_time",
        "total_gas_used", "total_value_transferred", "average_transaction_value",
        "max_transaction_value", "min_transaction_value",
        F.col("number_of_unique_to").cast("bigint").alias("number_of_unique_to"),
        "number_of_contracts_created",
    )


def active_eoa_summary(transactions: DataFrame, exact: bool = False) -> DataFrame:
    """Lifetime measures per sending account.

    ``exact=False`` estimates distinct destinations with an HLL sketch (the
    state stays small per sender); ``exact=True`` counts them exactly."""
    if exact:
        return merge_eoa_exact_states(eoa_exact_partial_states(transactions))
    return merge_eoa_states(eoa_partial_states(transactions))


def destination_activity(window_tx: DataFrame, approx: bool = False) -> DataFrame:
    """Per destination: transactions and distinct senders (creations form one
    NULL group).  Exact by default; ``approx`` uses an HLL sketch instead."""
    if approx:
        return window_tx.groupBy(F.col("to_address").alias("address")).agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("from_address", HLL_LG_K)).alias("approx_unique_senders"),
        )
    pairs = window_tx.groupBy(F.col("to_address").alias("address"), "from_address").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("address").agg(
        F.sum("n").alias("transaction_count"), F.count(F.lit(1)).alias("unique_senders_count")
    )


def with_deployments(activity: DataFrame, window_tx: DataFrame) -> DataFrame:
    """Attach the deployment time of destinations created inside the window.

    Older deployments do not match and give NULL."""
    deployments = window_tx.where(F.col("contract_address").isNotNull()).groupBy(
        F.col("contract_address").alias("address")
    ).agg(F.min("timestamp").alias("deployment_timestamp"))
    return activity.join(deployments, "address", "left")


def distinct_labels(labels: DataFrame) -> DataFrame:
    return labels.dropDuplicates(["address", "label", "entity_id"])


def with_labels(activity: DataFrame, labels: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per matching label (or one with NULL label), then one per
    matching entity row (NULL entity when none)."""
    labelled = activity.join((distinct_labels(labels)), "address", "left")
    named = labelled.join(
        (entities.withColumnRenamed("entity_name", "entity")), "entity_id", "left"
    )
    return named.drop("entity_id")


def with_token_info(activity: DataFrame, erc20_meta: DataFrame) -> DataFrame:
    """``is_erc20`` when the address has a metadata row; ``erc20_name`` its name or ''."""
    meta = erc20_meta.select(F.col("contract").alias("address"), F.col("name").alias("__name"),
                             F.lit(True).alias("__known"))
    out = activity.join(meta, "address", "left")
    return out.withColumns({
        "is_erc20": F.coalesce(F.col("__known"), F.lit(False)),
        "erc20_name": F.coalesce(F.col("__name"), F.lit("")),
    }).drop("__name", "__known")


def hot_contracts(transactions: DataFrame, erc20_meta: DataFrame, labels: DataFrame,
                  entities: DataFrame, as_of: dt.datetime, days: int = 7,
                  limit: int = 1000) -> DataFrame:
    """Destinations with the most distinct senders over the last ``days``.

    The limit applies after the label joins; ties break deterministically.
    Plain accounts rank too; creations form one group shown as ''."""
    window_tx = trailing_days(transactions, days, as_of)
    activity = destination_activity(window_tx)
    activity = with_deployments(activity, window_tx)
    activity = with_labels(activity, labels, entities)
    activity = with_token_info(activity, erc20_meta)
    ranked = activity.select(
        F.coalesce(F.hex("address"), F.lit("")).alias("address"), "entity", "label",
        "deployment_timestamp", "transaction_count", "unique_senders_count", "is_erc20", "erc20_name",
    )
    return ranked.orderBy(
        F.col("unique_senders_count").desc(), F.col("transaction_count").desc(),
        F.col("address").asc_nulls_first(), F.col("label").asc_nulls_first(),
        F.col("entity").asc_nulls_first(), F.col("deployment_timestamp").asc_nulls_first(),
    ).limit(limit)


def entity_activity(transactions: DataFrame, labels: DataFrame, entities: DataFrame) -> DataFrame:
    """Transactions sent and received per labelled entity.

    A transaction counts once per entity even when several labels match."""
    members = (
        labels.where(F.col("entity_id").isNotNull()).select("address", "entity_id").distinct()
    )
    # Transactions are counted per address and pair first, so busy addresses join as few rows.
    pairs = transactions.groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("n"))
    sent = (pairs.groupBy(F.col("from_address").alias("address")).agg(F.sum("n").alias("n"))
            .join(members, "address").groupBy("entity_id").agg(F.sum("n").alias("sent")))
    arrived = pairs.join(members.withColumnRenamed("address", "to_address"), "to_address")
    received = arrived.groupBy("entity_id").agg(F.sum("n").alias("received"))
    senders = (
        arrived.select("entity_id", "from_address").distinct()
        .groupBy("entity_id").agg(F.count(F.lit(1)).alias("senders"))
    )
    names = entities.groupBy("entity_id").agg(
        F.min(F.when(F.col("entity_name").isNotNull(), F.trim("entity_name"))).alias("entity_name")
    )
    ids = members.select("entity_id").distinct()
    out = (ids.join(names, "entity_id", "left").join(sent, "entity_id", "left")
           .join(received, "entity_id", "left").join(senders, "entity_id", "left"))
    return out.select(
        "entity_id", "entity_name",
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
    )


def failed_transactions_by_destination(all_transactions: DataFrame) -> DataFrame:
    """Per destination with a failed transaction: totals, failures and share."""
    failed = ~F.col("success")
    agg = all_transactions.groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(failed, F.col("gas_used"))).alias("failed_gas_used"),
    )
    return agg.where(F.col("failed") > 0).select(
        "address", "total", "failed",
        (F.col("failed") / F.col("total")).cast("double").alias("failure_rate"),
        F.coalesce("failed_gas_used", F.lit(0)).cast("bigint").alias("failed_gas_used"),
    )


PAGE_ORDER = ["block_number", "timestamp", "transaction_hash", "transaction_index"]


def page_index(transactions: DataFrame, group: int = 10_000) -> DataFrame:
    """Transactions of each block (``in_block``) and in all blocks ``before`` it.

    Small enough to store beside the table, so that any page finds its blocks.  Running
    totals are taken over groups of blocks first, so no task sees all blocks."""
    counts = transactions.groupBy("block_number").agg(F.count(F.lit(1)).alias("in_block")).withColumn(
        "_group", F.floor(F.coalesce("block_number", F.lit(-1)) / group))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy("_group").agg(F.sum("in_block").alias("_rows")).select(
        "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_group").orderBy("block_number").rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(groups, "_group", "left").select(
        "block_number", "in_block", (F.col("_before") + F.coalesce(F.sum("in_block").over(within), F.lit(0))).alias("before"))


def transactions_page(transactions: DataFrame, size: int = 1_000_000, offset: int = 0,
                      after: tuple | None = None, index: DataFrame | None = None) -> DataFrame:
    """One page of transactions in storage order.

    ``offset`` skips rows from the start.  A page index, given or made here, tells which
    blocks hold the page, and only these are read and sorted.  The page is cut within its
    first and last block, so no task sees all of it.  To page through all of
    history, pass ``after``, the (block_number, timestamp, transaction_hash,
    transaction_index) of the previous page's last row: the filter reaches the scan."""
    df = transactions
    if after is not None:
        b, t, h, i = after
        key = F.struct(*[F.col(c) for c in PAGE_ORDER])
        df = df.where(key > F.struct(F.lit(b).cast("bigint"), F.lit(t).cast("timestamp"),
                                     F.lit(h).cast("binary"), F.lit(i).cast("bigint")))
        df = df.where(F.col("block_number") >= F.lit(b))
        index = None
    index = page_index(df) if index is None else index
    border = F.struct("before", "block_number")
    first, last = index.where((F.col("before") < offset + size) & (F.col("before") + F.col("in_block") > offset)).agg(
        F.min(border), F.max(border)).first()
    if first is None:
        return df.limit(0)
    block = F.col("block_number")
    # Rows without a block number sort first.
    held = (block.between(first.block_number, last.block_number) if first.block_number is not None
            else block.isNull() | (block <= F.lit(last.block_number)))
    place = F.row_number().over(Window.partitionBy("block_number").orderBy(*PAGE_ORDER[1:]))
    return (df.where(held).withColumn("_place", place)
            .where(~block.eqNullSafe(F.lit(first.block_number)) | (F.col("_place") > offset - first.before))
            .where(~block.eqNullSafe(F.lit(last.block_number)) | (F.col("_place") <= offset + size - last.before))
            .drop("_place").orderBy(*PAGE_ORDER))


def sender_retention(transactions: DataFrame) -> DataFrame:
    """Per weekly cohort of new senders: how many are active in each later week.

    Weeks start on Monday UTC; a sender belongs to the week of its first transaction."""
    day = utc_date(F.col("timestamp"))
    active = transactions.select("from_address", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = active.groupBy("from_address").agg(F.min("week").alias("cohort_week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.join(first, "from_address").groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("senders"))
    # One row per week in each cohort, so the window stays small.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("senders"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("senders") / F.col("cohort_size"))


def merge_partial_states(partials: DataFrame) -> DataFrame:
    """One partial state per sender, still mergeable with later ones."""
    return partials.groupBy("eoa").agg(*_merge_aggs(), F.hll_union_agg("to_sketch", True).alias("to_sketch"))
