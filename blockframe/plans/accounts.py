"""Account jobs over a chain folder: sender summaries and destination reports.

Window reports take ``days`` and ``as_of``.  ``as_of`` defaults to the current
time; pass the end of an extract for a reproducible report over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.operators import accounts
from blockframe.plans.enrichment import erc20_meta_table
from blockframe.plans.inputs import TRANSACTIONS_CTE_SQL, ChainInputs, present, ts_sql
from blockframe.plans.storage import materialize, refresh_table
from blockframe.session import new_work_dir


def end_of_data_day(transactions: DataFrame) -> dt.datetime:
    """Midnight UTC after the latest transaction (a one-row aggregate).

    ``timestamp`` may be a timestamp or raw epoch seconds; a maximum needs no
    de-duplication, so raw rows can be passed as they are."""
    ts = transactions.schema["timestamp"].dataType.typeName()
    seconds = F.col("timestamp") if ts in ("long", "integer") else F.unix_seconds("timestamp")
    last = transactions.agg(F.max(seconds).alias("t")).collect()[0]["t"]
    if last is None:
        return dt.datetime.now(dt.timezone.utc)
    day = dt.datetime.fromtimestamp(last, dt.timezone.utc).date() + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _window(chain: ChainInputs, days: int, as_of: dt.datetime | None):
    tx = chain.transactions()
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return tx, as_of, accounts.trailing_days(tx, days, as_of)


def active_eoa_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime measures per sender with an estimated count of destinations;
    stored as mergeable partial states, finalized on read."""
    tx = ChainInputs(spark, root).transactions()
    stored = materialize(spark, accounts.eoa_partial_states(tx), "active_eoa_summary")
    return present(accounts.merge_eoa_states(stored), hex_cols=["eoa"])


def active_eoa_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime measures per sender with an exact count of destinations."""
    tx = ChainInputs(spark, root).transactions()
    return present(accounts.active_eoa_summary(tx, exact=True), hex_cols=["eoa"])


def trailing_days(spark: SparkSession, root: str, days: int = 7,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Transactions no older than ``days`` before ``as_of``."""
    _, _, window = _window(ChainInputs(spark, root), days, as_of)
    return present(window.select("transaction_hash", "timestamp"), hex_cols=["transaction_hash"])


def destination_activity(spark: SparkSession, root: str, days: int = 7,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Per destination in the window: transactions and exact distinct senders."""
    _, _, window = _window(ChainInputs(spark, root), days, as_of)
    return present(accounts.destination_activity(window), upper_hex=["address"])


def approx_destination_activity(spark: SparkSession, root: str, days: int = 7,
                                as_of: dt.datetime | None = None) -> DataFrame:
    """Per destination in the window: transactions and estimated distinct senders."""
    _, _, window = _window(ChainInputs(spark, root), days, as_of)
    out = accounts.destination_activity(window, approx=True)
    return present(out.withColumn("approx_unique_senders", F.col("approx_unique_senders").cast("bigint")),
                   upper_hex=["address"])


def with_deployments(spark: SparkSession, root: str, days: int = 7,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Window destinations with their deployment time when deployed in the window."""
    _, _, window = _window(ChainInputs(spark, root), days, as_of)
    out = accounts.with_deployments(accounts.destination_activity(window), window)
    return present(out.select("address", "transaction_count", "unique_senders_count",
                              "deployment_timestamp"), upper_hex=["address"])


def with_labels(spark: SparkSession, root: str, days: int = 7,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Window destinations with every external label and entity name."""
    chain = ChainInputs(spark, root)
    _, _, window = _window(chain, days, as_of)
    out = accounts.with_labels(accounts.destination_activity(window),
                               chain.lookup("address_labels"), chain.lookup("entities"))
    return present(out.select("address", "transaction_count", "unique_senders_count", "label", "entity"),
                   upper_hex=["address"])


def with_token_info(spark: SparkSession, root: str, days: int = 7,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Window destinations marked as known fungible tokens, with the token name."""
    chain = ChainInputs(spark, root)
    _, _, window = _window(chain, days, as_of)
    out = accounts.with_token_info(accounts.destination_activity(window), erc20_meta_table(chain))
    return present(out.select("address", "transaction_count", "unique_senders_count", "is_erc20",
                              "erc20_name"), upper_hex=["address"])


def hot_contracts_report(spark: SparkSession, root: str, days: int = 7, limit: int = 1000,
                         as_of: dt.datetime | None = None) -> DataFrame:
    chain = ChainInputs(spark, root)
    tx = chain.transactions()
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return accounts.hot_contracts(tx, erc20_meta_table(chain), chain.lookup("address_labels"),
                                  chain.lookup("entities"), as_of, days, limit)


def hot_contracts(spark: SparkSession, root: str, days: int = 7, limit: int = 1000,
                  as_of: dt.datetime | None = None, table_root: str | None = None) -> DataFrame:
    """The busiest destinations by distinct senders, written over the table
    ``hot_contracts_<days>d`` (replacing its content) and read back."""
    report = hot_contracts_report(spark, root, days, limit, as_of)
    path = f"{table_root or new_work_dir(spark, 'reports')}/hot_contracts_{days}d"
    refresh_table(report, path)
    # Parquet keeps no row order; restore the report's ranking on read.
    return spark.read.parquet(path).orderBy(
        F.col("unique_senders_count").desc(), F.col("transaction_count").desc(),
        F.col("address").asc_nulls_first(), F.col("label").asc_nulls_first(),
        F.col("entity").asc_nulls_first(), F.col("deployment_timestamp").asc_nulls_first(),
    )


def entity_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions sent and received per labelled entity."""
    chain = ChainInputs(spark, root)
    return accounts.entity_activity(chain.transactions(), chain.lookup("address_labels"),
                                    chain.lookup("entities"))


def failed_transactions_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Per destination: failed and total transactions and the failure share."""
    out = accounts.failed_transactions_by_destination(ChainInputs(spark, root).all_transactions())
    return present(out, hex_cols=["address"])


def sender_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of new senders and how many are still active in later weeks."""
    return accounts.sender_retention(ChainInputs(spark, root).transactions())


def transactions_page(spark: SparkSession, root: str, size: int = 1_000_000,
                      offset: int = 0, after: tuple | None = None) -> DataFrame:
    """One page of transactions in storage order; ``after``, the order columns of
    the last row of the page before, reads deep pages without skipping rows."""
    out = accounts.transactions_page(ChainInputs(spark, root).transactions(), size, offset, after)
    out = out.select("block_number", "timestamp", "transaction_hash", "transaction_index",
                     "from_address", "value")
    return present(out, hex_cols=["transaction_hash", "from_address"], unsigned=["value"])


# Reference SQL (DuckDB) of the window reports for as_of 2024-07-31 00:00 UTC
# and 7 days: the window starts at epoch second 1721779200.
_WINDOW = "tx.timestamp >= 1721779200"
_ACTIVITY = (
    "act AS (SELECT to_address AS a, count(*) AS n, count(DISTINCT from_address) AS s "
    f"FROM tx WHERE {_WINDOW} GROUP BY to_address)"
)

DESTINATION_ACTIVITY_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL}, {_ACTIVITY} "
    "SELECT hex(a) AS address, n AS transaction_count, s AS unique_senders_count FROM act"
)

TRAILING_DAYS_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL} "
    f"SELECT lower(hex(transaction_hash)) AS transaction_hash, {ts_sql('timestamp')} AS timestamp "
    f"FROM tx WHERE {_WINDOW}"
)

WITH_DEPLOYMENTS_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL}, {_ACTIVITY}, "
    f"dep AS (SELECT contract_address AS a, min(timestamp) AS t FROM tx WHERE {_WINDOW} "
    "AND contract_address IS NOT NULL GROUP BY contract_address) "
    "SELECT hex(act.a) AS address, n AS transaction_count, s AS unique_senders_count, "
    f"{ts_sql('dep.t')} AS deployment_timestamp FROM act LEFT JOIN dep ON dep.a = act.a"
)

WITH_LABELS_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL}, {_ACTIVITY}, "
    "l AS (SELECT DISTINCT address, label, entity_id FROM address_labels) "
    "SELECT hex(act.a) AS address, n AS transaction_count, s AS unique_senders_count, "
    "l.label AS label, e.entity_name AS entity FROM act LEFT JOIN l ON l.address = act.a "
    "LEFT JOIN entities e ON e.entity_id = l.entity_id"
)

FAILED_TRANSACTIONS_BY_DESTINATION_SQL = (
    "WITH t AS (SELECT DISTINCT ON (transaction_hash) * FROM raw_transactions) "
    "SELECT lower(hex(to_address)) AS address, count(*) AS total, "
    "count(*) FILTER (WHERE NOT success) AS failed, "
    "CAST(count(*) FILTER (WHERE NOT success) AS DOUBLE) / count(*) AS failure_rate, "
    "CAST(coalesce(sum(gas_used) FILTER (WHERE NOT success), 0) AS BIGINT) AS failed_gas_used "
    "FROM t GROUP BY to_address HAVING count(*) FILTER (WHERE NOT success) > 0"
)

ENTITY_ACTIVITY_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL}, "
    "m AS (SELECT DISTINCT address, entity_id FROM address_labels WHERE entity_id IS NOT NULL), "
    "ids AS (SELECT DISTINCT entity_id FROM m), "
    "names AS (SELECT entity_id, min(trim(entity_name)) AS entity_name FROM entities GROUP BY entity_id), "
    "sent AS (SELECT m.entity_id, count(*) AS n FROM tx JOIN m ON tx.from_address = m.address GROUP BY 1), "
    "recv AS (SELECT m.entity_id, count(*) AS n, count(DISTINCT tx.from_address) AS s "
    "FROM tx JOIN m ON tx.to_address = m.address GROUP BY 1) "
    "SELECT ids.entity_id, names.entity_name, coalesce(sent.n, 0) AS sent, "
    "coalesce(recv.n, 0) AS received, coalesce(recv.s, 0) AS senders "
    "FROM ids LEFT JOIN names USING (entity_id) LEFT JOIN sent USING (entity_id) "
    "LEFT JOIN recv USING (entity_id)"
)

ACTIVE_EOA_SUMMARY_EXACT_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL} "
    "SELECT lower(hex(from_address)) AS eoa, count(*) AS number_of_transactions, "
    f"{ts_sql('min(timestamp)')} AS first_transaction_time, "
    f"{ts_sql('max(timestamp)')} AS last_transaction_time, "
    "CAST(sum(gas_used) AS BIGINT) AS total_gas_used, "
    "CAST(sum(v) AS VARCHAR) AS total_value_transferred, "
    "CAST(sum(v) AS DOUBLE) / count(*) AS average_transaction_value, "
    "CAST(max(v) AS VARCHAR) AS max_transaction_value, CAST(min(v) AS VARCHAR) AS min_transaction_value, "
    "count(DISTINCT coalesce(to_address, from_hex('" + "00" * 20 + "'))) AS number_of_unique_to, "
    "count(contract_address) AS number_of_contracts_created FROM tx GROUP BY from_address"
)

TRANSACTIONS_PAGE_SQL = (
    f"WITH {TRANSACTIONS_CTE_SQL} "
    f"SELECT block_number, {ts_sql('timestamp')} AS timestamp, lower(hex(transaction_hash)) AS transaction_hash, "
    "transaction_index, lower(hex(from_address)) AS from_address, CAST(v AS VARCHAR) AS value FROM tx "
    "ORDER BY block_number, timestamp, transaction_hash, transaction_index LIMIT 1000000"
)
