"""Account statements of a chain folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframe.functions import evm
from blockframe.operators import events, statement
from blockframe.plans.inputs import ChainInputs, present
from blockframe.plans.storage import materialize
from blockframe.sources.raw import exact_distinct


def account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Statement of every address, stored in address order, so that reading one skips the others."""
    chain = ChainInputs(spark, root)
    batches = events.erc1155_batch_transfers(chain.logs_of([evm.TRANSFER_BATCH], extracts=("logs", "batch_logs")))
    paid = exact_distinct(chain.raw("transactions").select(
        *statement.ENVELOPE, "from_address", "gas_used", "gas_price")).withColumn("timestamp", F.timestamp_seconds("timestamp"))
    moved = statement.movements(chain.native_transfers(), chain.erc20_transfers(), chain.erc721_transfers(),
                                chain.erc1155_transfers(), batches, paid)
    out = statement.account_statement(moved, partial(materialize, spark))
    table = materialize(spark, out, "account_statement")
    return present(table.drop("transaction_index"), hex_cols=["address", "contract", "transaction_hash", "counterparty"],
                   unsigned=["id"])
