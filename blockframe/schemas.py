"""Declared schemas of the raw extracts and lookup tables.

Raw tables are read with these schemas, never inferred, so a renamed or
retyped column fails the read instead of flowing on silently."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DecimalType, LongType, StringType, StructField, StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


U64 = DecimalType(20, 0)

RAW_BLOCKS = _schema(
    ("block_number", LongType()), ("timestamp", LongType()), ("block_hash", BinaryType()),
    ("author", BinaryType()), ("gas_used", LongType()), ("base_fee_per_gas", U64),
    ("extra_data", BinaryType()), ("chain_id", LongType()),
)

RAW_TRANSACTIONS = _schema(
    ("block_number", LongType()), ("timestamp", LongType()), ("transaction_hash", BinaryType()),
    ("transaction_index", LongType()), ("nonce", LongType()), ("from_address", BinaryType()),
    ("to_address", BinaryType()), ("contract_address", BinaryType()),
    ("value_string", StringType()), ("input", BinaryType()), ("gas_limit", LongType()),
    ("gas_used", LongType()), ("gas_price", U64), ("transaction_type", LongType()),
    ("max_priority_fee_per_gas", U64), ("max_fee_per_gas", U64), ("success", BooleanType()),
    ("n_input_bytes", LongType()), ("n_input_zero_bytes", LongType()),
    ("n_input_nonzero_bytes", LongType()), ("chain_id", LongType()),
)

RAW_LOGS = _schema(
    ("block_number", LongType()), ("timestamp", LongType()), ("transaction_hash", BinaryType()),
    ("transaction_index", LongType()), ("log_index", LongType()), ("address", BinaryType()),
    ("topic0", BinaryType()), ("topic1", BinaryType()), ("topic2", BinaryType()),
    ("topic3", BinaryType()), ("data", BinaryType()), ("chain_id", LongType()),
)

RAW_NATIVE_TRANSFERS = _schema(
    ("block_number", LongType()), ("transaction_hash", BinaryType()),
    ("transaction_index", LongType()), ("transfer_index", LongType()),
    ("from_address", BinaryType()), ("to_address", BinaryType()),
    ("value_string", StringType()), ("chain_id", LongType()),
)

RAW_CONTRACTS = _schema(
    ("block_number", LongType()), ("transaction_hash", BinaryType()), ("create_index", LongType()),
    ("contract_address", BinaryType()), ("deployer", BinaryType()), ("factory", BinaryType()),
    ("init_code", BinaryType()), ("code", BinaryType()), ("init_code_hash", BinaryType()),
    ("n_init_code_bytes", LongType()), ("n_code_bytes", LongType()), ("code_hash", BinaryType()),
    ("chain_id", LongType()),
)

ADDRESS_LABELS = _schema(
    ("address", BinaryType()), ("label", StringType()), ("entity_id", LongType()),
)

ENTITIES = _schema(("entity_id", LongType()), ("entity_name", StringType()))

CONTRACT_CALLS = _schema(
    ("address", BinaryType()), ("function", StringType()), ("result", BinaryType()),
)

# Raw datasets by name, with their declared schema and the columns whose
# equality means two rows are copies of one extracted row.
RAW_DATASETS = {
    "blocks": (RAW_BLOCKS, ["block_number"]),
    "transactions": (RAW_TRANSACTIONS, ["transaction_hash"]),
    "logs": (RAW_LOGS, ["transaction_hash", "log_index"]),
    "batch_logs": (RAW_LOGS, ["transaction_hash", "log_index"]),
    "native_transfers": (RAW_NATIVE_TRANSFERS, ["transaction_hash", "transfer_index"]),
    "contracts": (RAW_CONTRACTS, ["transaction_hash", "create_index"]),
}

# Load order: blocks first, so that rows needing a block time find it.
LOAD_ORDER = ["blocks", "transactions", "logs", "native_transfers", "contracts"]

LOOKUPS = {
    "address_labels": ADDRESS_LABELS,
    "entities": ENTITIES,
    "contract_calls": CONTRACT_CALLS,
}
