"""Event decoders: typed event tables from the logs table.

Each decoder is a filter on ``topic0`` (a binary equality that Parquet can
push down to row-group statistics) followed by a projection of built-in
byte slices.  There is no shuffle and no Python, and the same function runs
on a batch DataFrame or a micro-batch of a stream.

Input columns: the log envelope ``block_number, timestamp, transaction_hash,
transaction_index, log_index`` plus ``address, topic0..topic3, data``.
Outputs keep binary addresses and 32-byte numbers; rendering to hex and
decimal text happens at presentation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.functions import evm
from blockframe.functions.u256 import last_word, lpad32, word

ENVELOPE = ["block_number", "timestamp", "transaction_hash", "transaction_index", "log_index"]



def _topic(i: int):
    return F.col(f"topic{i}")


def _envelope():
    return [F.col(c) for c in ENVELOPE]


def erc20_plain_transfers(logs: DataFrame) -> DataFrame:
    """Fungible Transfer logs: three topics (topic3 NULL); value is the last data word."""
    return logs.where(
        (_topic(0) == F.lit(evm.TRANSFER)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNull()
    ).select(
        F.col("address").alias("contract"), *_envelope(),
        evm.topic_address(_topic(1)).alias("from"), evm.topic_address(_topic(2)).alias("to"),
        last_word(F.col("data")).alias("value"),
    )


def weth_deposits(logs: DataFrame, weth: bytes | None) -> DataFrame:
    """Wrapped-token Deposit logs of the ``weth`` contract, as mints from zero."""
    if weth is None:
        return erc20_plain_transfers(logs).where(F.lit(False))
    return logs.where((_topic(0) == F.lit(evm.DEPOSIT)) & (F.col("address") == F.lit(weth))).select(
        F.col("address").alias("contract"), *_envelope(),
        F.lit(evm.ZERO_ADDRESS).alias("from"), evm.topic_address_or_zero(_topic(1)).alias("to"),
        last_word(F.col("data")).alias("value"),
    )


def weth_withdrawals(logs: DataFrame, weth: bytes | None) -> DataFrame:
    """Wrapped-token Withdrawal logs of the ``weth`` contract, as burns to zero."""
    if weth is None:
        return erc20_plain_transfers(logs).where(F.lit(False))
    return logs.where((_topic(0) == F.lit(evm.WITHDRAWAL)) & (F.col("address") == F.lit(weth))).select(
        F.col("address").alias("contract"), *_envelope(),
        evm.topic_address_or_zero(_topic(1)).alias("from"), F.lit(evm.ZERO_ADDRESS).alias("to"),
        last_word(F.col("data")).alias("value"),
    )


def erc20_transfers(logs: DataFrame, weth: bytes | None) -> DataFrame:
    """All fungible transfers: plain Transfers plus wrapped-token mints and burns.

    One scan of ``logs`` with a single projection instead of three scans and
    a union, so the three event kinds share the read."""
    is_plain = (_topic(0) == F.lit(evm.TRANSFER)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNull()
    if weth is None:
        return erc20_plain_transfers(logs)
    is_weth = F.col("address") == F.lit(weth)
    is_dep = (_topic(0) == F.lit(evm.DEPOSIT)) & is_weth
    is_wd = (_topic(0) == F.lit(evm.WITHDRAWAL)) & is_weth
    frm = (
        F.when(is_dep, F.lit(evm.ZERO_ADDRESS))
        .when(is_wd, evm.topic_address_or_zero(_topic(1)))
        .otherwise(evm.topic_address(_topic(1)))
    )
    to = (
        F.when(is_dep, evm.topic_address_or_zero(_topic(1)))
        .when(is_wd, F.lit(evm.ZERO_ADDRESS))
        .otherwise(evm.topic_address(_topic(2)))
    )
    return logs.where(is_plain | is_dep | is_wd).select(
        F.col("address").alias("contract"), *_envelope(),
        frm.alias("from"), to.alias("to"), last_word(F.col("data")).alias("value"),
    )


def erc721_transfers(logs: DataFrame) -> DataFrame:
    """NFT Transfer logs: four topics; the token id is topic3."""
    return logs.where(
        (_topic(0) == F.lit(evm.TRANSFER)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNotNull()
    ).select(
        F.col("address").alias("contract"), *_envelope(),
        evm.topic_address(_topic(1)).alias("from"), evm.topic_address(_topic(2)).alias("to"),
        lpad32(_topic(3)).alias("tokenId"),
    )


def erc1155_transfers(logs: DataFrame) -> DataFrame:
    """Multi-token TransferSingle logs; see ``erc1155_batch_transfers`` for batches."""
    return logs.where(
        (_topic(0) == F.lit(evm.TRANSFER_SINGLE)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNotNull()
    ).select(
        F.col("address").alias("contract"), *_envelope(),
        evm.topic_address(_topic(1)).alias("operator"), evm.topic_address(_topic(2)).alias("from"),
        evm.topic_address(_topic(3)).alias("to"), word(F.col("data"), 0).alias("id"), word(F.col("data"), 1).alias("value"),
    )


def _number_at(data: Column, at: Column) -> Column:
    """The data word at byte ``at`` as a count or position; NULL if the word is
    not wholly inside the data or is larger than the data."""
    digits = F.hex(F.substring(data, at + 1, F.lit(32)))
    number = F.when((F.length(digits) == 64) & digits.startswith("0" * 56),
                    F.conv(F.substring(digits, 57, 8), 16, 10).cast("bigint"))
    return F.when(number <= F.octet_length(data), number.cast("int"))


def erc1155_batch_transfers(logs: DataFrame) -> DataFrame:
    """Multi-token TransferBatch logs, one row per position of their two arrays.

    The first two data words say where the ids and the values start, so the
    arrays may stand in any order.  Logs whose arrays differ in length or
    reach past the data give no row, and neither do empty arrays."""
    data = F.col("data")
    batches = logs.where(
        (_topic(0) == F.lit(evm.TRANSFER_BATCH)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNotNull()
    ).withColumns({"_ids": _number_at(data, F.lit(0)), "_values": _number_at(data, F.lit(32))})
    batches = batches.withColumns({"_n": _number_at(data, F.col("_ids")), "_m": _number_at(data, F.col("_values"))})
    room = F.octet_length(data) - F.greatest("_ids", "_values") - 32
    pairs = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.struct(
        F.substring(data, F.col("_ids") + 33 + 32 * i, F.lit(32)).alias("id"),
        F.substring(data, F.col("_values") + 33 + 32 * i, F.lit(32)).alias("value")))
    return batches.where((F.col("_n") > 0) & (F.col("_n") == F.col("_m")) & (F.col("_n") <= room / 32)).select(
        F.col("address").alias("contract"), *_envelope(), F.posexplode(pairs).alias("pair_index", "_pair"),
        evm.topic_address(_topic(1)).alias("operator"), evm.topic_address(_topic(2)).alias("from"),
        evm.topic_address(_topic(3)).alias("to"),
    ).select("contract", *ENVELOPE, "pair_index", "operator", "from", "to", "_pair.id", "_pair.value")


def token_approvals(logs: DataFrame) -> DataFrame:
    """Fungible Approval logs: how much a spender may take from an owner."""
    return logs.where(
        (_topic(0) == F.lit(evm.APPROVAL)) & _topic(1).isNotNull() & _topic(2).isNotNull() & _topic(3).isNull()
    ).select(
        F.col("address").alias("contract"), *_envelope(),
        evm.topic_address(_topic(1)).alias("owner"), evm.topic_address(_topic(2)).alias("spender"),
        last_word(F.col("data")).alias("amount"),
    )


def latest(rows: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """The last row of each key in chain order, reduced before the shuffle.

    Copies of a row tie and are equal, so they need no de-duplication."""
    order = ["block_number", "log_index", "transaction_hash"]
    rest = [c for c in columns if c not in order]
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns])


def amm_v2_pools(logs: DataFrame) -> DataFrame:
    """PairCreated logs from any factory: the pool address is data bytes 12..31."""
    return logs.where(_topic(0) == F.lit(evm.PAIR_CREATED)).select(
        F.col("address").alias("factory"), *_envelope(),
        F.rpad(F.substring(F.col("data"), 13, 20), 20, F.lit(b"\x00")).alias("pool"),
        evm.topic_address_or_zero(_topic(1)).alias("token0"), evm.topic_address_or_zero(_topic(2)).alias("token1"),
        word(F.col("data"), 1).alias("pool_index"),
    )


def amm_v2_swaps(logs: DataFrame) -> DataFrame:
    """Constant-product Swap logs from any emitter; missing words read as 0."""
    return logs.where(_topic(0) == F.lit(evm.V2_SWAP)).select(
        F.col("address").alias("pool"), *_envelope(),
        evm.topic_address_or_zero(_topic(1)).alias("sender"), evm.topic_address_or_zero(_topic(2)).alias("recipient"),
        word(F.col("data"), 0).alias("amount0In"), word(F.col("data"), 1).alias("amount1In"),
        word(F.col("data"), 2).alias("amount0Out"), word(F.col("data"), 3).alias("amount1Out"),
    )


def _int32_of_low_bytes(w):
    v = F.conv(F.hex(F.substring(w, 29, 4)), 16, 10).cast("bigint")
    return F.when(v >= F.lit(1 << 31), v - F.lit(1 << 32)).otherwise(v).cast("int")


def amm_v3_swaps(logs: DataFrame) -> DataFrame:
    """Concentrated-liquidity Swap logs: signed amounts (two's complement 32
    bytes), price, 128-bit liquidity and a signed 24-bit tick."""
    return logs.where(_topic(0) == F.lit(evm.V3_SWAP)).select(
        F.col("address").alias("pool"), *_envelope(),
        evm.topic_address_or_zero(_topic(1)).alias("sender"), evm.topic_address_or_zero(_topic(2)).alias("recipient"),
        word(F.col("data"), 0).alias("amount0"), word(F.col("data"), 1).alias("amount1"),
        word(F.col("data"), 2).alias("sqrtPriceX96"),
        lpad32(F.substring(word(F.col("data"), 3), 17, 16)).alias("liquidity"),
        _int32_of_low_bytes(word(F.col("data"), 4)).alias("tick"),
    )


# The event tables fed by logs, with their decoders and the number columns
# rendered as unsigned (u) or signed (i) decimal text.
EVENT_TABLES = {
    "erc20_transfers": ("contract", {"value": "u"}),
    "erc721_transfers": ("contract", {"tokenId": "u"}),
    "erc1155_transfers": ("contract", {"id": "u", "value": "u"}),
    "amm_v2_pools": ("factory", {"pool_index": "u"}),
    "amm_v2_swaps": ("pool", {"amount0In": "u", "amount1In": "u", "amount0Out": "u", "amount1Out": "u"}),
    "amm_v3_swaps": ("pool", {"amount0": "i", "amount1": "i", "sqrtPriceX96": "u", "liquidity": "u"}),
}


def decode_all(logs: DataFrame, weth: bytes | None) -> dict[str, DataFrame]:
    """All event tables of a logs DataFrame, by table name."""
    return {
        "erc20_transfers": erc20_transfers(logs, weth),
        "erc721_transfers": erc721_transfers(logs),
        "erc1155_transfers": erc1155_transfers(logs),
        "amm_v2_pools": amm_v2_pools(logs),
        "amm_v2_swaps": amm_v2_swaps(logs),
        "amm_v3_swaps": amm_v3_swaps(logs),
    }


EVENT_TOPICS = [
    evm.TRANSFER, evm.DEPOSIT, evm.WITHDRAWAL, evm.TRANSFER_SINGLE,
    evm.PAIR_CREATED, evm.V2_SWAP, evm.V3_SWAP,
]
