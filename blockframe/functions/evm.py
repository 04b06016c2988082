"""Column helpers for EVM log fields: topics, addresses and hex text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = bytes(20)

# Event signature hashes (keccak-256 of the event signature) that select logs.
TRANSFER = bytes.fromhex("ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
DEPOSIT = bytes.fromhex("e1fffcc4923d04b559f4d29a8bfc6cda04eb5b0d3c460751c2402c5c5cc9109c")
WITHDRAWAL = bytes.fromhex("7fcf532c15f0a6db0bd6d0e038bea71d30d808c7d98cb3bf7268a95bf5081b65")
TRANSFER_SINGLE = bytes.fromhex("c3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62")
PAIR_CREATED = bytes.fromhex("0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9")
V2_SWAP = bytes.fromhex("d78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822")
TRANSFER_BATCH = bytes.fromhex("4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb")
APPROVAL = bytes.fromhex("8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925")
V2_SYNC = bytes.fromhex("1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1")
V3_SWAP = bytes.fromhex("c42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67")

# Wrapped native token of the chain named "ethereum" (its default).
ETHEREUM_WETH = bytes.fromhex("c02aaa39b223fe8d0a0e5c4f27ead9083c756cc2")


def topic_address(topic: Column) -> Column:
    """The last 20 bytes of a 32-byte topic; NULL stays NULL."""
    return F.substring(topic, -20, 20)


def topic_address_or_zero(topic: Column) -> Column:
    """As ``topic_address``, with the zero address for a missing topic."""
    return F.coalesce(topic_address(topic), F.lit(ZERO_ADDRESS))


def hex_lower(col: Column) -> Column:
    return F.lower(F.hex(col))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def month_key(ts: Column) -> Column:
    """year * 100 + month of a timestamp in UTC (e.g. 202407)."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")
