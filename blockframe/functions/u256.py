"""Exact 256-bit integers in Spark.

Spark decimals stop at 38 digits, while token amounts, token ids and pool
prices are unsigned 256-bit integers.  Values are therefore stored as 32-byte
big-endian binary ("u256"); the same bytes read as two's complement give the
signed form ("i256").  Byte order equals numeric order for u256, so ``min`` and
``max`` work directly on the binary column.

Sums split a value into sixteen 16-bit limbs (least significant first) with
built-in expressions.  Limb sums are plain ``bigint`` sums: they aggregate
with Spark's map-side partial aggregation, merge across batches by adding,
and stay exact for up to 2^47 rows per key, far beyond any hot key.

Only the edges run Python, in Arrow-batched pandas UDFs: parsing decimal
text into bytes and rendering bytes or limb sums as decimal text.  Carries
are normalised with vectorised numpy; Python integers only format the
final value.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMB_BITS = 16
N_LIMBS = 16
LIMB_BASE = 1 << LIMB_BITS
LIMB_MASK = LIMB_BASE - 1
WORD_BITS = 32
N_WORDS = 8

MODULUS = 1 << 256
HALF = 1 << 255
MAX_U256_TEXT = str(MODULUS - 1)


# --- bytes ---------------------------------------------------------------


def lpad32(col: Column) -> Column:
    """Left-pad binary with zero bytes to 32 bytes (short words read as numbers)."""
    return F.lpad(col, 32, F.lit(b"\x00"))


def word(data: Column, i: int) -> Column:
    """Word ``i`` of ABI data: bytes [32i, 32i+32); missing bytes read as 0."""
    return lpad32(F.substring(data, 32 * i + 1, 32))


def last_word(data: Column) -> Column:
    """The last 32 bytes of data as a number; empty data is 0."""
    return lpad32(F.substring(data, -32, 32))


def is_negative(i256: Column) -> Column:
    """True when the two's-complement reading of a 32-byte value is negative."""
    return F.substring(i256, 1, 1) >= F.lit(b"\x80")


def words32(u256: Column) -> list[Column]:
    """Eight 32-bit words (bigint) of a 32-byte value, least significant first."""
    h = F.hex(u256)
    return [
        F.conv(F.substring(h, 64 - 8 * (k + 1) + 1, 8), 16, 10).cast("bigint")
        for k in range(N_WORDS)
    ]


def limbs(u256: Column) -> list[Column]:
    """Sixteen 16-bit limbs (bigint) of a 32-byte value, least significant first."""
    out = []
    for w in words32(u256):
        out.append(w.bitwiseAND(F.lit(LIMB_MASK)))
        out.append(F.shiftright(w, LIMB_BITS))
    return out


# --- parsing -------------------------------------------------------------


def is_valid_decimal(text: Column) -> Column:
    """ASCII digits only (leading zeros allowed) and below 2^256."""
    s = F.regexp_replace(text, r"^0+", "")
    fits = (F.length(s) < len(MAX_U256_TEXT)) | (
        (F.length(s) == len(MAX_U256_TEXT)) & (s <= F.lit(MAX_U256_TEXT))
    )
    return F.coalesce(text.rlike(r"^[0-9]+\z") & fits, F.lit(False))


def _parse_one(text):
    if text is None or not text or not text.isascii() or not text.isdigit():
        return None
    digits = text.lstrip("0")
    if len(digits) > len(MAX_U256_TEXT):
        return None
    v = int(digits or "0")
    return v.to_bytes(32, "big") if v < MODULUS else None


def _parse_series(texts: pd.Series) -> pd.Series:
    return texts.map(_parse_one)


@lru_cache(maxsize=None)
def _udf(kind: str):
    # Built on first use: declaring a pandas UDF needs an active session.
    if kind == "parse":
        return F.pandas_udf(_parse_series, "binary")
    if kind == "unsigned":
        return F.pandas_udf(_unsigned_series, "string")
    if kind == "signed":
        return F.pandas_udf(_signed_series, "string")
    if kind == "wrap":
        return F.pandas_udf(_render_wrap_frame, RENDER_SCHEMA)
    if kind == "exact":
        return F.pandas_udf(_render_exact_frame, RENDER_SCHEMA)
    raise ValueError(kind)


def parse_decimal(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: decimal text as 32-byte u256, NULL when malformed."""
    return df.withColumn(out_col, _udf("parse")(F.col(f"`{text_col}`")))


# --- aggregation ----------------------------------------------------------


def limb_names(prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(N_LIMBS)]


def limb_sum_aggs(u256: Column, prefix: str, sign: Column | None = None) -> list[Column]:
    """Aggregate expressions summing the limbs of ``u256`` times ``sign``."""
    cols = limbs(u256)
    if sign is not None:
        cols = [c * sign for c in cols]
    return [F.sum(c).alias(f"{prefix}{i}") for i, c in enumerate(cols)]


def merge_limb_aggs(prefix: str) -> list[Column]:
    """Re-sum stored partial limb sums (the merge step of a rollup)."""
    return [F.sum(n).alias(n) for n in limb_names(prefix)]


# --- normalising sums (JVM side) -----------------------------------------


def wrap_limb_sums(df: DataFrame, prefix: str, binary_col: str, sign_col: str) -> DataFrame:
    """Carry-propagate limb sums ``{prefix}0..15`` modulo 2^256 with built-in
    expressions: ``binary_col`` gets the 32-byte two's-complement result and
    ``sign_col`` -1, 0 or 1.  The limb columns are dropped.

    Cheap enough for every row, so zero results can be filtered and rows
    ranked before any value is turned into text."""
    names = limb_names(prefix)
    out, carry = [], F.lit(0).cast("bigint")
    for n in names:
        t = F.col(n).cast("bigint") + carry
        out.append(t.bitwiseAND(F.lit(LIMB_MASK)))
        carry = F.shiftright(t, LIMB_BITS)
    tmp = [f"__w{i}" for i in range(N_LIMBS)]
    df = df.withColumns(dict(zip(tmp, out))).drop(*names)
    top = F.col(tmp[-1])
    sign = (F.when(F.greatest(*[F.col(c) for c in tmp]) == 0, F.lit(0))
            .when(top >= F.lit(1 << (LIMB_BITS - 1)), F.lit(-1)).otherwise(F.lit(1)))
    value = F.unhex(F.concat(*[F.lpad(F.hex(F.col(c)), 4, "0") for c in reversed(tmp)]))
    return df.withColumns({binary_col: value, sign_col: sign}).drop(*tmp)


# --- rendering ------------------------------------------------------------

RENDER_SCHEMA = "text string, bin binary, sign int"


def _normalise(limb_matrix: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-propagate int64 limb sums (rows x 16): 16-bit limbs and the
    multiple of 2^256 above them (``top`` included)."""
    carry = np.zeros(limb_matrix.shape[0], dtype=np.int64)
    out = np.empty(limb_matrix.shape, dtype=np.uint16)
    for i in range(limb_matrix.shape[1]):
        t = limb_matrix[:, i] + carry
        out[:, i] = (t & LIMB_MASK).astype(np.uint16)
        carry = t >> LIMB_BITS
    return out, carry + top


def _render_frame(limb_lists: pd.Series, tops: pd.Series, wrap: bool) -> pd.DataFrame:
    n = len(limb_lists)
    if n == 0:
        return pd.DataFrame({"text": pd.Series([], dtype=object), "bin": pd.Series([], dtype=object),
                             "sign": pd.Series([], dtype="int32")})
    matrix = np.stack([np.asarray(x, dtype=np.int64) for x in limb_lists])
    top = tops.to_numpy(dtype=np.int64)
    low, high = _normalise(matrix, top)
    buf = low[:, ::-1].astype(">u2").tobytes()
    texts, bins, signs = [], [], []
    for r in range(n):
        b = buf[32 * r:32 * (r + 1)]
        v = int.from_bytes(b, "big")
        if wrap:
            if v >= HALF:
                v -= MODULUS
        else:
            v += int(high[r]) << 256
        texts.append(str(v))
        bins.append(b)
        signs.append((v > 0) - (v < 0))
    return pd.DataFrame({"text": texts, "bin": bins, "sign": np.asarray(signs, dtype=np.int32)})


def _render_wrap_frame(limb_lists: pd.Series, tops: pd.Series) -> pd.DataFrame:
    return _render_frame(limb_lists, tops, wrap=True)


def _render_exact_frame(limb_lists: pd.Series, tops: pd.Series) -> pd.DataFrame:
    return _render_frame(limb_lists, tops, wrap=False)


def render_limb_sums(
    df: DataFrame,
    prefix: str,
    out_col: str,
    mode: str = "wrap",
    top: str | None = None,
    binary_col: str | None = None,
    sign_col: str | None = None,
) -> DataFrame:
    """Turn limb sums ``{prefix}0..15`` into decimal text in ``out_col``.

    mode ``"wrap"``: the sum modulo 2^256, read as two's complement (signed).
    mode ``"exact"``: the exact signed integer, plus ``top`` times 2^256 when
    given; it may exceed 78 digits.  ``binary_col`` also keeps the 32-byte
    result modulo 2^256; ``sign_col`` keeps -1, 0 or 1 of the rendered value.
    """
    if mode not in ("wrap", "exact"):
        raise ValueError(f"unknown mode {mode!r}")
    names = limb_names(prefix)
    udf = _udf(mode)
    top_col = F.col(top).cast("bigint") if top else F.lit(0).cast("bigint")
    tmp = f"__render_{out_col}"
    df = df.withColumn(tmp, udf(F.array(*[F.col(n).cast("bigint") for n in names]), top_col))
    extras = {out_col: F.col(f"{tmp}.text")}
    if binary_col:
        extras[binary_col] = F.col(f"{tmp}.bin")
    if sign_col:
        extras[sign_col] = F.col(f"{tmp}.sign")
    return df.withColumns(extras).drop(tmp, *names, *([top] if top else []))


def exact_value(parts: list[Column], top: Column) -> Column:
    """``text`` and ``sign`` of the exact integer with these limbs, plus ``top`` times 2^256."""
    return _udf("exact")(F.array(*parts), top.cast("bigint"))


def _text_of(b, signed):
    if b is None:
        return None
    v = int.from_bytes(b, "big")
    if signed and v >= HALF:
        v -= MODULUS
    return str(v)


def _unsigned_series(values: pd.Series) -> pd.Series:
    return values.map(lambda b: _text_of(b, False))


def _signed_series(values: pd.Series) -> pd.Series:
    return values.map(lambda b: _text_of(b, True))


def to_text(u256: Column, signed: bool = False) -> Column:
    """Decimal text of a 32-byte value (unsigned, or two's complement)."""
    return _udf("signed" if signed else "unsigned")(u256)


def render_u256(df: DataFrame, col: str, out_col: str | None = None, signed: bool = False) -> DataFrame:
    """Render a 32-byte column as decimal text, in place or into ``out_col``."""
    return df.withColumn(out_col or col, to_text(F.col(f"`{col}`"), signed))
