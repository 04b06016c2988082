"""256-bit arithmetic against Python integers."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockframe.functions import u256

M = 1 << 256


def signed(v):
    v %= M
    return v - M if v >= M // 2 else v


EDGE = [0, 1, 2, 9, 10, 2**32 - 1, 2**32, 2**64 - 1, 2**64, 2**128 - 1, 2**255 - 1, 2**255,
        2**256 - 1, 10**77, 12345678901234567890123456789]


def _values(n=300, seed=7):
    rnd = random.Random(seed)
    vals = list(EDGE)
    for _ in range(n):
        bits = rnd.choice([8, 31, 32, 33, 63, 64, 65, 127, 128, 200, 255, 256])
        vals.append(rnd.getrandbits(bits))
    return vals


def test_render_unsigned_and_signed(spark):
    vals = _values()
    df = spark.createDataFrame([(v.to_bytes(32, "big"),) for v in vals], "b binary")
    out = u256.render_u256(df, "b", "u")
    out = u256.render_u256(out, "b", "s", signed=True)
    rows = out.select("u", "s").collect()
    assert [r["u"] for r in rows] == [str(v) for v in vals]
    assert [r["s"] for r in rows] == [str(signed(v)) for v in vals]


def test_parse_round_trip_and_rejects(spark):
    vals = _values(200, seed=3)
    texts = [str(v) for v in vals] + ["000123", "0", "00", str(M - 1)]
    # Malformed value texts, made up for the test.
    bad = ["", " 1", "1 ", "-5", "+5", "0x10", "1e18", "1,000", "١٢٣", str(M), "9" * 80, None]
    df = spark.createDataFrame([(t,) for t in texts + bad], "t string")
    out = u256.parse_decimal(df, "t", "v").select("t", "v").collect()
    for r in out:
        t = r["t"]
        if t in bad:
            assert r["v"] is None, t
        else:
            assert int.from_bytes(r["v"], "big") == int(t), t


def test_limb_sums_wrap_and_exact(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(20):
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, rnd.choice([-1, 1]), rnd.choice(_values(50, seed=g)).to_bytes(32, "big")))
    df = spark.createDataFrame(rows, "g int, s int, v binary")
    agg = df.groupBy("g").agg(*u256.limb_sum_aggs(F.col("v"), "p", F.col("s").cast("bigint")))
    wrap = u256.render_limb_sums(agg, "p", "w", mode="wrap", binary_col="b", sign_col="sg")
    got = {r["g"]: (r["w"], r["b"], r["sg"]) for r in wrap.collect()}
    agg2 = df.groupBy("g").agg(*u256.limb_sum_aggs(F.col("v"), "p", F.col("s").cast("bigint")))
    exact = {r["g"]: r["e"] for r in u256.render_limb_sums(agg2, "p", "e", mode="exact").collect()}
    for g in got:
        total = sum(s * int.from_bytes(v, "big") for gg, s, v in rows if gg == g)
        w, b, sg = got[g]
        assert w == str(signed(total))
        assert int.from_bytes(b, "big") == total % M
        assert sg == (0 if signed(total) == 0 else (1 if signed(total) > 0 else -1))
        assert exact[g] == str(total)


def test_exact_sum_beyond_256_bits(spark):
    vals = [M - 1] * 5 + [M // 2] * 3
    df = spark.createDataFrame([(v.to_bytes(32, "big"),) for v in vals], "v binary")
    agg = df.agg(*u256.limb_sum_aggs(F.col("v"), "p"))
    got = u256.render_limb_sums(agg, "p", "e", mode="exact").collect()[0]["e"]
    assert got == str(sum(vals))


U256 = st.integers(min_value=0, max_value=M - 1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([-1, 1]), U256), min_size=1, max_size=40))
def test_grouped_signed_sums_match_python(spark, rows):
    df = spark.createDataFrame([(g, s, str(v)) for g, s, v in rows], "g int, s int, t string")
    df = u256.parse_decimal(df, "t", "v")
    agg = df.groupBy("g").agg(*u256.limb_sum_aggs(F.col("v"), "p", F.col("s").cast("bigint")))
    exact = {r["g"]: r["e"] for r in u256.render_limb_sums(agg, "p", "e", mode="exact").collect()}
    for g in exact:
        assert exact[g] == str(sum(s * v for gg, s, v in rows if gg == g))


def test_trailing_newline_is_malformed_and_long_zeros_are_not(spark):
    # Made-up value texts for the test.
    texts = ["123\n", "0" * 5000 + "7", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = u256.parse_decimal(df, "t", "v").select("t", "v", u256.is_valid_decimal(df["t"]).alias("ok")).collect()
    assert {r["t"]: (r["ok"], r["v"] and int.from_bytes(r["v"], "big")) for r in rows} == {
        texts[0]: (False, None), texts[1]: (True, 7), texts[2]: (True, 12)}
