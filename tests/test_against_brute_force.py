"""Spark jobs against the brute-force versions, on real-shaped and odd tables."""

import datetime as dt
import math

import pytest

from tests import brute
from blockframe.operators import enrich
from blockframe.plans import accounts, amm, enrichment, tokens
from blockframe.plans.inputs import ChainInputs

DIRS = ["sf0.01", "odd"]


@pytest.fixture(params=DIRS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_erc20_balances(spark, root):
    got = {(r["contract"], r["address"]): r["balance"] for r in tokens.erc20_balances(spark, root).collect()}
    assert got == brute.erc20_balances(root)


def test_erc20_balances_sum_to_zero_per_token(spark, root):
    totals = {}
    for (c, _), b in brute.erc20_balances(root).items():
        totals[c] = (totals.get(c, 0) + int(b)) % brute.M
    assert all(v == 0 for v in totals.values())


def test_amm_v3_stats(spark, root):
    got = {(r["pool"], r["date"]): (r["swap_count"], r["volume0"], r["volume1"])
           for r in amm.amm_v3_stats(spark, root).collect()}
    assert got == brute.amm_v3_stats(root)


def test_active_eoa_summary_exact(spark, root):
    want = brute.eoa_summary_exact(root)
    got = {r["eoa"]: r for r in accounts.active_eoa_summary_exact(spark, root).collect()}
    assert set(got) == set(want)
    for eoa, w in want.items():
        g = got[eoa]
        assert g["number_of_transactions"] == w["number_of_transactions"]
        assert g["total_value_transferred"] == w["total"]
        assert g["max_transaction_value"] == w["max"] and g["min_transaction_value"] == w["min"]
        assert g["number_of_unique_to"] == w["unique_to"]
        assert g["number_of_contracts_created"] == w["created"]
        assert g["total_gas_used"] == w["total_gas_used"]
        assert int(g["first_transaction_time"].replace(tzinfo=dt.timezone.utc).timestamp()) == w["first"]
        assert math.isclose(g["average_transaction_value"], w["average"], rel_tol=1e-12)


def test_active_eoa_summary_estimate_bounds(spark, root):
    want = brute.eoa_summary_exact(root)
    for r in accounts.active_eoa_summary(spark, root).collect():
        exact = want[r["eoa"]]["unique_to"]
        if exact < 10:
            assert r["number_of_unique_to"] == exact
        else:
            assert abs(r["number_of_unique_to"] - exact) <= 0.05 * exact


def test_destination_activity(spark, root):
    as_of = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
    got = {r["address"]: (r["transaction_count"], r["unique_senders_count"])
           for r in accounts.destination_activity(spark, root, as_of=as_of).collect()}
    assert got == brute.destination_activity(root)


def test_erc20_meta(spark, root):
    got = {r["contract"]: (r["name"], r["symbol"], r["decimals"])
           for r in enrichment.erc20_meta(spark, root).collect()}
    assert got == brute.erc20_meta(root)


def test_erc20_top_holders(spark, root):
    got = {(r["contract"], r["rank"]): (r["address"], r["balance"])
           for r in tokens.erc20_top_holders(spark, root).collect()}
    assert got == brute.top_holders(root)


def test_erc20_holder_counts(spark, root):
    got = {r["contract"]: (r["holders"], r["negative_holders"], r["transfer_count"])
           for r in tokens.erc20_holder_counts(spark, root).collect()}
    assert got == brute.holder_counts(root)


def test_erc1155_balances(spark, root):
    got = {(r["contract"], r["id"], r["address"]): r["balance"]
           for r in tokens.erc1155_balances(spark, root).collect()}
    assert got == brute.erc1155_balances(root)


def test_nft_owners(spark, root):
    got = {(r["contract"], r["tokenId"]): (r["owner"], r["last_block"], r["transfers"])
           for r in tokens.nft_owners(spark, root).collect()}
    assert got == brute.nft_owners(root)


def test_amm_v2_stats(spark, root):
    got = {(r["pool"], r["date"]): (r["swap_count"], r["volume0"], r["volume1"])
           for r in amm.amm_v2_stats(spark, root).collect()}
    assert got == brute.amm_v2_stats(root)


def test_token_daily_transfers(spark, root):
    got = {(r["contract"], r["date"]): (r["transfer_count"], r["senders"], r["receivers"], r["volume"])
           for r in tokens.token_daily_transfers(spark, root).collect()}
    assert got == brute.token_daily_transfers(root)


def test_weth_daily_net_supply(spark, root):
    got = {r["date"]: (r["deposited"], r["withdrawn"], r["net"], r["running"])
           for r in tokens.weth_daily_net_supply(spark, root).collect()}
    assert got == brute.weth_daily_net_supply(root)


def test_hot_contracts(spark, root):
    as_of = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
    got = [tuple(r) for r in accounts.hot_contracts(spark, root, limit=100, as_of=as_of).collect()]
    want = brute.hot_contracts(root)
    norm = [(a, e, lb, int(d.replace(tzinfo=dt.timezone.utc).timestamp()) if d else None, n, s, i, nm)
            for a, e, lb, d, n, s, i, nm in got]
    assert norm == want


def test_approx_destination_activity_bounds(spark, root):
    as_of = dt.datetime(2024, 7, 31, tzinfo=dt.timezone.utc)
    want = brute.destination_activity(root)
    for r in accounts.approx_destination_activity(spark, root, as_of=as_of).collect():
        n, exact = want[r["address"]]
        assert r["transaction_count"] == n
        if exact < 10:
            assert r["approx_unique_senders"] == exact
        else:
            assert abs(r["approx_unique_senders"] - exact) <= 0.05 * exact


def test_v3_pool_hourly_prices(spark, root):
    got = {(r["pool"], int(r["hour"].replace(tzinfo=dt.timezone.utc).timestamp())):
           (r["swaps"], r["close_sqrt_price_x96"], r["close_tick"], r["min_tick"], r["max_tick"])
           for r in amm.v3_pool_hourly_prices(spark, root).collect()}
    assert got == brute.v3_pool_hourly_prices(root)


def test_nft_collection_daily(spark, root):
    got = {(r["contract"], r["date"]): (r["transfers"], r["mints"], r["burns"], r["receivers"])
           for r in tokens.nft_collection_daily(spark, root).collect()}
    assert got == brute.nft_collection_daily(root)


def test_address_counterparties(spark, root):
    got = {r["address"]: (r["sent"], r["sent_to"], r["received"], r["received_from"])
           for r in tokens.address_counterparties(spark, root).collect()}
    assert got == brute.address_counterparties(root)


def test_collection_and_pool_metadata(spark, root):
    got = {r["contract"]: (r["name"], r["symbol"]) for r in enrichment.erc721_meta(spark, root).collect()}
    assert got == brute.erc721_meta(root)
    got = {r["pool"]: (r["token0"], r["token1"]) for r in enrichment.amm_v3_pools(spark, root).collect()}
    assert got == brute.amm_v3_pools(root)


def test_new_collections_and_pools_leave_out_stored_ones(spark, root):
    inputs = ChainInputs(spark, root)
    for seen, key, want in ((inputs.erc721_transfers(), "contract", brute.erc721_meta(root)),
                            (inputs.amm_v3_swaps(), "pool", brute.amm_v3_pools(root))):
        stored = sorted(want)[::2]
        table = spark.createDataFrame([(bytes.fromhex(a),) for a in stored], f"{key} binary")
        got = [bytes(r[0]).hex() for r in enrich.new_keys(seen, key, table).collect()]
        assert sorted(got) == sorted(set(want) - set(stored))


def test_transfer_legs(spark, root):
    got = sorted((r["contract"], r["address"], r["transaction_hash"], r["log_index"], r["sign"], r["value"])
                 for r in tokens.transfer_legs(spark, root).collect())
    want = sorted((c.hex(), a.hex(), r["transaction_hash"].hex(), r["log_index"], sign, str(v))
                  for r, c, sender, to, v in brute.erc20_transfers(root) for a, sign in ((sender, -1), (to, 1)))
    assert got == want
