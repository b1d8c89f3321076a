"""Tests that sketches stay within error bounds and models beat their baselines on held-out rows."""

import math
import random
from collections import defaultdict

import pytest

from depotkit.models import queries as models
from depotkit.operators.items.queries import item_customer_reach
from depotkit.operators.transfers.queries import lane_transit_quantiles
from depotkit.sources import TableStore
from depotkit.sources.schemas import SCHEMAS
from depotkit.specifications import load_specification
from tests.support import assert_matches_sql, assert_same_rows, ts, read_rows, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_transit_quantile_rank_error_is_within_half_a_percent(spark, folder):
    times = defaultdict(list)
    transit_sql = f"""
        SELECT from_location_id, to_location_id, epoch(shipment_recpt_date - ship_date) / 3600 AS h
        FROM ({load_specification("shipments")}) WHERE is_kept AND has_lane AND h >= 0 ORDER BY h"""
    for source, destination, hours in run_sql(folder, transit_sql).fetchall():
        for group in ((source, destination), (source, None), (None, None)):
            times[group].append(hours)
    rows = lane_transit_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(t)) for key, t in times.items()]
    )
    for row in rows:
        sorted_hours = times[row[:2]]
        count = row.shipment_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_hours[low - 1] - 1e-9
                <= estimate
                <= sorted_hours[high - 1] + 1e-9
            )


def test_customer_reach_is_within_five_percent(spark, folder):
    exact_counts_sql = f"""
        SELECT reach_level, reach_key, count(*), count(DISTINCT customer_id)
        FROM (SELECT customer_id, unnest(['item', 'supplier', 'group', 'all']) AS reach_level,
                     unnest([inv_mast_uid::VARCHAR, suppliers[1].supplier_id::VARCHAR,
                             product_group_id, '']) AS reach_key
              FROM ({load_specification("order_lines")}) JOIN inv_mast USING (inv_mast_uid)
              WHERE is_live AND qty_ordered > 0 AND customer_id IS NOT NULL)
        WHERE reach_key IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {
        row[:3]: row[3] for row in run_sql(folder, exact_counts_sql).fetchall()
    }
    rows = item_customer_reach(spark, folder).collect()
    assert_same_rows([row[:3] for row in rows], exact_counts)
    assert all(row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05) for row in rows)


def read_accuracy(spark, output, name):
    return TableStore(spark, output).current().table(f"{name}_accuracy").first()


def assert_all_within(df, column, low, high=1e12):
    assert all(low <= row[0] <= high for row in df.select(column).collect())


def test_transit_model(spark, folder, large, output):
    predictions = models.transfer_arrival_model(spark, folder, output=output)
    expected_sql = f"""
        SELECT transfer_no, transfer_shipment_no, from_location_id, to_location_id, ship_date,
               if(shipment_recpt_date IS NULL, 'open', 'test') AS shipment_use,
               epoch(planned_recpt_date - ship_date) / 3600 AS planned_hours,
               epoch(shipment_recpt_date - ship_date) / 3600 AS actual_hours
        FROM ({load_specification("shipments")})
        WHERE is_kept AND has_lane AND ship_date IS NOT NULL
          AND (actual_hours IS NULL OR (actual_hours >= 0 AND ship_date >= '2024-05-01'))"""
    assert_matches_sql(predictions.drop("predicted_hours"), folder, expected_sql)
    assert_all_within(predictions, "predicted_hours", 0)
    if folder == large:
        errors = read_accuracy(spark, output, "transit_predictions")
        assert errors.model_error < 0.7 * min(errors.plan_error, errors.median_error)


def test_weight_model(spark, folder, large, output):
    estimates = models.item_weight_model(spark, folder, output=output)
    expected_sql = """
        SELECT inv_mast_uid,
               if(net_weight > 0, if(inv_mast_uid % 5 = 0, 'test', 'train'), 'fill') AS item_use,
               net_weight
        FROM inv_mast"""
    assert_matches_sql(estimates.drop("estimated_weight"), folder, expected_sql)
    assert_all_within(estimates, "estimated_weight", 1e-10)
    if folder == large:
        errors = read_accuracy(spark, output, "weight_estimates")
        assert errors.model_error < 0.3 * errors.median_error


def test_weight_model_handles_large_vocabulary(spark, tables, output):
    weights = [
        round(math.exp(random.Random(kind).uniform(-3, 4)), 6) for kind in range(2_001)
    ]
    items = [
        {
            "inv_mast_uid": uid,
            "item_desc": f"kind{uid % 2_001}",
            "net_weight": weights[uid % 2_001],
        }
        for uid in range(20_000)
    ]
    models.item_weight_model(spark, tables(inv_mast=items), output=output)
    errors = read_accuracy(spark, output, "weight_estimates")
    assert errors.model_error < 0.05 * errors.median_error


@pytest.mark.parametrize(
    "model", [models.item_weight_model, models.duplicate_customer_model]
)
def test_model_logs_missing_training_labels(spark, empty, caplog, model):
    model(spark, empty)
    assert "to learn from" in caplog.text


def _triple_recent_demand(row):
    if row["demand_period"] > 202403:
        row["inv_period_usage"] = 3 * (row["inv_period_usage"] or 1)


def _change_test_weight_and_case(row):
    row["item_desc"] = row["item_desc"] and row["item_desc"].swapcase()
    if row["inv_mast_uid"] % 5 == 0:
        row["net_weight"], row["weight"] = 999, 999


def _flip_test_labels(row):
    if row["date_created"] and row["date_created"] >= ts("2024-01-01"):
        for review in row["reviews"] or []:
            review["is_duplicate"] = not review["is_duplicate"]


def _delay_recent_receipts(row):
    for shipment in row["shipments"] or []:
        received = shipment["shipment_recpt_date"]
        shipped = shipment["ship_date"]
        if received and shipped and received >= max(shipped, ts("2024-05-01")):
            shipment["shipment_recpt_date"] = ts("2025-01-01")


@pytest.mark.parametrize(
    ("model", "key_columns", "table", "tamper"),
    [
        (models.demand_forecast, 3, "inv_period_usage", _triple_recent_demand),
        (models.item_weight_model, 1, "inv_mast", _change_test_weight_and_case),
        (models.duplicate_customer_model, 2, "address", _flip_test_labels),
        (models.transfer_arrival_model, 2, "transfer_hdr", _delay_recent_receipts),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, sample, tables, model, key_columns, table, tamper
):
    rows_by_table = {name: read_rows(sample, name) for name in SCHEMAS}
    for row in rows_by_table[table]:
        tamper(row)
    before, after = (
        {row[:key_columns]: row[-1] for row in model(spark, source).collect()}
        for source in (sample, tables(**rows_by_table))
    )
    assert after == pytest.approx(before, rel=1e-6)
