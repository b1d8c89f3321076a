"""Transfer progress tracking and transit time metrics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    date_add,
    date_sub,
    desc_nulls_first,
    explode,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from depotkit.functions.decimals import TOTAL_TYPE, zero_if_null, total
from depotkit.functions.flags import all_not_null
from depotkit.functions.lists import group_entries, length, list_sum, left_join_arrays
from depotkit.functions.times import day_of, days_until, timestamp_literal
from depotkit.operators.transfers.shipments import (
    LANE_KEY,
    is_open,
    is_unreceived,
    get_lane_shipments,
    flatten_shipment_lines,
    shipped_quantity,
    transit_hours,
)
from depotkit.plans.ordered import running_sum, with_running_aggregates
from depotkit.plans.parallel import repartition_for_fanout
from depotkit.sources import Snapshot

# Transfer statuses in lifecycle order.
STATUSES = ["NOT_PRINTED", "TO_PICK", "IN_TRANSIT", "RECEIVED", "CLOSED"]

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_transfer_progress(erp: Snapshot) -> DataFrame:
    """Compute each transfer's quantities, lines to pick and status from its nested columns.

    Adds a `shipped` struct (`quantity`, `expected_arrival`) to each entry of `requested_lines`.
    """
    transfers = erp.narrowed(
        "transfer_hdr", shipment_lines=["transfer_line_no", "sku_qty_shipped"]
    )
    shipped_per_line = transform(
        group_entries(
            transform(flatten_shipment_lines("shipments"), _shipped_line_struct),
            lambda line: line["line_no"],
        ),
        lambda lines: struct(
            lines[0]["line_no"].alias("line_no"),
            list_sum(lines["quantity"]).alias("quantity"),
            array_max(lines["expected_arrival"]).alias("expected_arrival"),
        ),
    )
    requested_lines = left_join_arrays(
        "requested_lines", "shipped_per_line", on=("line_no", "line_no"), name="shipped"
    )
    status = (
        when(~is_open(), "CLOSED")
        .when(col("printed_date").isNull(), "NOT_PRINTED")
        .when(col("lines_to_pick") > 0, "TO_PICK")
        .when(col("unreceived_shipments") > 0, "IN_TRANSIT")
        .otherwise("RECEIVED")
    )
    return (
        transfers.withColumn("shipped_per_line", shipped_per_line)
        .withColumn("requested_lines", requested_lines)
        .withColumns(
            {
                "qty_requested": list_sum("requested_lines.qty_to_transfer").cast(
                    TOTAL_TYPE
                ),
                "qty_shipped": list_sum("shipped_per_line.quantity").cast(TOTAL_TYPE),
                "lines_to_pick": length(F.filter("requested_lines", _is_under_shipped)),
                "unreceived_shipments": length(
                    F.filter("shipments.shipment_recpt_date", isnull)
                ),
            }
        )
        .withColumn("status", status)
        .drop("shipped_per_line")
    )


def _shipped_line_struct(line: Column) -> Column:
    shipment = line["shipment"]
    expected_arrival = when(
        shipment["shipment_recpt_date"].isNull(), shipment["planned_recpt_date"]
    )
    return struct(
        line["transfer_line_no"].alias("line_no"),
        line["sku_qty_shipped"].alias("quantity"),
        expected_arrival.alias("expected_arrival"),
    )


def _is_under_shipped(requested: Column) -> Column:
    return zero_if_null(requested["qty_to_transfer"]) > zero_if_null(
        requested["shipped"]["quantity"]
    )


def open_transfer_status(erp: Snapshot) -> DataFrame:
    """Return the status of each open transfer. Over-shipping one line does not offset another."""
    open_transfers = compute_transfer_progress(erp).where(is_open())
    return open_transfers.drop(
        "delete_flag", "complete_flag", "requested_lines", "shipments"
    )


def find_overdue_shipments(erp: Snapshot, as_of: datetime) -> DataFrame:
    """Return overdue shipments, each with the count of later shipments received on its lane.

    The count is a running sum per lane in descending ship date order, which avoids a self-join.
    Overdue shipments sort first on ties, so only strictly later shipments are counted.
    """
    is_overdue = is_unreceived() & (
        col("planned_recpt_date") < timestamp_literal(as_of)
    )
    is_received = all_not_null("ship_date", "shipment_recpt_date")
    shipments = (
        get_lane_shipments(erp, "sku_qty_shipped")
        .where(is_overdue | is_received)
        .select(
            "transfer_shipment_no",
            "transfer_no",
            *LANE_KEY,
            "ship_date",
            "planned_recpt_date",
            days_until(as_of.date(), "planned_recpt_date").alias("days_overdue"),
            when(~is_received, shipped_quantity())
            .cast(TOTAL_TYPE)
            .alias("qty_shipped"),
            is_received.cast("int").alias("received"),
        )
    )
    newest_first = [desc_nulls_first("ship_date"), "received", "transfer_shipment_no"]
    shipments_with_counts = with_running_aggregates(
        shipments, LANE_KEY, newest_first, overtaken_by=running_sum(col("received"))
    )
    return shipments_with_counts.where(col("received") == 0).drop("received")


def in_transit_history(erp: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Return end-of-day in-transit totals for each lane and day.

    Shipments with the same date range are aggregated before the ranges are exploded into days, so
    the fan-out is bounded by the number of distinct ranges rather than the number of shipments.
    """
    transit_ranges = (
        get_lane_shipments(erp, "sku_qty_shipped")
        .where(col("ship_date").isNotNull())
        .select(
            *LANE_KEY,
            "transfer_no",
            "ship_date",
            shipped_quantity().alias("quantity"),
            greatest(day_of("ship_date"), lit(first_day)).alias("since"),
            least(date_sub(day_of("shipment_recpt_date"), 1), lit(last_day)).alias(
                "until"
            ),
        )
        .where(col("since") <= col("until"))
    )
    # Count each transfer once per day, on the first of its shipments that covers that day.
    preceding_window = (
        Window.partitionBy("transfer_no")
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = (
        transit_ranges.withColumn(
            "counts_from",
            greatest("since", date_add(F.max("until").over(preceding_window), 1)),
        )
        .groupBy(*LANE_KEY, "since", "until", "counts_from")
        .agg(
            count("*").alias("shipments"),
            F.sum("quantity").alias("quantity"),
            F.min("ship_date").alias("ship_date"),
        )
    )
    should_count_transfer = col("transit_day") >= col("counts_from")
    return (
        repartition_for_fanout(range_totals, *LANE_KEY, "until")
        .withColumn("transit_day", explode(sequence("since", "until")))
        .groupBy(*LANE_KEY, "transit_day")
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.sum(when(should_count_transfer, col("shipments"))).alias(
                "transfer_count"
            ),
            total("quantity").alias("qty_shipped"),
            F.min("ship_date").alias("oldest_ship_date"),
        )
    )


def estimate_transit_quantiles(erp: Snapshot) -> DataFrame:
    """Estimate transit time quantiles per lane, per source and overall using mergeable sketches."""
    estimates = percentile_approx("hours", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        get_lane_shipments(erp)
        .select(*LANE_KEY, transit_hours().alias("hours"))
        .where(col("hours") >= 0)
        .rollup(*LANE_KEY)
        .agg(
            count("*").alias("shipment_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
