"""Entry points for the delivery reports."""

from pyspark.sql import DataFrame, SparkSession

from depotkit.operators.deliveries import gaps, lines, manifest
from depotkit.sources import open_snapshot


def delivery_manifest(
    spark: SparkSession, folder: str, *, delivery_no: int | None = None
) -> DataFrame:
    """Build the manifest for one or all deliveries: warehouse, stops, pick tickets and lines."""
    return manifest.delivery_manifest(
        lines.filter_to_delivery(open_snapshot(spark, folder), delivery_no)
    )


def delivery_lines(
    spark: SparkSession, folder: str, *, delivery_no: int | None = None
) -> DataFrame:
    """List line items for one or all deliveries, with quantity, unit weight and serial numbers."""
    return lines.delivery_lines(
        lines.filter_to_delivery(open_snapshot(spark, folder), delivery_no)
    )


def delivery_pick_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals for each pick ticket on a delivery, with its order and ship-to contact."""
    erp = open_snapshot(spark, folder)
    tickets = manifest.aggregate_stop_tickets(lines.delivery_lines(erp))
    return manifest.compute_ticket_totals(manifest.with_recipients(erp, tickets))


def delivery_stops(spark: SparkSession, folder: str) -> DataFrame:
    """List the ship-to addresses for each delivery stop."""
    erp = open_snapshot(spark, folder)
    return manifest.get_stop_addresses(
        manifest.with_recipients(erp, lines.get_loaded_tickets(erp))
    )


def delivery_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivery's origin warehouses, with its driver, route and vehicle."""
    erp = open_snapshot(spark, folder)
    tickets = lines.get_loaded_tickets(erp).join(erp.oe_hdr, "order_no", "left_semi")
    return manifest.get_trip_warehouses(erp, tickets)


def delivery_load_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load weight before and after each stop, and the count of lines with no weight."""
    return manifest.compute_load_by_stop(open_snapshot(spark, folder))


def delivery_manifest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report entries excluded from the manifests because a referenced record is missing."""
    return gaps.find_manifest_gaps(open_snapshot(spark, folder))


def order_line_serials(spark: SparkSession, folder: str) -> DataFrame:
    """List the serial numbers sold on each order line."""
    return lines.get_order_line_serials(open_snapshot(spark, folder))
