"""Entry points for the transfer reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF, AS_OF_DATE
from depotkit.operators.transfers import (
    lines,
    loads,
    manifest,
    reconciliation,
    tracking,
)
from depotkit.plans.staging import stage
from depotkit.sources import TableStore, open_snapshot, open_store


def transfer_manifest(
    spark: SparkSession,
    folder: str,
    *,
    from_location: int | None = None,
    to_location: int | None = None,
) -> DataFrame:
    """Build the manifest of in-transit lines, pallets and transfers for one lane or all lanes."""
    erp = lines.filter_to_lane(open_snapshot(spark, folder), from_location, to_location)
    return manifest.transfer_manifest(erp)


def transfer_lines(
    spark: SparkSession,
    folder: str,
    *,
    from_location: int | None = None,
    to_location: int | None = None,
) -> DataFrame:
    """List the lines shipped but not received, with pallets, serials and linked orders."""
    erp = lines.filter_to_lane(open_snapshot(spark, folder), from_location, to_location)
    return lines.transfer_lines(erp)


def transfer_order_links(spark: SparkSession, folder: str) -> DataFrame:
    """List the links between transfer lines and customer orders."""
    return lines.get_order_links(open_snapshot(spark, folder))


def transfer_pallets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the transfers and product families on each in-transit pallet."""
    return manifest.summarise_pallets(
        lines.transfer_lines(open_snapshot(spark, folder))
    )


def pallet_family_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pallet's product family mix, which tells the branch where to unload it."""
    return transfer_pallets(spark, folder).select(*manifest.PALLET_KEY, "family_mix")


def transfer_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each in-transit transfer's shipped and requested totals and its pallets."""
    erp = open_snapshot(spark, folder)
    return manifest.summarise_transfers(erp, stage(lines.transfer_lines(erp)))


def transfer_lane_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Build each lane's manifest header with both addresses and in-transit counts and weight."""
    return manifest.build_lane_headers(open_snapshot(spark, folder))


def pallet_line_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantity of each shipment line on each pallet."""
    return lines.get_pallet_line_quantities(open_snapshot(spark, folder))


def shipment_line_serials(spark: SparkSession, folder: str) -> DataFrame:
    """List the serial numbers sent on each shipment line."""
    return lines.get_shipment_line_serials(open_snapshot(spark, folder))


def transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transfer's requested line count and quantity."""
    return lines.compute_transfer_totals(open_snapshot(spark, folder))


def transfer_load_archive(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Group shipments into loads by shared pallets, archive the loads and return the shipments."""
    return loads.read_archived_shipments(
        loads.archive_loads(open_store(spark, folder, output))
    )


def archived_loads(
    spark: SparkSession, store: str, *, load_no: int | None = None
) -> DataFrame:
    """Return the archived lines of one load or all loads, for reprinting a past manifest."""
    return loads.read_archived_contents(TableStore(spark, store).current(), load_no)


def open_transfer_status(spark: SparkSession, folder: str) -> DataFrame:
    """List open transfers so the warehouse can see which are unprinted or need picking."""
    return tracking.open_transfer_status(open_snapshot(spark, folder))


def overdue_transfer_shipments(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find overdue shipments and report whether later shipments on their lane were received."""
    return tracking.find_overdue_shipments(open_snapshot(spark, folder), as_of)


def in_transit_history(
    spark: SparkSession,
    folder: str,
    *,
    first_day: date = AS_OF_DATE.replace(year=AS_OF_DATE.year - 1),
    last_day: date = AS_OF_DATE - timedelta(days=1),
) -> DataFrame:
    """Reconstruct end-of-day in-transit stock per lane over a date range."""
    return tracking.in_transit_history(
        open_snapshot(spark, folder), first_day, last_day
    )


def lane_transit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transit time quantiles per lane, for setting realistic planned receipt dates."""
    return tracking.estimate_transit_quantiles(open_snapshot(spark, folder))


def in_transit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile recorded in-transit stock, which item retirement uses, with unreceived shipments."""
    return reconciliation.find_in_transit_differences(open_snapshot(spark, folder))


def transfer_receipt_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Report receipt shortages, overages and their net cost per lane and item."""
    return reconciliation.compute_receipt_variances(open_snapshot(spark, folder))
