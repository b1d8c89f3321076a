"""Streaming job entry points. Each returns its output table after the stream terminates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from depotkit.sources import open_store
from depotkit.streaming import bins, customers, documents, invoices
from depotkit.streaming.runner import StreamRun


def invoice_first_printer_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the print audit from the invoice change stream, replacing a database trigger."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return invoices.track_first_printers(run)


def invoice_print_batches_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    gap: timedelta = invoices.BATCH_GAP,
) -> DataFrame:
    """Sessionize each user's print events into batches, including reprints."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return invoices.track_print_batches(run, gap)


def latest_bin_pick_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest picked quantity per ticket line, for manifests printed during loading."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return bins.track_latest_picks(run)


def bin_move_alerts_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert when stock removed from a bin is not put into another within an hour."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return bins.track_move_alerts(run)


def duplicate_customer_alerts_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag possible duplicate customers at account creation instead of at month end."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return customers.track_duplicate_alerts(run)


def mandatory_accessories_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    per_unit: bool = False,
) -> DataFrame:
    """Add mandatory accessories to orders as they are entered."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return documents.add_accessories(run, per_unit)


def payment_receipt_stream(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Issue a proof of payment for each incoming cash receipt, including on-account payments."""
    run = StreamRun(open_store(spark, folder, output), files_per_batch, interval)
    return documents.issue_receipts(run)
