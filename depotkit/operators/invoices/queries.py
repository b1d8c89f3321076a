"""Entry points for the invoice print audit."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF_DATE
from depotkit.operators.invoices import audit, batches
from depotkit.sources import open_snapshot, open_store


def invoice_first_printer(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Record who first printed each invoice; return the published audit table."""
    return audit.update_print_audit(open_store(spark, folder, output)).table(
        audit.PRINT_AUDIT_TABLE
    )


def invoice_print_batches(
    spark: SparkSession, folder: str, *, gap: timedelta = batches.BATCH_GAP
) -> DataFrame:
    """Sessionize printed invoices by user and print time to help identify a lost batch."""
    return batches.build_print_batches(open_snapshot(spark, folder), gap)


def invoice_print_reset(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    user: str = "ar_batch",
    start: datetime = datetime(2024, 6, 28, 16, 0),
    end: datetime = datetime(2024, 6, 28, 16, 30),
) -> DataFrame:
    """Clear the print dates of a user's lost batch so that it can be reprinted."""
    version = batches.reset_prints(open_store(spark, folder, output), user, start, end)
    return version.written(batches.RESET_REPORT_TABLE)


def stray_printed_invoices(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF_DATE,
    gap: timedelta = batches.BATCH_GAP,
) -> DataFrame:
    """Find unpaid invoices that missed the billing batch because they were printed individually."""
    return batches.find_likely_unmailed_invoices(
        open_snapshot(spark, folder), as_of, gap
    )
