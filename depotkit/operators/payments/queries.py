"""Entry points for the check register and payment receipts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF_DATE
from depotkit.operators.payments import checks, proofs, receipts
from depotkit.sources import open_snapshot, open_store

YEAR_START = AS_OF_DATE.replace(month=1, day=1)


def check_register(
    spark: SparkSession, folder: str, *, start_date: date = YEAR_START
) -> DataFrame:
    """List checks issued on or after `start_date`, for review before export."""
    return checks.check_register(open_snapshot(spark, folder), start_date)


def check_register_export(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    start_date: date = YEAR_START,
) -> DataFrame:
    """Export the check register as sorted CSV for the bank and return the exported rows."""
    version = checks.export_register(open_store(spark, folder, output), start_date)
    return checks.read_exported_register(version)


def check_number_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find skipped, duplicate and missing check numbers in the register."""
    return checks.find_check_number_exceptions(open_snapshot(spark, folder))


def payment_receipts(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    invoices: list[str] | None = None,
    receipt_nos: Sequence[int] = (),
) -> DataFrame:
    """Publish proofs of payment from the latest receipt of each selected invoice.

    `receipt_nos` selects receipts by number, instead of or in addition to `invoices`, e.g. for
    on-account payments. If neither is given, all invoices are included.
    """
    version = receipts.issue_proofs(
        open_store(spark, folder, output), invoices, receipt_nos
    )
    return version.written(receipts.RECEIPT_BY_INVOICE_TABLE)


def payment_proofs(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    receipt_nos: list[int] | None = None,
    customer: int | None = None,
    recipient: str | None = None,
) -> DataFrame:
    """Publish proofs of payment with remaining invoice balances and return their line items.

    Receipts can be filtered by number or customer. Partial and on-account payments are included.
    The proofs are written to the store, and also to the outbox if `recipient` is set.
    """
    request = proofs.ProofRequest(receipt_nos, customer)
    version = proofs.publish_requested_proofs(
        open_store(spark, folder, output), request, recipient
    )
    return version.written(proofs.PROOF_LINES_TABLE)
