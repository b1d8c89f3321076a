"""Identify and reset lost print batches, and find invoices printed outside a batch."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when

from depotkit.functions.decimals import TOTAL_TYPE, zero_if_null
from depotkit.functions.flags import all_not_null, holds
from depotkit.functions.times import days_until, timestamp_literal
from depotkit.operators.invoices.audit import with_first_printer
from depotkit.operators.payments.receipts import get_valid_receipts
from depotkit.plans.sessions import sessionize_spans
from depotkit.sources import Draft, Snapshot, TableStore, Version

BATCH_GAP = timedelta(minutes=5)
RESET_REPORT_TABLE = "print_reset"


def to_single_print_batches(
    print_events: DataFrame, timestamp_column: str
) -> DataFrame:
    """Convert each print event to a batch that starts and ends at the event's timestamp."""
    return print_events.withColumns(
        dict.fromkeys(["first_printed", "last_printed"], col(timestamp_column))
    )


def merge_batches(
    batches: DataFrame, gap: timedelta, **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Sessionize each user's batches, merging those at most `gap` apart."""
    return sessionize_spans(
        batches, "printed_by", "first_printed", "last_printed", gap, **aggregations
    )


def build_print_batches(erp: Snapshot, gap: timedelta = BATCH_GAP) -> DataFrame:
    """Group invoices into batches by the user who first printed them and current print date."""
    printed_invoices = with_first_printer(erp).where(
        all_not_null("printed_by", "printed_date")
    )
    single_print_batches = to_single_print_batches(
        printed_invoices, "printed_date"
    ).withColumns(
        {
            "invoice_count": lit(1),
            "lowest_invoice_no": col("invoice_no"),
            "highest_invoice_no": col("invoice_no"),
        }
    )
    return merge_batches(
        single_print_batches,
        gap,
        invoice_count=F.sum,
        lowest_invoice_no=F.min,
        highest_invoice_no=F.max,
    )


def find_likely_unmailed_invoices(
    erp: Snapshot, as_of: date, gap: timedelta = BATCH_GAP
) -> DataFrame:
    """Find unpaid invoices printed individually, which were likely previewed but never mailed."""
    unbatched_invoices = (
        build_print_batches(erp, gap)
        .where(col("invoice_count") == 1)
        .select(col("lowest_invoice_no").alias("invoice_no"), "printed_by")
    )
    payments = (
        get_valid_receipts(erp.payments)
        .select(inline("applications"))
        .groupBy("invoice_no")
        .agg(F.sum("applied_amount").alias("paid"))
    )
    open_amount = col("total_amount") - zero_if_null("paid")
    return (
        unbatched_invoices.join(erp.invoice_hdr, "invoice_no")
        .join(payments, "invoice_no", "left")
        .where(open_amount > 0)
        .select(
            "invoice_no",
            "printed_by",
            "customer_id",
            "printed_date",
            days_until(as_of, "printed_date").alias("days_since_print"),
            "total_amount",
            zero_if_null("paid").cast(TOTAL_TYPE).alias("paid_amount"),
            open_amount.cast(TOTAL_TYPE).alias("open_amount"),
        )
    )


def reset_prints(
    store: TableStore, user: str, start: datetime, end: datetime
) -> Version:
    """Clear a user's print dates between `start` and `end` and publish the updated invoices.

    The print audit is preserved. A reset report covering every invoice is also published.
    """
    if start > end:
        raise ValueError(f"the range starts at {start}, after its end {end}")

    def clear_print_dates(draft: Draft) -> None:
        erp = draft.start.snapshot().for_rewriting("invoice_hdr")
        erp.verify("invoice_changes")
        in_batch = (col("printed_by") == user) & col("printed_date").between(
            timestamp_literal(start), timestamp_literal(end)
        )
        invoices = with_first_printer(erp).withColumns(
            {
                "old_printed_date": col("printed_date"),
                "printed_date": when(~holds(in_batch), col("printed_date")),
                "was_reset": holds(in_batch),
            }
        )
        report = invoices.select(
            "invoice_no", "printed_by", "old_printed_date", "printed_date", "was_reset"
        )
        draft.replace(**{RESET_REPORT_TABLE: report})
        if not draft.written(RESET_REPORT_TABLE).where("was_reset").isEmpty():
            draft.replace(invoice_hdr=invoices.select(erp.invoice_hdr.columns))

    return store.publish(clear_print_dates)
