"""Proofs of payment for customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline_outer, struct, transform

from depotkit.functions import html
from depotkit.functions.decimals import TOTAL_TYPE
from depotkit.functions.flags import is_yes
from depotkit.functions.lists import group_entries, length, list_sum, empty_if_null
from depotkit.functions.names import trim_to_null
from depotkit.sources import Draft, Snapshot, TableStore, Version
from depotkit.sources.outbox import message

RECEIPT_BY_INVOICE_TABLE = "receipt_by_invoice"
PROOFS_TABLE = "payment_proofs"

RECEIPT_COLUMN_MAP = {
    "payment_no": "receipt_no",
    "payment_date": "received_at",
    "address_id": "customer_id",
    "amount": "receipt_amount",
}


def get_valid_receipts(payments: DataFrame) -> DataFrame:
    """Return non-void cash receipts, with columns renamed per `RECEIPT_COLUMN_MAP`."""
    is_valid = (col("payment_type") == "R") & ~is_yes("void_flag")
    return payments.where(is_valid).withColumnsRenamed(RECEIPT_COLUMN_MAP)


def _paid_invoices() -> Column:
    """Sum a receipt's applied amounts per invoice into an array sorted by invoice number."""
    invoice_applications = F.filter(
        "applications", lambda application: application["invoice_no"].isNotNull()
    )
    return transform(
        group_entries(
            empty_if_null(invoice_applications),
            lambda application: application["invoice_no"],
        ),
        lambda applications: struct(
            applications[0]["invoice_no"].alias("invoice_no"),
            list_sum(applications["applied_amount"])
            .cast(TOTAL_TYPE)
            .alias("applied_amount"),
        ),
    )


def latest_receipts(erp: Snapshot, invoices: Sequence[str] | None = None) -> DataFrame:
    """Return the latest receipt for each paid invoice, breaking ties by highest receipt number."""
    invoice_payments = (
        get_valid_receipts(erp.payments)
        .withColumn("paid", _paid_invoices())
        .withColumn("invoices_on_receipt", length("paid"))
        .select("*", inline_outer("paid"))
        .where(col("invoice_no").isNotNull())
    )
    if invoices is not None:
        invoice_payments = invoice_payments.where(
            col("invoice_no").isin(list(invoices))
        )
    detail_columns = [
        "pay_method",
        "receipt_amount",
        "applied_amount",
        "invoices_on_receipt",
    ]
    return (
        invoice_payments.groupBy("invoice_no")
        .agg(
            F.max(
                struct("received_at", "receipt_no", "customer_id", *detail_columns)
            ).alias("latest"),
            count("*").alias("receipts_for_invoice"),
        )
        .select("*", "latest.*")
        .join(_get_payers(erp), "customer_id", "left")
        .select(
            "invoice_no",
            "receipt_no",
            "received_at",
            "customer_id",
            "customer_name",
            *detail_columns,
            "receipts_for_invoice",
        )
    )


def _get_payers(erp: Snapshot) -> DataFrame:
    payers = erp.address.select("address_id", "address_name", trim_to_null("email"))
    return payers.toDF("customer_id", "customer_name", "recipient")


def render_receipt_header() -> Column:
    """Render a proof's HTML header from a receipt row with `customer_name` and `on_account`."""
    summary = {
        "Receipt": col("receipt_no"),
        "Received from": col("customer_name"),
        "Date": col("received_at"),
        "Method": col("pay_method"),
        "Amount": html.plain_number(col("receipt_amount")),
        "On account": html.plain_number(col("on_account")),
    }
    return html.table(summary, array(html.table_row(summary.values())))


def build_proof_messages(erp: Snapshot, receipts: DataFrame) -> DataFrame:
    """Build one message per receipt, listing the paid invoices and the on-account amount.

    `receipts` may be a streaming DataFrame. Customers without an email address still get a proof
    so that it can be printed.
    """
    applied_total = list_sum("applications.applied_amount")
    enriched_receipts = receipts.join(
        _get_payers(erp), "customer_id", "left"
    ).withColumns(
        {
            "paid": _paid_invoices(),
            "applied_total": applied_total.cast(TOTAL_TYPE),
            "on_account": (col("receipt_amount") - applied_total).cast(TOTAL_TYPE),
        }
    )
    invoice_rows = transform(
        "paid",
        lambda invoice: html.table_row(
            [invoice["invoice_no"], html.plain_number(invoice["applied_amount"])]
        ),
    )
    return enriched_receipts.select(
        *RECEIPT_COLUMN_MAP.values(),
        "customer_name",
        "pay_method",
        "paid",
        "applied_total",
        "on_account",
        *message(
            key=html.markup("receipt/", col("receipt_no")),
            recipient=col("recipient"),
            subject=html.markup("Payment receipt ", col("receipt_no")),
            body=html.page(
                render_receipt_header(),
                html.table(["Invoice", "Applied"], invoice_rows),
            ),
        ),
    )


def issue_proofs(
    store: TableStore,
    invoices: Sequence[str] | None = None,
    receipt_nos: Sequence[int] = (),
) -> Version:
    """Publish the latest receipt for each invoice, and one proof per selected receipt.

    `receipt_nos` selects receipts by number, which also covers on-account payments.
    All invoices are included only if neither `invoices` nor `receipt_nos` is given.
    """
    if receipt_nos and invoices is None:
        invoices = ()

    def write_proofs(draft: Draft) -> None:
        erp = draft.start.snapshot()
        draft.replace(**{RECEIPT_BY_INVOICE_TABLE: latest_receipts(erp, invoices)})
        receipts = get_valid_receipts(erp.payments)
        is_requested = col("receipt_no").isin([*receipt_nos])
        latest_by_invoice = draft.written(RECEIPT_BY_INVOICE_TABLE)
        selected = receipts.where(~is_requested).join(
            latest_by_invoice, "receipt_no", "left_semi"
        )
        selected = selected.unionByName(receipts.where(is_requested))
        draft.replace(**{PROOFS_TABLE: build_proof_messages(erp, selected)})

    return store.publish(write_proofs)
