"""On-demand proofs of payment, showing each invoice's outstanding balance after the receipt."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from depotkit.functions import html
from depotkit.functions.decimals import SUBTOTAL_TYPE, TOTAL_TYPE
from depotkit.functions.lists import group_entries, list_sum, empty_if_null
from depotkit.operators.masters import get_address_names
from depotkit.operators.payments.receipts import (
    render_receipt_header,
    get_valid_receipts,
)
from depotkit.plans.joins import join_summary
from depotkit.plans.ordered import running_sum, with_running_aggregates
from depotkit.plans.staging import stage
from depotkit.sources import Draft, Snapshot, TableStore, Version
from depotkit.sources.outbox import OUTBOX, message, read_outbox

PROOF_LINES_TABLE = "requested_proof_lines"
REQUESTED_PROOFS_TABLE = "requested_proofs"

RECEIPT_COLUMNS = [
    "receipt_no",
    "customer_id",
    "received_at",
    "pay_method",
    "receipt_amount",
]


@dataclass(frozen=True)
class ProofRequest:
    """Receipt filters for generating proofs. None disables a filter; both apply if both are set."""

    receipt_nos: Sequence[int] | None = None
    customer: int | None = None

    def is_for_all(self) -> bool:
        """Return True if no filters are set."""
        return self.receipt_nos is None and self.customer is None

    def covers_row(self) -> Column:
        """Return a predicate matching rows of the requested receipts."""
        predicate = (
            lit(True) if self.customer is None else col("customer_id") == self.customer
        )
        if self.receipt_nos is not None:
            predicate &= col("receipt_no").isin(list(self.receipt_nos))
        return predicate


def build_proof_lines(
    erp: Snapshot, request: ProofRequest = ProofRequest()
) -> DataFrame:
    """Build one line per receipt and invoice, plus an on-account line for the unapplied amount.

    Applications with a null invoice number are grouped into one line. `balance_after` is the
    invoice total minus this and all earlier receipts, regardless of payer or request filters.
    Void receipts are excluded from both proofs and balances.
    """
    receipts = get_valid_receipts(erp.payments)
    unapplied_amount = col("receipt_amount") - list_sum("applications.applied_amount")
    on_account_lines = receipts.where(request.covers_row()).select(
        *RECEIPT_COLUMNS,
        lit("on_account").alias("line_type"),
        unapplied_amount.alias("line_amount"),
    )
    return (
        _build_invoice_lines(erp, receipts, request)
        .withColumn("line_type", lit("invoice"))
        .unionByName(on_account_lines, allowMissingColumns=True)
        .join(
            get_address_names(erp, "customer_id", "customer_name"),
            "customer_id",
            "left",
        )
        .select(
            "receipt_no",
            "line_type",
            "invoice_no",
            "customer_id",
            "customer_name",
            "received_at",
            "pay_method",
            "receipt_amount",
            col("line_amount").cast(TOTAL_TYPE),
            "invoice_total",
            col("balance_after").cast(TOTAL_TYPE),
        )
    )


def _build_invoice_lines(
    erp: Snapshot, receipts: DataFrame, request: ProofRequest
) -> DataFrame:
    """Compute the applied amount and remaining balance per requested receipt and invoice."""
    invoice_amounts = transform(
        group_entries(
            empty_if_null("applications"), lambda application: application["invoice_no"]
        ),
        lambda applications: struct(
            applications[0]["invoice_no"].alias("invoice_no"),
            list_sum(applications["applied_amount"]).alias("line_amount"),
        ),
    )
    lines = receipts.select(*RECEIPT_COLUMNS, inline(invoice_amounts))
    totals = erp.invoice_hdr.select(
        "invoice_no", col("total_amount").alias("invoice_total")
    )
    if not request.is_for_all():
        requested_lines = stage(lines.where(request.covers_row()))
        invoice_keys = requested_lines.select("invoice_no").distinct()
        other_lines = lines.where(~request.covers_row().eqNullSafe(True))
        lines = requested_lines.unionByName(
            join_summary(other_lines, invoice_keys, "invoice_no", "left_semi")
        )
        totals = totals.join(invoice_keys, "invoice_no", "left_semi")
    cumulative_payments = with_running_aggregates(
        lines,
        ["invoice_no"],
        ["received_at", "receipt_no"],
        paid_before=running_sum(col("line_amount"), SUBTOTAL_TYPE),
    )
    balance = col("invoice_total") - col("paid_before") - col("line_amount")
    return (
        cumulative_payments.where(request.covers_row())
        .join(totals, "invoice_no", "left")
        .withColumn("balance_after", balance)
    )


def render_proof_documents(lines: DataFrame) -> DataFrame:
    """Render one HTML page per receipt from the output of `build_proof_lines`."""
    is_invoice = col("line_type") == "invoice"
    cells = {
        "Invoice": col("invoice_no"),
        "Invoice total": html.plain_number(col("invoice_total")),
        "Applied": html.plain_number(col("line_amount")),
        "Balance": html.plain_number(col("balance_after")),
    }
    rendered_row = struct("invoice_no", html.table_row(cells.values()).alias("html"))
    # collect_list is bounded here because each receipt's lines come from a single source row.
    receipts = lines.groupBy(*RECEIPT_COLUMNS, "customer_name").agg(
        sort_array(collect_list(when(is_invoice, rendered_row))).alias("invoices"),
        F.max(when(~is_invoice, col("line_amount"))).alias("on_account"),
    )
    body = html.page(render_receipt_header(), html.table(cells, col("invoices.html")))
    return receipts.select("receipt_no", "customer_id", body.alias("body"))


def publish_requested_proofs(
    store: TableStore, request: ProofRequest, recipient: str | None
) -> Version:
    """Publish the requested proofs and their lines, and queue messages if a recipient is given.

    Messages are deduplicated per recipient, so repeated requests do not resend a proof. A proof
    whose content has changed (e.g. after an earlier receipt is voided) produces a new message.
    """

    def write_proofs(draft: Draft) -> None:
        draft.replace(
            **{PROOF_LINES_TABLE: build_proof_lines(draft.start.snapshot(), request)}
        )
        draft.replace(
            **{
                REQUESTED_PROOFS_TABLE: render_proof_documents(
                    draft.written(PROOF_LINES_TABLE)
                )
            }
        )
        if recipient:
            messages = _build_messages(draft.written(REQUESTED_PROOFS_TABLE), recipient)
            existing_messages = read_outbox(draft.start).where(
                col("recipient") == recipient
            )
            draft.append(
                OUTBOX, messages.join(existing_messages, "message_key", "left_anti")
            )

    return store.publish(write_proofs)


def _build_messages(proofs: DataFrame, recipient: str) -> DataFrame:
    return proofs.select(
        message(
            key=html.markup(
                "proof/", col("receipt_no"), f"/{recipient}/", sha2("body", 256)
            ),
            recipient=lit(recipient),
            subject=html.markup("Proof of payment for receipt ", col("receipt_no")),
            body=col("body"),
        )
    )
