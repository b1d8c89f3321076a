"""Stateless streaming jobs that process each new order or payment as it is entered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depotkit.operators.accessories.order_entry import lines_with_accessories
from depotkit.operators.payments.receipts import (
    build_proof_messages,
    get_valid_receipts,
)
from depotkit.sources import Draft
from depotkit.sources.outbox import OUTBOX
from depotkit.streaming.runner import StreamRun
from depotkit.streaming.tables import AppendOnlyTable

ISSUED_RECEIPTS = AppendOnlyTable("issued_receipts")


def add_accessories(run: StreamRun, per_unit: bool = False) -> DataFrame:
    """Append the accessory lines required by each new order."""
    lines = lines_with_accessories(run.arriving("oe_hdr"), per_unit)
    return run.append("accessory_lines", lines.where(col("accessory_no") > 0))


def issue_receipts(run: StreamRun) -> DataFrame:
    """Append a proof of payment to the outbox for each new receipt and return receipt details."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(OUTBOX, batch_df)
        ISSUED_RECEIPTS.add(draft, draft.written(OUTBOX).drop("subject", "body"))

    erp = run.arriving("payments")
    messages = build_proof_messages(erp, get_valid_receipts(erp.payments))
    return ISSUED_RECEIPTS.rows(
        run.publish(ISSUED_RECEIPTS.name, messages, process_batch)
    ).select(
        "receipt_no",
        "customer_id",
        "customer_name",
        "recipient",
        "received_at",
        "pay_method",
        "receipt_amount",
        col("paid.invoice_no").alias("invoice_nos"),
        "applied_total",
        "on_account",
    )
