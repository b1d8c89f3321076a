"""Streaming jobs over the invoice change log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from depotkit.functions.times import timestamp_literal
from depotkit.operators.invoices.audit import apply_changes, get_existing_audit
from depotkit.operators.invoices.batches import (
    BATCH_GAP,
    to_single_print_batches,
    merge_batches,
)
from depotkit.plans.staging import stage
from depotkit.sources import Draft
from depotkit.streaming.runner import StreamRun
from depotkit.streaming.tables import KeyedTable

LIVE_AUDIT = KeyedTable("live_print_audit", ["invoice_no"])
PRINT_BATCHES = KeyedTable(
    "live_print_batches", ["printed_by", "first_printed"], sorted_by="last_printed"
)


def track_first_printers(run: StreamRun) -> DataFrame:
    """Maintain the print audit. Changes apply in write order, so late rows can correct it.

    Existing audit rows seed the streaming state in the first micro-batch. Later micro-batches
    update only the invoices that changed.
    """
    existing_audit = get_existing_audit(run.standing_tables().stream("invoice_hdr"))
    audit = apply_changes(
        existing_audit, run.arriving("invoice_changes").invoice_changes
    )
    return LIVE_AUDIT.rows(run.publish(LIVE_AUDIT.name, audit, LIVE_AUDIT.upsert))


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first micro-batch that contains it.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregate combines them
    before the shuffle. In a stream, `current_timestamp` is fixed per micro-batch, even on replay.
    """
    return (
        df.withColumn("batch", current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _is_within_gap(batches: DataFrame, gap: timedelta) -> Column:
    """Build a filter for stored print batches within `gap` of the time range of `batches`.

    A stored batch's time range only ever grows.
    """
    min_ts, max_ts = batches.agg(F.min("first_printed"), F.max("last_printed")).first()
    if min_ts is None:
        return lit(False)
    meets_lower_bound = col("last_printed") >= timestamp_literal(min_ts) - gap
    return meets_lower_bound & (col("first_printed") <= timestamp_literal(max_ts) + gap)


def track_print_batches(run: StreamRun, gap: timedelta = BATCH_GAP) -> DataFrame:
    """Sessionize each user's prints into batches. A late-arriving print can merge two batches."""
    prints = _deduplicate_stream(
        run.arriving("invoice_changes")
        .invoice_changes.where(col("printed_date") == col("changed_at"))
        .select("change_id", col("changed_by").alias("printed_by"), "changed_at")
        .where(col("printed_by").isNotNull())
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        single_prints = to_single_print_batches(batch_df, "changed_at").withColumn(
            "print_count", lit(1)
        )
        new_batches = merge_batches(single_prints, gap, print_count=F.sum)
        if not PRINT_BATCHES.exists(draft.start):
            PRINT_BATCHES.upsert(draft, new_batches)
            return
        new_batches = stage(new_batches, run.store.spark)
        candidates = PRINT_BATCHES.rows(
            draft.start, only=_is_within_gap(new_batches, gap)
        )
        candidates = stage(candidates.join(new_batches, "printed_by", "left_semi"))
        merged = merge_batches(
            new_batches.unionByName(candidates), gap, print_count=F.sum
        )
        PRINT_BATCHES.upsert(draft, merged, in_place_of=candidates)

    return PRINT_BATCHES.rows(run.publish(PRINT_BATCHES.name, prints, process_batch))
