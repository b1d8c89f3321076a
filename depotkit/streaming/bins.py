"""Streaming jobs over the scanner log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    flatten,
    floor,
    when,
)

from depotkit.functions.decimals import total
from depotkit.functions.flags import holds
from depotkit.functions.times import epoch_seconds
from depotkit.operators.bins.activity import MOVEMENT_KEYS, get_move_legs
from depotkit.operators.bins.picks import (
    TICKET_LINE_KEY,
    get_latest_picks,
    get_pick_scans,
)
from depotkit.sources import Draft
from depotkit.streaming.runner import StreamRun
from depotkit.streaming.tables import KeyedTable, AppendOnlyTable

PUT_AWAY_TIME = timedelta(hours=1)

LATEST_PICKS = KeyedTable("live_picks", TICKET_LINE_KEY)
MOVE_ALERTS = KeyedTable("move_alerts", MOVEMENT_KEYS)
SEEN_LEGS = AppendOnlyTable("move_legs")


def track_latest_picks(run: StreamRun) -> DataFrame:
    """Upsert the latest picked quantity for each ticket line."""
    picks = get_latest_picks(get_pick_scans(run.arriving("document_line_bin")))
    return LATEST_PICKS.rows(run.publish(LATEST_PICKS.name, picks, LATEST_PICKS.upsert))


def find_unfinished_moves(
    legs: DataFrame, timeout: timedelta = PUT_AWAY_TIME
) -> DataFrame:
    """Return movements with no incoming leg within `timeout` of their first outgoing leg.

    Incoming legs are grouped into tumbling windows of length `timeout`. Only the first and last in
    each window affect the result, so the collected array stays small even with many legs.
    """
    is_outgoing = col("quantity") < 0
    scanned_at = col("date_created")
    arrived_at = when(~is_outgoing, scanned_at)
    movements = (
        legs.distinct()
        .groupBy(
            *MOVEMENT_KEYS,
            floor(epoch_seconds("date_created") / timeout.total_seconds())
        )
        .agg(
            F.min(when(is_outgoing, scanned_at)).alias("taken_at"),
            F.sum(when(is_outgoing, -col("quantity"))).alias("qty_out"),
            array(F.min(arrived_at), F.max(arrived_at)).alias("arrivals"),
        )
        .groupBy(MOVEMENT_KEYS)
        .agg(
            F.min("taken_at").alias("taken_at"),
            total("qty_out").alias("qty_out"),
            flatten(collect_list("arrivals")).alias("arrivals"),
        )
    )
    taken_at = col("taken_at")
    return (
        movements.withColumn(
            "put_away_at", array_min(F.filter("arrivals", lambda ts: ts >= taken_at))
        )
        .where(taken_at.isNotNull() & ~holds(col("put_away_at") <= taken_at + timeout))
        .drop("arrivals")
    )


def track_move_alerts(run: StreamRun, timeout: timedelta = PUT_AWAY_TIME) -> DataFrame:
    """Maintain alerts for moves not put away in time. A late-arriving leg can retract an alert.

    A move is listed as soon as it leaves its bin, and is overdue once `timeout` has elapsed since
    `taken_at`. Each micro-batch re-evaluates only the movements it adds legs to.
    """
    legs = get_move_legs(run.arriving("document_line_bin")).where(
        col("date_created").isNotNull()
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_legs = SEEN_LEGS.add(draft, batch_df)
        if not SEEN_LEGS.exists(draft.start):
            MOVE_ALERTS.upsert(draft, find_unfinished_moves(new_legs, timeout))
            return
        # Document numbers increase over time, so this range filter lets Parquet skip most history.
        min_doc_no, max_doc_no = new_legs.agg(
            F.min("document_no"), F.max("document_no")
        ).first()
        affected_keys = new_legs.select(MOVEMENT_KEYS).distinct()
        existing_legs, existing_alerts = (
            table.rows(draft.start)
            .where(col("document_no").between(min_doc_no, max_doc_no))
            .join(affected_keys, MOVEMENT_KEYS, "left_semi")
            for table in (SEEN_LEGS, MOVE_ALERTS)
        )
        alerts = find_unfinished_moves(new_legs.unionByName(existing_legs), timeout)
        MOVE_ALERTS.upsert(draft, alerts, in_place_of=existing_alerts)

    return MOVE_ALERTS.rows(run.publish(MOVE_ALERTS.name, legs, process_batch))
