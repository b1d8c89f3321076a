"""Reports on stock movements into and out of bins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    sort_array,
    when,
)

from depotkit.functions.decimals import TOTAL_TYPE, total
from depotkit.functions.flags import all_not_null
from depotkit.functions.times import day_of
from depotkit.operators.masters import filter_by_values
from depotkit.plans.joins import join_summary
from depotkit.plans.ordered import with_row_number_in_groups
from depotkit.sources import Snapshot

MOVEMENT_KEYS = ["inv_mast_uid", "document_no", "line_no"]
BIN_KEYS = ["inv_mast_uid", "location_id", "bin_id"]

# An item is busy if it accounts for at least 1/N of its location's scans.
BUSY_ITEM_SHARE_DENOMINATOR = 200


def get_move_legs(snapshot: Snapshot) -> DataFrame:
    """Return bin-to-bin move legs (negative outgoing, positive incoming), keeping duplicates."""
    is_leg = (
        (col("document_type") == "MV")
        & (col("quantity") != 0)
        & all_not_null(*MOVEMENT_KEYS)
    )
    return snapshot.document_line_bin.where(is_leg).drop("document_type")


def _when_outgoing(value: Column) -> Column:
    return when(col("quantity") < 0, value)


def _when_incoming(value: Column) -> Column:
    return when(col("quantity") > 0, value)


def build_bin_audit(snapshot: Snapshot, item: int | None = None) -> DataFrame:
    """Number each item's movements by time and reconcile outgoing and incoming quantities."""
    movements = (
        filter_by_values(get_move_legs(snapshot), inv_mast_uid=item)
        .distinct()
        .groupBy(MOVEMENT_KEYS)
        .agg(
            F.min("location_id").alias("location_id"),
            F.min("date_created").alias("moved_at"),
            F.max("date_created").alias("finished_at"),
            sort_array(collect_set(_when_outgoing(col("bin_id")))).alias("from_bins"),
            sort_array(collect_set(_when_incoming(col("bin_id")))).alias("to_bins"),
            total(_when_outgoing(-col("quantity"))).alias("qty_out"),
            total(_when_incoming(col("quantity"))).alias("qty_in"),
        )
    )
    sort_keys = [asc_nulls_last("moved_at"), "document_no", "line_no"]
    status = (
        when(col("qty_in") == 0, "no_incoming")
        .when(col("qty_out") == 0, "no_outgoing")
        .when(col("qty_in") != col("qty_out"), "mismatch")
        .otherwise("paired")
    )
    return with_row_number_in_groups(
        movements, ["inv_mast_uid"], sort_keys, "move_no"
    ).select(
        *MOVEMENT_KEYS,
        "move_no",
        *movements.drop(*MOVEMENT_KEYS).columns,
        status.alias("status")
    )


def bin_running_totals(snapshot: Snapshot) -> DataFrame:
    """Compute the daily flow and running net quantity of each item in each bin."""
    quantity = col("quantity")
    daily_totals = (
        snapshot.document_line_bin.where(
            all_not_null(*BIN_KEYS, "quantity", "date_created")
        )
        .distinct()
        .groupBy(*BIN_KEYS, day_of("date_created").alias("scan_day"))
        .agg(
            count("*").alias("scan_count"),
            total(_when_incoming(quantity)).alias("qty_in"),
            total(_when_outgoing(-quantity)).alias("qty_out"),
            total(when(col("document_type") == "AJ", quantity)).alias("qty_adjusted"),
            F.sum(quantity).alias("net"),
        )
    )
    # Each window partition has at most one row per calendar day, regardless of scan volume.
    window = Window.partitionBy(BIN_KEYS).orderBy("scan_day")
    return daily_totals.withColumn(
        "running_net", F.sum("net").over(window).cast(TOTAL_TYPE)
    ).drop("net")


def busiest_bin_items(
    snapshot: Snapshot, share_denominator: int = BUSY_ITEM_SHARE_DENOMINATOR
) -> DataFrame:
    """Find items that account for at least 1/`share_denominator` of their location's scans.

    Exact counts are cheap because they are combined map-side and only two columns are read.
    """
    counts = (
        snapshot.document_line_bin.where(all_not_null("location_id", "inv_mast_uid"))
        .groupBy("location_id", "inv_mast_uid")
        .agg(count("*").alias("scans_estimate"))
    )
    totals = counts.groupBy("location_id").agg(
        F.sum("scans_estimate").alias("location_scans")
    )
    return join_summary(counts, totals, "location_id").where(
        col("scans_estimate") * share_denominator >= col("location_scans")
    )
