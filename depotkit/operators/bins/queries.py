"""Entry points for scanner log reports."""

from pyspark.sql import DataFrame, SparkSession

from depotkit.operators.bins import activity, loss_trace, picks
from depotkit.sources import open_snapshot


def bin_audit(
    spark: SparkSession, folder: str, *, item: int | None = None
) -> DataFrame:
    """Audit bin-to-bin movements for one item or all items to locate stock losses."""
    return activity.build_bin_audit(open_snapshot(spark, folder), item)


def bin_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each bin's daily flow and running net quantity per item."""
    return activity.bin_running_totals(open_snapshot(spark, folder))


def busiest_bin_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find items with at least 0.5% of a warehouse's scans, to prioritise counts and audits."""
    return activity.busiest_bin_items(open_snapshot(spark, folder))


def bin_loss_trace(spark: SparkSession, folder: str) -> DataFrame:
    """List the bins to search for each item with an inventory count shortage."""
    return loss_trace.bin_loss_trace(open_snapshot(spark, folder))


def latest_bin_pick(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest scanned quantity for each pick ticket line."""
    return picks.get_latest_picks(picks.get_pick_scans(open_snapshot(spark, folder)))


def pick_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely mis-shipments: confirmed ticket lines with missing or mismatched scans."""
    return picks.pick_discrepancies(open_snapshot(spark, folder))
