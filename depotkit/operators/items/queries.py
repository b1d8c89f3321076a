"""Entry points for the serial number and item lifecycle reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF_DATE
from depotkit.operators.items import lifecycle, serials
from depotkit.sources import open_snapshot


def serial_history(
    spark: SparkSession, folder: str, *, serial: str | None = None
) -> DataFrame:
    """List the transactions for one or all serial numbers, numbered chronologically."""
    return serials.serial_history(open_snapshot(spark, folder), serial)


def serial_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find serial numbers with an inconsistent transaction history."""
    return serials.serial_conflicts(open_snapshot(spark, folder))


def item_delete_blockers(
    spark: SparkSession, folder: str, *, run_date: date = AS_OF_DATE
) -> DataFrame:
    """Show which discontinued items can be deleted once expired quotes are cancelled."""
    return lifecycle.find_delete_blockers(open_snapshot(spark, folder), run_date)


def item_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many customers a discontinuation or price change would affect."""
    return lifecycle.estimate_customer_reach(open_snapshot(spark, folder))
