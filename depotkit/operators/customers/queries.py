"""Entry points for finding and merging duplicate customer accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF_DATE, RECEIVABLES_MAILBOX
from depotkit.operators.customers import groups, names
from depotkit.sources import open_snapshot, open_store


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group possible duplicates for manual review, using the oldest account as the group ID."""
    return groups.find_duplicate_groups(open_snapshot(spark, folder))


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with similar names, even if they share neither phone nor postal code."""
    return names.find_similar_name_pairs(open_snapshot(spark, folder))


def customer_account_merge(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Reassign confirmed duplicates' documents to the oldest account and return the merge map."""
    return groups.merge_accounts(open_store(spark, folder, output)).written(
        groups.MERGE_MAP_TABLE
    )
