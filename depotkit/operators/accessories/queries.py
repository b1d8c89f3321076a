"""Entry points for accessory queries."""

from pyspark.sql import DataFrame, SparkSession

from depotkit.operators.accessories import closure, order_entry, suggestions
from depotkit.sources import open_snapshot


def mandatory_accessories(
    spark: SparkSession, folder: str, *, per_unit: bool = False
) -> DataFrame:
    """Return each order line followed by the mandatory accessories added at order entry.

    With `per_unit`, each accessory's quantity is multiplied by the parent line's quantity.
    """
    return order_entry.lines_with_accessories(open_snapshot(spark, folder), per_unit)


def missing_accessories(spark: SparkSession, folder: str) -> DataFrame:
    """Find live orders that are missing mandatory accessories for their items."""
    return order_entry.missing_accessories(open_snapshot(spark, folder))


def accessory_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's direct and transitive mandatory accessories with total quantities."""
    return closure.accessory_closure(open_snapshot(spark, folder))


def accessory_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest accessories to configure or make mandatory, based on items often ordered together."""
    return suggestions.suggest_accessories(open_snapshot(spark, folder))
