"""Entry points for supplier costs and customer prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF, LOCATION_THRESHOLD, PURCHASING_MAILBOX
from depotkit.operators.pricing import price_lists
from depotkit.sources import open_snapshot, open_store


def customer_price_list(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    priced_at: datetime = AS_OF,
    customers: list[int] | None = None,
    supplier: int | None = None,
    product_group: str | None = None,
) -> DataFrame:
    """Export customer-specific price lists as CSV and return the exported rows.

    Filter by any combination of `customers`, `supplier` and `product_group`. If none is given, the
    customers' stored price requests are used.
    """
    store = open_store(spark, folder, output)
    version = price_lists.export_price_lists(
        store, priced_at, customers, supplier, product_group
    )
    return price_lists.read_exported_price_lists(version)


def price_list_cost_impact(
    spark: SparkSession, folder: str, *, priced_at: datetime = AS_OF
) -> DataFrame:
    """List customer prices that change or fall below cost when due cost changes take effect."""
    return price_lists.compute_cost_impact(open_snapshot(spark, folder), priced_at)


def order_line_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price each order and quote line using the rules in effect on its order date."""
    return price_lists.price_order_lines(open_snapshot(spark, folder))
