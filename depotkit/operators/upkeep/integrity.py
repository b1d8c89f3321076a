"""Checks for null and dangling foreign keys, whose rows the report joins would silently drop."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from depotkit.functions.decimals import zero_if_null
from depotkit.sources import Snapshot

# Maps each parent key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "inv_mast.inv_mast_uid": [
        "inv_loc.inv_mast_uid",
        "inv_period_usage.inv_mast_uid",
        "document_line_bin.inv_mast_uid",
        "inv_mast.substitutes.sub_inv_mast_uid",
        "inv_mast.accessories.accessory_uid",
        "oe_hdr.order_lines.inv_mast_uid",
        "oe_pick_ticket.ticket_lines.inv_mast_uid",
        "transfer_hdr.requested_lines.inv_mast_uid",
    ],
    "address.address_id": [
        "inv_loc.location_id",
        "inv_mast.suppliers.supplier_id",
        "oe_hdr.customer_id",
        "oe_pick_ticket.location_id",
        "transfer_hdr.from_location_id",
        "transfer_hdr.to_location_id",
        "invoice_hdr.customer_id",
        "payments.address_id",
    ],
    "address.contacts.contact_id": ["oe_hdr.contact_id", "delivery.driver_id"],
    "oe_hdr.order_no": ["oe_pick_ticket.order_no", "invoice_hdr.order_no"],
    "oe_pick_ticket.pick_ticket_no": ["delivery.stops.pick_ticket_nos"],
    "invoice_hdr.invoice_no": [
        "invoice_changes.invoice_no",
        "payments.applications.invoice_no",
    ],
}


def check_referential_integrity(erp: Snapshot) -> DataFrame:
    """Count the total, null and dangling values in each foreign key column."""
    return reduce(
        DataFrame.unionByName,
        [_check_key_references(erp, key, paths) for key, paths in FOREIGN_KEYS.items()],
    )


def _select_path_values(erp: Snapshot, path: str) -> DataFrame:
    """Select the column at a dotted path as `value`, exploding arrays. No other column is read."""
    table, column = path.split(".", 1)
    values_df = erp[table].select(col(column).alias("value"))
    while isinstance(values_df.schema["value"].dataType, ArrayType):
        values_df = values_df.select(explode("value").alias("value"))
    return values_df


def _check_key_references(
    erp: Snapshot, parent_key: str, foreign_keys: list[str]
) -> DataFrame:
    """Compute metrics for all references to one parent key, with a single shuffle and no join.

    Groups by value and counts its occurrences in each column, including the parent key.
    The counts are aggregated map-side, so hot values do not cause skew.
    """
    paths = [parent_key, *foreign_keys]
    value_dfs = [
        _select_path_values(erp, path).withColumn("source", lit(i))
        for i, path in enumerate(paths)
    ]
    counts_by_source = array([count_if(col("source") == i) for i in range(len(paths))])
    value_counts = (
        reduce(DataFrame.unionByName, value_dfs)
        .groupBy("value")
        .agg(counts_by_source.alias("uses"))
    )
    is_null = col("value").isNull()
    is_dangling = ~is_null & (col("uses")[0] == 0)

    def build_metrics(path: str) -> Column:
        count = col("uses")[paths.index(path)]
        return struct(
            lit(path).alias("reference_name"),
            zero_if_null(F.sum(count)).alias("value_count"),
            zero_if_null(F.sum(when(is_null, count))).alias("null_count"),
            zero_if_null(F.sum(when(is_dangling, count))).alias("dangling_count"),
            count_if(is_dangling & (count > 0)).alias("dangling_keys"),
        )

    return value_counts.agg(
        array(*map(build_metrics, foreign_keys)).alias("rows")
    ).select(inline("rows"))
