"""Customer-specific pricing for price lists and order lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from depotkit.functions.decimals import MONEY_TYPE, exact_product
from depotkit.functions.flags import holds
from depotkit.functions.lists import length
from depotkit.operators.masters import get_customers, filter_by_values, primary_supplier
from depotkit.operators.pricing.costs import due_offers
from depotkit.operators.pricing.rules import (
    compute_price,
    lookup_rules_as_of,
    get_rules_at,
    apply_scope_rules,
)
from depotkit.plans.joins import tiled_join
from depotkit.plans.staging import stage, stage_all
from depotkit.sources import Draft, Snapshot, TableStore, Version
from depotkit.sources.delimited import csv_reader, write_sorted_csv
from depotkit.sources.schemas import ID, QTY, TEXT, record

# A product range is one supplier's items in one product group. Requests and all rules except
# item-level ones apply to a whole range, so they are resolved per range before joining to items.
ITEM_FILTER_COLUMNS = ["supplier_id", "product_group_id"]

PRICE_LIST_EXPORT = "price_lists"
PRICE_LIST_SCHEMA = record(
    customer_id=ID,
    inv_mast_uid=ID,
    supplier_id=ID,
    item_id=TEXT,
    item_desc=TEXT,
    product_group_id=TEXT,
    list_price=QTY,
    rule_id=ID,
    rule_scope=TEXT,
    price=QTY,
)


def with_request(
    erp: Snapshot,
    customer_ids: Sequence[int] | None = None,
    supplier_id: int | None = None,
    product_group_id: str | None = None,
) -> Snapshot:
    """Return the snapshot with its stored price requests replaced by the given filters.

    A filter of None matches any value. If all filters are None, the stored requests are kept.
    """
    if customer_ids is None and supplier_id is None and product_group_id is None:
        return erp
    request = struct(
        lit(supplier_id).cast(ID).alias("supplier_id"),
        lit(product_group_id).cast(TEXT).alias("product_group_id"),
    )
    addresses = erp.address.withColumn("price_requests", array(request))
    if customer_ids is not None:
        addresses = addresses.where(col("address_id").isin(list(customer_ids)))
    items = filter_by_values(erp.inv_mast, product_group_id=product_group_id)
    if supplier_id is not None:
        items = items.where(array_contains("suppliers.supplier_id", supplier_id))
    return erp.with_tables(address=addresses, inv_mast=items)


def _join_offers_to_rules(
    erp: Snapshot, offers: DataFrame, priced_at: datetime
) -> DataFrame:
    """Return one row per offer and requesting customer, with the highest-priority `rule`."""
    erp = erp.with_tables(address=erp.address.where(length("price_requests") > 0))
    # Expand each range into its four matching filters so null wildcards work in an equi-join.
    filters = [
        struct(supplier.alias("supplier_id"), group.alias("product_group_id"))
        for supplier in (col("supplier_id"), lit(None).cast("long"))
        for group in (col("product_group_id"), lit(None).cast("string"))
    ]
    product_ranges = offers.select(ITEM_FILTER_COLUMNS).distinct()
    product_ranges = product_ranges.select(
        struct(*ITEM_FILTER_COLUMNS).alias("range"),
        explode(array(*filters)).alias("filter"),
    )
    requests = get_customers(erp).select(
        "customer_id", explode("price_requests").alias("filter")
    )
    customer_ranges = tiled_join(
        requests, product_ranges, "filter", row_ids=("customer_id", "range")
    ).drop("filter")
    customer_ranges, rules = stage_all(
        customer_ranges.distinct(), get_rules_at(erp, priced_at)
    )

    customer_ranges = customer_ranges.select("*", "range.*")
    for scope in ("default", "supplier", "group"):
        customer_ranges = apply_scope_rules(customer_ranges, rules, scope)
    offers = offers.withColumn("range", struct(*ITEM_FILTER_COLUMNS)).drop(
        *ITEM_FILTER_COLUMNS
    )
    customer_offers = tiled_join(
        customer_ranges, offers, "range", row_ids=("customer_id", "inv_mast_uid")
    )
    return apply_scope_rules(customer_offers, rules, "item")


def build_price_lists(erp: Snapshot, priced_at: datetime) -> DataFrame:
    """Compute each customer's price for every item and supplier matching one of its requests."""
    offers = erp.narrowed(
        "inv_mast", suppliers=["supplier_id", "unit_cost", "list_price"]
    ).select(
        "inv_mast_uid", "item_id", "item_desc", "product_group_id", inline("suppliers")
    )
    return (
        _join_offers_to_rules(erp, offers, priced_at)
        .select("*", "rule.rule_id", "rule.rule_scope", compute_price().alias("price"))
        .select(PRICE_LIST_SCHEMA.names)
    )


def export_price_lists(
    store: TableStore,
    priced_at: datetime,
    customer_ids: Sequence[int] | None = None,
    supplier_id: int | None = None,
    product_group_id: str | None = None,
) -> Version:
    """Publish the price lists as CSV, sorted so that each customer's rows are contiguous."""

    def write_price_lists(draft: Draft) -> None:
        erp = with_request(
            draft.start.snapshot(), customer_ids, supplier_id, product_group_id
        )
        write_sorted_csv(
            build_price_lists(erp, priced_at),
            draft.export_folder(PRICE_LIST_EXPORT),
            order=["customer_id", "inv_mast_uid", "supplier_id"],
        )

    return store.publish(write_price_lists)


def read_exported_price_lists(version: Version) -> DataFrame:
    """Read the price lists from the exported CSV files."""
    reader = csv_reader(version.store.spark).schema(PRICE_LIST_SCHEMA)
    return reader.csv(version.folders(PRICE_LIST_EXPORT))


def compute_cost_impact(erp: Snapshot, priced_at: datetime) -> DataFrame:
    """Find requested prices that change or newly fall below cost when due supplier changes apply.

    Only offers whose cost or list price changes can be affected, so only those are priced.
    """
    changed_offers = due_offers(erp, priced_at).where("differs")
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        _join_offers_to_rules(erp, changed_offers, priced_at)
        .select(
            "customer_id",
            "inv_mast_uid",
            "supplier_id",
            "rule.rule_id",
            compute_price("old_list_price", "old_cost").alias("old_price"),
            compute_price("new_list_price", "new_cost").alias("new_price"),
            "old_cost",
            "new_cost",
        )
        .withColumns(
            {
                "price_changed": ~old_price.eqNullSafe(new_price),
                "newly_below_cost": holds(new_price < col("new_cost"))
                & ~holds(old_price < col("old_cost")),
            }
        )
        .where(col("price_changed") | col("newly_below_cost"))
    )


def price_order_lines(erp: Snapshot) -> DataFrame:
    """Price each order and quote line as of its order date, using the item's primary supplier."""
    items = erp.inv_mast.select(
        "inv_mast_uid",
        "product_group_id",
        *map(primary_supplier, ["supplier_id", "list_price", "unit_cost"]),
        lit(True).alias("item_found"),
    )
    lines = (
        erp.narrowed("oe_hdr", order_lines=["line_no", "inv_mast_uid", "qty_ordered"])
        .select("order_no", "customer_id", "order_date", inline("order_lines"))
        .join(items, "inv_mast_uid", "left")
    )
    rules = stage(lookup_rules_as_of(erp, lines, "order_date").dropna(subset="rule"))
    for scope in ("default", "supplier", "group", "item"):
        lines = apply_scope_rules(lines, rules, scope, time="order_date")
    return (
        lines.withColumn("rule", when(col("item_found"), col("rule")))
        .withColumn("price", compute_price())
        .select(
            "order_no",
            "line_no",
            "customer_id",
            "inv_mast_uid",
            "supplier_id",
            "rule.rule_id",
            "rule.rule_scope",
            "price",
            "qty_ordered",
            exact_product(col("price"), col("qty_ordered"))
            .cast(MONEY_TYPE)
            .alias("extended_price"),
        )
    )
