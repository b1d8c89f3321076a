"""Shared lookups for item and address master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, inline, lit

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.sources import Snapshot


def get_customers(erp: Snapshot) -> DataFrame:
    """Return the customer accounts from the address table, keyed by `customer_id`."""
    accounts = erp.address.where(col("address_type") == "C")
    return accounts.withColumnRenamed("address_id", "customer_id")


def get_customer_names(erp: Snapshot) -> DataFrame:
    """Return (customer_id, customer_name) for every customer account."""
    return get_customers(erp).select(
        "customer_id", col("address_name").alias("customer_name")
    )


def get_address_names(erp: Snapshot, id_column: str, name_column: str) -> DataFrame:
    """Return the ID and name of every address of any type, using the given column names."""
    return erp.address.select("address_id", "address_name").toDF(id_column, name_column)


def get_contact_names(erp: Snapshot, id_column: str, name_column: str) -> DataFrame:
    """Return each contact's ID and full name, which is null if the first or last name is null."""
    contacts = erp.address.select(inline("contacts"))
    full_name = concat("first_name", lit(" "), "last_name")
    return contacts.select("contact_id", full_name).toDF(id_column, name_column)


def get_item_labels(erp: Snapshot) -> DataFrame:
    """Return (inv_mast_uid, item_id, item_desc) for every item."""
    return erp.inv_mast.select("inv_mast_uid", "item_id", "item_desc")


def primary_supplier(field: str) -> Column:
    """Return `field` from an item's first supplier, or null if it has no suppliers."""
    return get(col("suppliers")[field], 0).alias(field)


def compute_branch_stock(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Sum each item's stock across stocking branches, returning (inv_mast_uid, on_hand)."""
    branches = erp.inv_loc.where(col("location_id") < location_threshold)
    return branches.groupBy("inv_mast_uid").agg(F.sum("qty_on_hand").alias("on_hand"))


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping values that are None."""
    for name, value in filters.items():
        if value is not None:
            df = df.where(col(name) == value)
    return df
