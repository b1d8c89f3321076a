"""Archive loads: groups of shipments that travelled together, inferred from shared pallets.

The ERP does not record a transfer's truck, and its manifest excludes received shipments. The
archive does not depend on receipt status, so a load can be reprinted at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    flatten,
    inline,
    transform,
)

from depotkit.functions.decimals import exact_product, zero_if_null, total
from depotkit.functions.flags import all_not_null, is_no
from depotkit.functions.lists import sorted_distinct, left_join_arrays
from depotkit.operators.masters import filter_by_values
from depotkit.operators.transfers.shipments import (
    LANE_KEY,
    get_lane_shipments,
    flatten_shipment_lines,
)
from depotkit.plans.graphs import connected_components
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import stage
from depotkit.sources import Draft, Snapshot, TableStore, Version

LOAD_SHIPMENTS_TABLE = "transfer_load_shipments"
LOAD_CONTENTS_TABLE = "transfer_load_contents"

SHIPMENT_KEY = "transfer_shipment_no"


def get_shipped_lines(erp: Snapshot) -> DataFrame:
    """Return every line shipped on a lane with its pallet lines, regardless of receipt status.

    As on the manifest, `inv_mast_uid` identifies the shipped item, while the item ID, description
    and weight come from the requested item. They are null if the requested line or item is missing.
    """
    lines = left_join_arrays(
        flatten_shipment_lines("shipments"),
        "requested_lines",
        ("transfer_line_no", "line_no"),
        "requested",
    )
    items = erp.inv_mast.select(
        col("inv_mast_uid").alias("requested_uid"), "item_id", "item_desc", "weight"
    )
    return (
        erp.transfer_hdr.where(is_no("delete_flag") & all_not_null(*LANE_KEY))
        .select(inline(lines))
        .withColumn("requested_uid", col("requested.inv_mast_uid"))
        .join(items, "requested_uid", "left")
        .select(
            f"shipment.{SHIPMENT_KEY}",
            "ts_line_no",
            "transfer_line_no",
            "inv_mast_uid",
            *items.columns,
            "requested.qty_to_transfer",
            col("sku_qty_shipped").alias("qty_shipped"),
            "pallet_lines",
        )
    )


def assign_shipments_to_loads(erp: Snapshot, lines: DataFrame) -> DataFrame:
    """Return each shipment with its load number and load totals. `lines` is read more than once.

    A load is a connected component of a lane's shipments, linked by shared pallets. Its number is
    its lowest shipment number. Each shipment is linked only to the lowest-numbered shipment on each
    of its pallets, so a pallet shared by n shipments produces n edges.
    """
    pallet_key = [*LANE_KEY, "pallet_hdr_uid"]
    line_pallet_uids = transform(
        "shipment_lines", lambda line: line["pallet_lines"]["pallet_hdr_uid"]
    )
    pallet_uid = explode(sorted_distinct(flatten(array_compact(line_pallet_uids))))
    shipment_pallets = stage(
        get_lane_shipments(erp, "pallet_lines").select(
            SHIPMENT_KEY, *LANE_KEY, pallet_uid.alias("pallet_hdr_uid")
        )
    )
    pallets = shipment_pallets.groupBy(pallet_key).agg(
        F.min(SHIPMENT_KEY).alias("first_shipment")
    )
    edges = join_summary(shipment_pallets, pallets, pallet_key).select(
        SHIPMENT_KEY, "first_shipment"
    )
    load_numbers = connected_components(edges.toDF("src", "dst")).toDF(
        SHIPMENT_KEY, "load_no"
    )

    # Within a lane, a pallet belongs to exactly one load, so count it once, on its first shipment.
    pallet_counts = (
        pallets.groupBy("first_shipment").count().toDF(SHIPMENT_KEY, "new_pallets")
    )
    line_weight = exact_product(zero_if_null("qty_shipped"), zero_if_null("weight"))
    weights = lines.groupBy(SHIPMENT_KEY).agg(
        F.sum(line_weight).alias("shipment_weight")
    )
    shipments = stage(
        get_lane_shipments(erp)
        .select(
            "transfer_no", SHIPMENT_KEY, *LANE_KEY, "ship_date", "planned_recpt_date"
        )
        .join(load_numbers, SHIPMENT_KEY, "left")
        .join(pallet_counts, SHIPMENT_KEY, "left")
        .join(weights, SHIPMENT_KEY, "left")
        .withColumn("load_no", coalesce("load_no", SHIPMENT_KEY))
    )
    loads = shipments.groupBy("load_no").agg(
        count_distinct("transfer_no").alias("transfer_count"),
        zero_if_null(F.sum("new_pallets")).alias("pallet_count"),
        F.max("ship_date").alias("last_ship_date"),
        total("shipment_weight").alias("load_weight"),
    )
    return join_summary(shipments, loads, "load_no").select(
        "transfer_no",
        SHIPMENT_KEY,
        *LANE_KEY,
        *loads.columns,
        "ship_date",
        "planned_recpt_date",
    )


def archive_loads(store: TableStore) -> Version:
    """Publish all loads and their contents in one version, replacing the previous archive.

    The contents are sorted by load so that reading one load can skip unrelated files and pages. A
    very large load is still written by multiple tasks.
    """

    def write_tables(draft: Draft) -> None:
        erp = draft.start.snapshot()
        lines = stage(get_shipped_lines(erp))
        draft.replace(**{LOAD_SHIPMENTS_TABLE: assign_shipments_to_loads(erp, lines)})
        contents = lines.join(
            draft.written(LOAD_SHIPMENTS_TABLE), SHIPMENT_KEY, "right"
        )
        sort_columns = ["load_no", SHIPMENT_KEY, "ts_line_no"]
        contents = contents.select(*sort_columns, *contents.drop(*sort_columns).columns)
        draft.replace(**{LOAD_CONTENTS_TABLE: contents.sort(sort_columns)})

    return store.publish(write_tables)


def read_archived_shipments(version: Version) -> DataFrame:
    """Return one row per archived shipment, with its load number and load totals."""
    return version.table(LOAD_SHIPMENTS_TABLE).drop("ship_date", "planned_recpt_date")


def read_archived_contents(version: Version, load_no: int | None = None) -> DataFrame:
    """Return the archived lines of one load, or of all loads if `load_no` is None.

    A shipment without lines appears as a single row with null line columns.
    """
    return filter_by_values(version.table(LOAD_CONTENTS_TABLE), load_no=load_no)
