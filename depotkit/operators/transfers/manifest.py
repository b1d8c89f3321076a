"""Build a transfer truck's manifest of lines, pallets and transfers.

Pallet and transfer totals aggregate the rows of `transfer_lines`, so a line on two pallets or
with two linked orders is counted twice. Only the lane header counts each shipment line once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from depotkit.functions.decimals import (
    QUANTITY_TYPE,
    TOTAL_TYPE,
    exact_product,
    zero_if_null,
)
from depotkit.functions.lists import concat_distinct
from depotkit.operators.transfers.lines import (
    LINK_DETAIL_COLUMNS,
    LINK_NUMERIC_COLUMNS,
    SHIPMENT_LINE_KEY,
    get_lines_in_transit,
    transfer_lines,
    compute_transfer_totals,
)
from depotkit.operators.transfers.shipments import LANE_KEY, is_open
from depotkit.plans.ordered import with_row_number_in_groups
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

PALLET_KEY = [*LANE_KEY, "pallet_hdr_uid"]

# Maps each address field in the lane header to its source column in the address table.
ADDRESS_FIELDS = {
    "location_id": "address_id",
    "name": "address_name",
    "address1": "phys_address1",
    "address2": "phys_address2",
    "city": "phys_city",
    "state": "phys_state",
    "postal_code": "phys_postal_code",
}

MANIFEST_COLUMNS = [
    "uid",
    "record_type",
    "record_group",
    "transfer_no",
    *LANE_KEY,
    "transfer_date",
    "printed_date",
    "transfer_shipment_no",
    "ship_date",
    "planned_recpt_date",
    "received_date",
    "inv_mast_uid",
    "item_id",
    "item_desc",
    "product_family",
    "product_group_id",
    "transfer_line_no",
    "ts_line_no",
    "qty_to_transfer",
    "qty_shipped",
    "qty_received",
    "pallet_hdr_uid",
    "pallet_status",
    "pallet_qty",
    "serial_list",
    "notes",
    "weight",
    *LINK_NUMERIC_COLUMNS,
    *LINK_DETAIL_COLUMNS,
]


def summarise_pallets(lines: DataFrame) -> DataFrame:
    """Summarise each pallet's transfers and product family mix, e.g. 'A:67%; B:33%'."""
    families = (
        lines.where(col("pallet_hdr_uid").isNotNull())
        .groupBy(*PALLET_KEY, "product_family")
        .agg(
            count("*").alias("rows"),
            count("inv_mast_uid").alias("item_rows"),
            collect_set("transfer_no").alias("transfers"),
        )
    )
    # Family codes are a single character, so the array collected per pallet stays small.
    pallets = families.groupBy(PALLET_KEY).agg(
        F.sum("rows").alias("row_count"),
        flatten(collect_list("transfers")).alias("transfers"),
        sort_array(collect_list(struct("product_family", "item_rows"))).alias(
            "families"
        ),
    )
    return pallets.select(
        *PALLET_KEY,
        "row_count",
        concat_distinct("transfers", ", ").alias("transfer_list"),
        array_join(transform("families", _format_family_share), "; ").alias(
            "family_mix"
        ),
    )


def _format_family_share(family: Column) -> Column:
    percent = (100 * family["item_rows"]).cast("decimal(19,0)") / col("row_count")
    label = coalesce(family["product_family"], lit(""))
    return concat(label, lit(":"), F.round(percent).cast("string"), lit("%"))


def summarise_transfers(erp: Snapshot, lines: DataFrame) -> DataFrame:
    """Summarise shipped and requested totals by transfer, planned receipt date and linked order.

    The requested totals and pallet list are computed per transfer and repeated on each of its rows.
    """
    group_key = ["transfer_no", "planned_recpt_date", "linked_order"]
    header_columns = [*LANE_KEY, "transfer_date", "printed_date"]
    shipped = lines.groupBy(*group_key, *header_columns, *LINK_DETAIL_COLUMNS).agg(
        F.max("ship_date").alias("ship_date"),
        F.sum("qty_shipped").cast(QUANTITY_TYPE).alias("qty_shipped"),
        count("*").alias("shipped_rows"),
    )
    # Each collected set is bounded by the transfer's source row, which already holds all its pallets.
    pallets = lines.groupBy("transfer_no").agg(
        concat_distinct(collect_set("pallet_hdr_uid"), ",").alias("pallet_list")
    )
    requested = compute_transfer_totals(
        erp.with_tables(transfer_hdr=erp.transfer_hdr.where(is_open()))
    )
    return shipped.join(pallets.join(requested, "transfer_no"), "transfer_no").select(
        *group_key,
        *header_columns,
        "ship_date",
        "total_lines",
        "total_qty_to_transfer",
        "qty_shipped",
        "shipped_rows",
        "pallet_list",
        *LINK_DETAIL_COLUMNS,
    )


def transfer_manifest(erp: Snapshot) -> DataFrame:
    """Union line (TL), pallet (P) and transfer (T) records, numbered in that order per lane.

    P records store their transfers in `notes` and their family mix in `pallet_status`. T records
    store their pallets in `notes`, and their requested and shipped line counts in
    `transfer_line_no` and `ts_line_no`.
    """
    lines = stage(transfer_lines(erp))
    line_records = _to_manifest_records(
        "TL", 3, lines, received_date="shipment_recpt_date"
    )
    pallet_records = _to_manifest_records(
        "P",
        2,
        summarise_pallets(lines),
        notes="transfer_list",
        pallet_status="family_mix",
    )
    transfer_records = _to_manifest_records(
        "T",
        1,
        summarise_transfers(erp, lines),
        transfer_line_no="total_lines",
        ts_line_no="shipped_rows",
        qty_to_transfer="total_qty_to_transfer",
        notes="pallet_list",
    )
    records = line_records.unionByName(
        pallet_records, allowMissingColumns=True
    ).unionByName(transfer_records, allowMissingColumns=True)
    is_line = col("record_type") == "TL"
    print_order = [
        desc("record_group"),
        "transfer_no",
        *[
            when(is_line, col(name))
            for name in ("transfer_line_no", *SHIPMENT_LINE_KEY)
        ],
        "pallet_hdr_uid",
        "planned_recpt_date",
        *LINK_NUMERIC_COLUMNS,
    ]
    return with_row_number_in_groups(records, LANE_KEY, print_order, "uid").select(
        MANIFEST_COLUMNS
    )


def _to_manifest_records(
    record_type: str, record_group: int, df: DataFrame, **column_mapping: str
) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {source: target for target, source in column_mapping.items()}
    )
    return renamed.withColumns(
        {
            "record_type": lit(record_type),
            "record_group": lit(record_group).cast("long"),
        }
    )


def build_lane_headers(erp: Snapshot) -> DataFrame:
    """Return each lane's source and destination addresses, with in-transit counts and weight."""
    line_pallets = get_lines_in_transit(erp).select(
        *LANE_KEY,
        "transfer_no",
        exact_product(zero_if_null("sku_qty_shipped"), zero_if_null("weight")).alias(
            "line_weight"
        ),
        posexplode_outer(array_distinct("pallet_lines.pallet_hdr_uid")).alias(
            "nth", "pallet"
        ),
    )
    is_first_line_row = zero_if_null("nth") == 0
    lane_totals = line_pallets.groupBy(LANE_KEY).agg(
        count_distinct("transfer_no").alias("transfer_count"),
        count_distinct("pallet").alias("pallet_count"),
        count_if(is_first_line_row).alias("line_count"),
        F.sum(when(is_first_line_row, col("line_weight")))
        .cast(TOTAL_TYPE)
        .alias("total_weight"),
    )
    source, destination = (
        erp.address.select(
            [
                col(column).alias(f"{prefix}_{field}")
                for field, column in ADDRESS_FIELDS.items()
            ]
        )
        for prefix in ("from", "to")
    )
    detail_columns = [
        name
        for df in (source, destination, lane_totals)
        for name in df.drop(*LANE_KEY).columns
    ]
    return (
        lane_totals.join(source, "from_location_id", "left")
        .join(destination, "to_location_id", "left")
        .select(*LANE_KEY, *detail_columns)
    )
