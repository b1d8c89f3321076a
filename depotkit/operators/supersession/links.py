"""Links from superseded items to their substitutes, and the demand measures copied between them."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.functions.decimals import COUNT_TYPE, QUANTITY_TYPE
from depotkit.functions.flags import normalize_flag
from depotkit.sources import Snapshot

# Link modes. All except UNDO copy demand; unrecognized values are ignored.
RETIRE_EVERYWHERE = "A"
RETIRE_BY_LOCATION = "S"
COPY_ONLY = "C"
UNDO = "N"
RETIRING_MODES = [RETIRE_EVERYWHERE, RETIRE_BY_LOCATION]
ACTIVE_MODES = [*RETIRING_MODES, COPY_ONLY]

SERVICE_USER = "AutoDiscontinue"

# Demand is only copied between items within the same location and period.
LOCATION_PERIOD_KEY = ["location_id", "demand_period"]
USAGE_KEY = ["inv_mast_uid", *LOCATION_PERIOD_KEY]


class DemandMeasure(NamedTuple):
    """A demand measure's data type and its usage, ledger, delta and report column names."""

    stored: str
    copied: str
    delta: str
    reported: str
    data_type: str


MEASURES = (
    DemandMeasure(
        "inv_period_usage", "usage_copied", "usage_delta", "usage_qty", QUANTITY_TYPE
    ),
    DemandMeasure(
        "number_of_orders", "orders_copied", "orders_delta", "order_count", COUNT_TYPE
    ),
    DemandMeasure(
        "number_of_hits", "hits_copied", "hits_delta", "hit_count", COUNT_TYPE
    ),
    DemandMeasure(
        "filtered_usage",
        "filtered_usage_copied",
        "filtered_usage_delta",
        "filtered_usage",
        QUANTITY_TYPE,
    ),
)
DELTA_COLUMNS = [measure.delta for measure in MEASURES]


@dataclass(frozen=True)
class RunSettings:
    """A run's audit timestamp and user for changed rows, and its branch location threshold."""

    run_at: datetime
    user: str = SERVICE_USER
    location_threshold: int = LOCATION_THRESHOLD


def is_active() -> Column:
    """Check whether a row's `link_mode` is one that copies demand."""
    return col("link_mode").isin(ACTIVE_MODES)


def substitute_ids_for_modes(modes: list[str]) -> Column:
    """Return the IDs of an item's substitutes whose link mode is in `modes`."""
    links = F.filter(
        "substitutes", lambda link: normalize_flag(link["auto_discontinue"]).isin(modes)
    )
    return links["sub_inv_mast_uid"]


def get_substitute_links(erp: Snapshot, *item_columns: Column | str) -> DataFrame:
    """Return (inv_mast_uid, sub_inv_mast_uid, link_mode) for every link.

    `item_columns` selects additional columns from the superseded item.
    """
    return (
        erp.inv_mast.select("inv_mast_uid", *item_columns, "substitutes")
        .select("*", inline("substitutes"))
        .withColumn("link_mode", normalize_flag("auto_discontinue"))
        .drop("substitutes", "auto_discontinue")
    )


def get_substitute_items(erp: Snapshot) -> DataFrame:
    """Return the distinct `inv_mast_uid` values referenced as a substitute by any link."""
    substitute_uid = explode("substitutes.sub_inv_mast_uid").alias("inv_mast_uid")
    return erp.inv_mast.select(substitute_uid).distinct()


def get_active_links(erp: Snapshot) -> DataFrame:
    """Return the active links whose substitute exists in the item master."""
    items = erp.inv_mast.select(col("inv_mast_uid").alias("sub_inv_mast_uid"))
    return (
        get_substitute_links(erp)
        .where(is_active())
        .join(items, "sub_inv_mast_uid", "left_semi")
    )


def get_branch_usage(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return usage rows for stocking branches, the only locations that supersession affects."""
    return erp.inv_period_usage.where(col("location_id") < location_threshold)
