"""Candidate usage rows to copy or reverse. All changes in a run are derived from these rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size, when

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.functions.decimals import any_nonzero, zero_if_null
from depotkit.functions.flags import normalize_flag
from depotkit.functions.lists import left_join_arrays
from depotkit.operators.supersession.links import (
    ACTIVE_MODES,
    DELTA_COLUMNS,
    MEASURES,
    LOCATION_PERIOD_KEY,
    UNDO,
    USAGE_KEY,
    get_branch_usage,
    is_active,
    get_substitute_items,
)
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

TARGET_USAGE_KEY = ["new_inv_mast_uid", *LOCATION_PERIOD_KEY]
LEDGER_KEY = ["old_usage_uid", "sub_inv_mast_uid"]
LABEL_COLUMNS = ["old_item_id", "new_item_id"]


def compute_pending_copies(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Compute deltas per usage row and link: current demand minus the ledger's copied amounts.

    Demand counts as zero for a disabled link, so its deltas reverse the copy. It is included only
    while an amount remains to be reversed. `ledger_entry` is the stored entry, or null.
    """
    entry = col("ledger_entry")
    deltas = [
        (
            zero_if_null(when(is_active(), col(measure.stored)))
            - zero_if_null(entry[measure.copied])
        )
        .cast(measure.data_type)
        .alias(measure.delta)
        for measure in MEASURES
    ]
    valid_links = F.filter(
        "substitutes",
        lambda link: normalize_flag(link["auto_discontinue"]).isin(*ACTIVE_MODES, UNDO),
    )
    old_items = erp.inv_mast.select("inv_mast_uid", "item_id", valid_links).toDF(
        "inv_mast_uid", "old_item_id", "links"
    )
    links = left_join_arrays(
        "links", "ledger", on=("sub_inv_mast_uid",) * 2, name="ledger_entry"
    )
    new_items = erp.inv_mast.select("inv_mast_uid", "inv_mast_uid", "item_id").toDF(
        "sub_inv_mast_uid", "new_inv_mast_uid", "new_item_id"
    )
    return (
        get_branch_usage(erp, location_threshold)
        .join(old_items.where(size("links") > 0), "inv_mast_uid")
        .select("*", inline(links))
        .withColumn("link_mode", normalize_flag("auto_discontinue"))
        .where(is_active() | any_nonzero(entry[measure.copied] for measure in MEASURES))
        .join(new_items, "sub_inv_mast_uid", "left")
        .select(
            col("inv_period_usage_uid").alias("old_usage_uid"),
            "sub_inv_mast_uid",
            col("inv_mast_uid").alias("old_inv_mast_uid"),
            "old_item_id",
            *LOCATION_PERIOD_KEY,
            "link_mode",
            "new_inv_mast_uid",
            "new_item_id",
            *deltas,
            "ledger_entry",
        )
    )


def find_candidates(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Join each pending copy to the substitute's target usage row, if one exists.

    If the substitute has multiple rows for a location and period, the oldest (lowest UID) is used.
    """
    pending = compute_pending_copies(erp, location_threshold)
    targets = (
        get_branch_usage(erp, location_threshold)
        .join(get_substitute_items(erp), "inv_mast_uid", "left_semi")
        .groupBy(USAGE_KEY)
        .agg(F.min("inv_period_usage_uid"))
        .toDF(*TARGET_USAGE_KEY, "target_usage_uid")
    )
    amount_columns = [*DELTA_COLUMNS, "ledger_entry"]
    return join_summary(pending, targets, TARGET_USAGE_KEY, "left").select(
        *pending.drop(*amount_columns).columns, "target_usage_uid", *amount_columns
    )


def stage_candidates(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Materialize the candidates without label columns, for reuse across the steps of a run."""
    return stage(find_candidates(erp, location_threshold).drop(*LABEL_COLUMNS))
