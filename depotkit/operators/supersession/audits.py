"""Audits of substitute links, the ledger and the remaining stock of superseded items."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    when,
)

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.functions.decimals import (
    COUNT_TOTAL_TYPE,
    TOTAL_TYPE,
    all_zero,
    any_nonzero,
    zero_if_null,
    total,
    estimate_amount,
)
from depotkit.functions.lists import length, true_condition_names
from depotkit.functions.times import to_demand_period
from depotkit.operators.masters import primary_supplier
from depotkit.operators.supersession.links import (
    ACTIVE_MODES,
    MEASURES,
    RETIRING_MODES,
    LOCATION_PERIOD_KEY,
    UNDO,
    USAGE_KEY,
    get_branch_usage,
    is_active,
    get_substitute_links,
    substitute_ids_for_modes,
)
from depotkit.operators.supersession.retirement import STOCK_KEY, STOCK_QUANTITIES
from depotkit.sources import Snapshot

LINK_KEY = ["inv_mast_uid", "sub_inv_mast_uid"]

# Lookback window, in full months, used to estimate an item's current sales rate.
RECENT_MONTHS = 6


def find_link_problems(
    erp: Snapshot, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Find links a run would ignore, double-count or fail to apply, with one row per problem."""
    links = get_substitute_links(
        erp, length(substitute_ids_for_modes(ACTIVE_MODES)).alias("active_links")
    )
    usage_locations = (
        get_branch_usage(erp, location_threshold).select(STOCK_KEY).distinct()
    )
    stock_locations = erp.inv_loc.select(*STOCK_KEY, lit(True)).toDF(
        "sub_inv_mast_uid", "location_id", "stocked"
    )
    unstocked_location = when(col("stocked").isNull(), col("location_id"))
    coverage = (
        links.where(is_active())
        .join(usage_locations, "inv_mast_uid")
        .join(stock_locations, ["sub_inv_mast_uid", "location_id"], "left")
        .groupBy(LINK_KEY)
        .agg(sort_array(collect_set(unstocked_location)).alias("unstocked"))
    )
    items = erp.inv_mast.select("inv_mast_uid", lit(True)).toDF(
        "sub_inv_mast_uid", "exists"
    )
    problems = true_condition_names(
        unknown_mode=~col("link_mode").isin(*ACTIVE_MODES, UNDO),
        self_link=is_active() & (col("inv_mast_uid") == col("sub_inv_mast_uid")),
        missing_item=is_active() & col("exists").isNull(),
        several_substitutes=is_active() & (col("active_links") > 1),
        no_usage=is_active() & col("unstocked").isNull(),
        location_missing=length("unstocked") > 0,
    )
    return (
        links.join(items, "sub_inv_mast_uid", "left")
        .join(coverage, LINK_KEY, "left")
        .select(*LINK_KEY, explode(problems).alias("problem"), "link_mode", "unstocked")
        .withColumn(
            "location_ids", when(col("problem") == "location_missing", col("unstocked"))
        )
        .drop("unstocked")
    )


def reconcile_ledger(erp: Snapshot) -> DataFrame:
    """Summarize copied usage, outstanding usage and missing targets per link with ledger entries.

    Entries are pre-aggregated for both the active and inactive cases, so only one row per link is
    joined to the item master.
    """
    copied_columns = [measure.copied for measure in MEASURES]
    deltas = [
        zero_if_null(measure.stored) - zero_if_null(measure.copied)
        for measure in MEASURES
    ]
    entries = erp.narrowed(
        "inv_period_usage", ledger=["sub_inv_mast_uid", *copied_columns]
    ).select(*USAGE_KEY, *[measure.stored for measure in MEASURES], inline("ledger"))
    target_key = ["sub_inv_mast_uid", *LOCATION_PERIOD_KEY]
    orphan_counts = (
        entries.where(any_nonzero(copied_columns))
        .join(
            erp.inv_period_usage.select(USAGE_KEY).toDF(*target_key),
            target_key,
            "left_anti",
        )
        .groupBy(LINK_KEY)
        .agg(count("*").alias("orphans"))
    )
    totals = (
        entries.groupBy(LINK_KEY)
        .agg(
            count("*").alias("entry_count"),
            total("usage_copied").alias("usage_copied"),
            total(deltas[0]).alias("usage_behind"),
            count_if(any_nonzero(deltas)).alias("entries_behind"),
            count_if(any_nonzero(copied_columns)).alias("entries_copied"),
        )
        .join(orphan_counts, LINK_KEY, "left")
    )
    link_state = (
        when(is_active(), "active")
        .when(col("link_mode") == UNDO, "off")
        .otherwise("stranded")
    )
    outstanding = when(is_active(), col("usage_behind")).otherwise(-col("usage_copied"))
    stale_count = when(is_active(), col("entries_behind")).otherwise(
        col("entries_copied")
    )
    return totals.join(get_substitute_links(erp), LINK_KEY, "left").select(
        *LINK_KEY,
        link_state.alias("link_state"),
        "entry_count",
        "usage_copied",
        outstanding.alias("usage_outstanding"),
        stale_count.alias("stale_entries"),
        zero_if_null("orphans").alias("targets_missing"),
    )


def compute_own_demand(erp: Snapshot) -> DataFrame:
    """Use the ledger to split each usage row into inherited demand and the item's own demand."""
    inherited = (
        erp.narrowed(
            "inv_period_usage",
            ledger=["sub_inv_mast_uid", "usage_copied", "hits_copied"],
        )
        .select(*LOCATION_PERIOD_KEY, inline("ledger"))
        .groupBy(col("sub_inv_mast_uid").alias("inv_mast_uid"), *LOCATION_PERIOD_KEY)
        .agg(
            count("*").alias("sources"),
            F.sum("usage_copied").alias("usage"),
            F.sum("hits_copied").alias("hits"),
        )
    )
    return erp.inv_period_usage.join(inherited, USAGE_KEY, "left").select(
        "inv_period_usage_uid",
        *USAGE_KEY,
        zero_if_null("sources").alias("source_count"),
        zero_if_null("usage").cast(TOTAL_TYPE).alias("inherited_usage"),
        (col("inv_period_usage") - zero_if_null("usage"))
        .cast(TOTAL_TYPE)
        .alias("own_usage"),
        zero_if_null("hits").cast(COUNT_TOTAL_TYPE).alias("inherited_hits"),
        (col("number_of_hits") - zero_if_null("hits"))
        .cast(COUNT_TOTAL_TYPE)
        .alias("own_hits"),
    )


def estimate_stock_runout(
    erp: Snapshot, as_of: date, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Estimate remaining stock, stock value and months of supply for each item to be retired."""
    retiring_items = erp.inv_mast.where(
        length(substitute_ids_for_modes(RETIRING_MODES)) > 0
    ).select("inv_mast_uid", "item_id", primary_supplier("unit_cost"))
    is_branch = col("location_id") < location_threshold
    stock = erp.inv_loc.groupBy("inv_mast_uid").agg(
        *[F.sum(when(is_branch, col(name))).alias(name) for name in STOCK_QUANTITIES],
        F.sum(when(~is_branch, col("qty_on_hand"))).alias("damaged"),
        count_if(is_branch & (col("qty_on_hand") > 0)).alias("locations"),
    )
    is_recent = col("demand_period").between(
        to_demand_period(as_of, -RECENT_MONTHS), to_demand_period(as_of, -1)
    )
    demand = (
        get_branch_usage(erp, location_threshold)
        .where(is_recent)
        .groupBy("inv_mast_uid")
        .agg(F.sum("inv_period_usage").alias("used"))
    )
    on_hand = zero_if_null("qty_on_hand")
    recent_usage = zero_if_null("used")
    months_left = RECENT_MONTHS * on_hand.cast("double") / recent_usage.cast("double")
    return (
        retiring_items.join(stock, "inv_mast_uid", "left")
        .join(demand, "inv_mast_uid", "left")
        .select(
            "inv_mast_uid",
            "item_id",
            all_zero(STOCK_QUANTITIES).alias("stocked_out"),
            on_hand.cast(TOTAL_TYPE).alias("on_hand"),
            zero_if_null("damaged").cast(TOTAL_TYPE).alias("damaged_on_hand"),
            zero_if_null("locations").alias("locations_with_stock"),
            estimate_amount(on_hand, col("unit_cost")).alias("stock_value"),
            recent_usage.cast(TOTAL_TYPE).alias("recent_usage"),
            when((on_hand > 0) & (recent_usage > 0), months_left).alias("months_left"),
        )
    )
