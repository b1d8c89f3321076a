"""Propagate demand through entire supersession chains in a single job.

A regular run propagates each usage delta by one link. This module computes the deltas of all runs
directly and rewrites the usage table once. A path table maps each usage row to the downstream rows
that its deltas reach. Each iteration propagates all known deltas along those paths and then
self-joins the table (path doubling), so a chain of n links takes about log2(n) iterations. A hub's
outgoing paths are deferred until its in-degree is low, which avoids a Cartesian product of its
incoming and outgoing paths.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
)

from depotkit.functions.decimals import any_nonzero, zero_if_null
from depotkit.operators.supersession.candidates import find_candidates
from depotkit.operators.supersession.chains import find_cycles
from depotkit.operators.supersession.jobs import INPUT_TABLES, published_usage
from depotkit.operators.supersession.links import (
    DELTA_COLUMNS,
    MEASURES,
    LOCATION_PERIOD_KEY,
    USAGE_KEY,
    RunSettings,
    get_active_links,
    get_branch_usage,
    is_active,
    get_substitute_items,
)
from depotkit.operators.supersession.retirement import STOCK_KEY
from depotkit.operators.supersession.usage import (
    AMOUNTS,
    USAGE_COLUMNS,
    USAGE_UID,
    keyed_rows,
    ledger_changes,
    merged_usage,
    with_ledger_entries,
)
from depotkit.plans.graphs import HUB_DEGREE_THRESHOLD
from depotkit.plans.joins import join_summary
from depotkit.plans.parallel import run_concurrently
from depotkit.plans.staging import release_staged, stage, stage_counted, stage_measured
from depotkit.sources import Draft, Snapshot, TableStore, Version

SKIPPED_ITEMS_TABLE = "items_skipped_for_cycles"
VIA_KEY = ["via", *LOCATION_PERIOD_KEY]

# Per measure, the number of paths a delta propagates along; a null measure blocks a path.
PATH_COUNT_COLUMNS = {measure.delta: f"{measure.delta}_paths" for measure in MEASURES}


def settle_usage(store: TableStore, run: RunSettings) -> Version:
    """Publish the usage table and ledger that repeated runs would converge to.

    Demand in a cycle would grow without bound, so the links of items in a cycle are skipped. Those
    items are published in a separate table alongside the usage table.
    """

    def write_tables(draft: Draft) -> None:
        erp = draft.start.snapshot()
        erp.verify(*INPUT_TABLES)
        draft.replace(**{SKIPPED_ITEMS_TABLE: find_cycles(erp)})
        erp = _drop_item_links(
            erp.for_rewriting("inv_period_usage"), draft.written(SKIPPED_ITEMS_TABLE)
        )
        if (usage := compute_settled_usage(erp, run)) is not None:
            draft.replace(inv_period_usage=usage)

    return store.publish(
        write_tables, f"supersession/settlement/{run.run_at.isoformat()}", asdict(run)
    )


def read_settled_changes(version: Version) -> DataFrame:
    """Return the rows that a published settlement inserted or whose amounts it updated."""
    amount_columns = [name for name in USAGE_COLUMNS if name in AMOUNTS]
    return (
        published_usage(version)
        .where("amounts_changed")
        .select(
            *USAGE_KEY,
            *amount_columns,
            (col("change_type") == "insert").alias("is_new"),
        )
    )


def compute_settled_usage(erp: Snapshot, run: RunSettings) -> DataFrame | None:
    """Return the final usage table and ledger for acyclic links, or None if nothing changes."""
    deltas = stage(_compute_initial_deltas(erp, run))
    net_changes, change_count = stage_counted(
        _compute_net_changes(
            _propagate_all_deltas(deltas, _build_propagation_edges(erp, deltas, run))
        )
    )
    is_new = col(USAGE_UID).isNull()
    updates = net_changes.where(~is_new).select(USAGE_UID, *DELTA_COLUMNS)
    inserts = keyed_rows(erp, net_changes.where(is_new).drop(USAGE_UID), run)
    usage = merged_usage(erp, updates, inserts, run)
    usage = stage(usage) if change_count else usage

    # All demand has been propagated, so any remaining candidates only need ledger entries.
    pending = find_candidates(
        erp.with_tables(inv_period_usage=usage), run.location_threshold
    )
    ledger_entries, entry_count = stage_counted(ledger_changes(pending, run))
    return (
        with_ledger_entries(usage, ledger_entries)
        if change_count or entry_count
        else None
    )


def _drop_item_links(erp: Snapshot, items: DataFrame) -> Snapshot:
    skip_flags = items.select("inv_mast_uid", lit(True).alias("skipped"))
    links = when(col("skipped").isNull(), col("substitutes")).alias("substitutes")
    updated_items = erp.inv_mast.join(skip_flags, "inv_mast_uid", "left").select(
        "inv_mast_uid", "item_id", links
    )
    return erp.with_tables(inv_mast=stage(updated_items))


def _sum_deltas(deltas: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the deltas by usage row and any extra grouping keys."""
    return deltas.groupBy(*USAGE_KEY, USAGE_UID, *extra_keys).agg(
        *[
            F.sum(measure.delta).cast(measure.data_type).alias(measure.delta)
            for measure in MEASURES
        ]
    )


def _compute_initial_deltas(erp: Snapshot, run: RunSettings) -> DataFrame:
    """Compute the first run's deltas per usage row and link mode. New rows have a null UID."""
    stocked = erp.inv_loc.select(*STOCK_KEY, lit(True).alias("stocked"))
    incoming_deltas = find_candidates(erp, run.location_threshold).withColumnsRenamed(
        {"new_inv_mast_uid": "inv_mast_uid", "target_usage_uid": USAGE_UID}
    )
    return (
        _sum_deltas(incoming_deltas, "link_mode")
        .where(any_nonzero(DELTA_COLUMNS))
        .join(stocked, STOCK_KEY, "left")
        .where(col(USAGE_UID).isNotNull() | (is_active() & col("stocked")))
        .select(
            *USAGE_KEY, USAGE_UID, "link_mode", lit(1).alias("run_no"), *DELTA_COLUMNS
        )
    )


def _build_propagation_edges(
    erp: Snapshot, deltas: DataFrame, run: RunSettings
) -> DataFrame:
    """Build one-hop paths from `via`, a substitute that is itself superseded, to target rows.

    A target usage row either already exists or could be inserted for a period that has a delta.
    """
    links = get_active_links(erp).select(
        "inv_mast_uid", "sub_inv_mast_uid", "link_mode"
    )
    chained_links = stage(
        links.join(get_substitute_items(erp), "inv_mast_uid", "left_semi")
    ).toDF("via", "inv_mast_uid", "link_mode")
    usage = get_branch_usage(erp, run.location_threshold)

    periods = deltas.groupBy("location_id").agg(
        collect_set("demand_period").alias("periods")
    )
    target_items = chained_links.select("inv_mast_uid").distinct()
    stocked = erp.inv_loc.join(target_items, "inv_mast_uid", "left_semi")
    insertable_keys = join_summary(stocked, periods, "location_id").select(
        *STOCK_KEY, explode("periods").alias("demand_period")
    )
    target_rows = (
        usage.join(target_items, "inv_mast_uid", "left_semi")
        .select(*USAGE_KEY, USAGE_UID)
        .unionByName(insertable_keys, allowMissingColumns=True)
        .groupBy(USAGE_KEY)
        .agg(F.min(USAGE_UID).alias(USAGE_UID))
    )
    null_measure_flags = (
        usage.withColumnRenamed("inv_mast_uid", "via")
        .join(chained_links, "via", "left_semi")
        .groupBy("via", *LOCATION_PERIOD_KEY)
        .agg(
            *[
                min_by(col(measure.stored).isNull().cast("long"), USAGE_UID).alias(
                    count_column
                )
                for measure, count_column in zip(MEASURES, PATH_COUNT_COLUMNS.values())
            ]
        )
        .where(any_nonzero(PATH_COUNT_COLUMNS.values()))
    )
    return (
        chained_links.join(target_rows, "inv_mast_uid")
        .join(null_measure_flags, ["via", *LOCATION_PERIOD_KEY], "left")
        .withColumns(
            {name: 1 - zero_if_null(name) for name in PATH_COUNT_COLUMNS.values()}
        )
        .withColumn("length", lit(1))
    )


def _propagate_all_deltas(deltas: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the deltas of all runs from the first run's deltas and the one-hop paths.

    Loop invariant: the full set of deltas equals the known deltas plus the full set propagated
    along `paths`. It still holds when a subset of the paths propagates the known deltas in this
    iteration and is afterwards only reached as the continuation of another path.
    """
    paths, path_count = stage_counted(paths)
    while path_count:
        previous_staged = deltas, paths
        hubs, hub_count = stage_counted(_find_hubs(paths))
        non_hub_paths = paths.join(hubs, VIA_KEY, "left_anti") if hub_count else paths
        next_paths = _compose_paths(paths, non_hub_paths)
        if hub_count:
            next_paths = next_paths.unionByName(paths.join(hubs, VIA_KEY, "left_semi"))
        next_deltas = deltas.withColumn("is_later", lit(False)).unionByName(
            _propagate_deltas(deltas, non_hub_paths).withColumn("is_later", lit(True))
        )
        (deltas, propagated_count), (paths, path_count) = run_concurrently(
            deltas.sparkSession,
            [
                partial(stage_measured, next_deltas, count_if("is_later")),
                partial(stage_counted, next_paths),
            ],
        )
        release_staged(*previous_staged, hubs)
        if not propagated_count and not hub_count:
            break
    return _sum_deltas(deltas, "link_mode", "run_no").where(any_nonzero(DELTA_COLUMNS))


def _find_hubs(paths: DataFrame) -> DataFrame:
    """Find usage rows whose in-degree and out-degree both exceed `HUB_DEGREE_THRESHOLD`."""
    endpoints = paths.select(*VIA_KEY, lit(False).alias("enters")).union(
        paths.select(*USAGE_KEY, lit(True))
    )
    min_degree = least(count_if("enters"), count_if(~col("enters")))
    return (
        endpoints.groupBy(VIA_KEY)
        .agg(min_degree.alias("fan"))
        .where(col("fan") > HUB_DEGREE_THRESHOLD)
    )


def _propagate_deltas(deltas: DataFrame, paths: DataFrame) -> DataFrame:
    source_deltas = deltas.select(
        col("inv_mast_uid").alias("via"), *LOCATION_PERIOD_KEY, "run_no", *DELTA_COLUMNS
    )
    scaled_deltas = {
        delta: col(delta) * col(count_column).cast("decimal(18,0)")
        for delta, count_column in PATH_COUNT_COLUMNS.items()
    }
    target_deltas = source_deltas.join(paths, VIA_KEY).withColumns(
        {**scaled_deltas, "run_no": col("run_no") + col("length")}
    )
    return _sum_deltas(target_deltas, "link_mode", "run_no").where(
        any_nonzero(DELTA_COLUMNS)
    )


def _compose_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    first = first.select(
        col("via").alias("origin"),
        col("inv_mast_uid").alias("via"),
        *LOCATION_PERIOD_KEY,
        struct("length", *PATH_COUNT_COLUMNS.values()).alias("first"),
    )
    return (
        first.join(second, VIA_KEY)
        .withColumn("length", col("first.length") + col("length"))
        .groupBy("origin", *USAGE_KEY, USAGE_UID, "link_mode", "length")
        .agg(
            *[
                F.sum(col("first")[name] * col(name)).alias(name)
                for name in PATH_COUNT_COLUMNS.values()
            ]
        )
        .withColumnRenamed("origin", "via")
    )


def _compute_net_changes(deltas: DataFrame) -> DataFrame:
    """Sum the deltas of each usage row that at least one run would insert or update."""
    run_deltas = _sum_deltas(deltas, "run_no").where(
        col(USAGE_UID).isNull() | any_nonzero(DELTA_COLUMNS)
    )
    return _sum_deltas(run_deltas)
