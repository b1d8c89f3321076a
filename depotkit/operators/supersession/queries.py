"""Entry points for item supersession: the run, each of its change sets, and the audits."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depotkit.defaults import AS_OF, AS_OF_DATE, LOCATION_THRESHOLD, OPERATIONS_MAILBOX
from depotkit.operators.supersession import audits, chains, retirement, settlement
from depotkit.operators.supersession.candidates import (
    LEDGER_KEY,
    TARGET_USAGE_KEY,
    find_candidates,
    compute_pending_copies,
    stage_candidates,
)
from depotkit.operators.supersession.links import (
    RETIRE_BY_LOCATION,
    RETIRE_EVERYWHERE,
    SERVICE_USER,
    RunSettings,
    is_active,
)
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot, open_snapshot, open_store


def supersession_settled_usage(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    run_at: datetime = AS_OF,
    location_threshold: int = LOCATION_THRESHOLD,
) -> DataFrame:
    """Propagate demand through entire supersession chains in one run and return changed rows."""
    store = open_store(spark, folder, output)
    settings = _run(location_threshold, run_at)
    return settlement.read_settled_changes(settlement.settle_usage(store, settings))


def supersession_candidates(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """List the usage rows eligible for supersession, with the amounts to copy or reverse."""
    return find_candidates(open_snapshot(spark, folder), location_threshold).drop(
        "ledger_entry"
    )


def usage_copy_deltas(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return pending deltas for active links: current demand minus the amount already copied."""
    pending = compute_pending_copies(open_snapshot(spark, folder), location_threshold)
    return pending.where(is_active()).drop("ledger_entry")


def usage_reversal_deltas(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return pending demand reversals for disabled links."""
    pending = compute_pending_copies(open_snapshot(spark, folder), location_threshold)
    return pending.where(~is_active()).drop("ledger_entry")


def network_stockouts(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """List superseded items that have demand and zero net stock across all branches."""
    erp = open_snapshot(spark, folder)
    pending = compute_pending_copies(erp, location_threshold)
    return retirement.find_network_stockouts(erp, pending, location_threshold)


def discontinue_single_location(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return the `inv_loc` rows that a run would retire due to a stockout at their location."""
    return _get_retired_locations(
        open_snapshot(spark, folder), RETIRE_BY_LOCATION, location_threshold
    )


def discontinue_all_locations(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return the `inv_loc` rows that a run would retire due to a network-wide stockout."""
    return _get_retired_locations(
        open_snapshot(spark, folder), RETIRE_EVERYWHERE, location_threshold
    )


def sellable_single_location(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """List locations where a local stockout of the old item would enable its substitute."""
    return _get_enabled_locations(
        open_snapshot(spark, folder), RETIRE_BY_LOCATION, location_threshold
    )


def sellable_all_locations(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """List locations where a network-wide stockout of the old item would enable its substitute."""
    return _get_enabled_locations(
        open_snapshot(spark, folder), RETIRE_EVERYWHERE, location_threshold
    )


def supersession_link_audit(
    spark: SparkSession, folder: str, *, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Find substitute links that a run would ignore, apply twice or be unable to apply."""
    return audits.find_link_problems(open_snapshot(spark, folder), location_threshold)


def supersession_ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with usage and links, to find stale and irreversible copies."""
    return audits.reconcile_ledger(open_snapshot(spark, folder))


def supersession_own_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Split recorded demand into own and inherited demand to avoid double counting."""
    return audits.compute_own_demand(open_snapshot(spark, folder))


def superseded_stock_runout(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = AS_OF_DATE,
    location_threshold: int = LOCATION_THRESHOLD,
) -> DataFrame:
    """Estimate remaining stock, stock value and months of supply for each superseded item."""
    return audits.estimate_stock_runout(
        open_snapshot(spark, folder), as_of, location_threshold
    )


def supersession_chain_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve supersession chains to the current item that buyers should order instead."""
    return chains.find_chain_ends(open_snapshot(spark, folder))


def supersession_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find items in supersession cycles, whose demand would grow with every run."""
    return chains.find_cycles(open_snapshot(spark, folder))


def _run(location_threshold: int, run_at: datetime = AS_OF) -> RunSettings:
    return RunSettings(run_at, location_threshold=location_threshold)


def _preview_locations(erp: Snapshot, mode: str, location_threshold: int) -> DataFrame:
    pending = compute_pending_copies(erp, location_threshold).where(
        col("link_mode") == mode
    )
    return retirement.compute_updated_locations(erp, pending, location_threshold)


def _get_retired_locations(
    erp: Snapshot, mode: str, location_threshold: int
) -> DataFrame:
    retired_locations = _preview_locations(erp, mode, location_threshold).where(
        "retired"
    )
    return retired_locations.select(*retirement.STOCK_KEY, *retirement.RETIRED_VALUES)


def _get_enabled_locations(
    erp: Snapshot, mode: str, location_threshold: int
) -> DataFrame:
    enabled_locations = _preview_locations(erp, mode, location_threshold).where(
        "enabled"
    )
    return enabled_locations.select(*retirement.STOCK_KEY, "sellable")
