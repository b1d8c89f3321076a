"""Entry points for loading, validating and maintaining the tables."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from depotkit.defaults import AS_OF
from depotkit.operators.deliveries.manifest import delivery_manifest
from depotkit.operators.transfers.manifest import transfer_manifest
from depotkit.operators.upkeep import comparison, integrity
from depotkit.plans.parallel import run_concurrently
from depotkit.sources import (
    Draft,
    TableStore,
    extracts,
    flat_tables,
    open_snapshot,
    open_store,
)
from depotkit.sources.files import HadoopFolder, allocate_scratch_folder
from depotkit.sources.flat_layout import read_layout
from depotkit.sources.schemas import SCHEMAS

MANIFEST_BUILDERS = {
    "delivery_manifest": delivery_manifest,
    "transfer_manifest": transfer_manifest,
}


def load_extracts(spark: SparkSession, folder: str, *, output: str) -> DataFrame:
    """Load a folder of extract files, publish it as a snapshot and return counts by outcome."""
    version = extracts.load_extracts(TableStore(spark, output), folder)
    return version.written(extracts.LOAD_REPORT_TABLE)


def load_flat_tables(
    spark: SparkSession,
    folder: str,
    *,
    output: str,
    layout: str | None = None,
    file_format: str = "parquet",
    manifests: bool = True,
) -> DataFrame:
    """Join header and line tables on their keys and publish them as a snapshot.

    `layout` is a JSON file mapping the source tables, keys and columns. Inputs are Parquet or CSV.
    If `manifests` is set and the layout covers all twelve tables, the truck manifests are built
    from the snapshot and stored with it. Returns row counts by flat table and load outcome.
    """
    store = TableStore(spark, output)
    table_layouts = read_layout(layout)
    reader = flat_tables.make_file_reader(spark, folder, file_format)
    version = flat_tables.load_flat_tables(store, reader, table_layouts)
    if manifests and table_layouts.keys() == SCHEMAS.keys():
        store.starting_from(version).publish(_write_manifests)
    return version.written(flat_tables.LOAD_REPORT)


def _write_manifests(draft: Draft) -> None:
    def write_manifest(name: str) -> None:
        draft.replace(**{name: MANIFEST_BUILDERS[name](draft.start.snapshot())})

    run_concurrently(
        draft.start.store.spark,
        [partial(write_manifest, name) for name in MANIFEST_BUILDERS],
    )


def compare_snapshots(
    spark: SparkSession, old: str, *, new: str, output: str | None = None
) -> DataFrame:
    """Compare two folders or stores value by value, such as production and a trial copy.

    Publishes the differences to `output` and returns them. `output` must differ from both inputs.
    """
    store = TableStore(spark, str(output or allocate_scratch_folder(spark, "store")))
    output_path, *input_paths = (
        HadoopFolder(spark, str(path)).qualified() for path in (store.root, old, new)
    )
    if output_path in input_paths:
        raise ValueError(
            "the differences cannot be written into a snapshot that is compared"
        )
    snapshots = open_snapshot(spark, old), open_snapshot(spark, new)
    return comparison.publish_differences(store, *snapshots).written(
        comparison.DIFFERENCES_TABLE
    )


def snapshot_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and dangling foreign keys across the tables, before a job silently drops them."""
    return integrity.check_referential_integrity(open_snapshot(spark, folder))


def rebase_store(spark: SparkSession, folder: str, *, output: str) -> DataFrame:
    """Reset a store to a new base folder and return the names of the tables it discarded."""
    store = TableStore(spark, output, base=folder)
    discarded_tables = list(filter(store.current().folders, SCHEMAS))
    store.rebase()
    return _names_to_df(spark, discarded_tables, "table_name")


def expired_store_folders(
    spark: SparkSession, store: str, *, keep: int = 100
) -> DataFrame:
    """List the table folders that only expired versions reference and that can be deleted.

    Retain enough versions to cover every run that is still in progress or may be retried.
    """
    return _names_to_df(spark, TableStore(spark, store).expired_folders(keep), "folder")


def _names_to_df(spark: SparkSession, names: list[str], column: str) -> DataFrame:
    return spark.createDataFrame([(name,) for name in names], f"{column} string")
