"""Tests for the table store, extract files and the database connection."""

import json
import random
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, from_json, lit, raise_error, transform, xxhash64
from depotkit.operators.upkeep import queries as upkeep
from depotkit.plans.copies import deduplicate_with_counts
from depotkit.plans.staging import stage, stage_all
from depotkit.sources import Snapshot, TableStore, open_snapshot
from depotkit.sources.extracts import (
    QUARANTINE_TABLE,
    load_extracts,
    read_extract,
    write_extracts,
)
from depotkit.sources.files import allocate_scratch_folder
from depotkit.sources.schemas import SCHEMAS, SchemaMismatch
from depotkit.sources.store import ConcurrentUpdate
from tests.support import assert_same_rows, measure_shuffle_bytes, values


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


def test_publish_is_atomic_across_tables(spark, store):
    store.publish(lambda draft: draft.replace(a=spark.range(1), b=spark.range(1)))
    failing_df = spark.range(1).select(raise_error("broken").cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.publish(lambda draft: draft.replace(a=spark.range(5), b=failing_df))
    assert [store.current().table(name).count() for name in "ab"] == [1, 1]


def test_concurrent_replaces_conflict_but_appends_succeed(spark, store):
    def with_concurrent_commit(update):
        return lambda draft: (update(draft), store.publish(update))

    with pytest.raises(ConcurrentUpdate):
        store.publish(
            with_concurrent_commit(lambda draft: draft.replace(a=spark.range(1)))
        )
    store.publish(
        with_concurrent_commit(lambda draft: draft.append("log", spark.range(1)))
    )
    appended_dfs = [
        store.current().appended("log", spark.range(1).schema, after)
        for after in (0, 2, 3)
    ]
    assert [df.count() for df in appended_dfs] == [2, 1, 0]


def test_store_finds_latest_of_many_versions(store):
    for version in range(1, 20):
        assert store.mark(f"mark {version}").manifest.number == version
    assert [store.mark(f"mark {version}").manifest.number for version in (7, 19)] == [
        7,
        19,
    ]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    path = allocate_scratch_folder(spark, "probe")
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert path.startswith(configured_dir or spark.sparkContext.getCheckpointDir())


def test_publish_cleans_up_only_its_own_staged_files(spark, store):
    existing_df = stage(spark.range(1))
    staged_dfs = []

    def stage_and_replace(draft):
        staged_dfs.extend(stage_all(existing_df, existing_df))
        draft.replace(a=staged_dfs[0].union(staged_dfs[1]))

    assert (
        store.publish(stage_and_replace).table("a").count() == 2
        and existing_df.count() == 1
    )
    staged_files = [
        urlparse(file).path for df in staged_dfs for file in df.inputFiles()
    ]
    assert staged_files and not any(Path(file).exists() for file in staged_files)


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, small):
    usage_df = open_snapshot(spark, small).inv_period_usage
    usage_df = usage_df.withColumn(
        "ledger", transform("ledger", lambda e: e.dropFields("hits_copied"))
    )
    snapshot = Snapshot(spark, inv_period_usage=usage_df.withColumn("edited", lit(1)))
    with pytest.raises(
        SchemaMismatch, match="edited is int.*ledger.hits_copied is missing"
    ):
        snapshot.verify("inv_period_usage")


def test_extract_round_trip_preserves_values(spark, awkward, tmp_path, store):
    source = open_snapshot(spark, awkward)
    write_extracts(source, str(tmp_path / "extracts"))
    for _ in range(2):
        report_df = upkeep.load_extracts(
            spark, str(tmp_path / "extracts"), output=store.root
        )
    version = store.current()
    assert values(report_df, "table_name") == sorted(SCHEMAS)
    for (
        name,
        num_read,
        num_duplicates,
        num_quarantined,
        num_loaded,
    ) in report_df.collect():
        quarantined = (
            version.table(QUARANTINE_TABLE)
            .where(col("table_name") == name)
            .select(from_json("record", SCHEMAS[name]))
            .collect()
        )
        loaded = version.snapshot()[name].collect()
        assert_same_rows(
            loaded + [row[0] for row in quarantined], source[name].distinct().collect()
        )
        assert (num_read, num_quarantined, num_loaded) == (
            source[name].count(),
            len(quarantined),
            len(loaded),
        )
        assert num_read == num_duplicates + num_quarantined + num_loaded


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tables, tmp_path, line_break
):
    users = [None, "", " a,b ", '"', "#", "\\", "cr\r", "𝔸", f'say "x"{line_break}']
    changes = [
        {"change_id": n, "changed_by": users[n % len(users)]} for n in range(500)
    ]
    source = open_snapshot(spark, tables(invoice_changes=changes))
    write_extracts(source, str(tmp_path), ["invoice_changes"])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    extract_df = read_extract(session, str(tmp_path), "invoice_changes")
    assert (extract_df.rdd.getNumPartitions() == 1) == bool(line_break)
    assert_same_rows(
        [row[:-1] for row in extract_df.collect()], source.invoice_changes.collect()
    )


def test_load_does_not_shuffle_unique_rows(spark, tables, tmp_path, store):
    # Use random synthetic user names so that shuffle compression cannot hide their size.
    names = [random.Random(n).randbytes(500).hex() for n in range(1000)]
    changes = [{"change_id": n, "changed_by": name} for n, name in enumerate(names)]
    source = open_snapshot(spark, tables(invoice_changes=changes + changes[:3]))
    write_extracts(source, str(tmp_path), ["invoice_changes"])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_extracts(store, str(tmp_path), ["invoice_changes"])
    )
    assert values(store.current().table("load_report")) == [
        ("invoice_changes", 1003, 3, 0, 1000)
    ]
    assert 0 < shuffle_bytes < sum(map(len, names)) / 10


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_hash_collisions_are_not_treated_as_duplicates(spark, max_broadcast):
    rows = [(1, None), (None, 1), (1, None), (2, 2), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    assert df.select(xxhash64("a", "b")).distinct().count() == 3
    expected = [(None, None, 2), (None, 1, 1), (1, None, 2), (2, 2, 1)]
    assert values(deduplicate_with_counts(df, max_broadcast)) == expected


def test_extract_compression_reduces_size_and_preserves_rows(spark, tables, tmp_path):
    texts = [None, "", " a,b ", '"', "cr\r", "𝔸", "two\nlines", "007"] * 50
    rows_by_table = {
        "invoice_changes": [
            {"change_id": n, "changed_by": text} for n, text in enumerate(texts)
        ],
        "delivery": [
            {"delivery_uid": n, "route_name": text} for n, text in enumerate(texts)
        ],
    }
    source = open_snapshot(spark, tables(**rows_by_table))
    write_extracts(source, str(tmp_path / "plain"), rows_by_table)
    write_extracts(source, str(tmp_path / "gzip"), rows_by_table, compressed=True)
    for name in rows_by_table:
        uncompressed_bytes, compressed_bytes = (
            sum(
                file.stat().st_size
                for file in Path(tmp_path, subfolder, name).glob("part-*")
            )
            for subfolder in ("plain", "gzip")
        )
        assert 0 < compressed_bytes < uncompressed_bytes / 2
        actual_rows = read_extract(spark, str(tmp_path / "gzip"), name).collect()
        assert_same_rows(actual_rows, [(*row, None) for row in source[name].collect()])


def write_extract(folder, table, *lines, name="rows", line_end="\n"):
    path = Path(folder, table, name)
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def test_multiline_csv_does_not_prevent_splitting_other_files(spark, tmp_path):
    header = "change_id,changed_by,invoice_no,printed_date,changed_at"
    write_extract(
        tmp_path, "invoice_changes", header, *[f"{n},kim,,," for n in range(500)]
    )
    write_extract(
        tmp_path, "invoice_changes", header, '500,"two', 'lines",,,', name="late 5%"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    extract_df = read_extract(session, str(tmp_path), "invoice_changes")
    assert extract_df.rdd.getNumPartitions() > 5
    expected = [*[(n, "kim") for n in range(500)], (500, "two\nlines")]
    assert values(extract_df, "change_id", "changed_by") == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined(tmp_path, store, line_end):
    # Synthetic data: the second record in each file is intentionally malformed.
    header = "note,invoice_no,change_id,printed_date,changed_by,changed_at"
    valid = 'x,007,1,,"",2024-01-01T08:00:00'
    malformed = "x,008,two,,,2024-01-01T08:00:00"
    write_extract(
        tmp_path, "invoice_changes", header, valid, malformed, line_end=line_end
    )
    write_extract(
        tmp_path, "delivery", json.dumps({"delivery_uid": 1}), '{"delivery_uid": '
    )
    version = load_extracts(store, str(tmp_path), ["invoice_changes", "delivery"])
    assert values(version.snapshot().invoice_changes, "invoice_no", "changed_by") == [
        ("007", "")
    ]
    assert values(version.table(QUARANTINE_TABLE), "table_name", "reason") == [
        ("delivery", "unparsable"),
        ("invoice_changes", "unparsable"),
    ]


@pytest.mark.parametrize("other_files", [0, 1])
def test_csv_header_with_missing_column_is_rejected(tmp_path, store, other_files):
    columns = SCHEMAS["invoice_changes"].names
    write_extract(
        tmp_path, "invoice_changes", ",".join(columns[:-1]), "1,a,,", name="z"
    )
    for file_index in range(other_files):
        write_extract(
            tmp_path,
            "invoice_changes",
            ",".join(columns),
            "2,b,,,",
            name=str(file_index),
        )
    with pytest.raises(Exception, match="lacks changed_at|FAILED_READ_FILE"):
        load_extracts(store, str(tmp_path), ["invoice_changes"])
    assert store.current().manifest.number == 0


def assert_same_tables(actual, expected, table_names):
    def normalize(value):
        """Recursively convert empty arrays to null, since a database cannot distinguish them."""
        is_nested = isinstance(value, (list, tuple))
        return (
            ([normalize(element) for element in value] or None) if is_nested else value
        )

    for name in table_names:
        assert_same_rows(
            *[
                map(normalize, snapshot[name].collect())
                for snapshot in (actual, expected)
            ]
        )
