"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType, StructType, TimestampNTZType

from depotkit.sources.schemas import SCHEMAS
from depotkit.specifications import load_specification

SPARK_TYPE_NAMES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
    "varchar[]": "array<string>",
}

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ts = datetime.fromisoformat


def _coerce_value(value, data_type):
    """Coerce a value so tests can write decimals as plain numbers and timestamps as strings."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            name: _coerce_value(item, data_type[name].dataType)
            for name, item in value.items()
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return ts(value)
    return value


def write_file(path, table, rows):
    """Write rows to a Parquet file using the given ERP table's schema."""
    schema = SCHEMAS[table]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    rows = [_coerce_value(row, schema) for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder, **tables):
    """Write all twelve tables as Parquet directories so more files can be appended."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_file(
            Path(folder, f"{name}.parquet", "first.parquet"), name, tables.get(name, [])
        )
    return str(folder)


def read_rows(folder, table):
    """Read a table's rows as dictionaries."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def run_sql(folder, sql):
    """Query the Parquet tables in a folder and return a DuckDB relation."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def values(df, *columns):
    """Collect rows as sorted tuples (nulls first), or as scalars if one column is requested."""
    rows = (df.select(*columns) if columns else df).collect()
    rows = sorted(
        map(tuple, rows), key=lambda row: [(item is not None, item) for item in row]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def measure_shuffle_bytes(spark, action):
    """Run the action and return the total shuffle bytes written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def _rows_close(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a rounding tolerance for floats."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))

    def sort_rows(rows):
        return sorted(
            rows.elements(), key=lambda r: [str(v) for v in r if type(v) is not float]
        )

    unexpected = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    assert len(unexpected) == len(missing) and all(
        map(_rows_close, unexpected, missing)
    ), (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}\n"
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def assert_matches_sql(df, folder, sql):
    """Assert that the DataFrame's schema and rows match the SQL result. Return the row count."""
    expected = run_sql(folder, sql)
    types = [str(data_type).lower() for data_type in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, [SPARK_TYPE_NAMES.get(t, t) for t in types])
    )
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_meets_specification(df, folder, query_name):
    """Assert that the DataFrame matches the query's SQL specification. Return the row count."""
    return assert_matches_sql(df, folder, load_specification(query_name))
