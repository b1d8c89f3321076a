"""Load the ERP's native flat tables, joining headers and lines on their business keys.

Each source row is assigned the first outcome that applies:

- quarantined, if it is malformed, a value cannot be cast to its declared type, or it lacks a key
  needed to join it to its document, lane or order;
- orphaned, if its parent row is missing or was itself rejected;
- loaded, with its values unchanged.

Rows are not deduplicated. If several parent rows share a key, the children are attached to the
first one when sorted by value.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    raise_error,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from depotkit.plans.parallel import run_concurrently
from depotkit.plans.staging import stage
from depotkit.sources.delimited import TIMESTAMP_FORMAT
from depotkit.sources.extracts import (
    REQUIRED_COLUMNS,
    CORRUPT_RECORD_COLUMN,
    read_csv_as_text,
)
from depotkit.sources.flat_layout import FlatTable
from depotkit.sources.schemas import SCHEMAS, SchemaMismatch, record
from depotkit.sources.store import Draft, TableStore, Version

LOAD_REPORT = "flat_load_report"
REJECTED_ROWS_TABLE = "flat_rows_set_aside"
OUTCOMES = ("quarantined", "orphaned", "loaded")

# Reads a flat table by name from files, a catalog or a JDBC source. The result is scanned more
# than once, so stage it if the source is slow or may change.
Reader = Callable[[str], DataFrame]


class RowCountMismatch(RuntimeError):
    """Raised when the number of rows written does not match the number read."""


def make_file_reader(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> Reader:
    """Return a reader for `<table>.parquet` files, or for `<table>.csv` files with a header."""
    if file_format == "parquet":
        return lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    if file_format == "csv":
        return lambda table: stage(read_csv_as_text(spark, f"{folder}/{table}.csv"))
    raise ValueError(
        f"flat tables are read from parquet or csv files, not from {file_format}"
    )


def load_flat_tables(
    store: TableStore, reader: Reader, layout: Mapping[str, FlatTable]
) -> Version:
    """Publish the layout's tables as one version, along with rejected rows and a load report.

    Raises `SchemaMismatch` before writing any table if the layout references a missing table,
    column or field. Each table is overwritten, so reloading the same files is idempotent.
    """
    spark = store.spark
    if unknown_tables := sorted(set(layout) - set(SCHEMAS)):
        raise SchemaMismatch(f"the ERP has no table {', '.join(unknown_tables)}")

    def read_table(table: str) -> DataFrame:
        with _translate_analysis_errors(table):
            return reader(table)

    def write_table(draft: Draft, name: str, nested: _NestedResult) -> DataFrame:
        draft.replace(**{name: nested.rows.select(nested.values)})
        return stage(nested.set_aside)

    def populate_draft(draft: Draft) -> None:
        tables = sorted({table for flat in layout.values() for table in flat.tables()})
        sources = dict(
            zip(
                tables,
                run_concurrently(spark, [partial(read_table, t) for t in tables]),
            )
        )
        plan_actions = [
            partial(_build_nested, name, SCHEMAS[name], layout[name], sources)
            for name in layout
        ]
        write_actions = [
            partial(write_table, draft, *plan)
            for plan in zip(layout, run_concurrently(spark, plan_actions))
        ]
        draft.replace(
            **{
                REJECTED_ROWS_TABLE: reduce(
                    DataFrame.union, run_concurrently(spark, write_actions)
                )
            }
        )
        draft.replace(**{LOAD_REPORT: _outcome_counts(draft, layout, sources)})
        _reconcile_row_counts(draft.written(LOAD_REPORT))

    return store.publish(populate_draft)


class _NestedResult(NamedTuple):
    """Valid rows joined to their children, the output columns, and rejected rows from all levels."""

    rows: DataFrame
    values: list[Column]
    set_aside: DataFrame


def _build_nested(
    name: str,
    declared: StructType,
    flat: FlatTable,
    sources: Mapping[str, DataFrame],
    parents: DataFrame | None = None,
) -> _NestedResult:
    """Build the plan for a declared table, array or struct. `parents` holds the valid parent rows."""
    nested_fields = {
        field.name
        for field in declared
        if isinstance(field.dataType, ArrayType | StructType)
    }
    if unknown_fields := sorted(
        (set(flat.columns) - set(declared.names)) | (set(flat.children) - nested_fields)
    ):
        raise SchemaMismatch(
            f"{name} has no field {', '.join(unknown_fields)} for {flat.table} to fill"
        )

    with _translate_analysis_errors(flat.table):
        source_df = _select_source_rows(flat, sources)
        direct_fields = [field for field in declared if field.name not in flat.children]
        field_exprs, reason = _cast_and_validate(
            source_df, direct_fields, flat, REQUIRED_COLUMNS.get(name, [])
        )
        rejected_dfs = [
            _to_rejected_records(
                source_df.where(reason.isNotNull()), flat, "quarantined", reason
            )
        ]
        valid_df = source_df.where(reason.isNull())
        if parents is not None:
            # Remove orphans before collecting arrays, since any number of them may share a key.
            valid_df, orphans_df = _split_off_orphans(valid_df, flat, parents)
            rejected_dfs.append(orphans_df)

        result_df = _with_owner_flags(valid_df, flat, list(field_exprs.values()))
        for field, child in flat.children.items():
            nested = _build_nested(
                field, _entry_fields(declared[field].dataType), child, sources, valid_df
            )
            result_df = _with_child_entries(result_df, child, nested, declared[field])
            field_exprs[field] = _collected_child_value(declared[field], child)
            rejected_dfs.append(nested.set_aside)
    output_columns = [field_exprs[field].alias(field) for field in declared.names]
    return _NestedResult(
        result_df, output_columns, reduce(DataFrame.union, rejected_dfs)
    )


def _split_off_orphans(
    df: DataFrame, flat: FlatTable, parents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a matching parent, and the orphans formatted as rejected records."""
    parent_keys_df = parents.select(_parent_columns(flat)).toDF(
        *_join_key_aliases(flat)
    )
    has_parent = _join_conditions(flat, *flat.on.values())
    reason = lit(f"no loaded parent has its {', '.join(flat.on.values())}")
    orphans_df = _to_rejected_records(
        df.join(parent_keys_df, has_parent, "left_anti"), flat, "orphaned", reason
    )
    return df.join(parent_keys_df, has_parent, "left_semi"), orphans_df


def _with_owner_flags(
    parents: DataFrame, flat: FlatTable, sort_columns: list[Column]
) -> DataFrame:
    """Add an `_owns_<field>` flag for each child, true for the first parent row per join key.

    Children with the same join key share a window, so they all attach to the same parent row even
    when it has duplicates.
    """
    owner_flags = {
        f"_owns_{field}": row_number().over(
            Window.partitionBy(*child.on).orderBy("_rank")
        )
        == 1
        for field, child in flat.children.items()
    }
    return (
        parents.withColumn("_rank", struct(*sort_columns))
        .withColumns(owner_flags)
        .drop("_rank")
    )


@contextmanager
def _translate_analysis_errors(table: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        message = str(error).splitlines()[0]
        raise SchemaMismatch(f"the layout does not fit {table}: {message}") from error


def _select_source_rows(flat: FlatTable, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Left join a flat table to its extension and lookup tables, then apply the layout's filter."""
    df = sources[flat.table]
    for lookup in flat.joins:
        lookup_df = _select_source_rows(lookup, sources).selectExpr(
            *lookup.on.values(), *lookup.columns.values()
        )
        lookup_df = lookup_df.toDF(*_join_key_aliases(lookup), *lookup.columns)
        df = df.join(
            lookup_df, _join_conditions(lookup, *_parent_columns(lookup)), "left"
        )
        df = df.drop(*_join_key_aliases(lookup))
    return df.where(flat.where)


def _parent_columns(flat: FlatTable) -> list[str]:
    if not flat.on:
        raise SchemaMismatch(
            f"the layout does not say how {flat.table} is tied to its parent"
        )
    return list(flat.on)


def _join_key_aliases(flat: FlatTable) -> list[str]:
    """Return join key aliases that do not collide with the table's or its parent's columns."""
    return [f"_link_{index}" for index in range(len(flat.on))]


def _join_conditions(flat: FlatTable, *columns: str) -> list[Column]:
    return [
        col(column) == col(alias)
        for column, alias in zip(columns, _join_key_aliases(flat))
    ]


def _cast_and_validate(
    df: DataFrame,
    fields: list[StructField],
    flat: FlatTable,
    required_columns: list[str],
) -> tuple[dict[str, Column], Column]:
    """Return each field cast to its declared type, and the quarantine reason (null if valid)."""
    source_exprs = [expr(flat.columns.get(field.name, field.name)) for field in fields]
    error_conditions = (
        {"unparsable": col(CORRUPT_RECORD_COLUMN).isNotNull()}
        if CORRUPT_RECORD_COLUMN in df.columns
        else {}
    )
    field_exprs = {}
    for field, source_expr, source_field in zip(
        fields, source_exprs, df.select(source_exprs).schema
    ):
        field_exprs[field.name] = source_expr
        if source_field.dataType != field.dataType:
            cast_expr = field_exprs[field.name] = source_expr.try_cast(field.dataType)
            is_invalid_cast = source_expr.isNotNull() & cast_expr.isNull()
            if _may_lose_precision(source_field.dataType, field.dataType):
                is_invalid_cast |= (
                    cast_expr.try_cast(source_field.dataType) != source_expr
                )
            error_conditions[f"{field.name} is no {field.dataType.simpleString()}"] = (
                is_invalid_cast
            )
    error_conditions |= {
        f"{column} is null": field_exprs[column].isNull() for column in required_columns
    }
    reasons = [
        when(condition, reason) for reason, condition in error_conditions.items()
    ]
    return field_exprs, coalesce(*reasons, lit(None).cast("string"))


def _may_lose_precision(source_type: DataType, declared: DataType) -> bool:
    """Return whether the cast must be checked for precision loss.

    Floats are already inexact, so rounding one to a decimal is allowed, but not to an integer.
    """
    if isinstance(declared, IntegralType):
        return isinstance(source_type, FractionalType)
    return isinstance(declared, DecimalType) and isinstance(source_type, DecimalType)


def _to_rejected_records(
    df: DataFrame, flat: FlatTable, outcome: str, reason: Column
) -> DataFrame:
    record_json = to_json(struct("*"), {"timestampNTZFormat": TIMESTAMP_FORMAT})
    rejected_df = df.select(lit(flat.table), lit(outcome), reason, record_json)
    return rejected_df.toDF("table_name", "outcome", "reason", "record")


def _entry_fields(data_type: DataType) -> StructType:
    """Return the schema of a struct or array entry, wrapping a scalar in a single `entry` field."""
    entry_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    return (
        entry_type if isinstance(entry_type, StructType) else record(entry=entry_type)
    )


def _with_child_entries(
    parents: DataFrame, flat: FlatTable, nested: _NestedResult, field: StructField
) -> DataFrame:
    """Add each parent's child rows as the array column `_<field>`, which is null if it has none.

    Orphan detection, owner flagging, aggregation and the join all reuse one partitioning by key.
    """
    is_scalar = _entry_fields(field.dataType).names == ["entry"]
    entry = nested.values[0] if is_scalar else struct(*nested.values)
    position_columns = [col(flat.position).cast("long")] if flat.position else []
    sortable_entry = struct(
        *position_columns, *map(expr, flat.order_by), entry.alias("entry")
    )
    with _translate_analysis_errors(flat.table):
        # Each group holds only one document's lines, which the nested schema stores in a single row.
        arrays_df = nested.rows.groupBy(*flat.on.values()).agg(
            sort_array(collect_list(sortable_entry))["entry"]
        )
    join_conditions = [*_join_conditions(flat, *flat.on), col(f"_owns_{field.name}")]
    arrays_df = arrays_df.toDF(*_join_key_aliases(flat), f"_{field.name}")
    return parents.join(arrays_df, join_conditions, "left").drop(
        *_join_key_aliases(flat)
    )


def _collected_child_value(field: StructField, flat: FlatTable) -> Column:
    entries = col(f"_{field.name}")
    if isinstance(field.dataType, ArrayType):
        return entries
    cardinality_error = raise_error(f"{flat.table} has several rows for one parent")
    return when(array_size(entries) > 1, cardinality_error).otherwise(entries[0])


def _outcome_counts(
    draft: Draft, layout: Mapping[str, FlatTable], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each flat table's input rows, and its quarantined, orphaned and loaded output rows."""
    spark = draft.start.store.spark
    outcome_dfs = [draft.written(REJECTED_ROWS_TABLE).select("table_name", "outcome")]
    tables = []
    for name, root in layout.items():
        for flat, loaded_df in _loaded_rows(root, draft.written(name)):
            tables.append(flat.table)
            outcome_dfs.append(
                _select_source_rows(flat, sources).select(lit(flat.table), lit("read"))
            )
            outcome_dfs.append(loaded_df.select(lit(flat.table), lit("loaded")))
    outcome_dfs.append(
        spark.tvf.explode(lit(tables)).withColumn("outcome", lit("listed"))
    )
    count_exprs = [
        count_if(col("outcome") == outcome).alias(f"rows_{outcome}")
        for outcome in ("read", *OUTCOMES)
    ]
    return reduce(DataFrame.union, outcome_dfs).groupBy("table_name").agg(*count_exprs)


def _loaded_rows(
    flat: FlatTable, loaded_df: DataFrame
) -> Iterator[tuple[FlatTable, DataFrame]]:
    """Yield this flat table and each descendant, paired with its rows unnested from `loaded_df`."""
    yield flat, loaded_df
    for name, child in flat.children.items():
        is_array = isinstance(loaded_df.schema[name].dataType, ArrayType)
        entries_df = (
            loaded_df.select(explode(name))
            if is_array
            else loaded_df.select(name).dropna()
        )
        entries_df = entries_df.toDF("entry").select(
            "entry.*" if child.children else "entry"
        )
        yield from _loaded_rows(child, entries_df)


def _reconcile_row_counts(report_df: DataFrame) -> None:
    rows_written = sum(col(f"rows_{outcome}") for outcome in OUTCOMES)
    if mismatch := report_df.where(rows_written != col("rows_read")).first():
        raise RowCountMismatch(
            f"a flat table may have changed during the load: {mismatch.asDict()}"
        )
