"""Value-level diff of two snapshots, for reviewing a job's effect on a trial copy.

Snapshots are compared as flat header and line tables, so row and array order is ignored, except
for an item's suppliers. Checksums over all values identify the hash buckets that differ. Within
those buckets, matching rows cancel out in a single full-row aggregation, which is unaffected by
key skew. Only the remaining rows are joined by key, and only changed values are formatted as text.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    rpad,
    split_part,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from depotkit.functions.flags import normalize_flag
from depotkit.plans.checksums import SIGN_COLUMN, find_surplus_rows
from depotkit.plans.parallel import run_concurrently, replicate_rows
from depotkit.plans.staging import stage, stage_counted
from depotkit.sources import Draft, Snapshot, TableStore, Version
from depotkit.sources.flat_layout import FlatRows, flatten_table
from depotkit.sources.schemas import (
    FLAG_FIELDS,
    RUN_STATUS_COLUMNS,
    SCHEMAS,
    TEXT,
    record,
)

DIFFERENCES_TABLE = "snapshot_differences"
DIFFERENCE_SCHEMA = record(
    table_name=TEXT,
    row_label=TEXT,
    change_type=TEXT,
    column_name=TEXT,
    old_value=TEXT,
    new_value=TEXT,
)

# Rows are labelled by key. These overrides cover tables whose key is not human-readable.
ROW_LABEL_COLUMNS = {
    "inv_period_usage": ["inv_mast_uid", "location_id", "demand_period"]
}

# Metadata from the last supersession run, by flat table. These columns are not ERP data.
_IGNORED_COLUMNS = {**RUN_STATUS_COLUMNS, "inv_period_usage_ud": ["change_type"]}


class _SurplusRows(NamedTuple):
    """Rows of a flat table that occur more often in one snapshot than in the other."""

    table: str
    # Key columns; empty if rows are matched on all columns.
    key: list[str]
    # Maps each compared column to its alias in `rows`.
    columns: dict[str, str]
    # The compared values, plus a `surplus` count that is negative for the old snapshot.
    rows: DataFrame

    def text(self, name: str, prefix: str = "") -> Column:
        """Format a compared column for display. `prefix` is the path to the row's struct."""
        alias = self.columns[name]
        return _format_as_text(col(prefix + alias), self.rows.schema[alias].dataType)

    def label(self, prefix: str = "") -> Column:
        """Return a human-readable row label, or null if there are no label or key columns."""
        label_columns = [
            name
            for name in ROW_LABEL_COLUMNS.get(self.table, ())
            if name in self.columns
        ] or self.key
        if not label_columns:
            return lit(None).cast("string")
        parts = array(*[self.text(name, prefix) for name in label_columns])
        return array_join(parts, "/", null_replacement="")


def diff_snapshots(old: Snapshot, new: Snapshot) -> DataFrame:
    """Return one row per `changed` value and one per `added` or `removed` row.

    Rows are matched by key. If there is no key, or the differing rows have duplicate keys, they
    are matched on all columns and duplicates are counted. Comparisons are null-safe, and flags are
    trimmed and upper-cased first.

    Each schema difference produces one row: for example `table_added` or `column_removed` for a
    table or column in only one snapshot, or `type_changed` for a column whose type differs. The
    remaining data is still compared, including user-defined fields.
    """
    if not any(erp.holds(name) for erp in (old, new) for name in SCHEMAS):
        raise LookupError("neither snapshot holds any of the ERP's tables")
    table_diffs = run_concurrently(
        old.spark, [partial(_diff_table, old, new, name) for name in SCHEMAS]
    )
    schema_changes = [change for changes, _ in table_diffs for change in changes]
    diff_dfs = [df for _, row_diffs in table_diffs for df in row_diffs]
    if schema_changes or not diff_dfs:
        diff_dfs.append(old.spark.createDataFrame(schema_changes, DIFFERENCE_SCHEMA))
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), diff_dfs
    )
    return combined_df.select(DIFFERENCE_SCHEMA.names)


def publish_differences(store: TableStore, old: Snapshot, new: Snapshot) -> Version:
    """Publish the sorted differences, overwriting the previous comparison."""

    def write_differences(draft: Draft) -> None:
        # Log table rows have no label, so sort by the staged file's row index too to avoid skew.
        sort_columns = [
            "table_name",
            "row_label",
            "column_name",
            "change_type",
            "_metadata.row_index",
        ]
        draft.replace(
            **{DIFFERENCES_TABLE: stage(diff_snapshots(old, new)).sort(sort_columns)}
        )

    return store.publish(write_differences)


def _diff_table(
    old: Snapshot, new: Snapshot, name: str
) -> tuple[list[tuple], list[DataFrame]]:
    """Return the schema changes and row diffs for a table and its child tables."""
    old_tables = _get_flat_tables(old, name)
    new_tables = _get_flat_tables(new, name)
    schema_changes, shared_columns, keys = [], {}, {}
    for table in old_tables | new_tables:
        if table in old_tables and table in new_tables:
            schema_changes += _diff_schemas(
                table, old_tables[table].rows, new_tables[table].rows
            )
            shared_columns[table] = _alias_shared_columns(
                old_tables[table].rows, new_tables[table].rows
            )
            keys[table] = (
                old_tables[table].key
                if set(old_tables[table].key) <= set(shared_columns[table])
                else []
            )
        else:
            change_type = "table_removed" if table in old_tables else "table_added"
            schema_changes.append((table, None, change_type, None, None, None))

    def diff_surplus_rows(table: str, df: DataFrame) -> list[DataFrame]:
        return _diff_rows(
            _SurplusRows(table, keys[table], shared_columns[table], stage(df))
        )

    signed_dfs = [
        _union_with_sign(
            old_tables[table].rows, new_tables[table].rows, shared_columns[table]
        )
        for table in shared_columns
    ]
    keyed_indices = [index for index, table in enumerate(shared_columns) if keys[table]]
    table_surpluses = zip(shared_columns, find_surplus_rows(signed_dfs, keyed_indices))
    tasks = [
        partial(diff_surplus_rows, table, df)
        for table, df in table_surpluses
        if df is not None
    ]
    return schema_changes, [
        diff_df
        for diff_dfs in run_concurrently(old.spark, tasks)
        for diff_df in diff_dfs
    ]


def _get_flat_tables(erp: Snapshot, name: str) -> dict[str, FlatRows]:
    tables = flatten_table(erp, name) if erp.holds(name) else {}
    return {
        table: FlatRows(df.drop(*_IGNORED_COLUMNS.get(table, ())), key)
        for table, (df, key) in tables.items()
    }


def _diff_schemas(table: str, old: DataFrame, new: DataFrame) -> list[tuple]:
    """Return one row per added, removed or retyped column, with its old and new types."""
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    change_types = (
        dict.fromkeys(old_types, "column_removed")
        | dict.fromkeys(new_types, "column_added")
        | dict.fromkeys(old_types.keys() & new_types.keys(), "type_changed")
    )
    return [
        (table, None, change_type, column, old_types.get(column), new_types.get(column))
        for column, change_type in change_types.items()
        if old_types.get(column) != new_types.get(column)
    ]


def _alias_shared_columns(old: DataFrame, new: DataFrame) -> dict[str, str]:
    """Map each column present on both sides to a positional alias to avoid name collisions."""
    names = sorted(set(old.columns) & set(new.columns))
    return {name: f"value_{index}" for index, name in enumerate(names)}


def _union_with_sign(
    old: DataFrame, new: DataFrame, aliases: dict[str, str]
) -> DataFrame:
    """Union both sides in common types, with a sign of -1 for old rows and 1 for new rows."""

    def select_signed(df: DataFrame, other_df: DataFrame, sign: int) -> DataFrame:
        values = [
            _cast_for_comparison(
                name, df.schema[name].dataType, other_df.schema[name].dataType
            ).alias(alias)
            for name, alias in aliases.items()
        ]
        return df.select(*values, lit(sign).alias(SIGN_COLUMN))

    return select_signed(old, new, -1).union(select_signed(new, old, 1))


def _diff_rows(surplus_rows: _SurplusRows) -> list[DataFrame]:
    """Diff surplus rows by key, or as whole rows where a key is duplicated on either side."""
    if not surplus_rows.key:
        return [_diff_without_key(surplus_rows)]
    # Wrap the key in a struct to make the join null-safe.
    key = struct(*[surplus_rows.columns[name] for name in surplus_rows.key])
    df, surplus = surplus_rows.rows, col("surplus")
    duplicate_keys, duplicate_key_count = stage_counted(
        df.groupBy(key.alias("key"))
        .agg(
            greatest(
                *[F.sum(greatest(surplus * sign, lit(0))) for sign in (-1, 1)]
            ).alias("most")
        )
        .where(col("most") > 1)
    )
    if not duplicate_key_count:
        return [_diff_by_key(surplus_rows)]
    unique_key_rows, duplicate_key_rows = (
        surplus_rows._replace(rows=df.join(duplicate_keys, key == col("key"), how))
        for how in ("left_anti", "left_semi")
    )
    return [_diff_by_key(unique_key_rows), _diff_without_key(duplicate_key_rows)]


def _diff_by_key(surplus_rows: _SurplusRows) -> DataFrame:
    """Return changed values and unmatched rows. Keys must be unique on each side."""
    old = col("old")
    new = col("new")
    surplus = col("surplus")
    row_struct = struct(*surplus_rows.columns.values())
    is_equal = {
        name: old[alias].eqNullSafe(new[alias])
        for name, alias in surplus_rows.columns.items()
    }
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )

    def build_cell_diff(name: str) -> Column:
        formatted_values = [
            surplus_rows.text(name, f"{side}.").alias(f"{side}_value")
            for side in ("old", "new")
        ]
        return struct(lit(name).alias("column_name"), *formatted_values)

    changed_cells = array_compact(
        array(*[when(~is_equal[name], build_cell_diff(name)) for name in is_equal])
    )
    old_df = surplus_rows.rows.where(surplus < 0).select(row_struct.alias("old"))
    new_df = surplus_rows.rows.where(surplus > 0).select(row_struct.alias("new"))
    is_matched = old.isNotNull() & new.isNotNull()
    return (
        old_df.join(new_df, [is_equal[name] for name in surplus_rows.key], "full")
        # Use the smaller label so that it does not depend on which snapshot is the old one.
        .withColumn(
            "row_label",
            least(
                *[
                    when(isnotnull(side), surplus_rows.label(f"{side}."))
                    for side in ("old", "new")
                ]
            ),
        )
        .select(
            "row_label",
            change_type.alias("change_type"),
            when(is_matched, changed_cells).alias("cells"),
        )
        .select("row_label", "change_type", inline_outer("cells"))
        .where((col("change_type") != "changed") | col("column_name").isNotNull())
        .withColumn("table_name", lit(surplus_rows.table))
    )


def _diff_without_key(surplus_rows: _SurplusRows) -> DataFrame:
    """Report each row as added or removed, once per surplus occurrence."""
    diff_df = surplus_rows.rows.select(
        lit(surplus_rows.table).alias("table_name"),
        surplus_rows.label().alias("row_label"),
        when(col("surplus") > 0, "added").otherwise("removed").alias("change_type"),
        F.abs("surplus").alias("copies"),
    )
    null_columns = dict.fromkeys(
        ("column_name", "old_value", "new_value"), lit(None).cast("string")
    )
    return replicate_rows(diff_df, "copies").withColumns(null_columns)


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since user-defined names may contain dots."""
    return col(f"`{name.replace('`', '``')}`")


def _cast_for_comparison(
    name: str, data_type: DataType, other_type: DataType
) -> Column:
    """Cast a column for comparison. Mismatched types compare as text unless both are numeric."""
    both_numeric = isinstance(data_type, NumericType) and isinstance(
        other_type, NumericType
    )
    if both_numeric or (
        data_type == other_type
        and isinstance(data_type, AtomicType)
        and data_type != TEXT
    ):
        return _quoted_column(name)
    text = _format_as_text(_quoted_column(name), data_type)
    return normalize_flag(text) if name in FLAG_FIELDS else text


def _format_as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as text: decimals at full scale, no exponent; timestamps to microseconds."""
    if not isinstance(data_type, AtomicType):
        return to_json(value)
    text = value.try_cast("string")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        # Avoid `date_format`: it converts via the session time zone and shifts times in a DST gap.
        fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
        return concat(substring_index(text, ".", 1), lit("."), fraction)
    return text
