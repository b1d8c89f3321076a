"""Mapping between the ERP's flat header and line tables and the twelve nested tables.

A layout specifies which flat table populates each declared table, array and struct.
`flat_layout.json` is the default layout and a template for custom ones.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType

from depotkit.sources.schemas import ENTRY_KEYS, KEYS
from depotkit.sources.snapshot import Snapshot

DEFAULT_LAYOUT_PATH = Path(__file__).with_name("flat_layout.json")


@dataclass(frozen=True)
class FlatTable:
    """The mapping from one flat table to a declared table, array or struct."""

    table: str
    # Join keys, mapping each parent column to the matching column in this table.
    on: Mapping[str, str] = field(default_factory=dict)
    # SQL expressions for declared fields that do not map directly to a column of the same name. For
    # an array of scalars, the element is the field `entry`.
    columns: Mapping[str, str] = field(default_factory=dict)
    # SQL expressions to sort an array by. Ties are broken by the entries' values.
    order_by: Sequence[str] = ()
    # Optional column holding an entry's position in its array. Takes precedence over `order_by`.
    position: str | None = None
    # SQL predicate that filters the source rows, for a table that serves several purposes.
    where: str = "true"
    # Extension and lookup tables with at most one row per key, whose `columns` are joined in first.
    joins: Sequence["FlatTable"] = ()
    # Child tables that populate this table's arrays and structs, keyed by field name.
    children: Mapping[str, "FlatTable"] = field(default_factory=dict)

    @classmethod
    def from_json(cls, config: dict) -> "FlatTable":
        """Build a `FlatTable` from a parsed JSON object with the same fields."""
        joins = list(map(cls.from_json, config.get("joins", ())))
        children = {
            name: cls.from_json(child)
            for name, child in config.get("children", {}).items()
        }
        return cls(**{**config, "joins": joins, "children": children})

    def tables(self) -> set[str]:
        """Return the names of this table and, recursively, its joined and child tables."""
        dependencies = (*self.joins, *self.children.values())
        return {self.table}.union(*[dependency.tables() for dependency in dependencies])


def read_layout(path: str | None = None) -> dict[str, FlatTable]:
    """Read a JSON layout, keyed by declared table name. It may cover only a subset of the tables."""
    layout = json.loads(Path(path or DEFAULT_LAYOUT_PATH).read_text(encoding="utf-8"))
    return {name: FlatTable.from_json(config) for name, config in layout.items()}


class FlatRows(NamedTuple):
    """A flat table's rows and unique key columns. The key is empty if duplicates are allowed."""

    rows: DataFrame
    key: list[str]


def flatten_table(erp: Snapshot, table_name: str) -> dict[str, FlatRows]:
    """Flatten a stored table into the default layout's flat tables, keyed by name.

    Each child inherits its ancestors' keys and is read without its own nested arrays. User-defined
    fields are preserved, and an array missing from the stored table produces no flat table.
    """
    tables = {}
    for flat, path in _walk_table_tree(read_layout()[table_name]):
        flat_rows = FlatRows(
            erp.stored_without(table_name, flat.children), KEYS[table_name]
        )
        for column, child in path:
            flat_rows = flat_rows and _unnest_child(flat_rows, column, child)
        if flat_rows:
            tables[flat.table] = flat_rows
    return tables


def _walk_table_tree(
    flat: FlatTable, path: tuple = ()
) -> Iterator[tuple[FlatTable, tuple]]:
    """Yield this table and each descendant, with its path of (field, table) pairs from the root."""
    yield flat, path
    for column, child in flat.children.items():
        yield from _walk_table_tree(child, (*path, (column, child)))


def _unnest_child(parent: FlatRows, column: str, child: FlatTable) -> FlatRows | None:
    """Return one row per array entry or non-null struct, or None if the column is missing."""
    parent_df = parent.rows
    if column not in parent_df.columns:
        return None
    inherited_keys = [name for name in child.on if name in parent_df.columns]
    if isinstance(parent_df.schema[column].dataType, ArrayType):
        entries_df = parent_df.select(
            *inherited_keys, posexplode(column).alias("_index", "_entry")
        )
        key = [*child.on, ENTRY_KEYS[column]] if column in ENTRY_KEYS else []
    else:
        entries_df = parent_df.select(
            *inherited_keys, col(column).alias("_entry")
        ).dropna(subset="_entry")
        key = parent.key
    position_columns = (
        [(col("_index") + 1).alias(child.position)] if child.position else []
    )
    scalar_column = child.columns.get("entry")
    entry_columns = col("_entry").alias(scalar_column) if scalar_column else "_entry.*"
    return FlatRows(
        entries_df.select(*inherited_keys, *position_columns, entry_columns), key
    )
