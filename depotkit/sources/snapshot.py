"""Point-in-time snapshot of the ERP tables."""

from collections.abc import Container, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from depotkit.plans.parallel import run_concurrently
from depotkit.sources.files import HadoopFolder
from depotkit.sources.schemas import (
    RUN_STATUS_COLUMNS,
    SCHEMAS,
    SchemaMismatch,
    reorder_fields,
    find_schema_mismatches,
    narrowed,
    drop_fields,
)

# Undeclared columns are packed into this struct so they pass through a table rewrite unchanged.
USER_COLUMNS = "_user_columns"


class Snapshot:
    """Exposes each table as an attribute, such as `erp.oe_hdr`, read with its declared schema.

    Tables are loaded lazily from Parquet `paths`, so a job only requires the tables it reads.
    `dataframes` supplies tables from other sources, such as a catalog. Their fields, including
    nested ones, are matched by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str] | None = None,
        **dataframes: DataFrame,
    ) -> None:
        self.spark = spark
        self.paths = dict(paths or {})
        self._frames = {
            name: _conform_to_schema(name, df) for name, df in dataframes.items()
        }
        self._stored: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"the ERP has no table {name}")
        return self[name]

    def narrowed(self, name: str, **array_fields: Sequence[str]) -> DataFrame:
        """Read a table, pruning the given nested arrays to the listed fields if it is file-backed.

        Spark prunes unused columns automatically, but reads every field of an exploded array.
        """
        if name not in self.paths:
            return self[name]
        return self.spark.read.schema(narrowed(SCHEMAS[name], array_fields)).parquet(
            self.paths[name]
        )

    def with_tables(self, **dataframes: DataFrame) -> "Snapshot":
        """Return a snapshot in which the given DataFrames override the stored tables."""
        paths = {
            name: path for name, path in self.paths.items() if name not in dataframes
        }
        return Snapshot(self.spark, paths, **{**self._frames, **dataframes})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # By default the file source ignores files over a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single file path, but accepts a glob matching a file or folder.
        parent, _, basename = self._path(name).rpartition("/")
        return reader.parquet(f"{parent}/{{{basename}}}")

    def verify(self, *names: str) -> None:
        """Raise `SchemaMismatch` if any declared column is missing or has the wrong type.

        Missing Parquet columns are read as null, so jobs validate a table before rewriting it.
        For example, a ledger read as empty would cause all demand to be copied a second time.
        """
        stored_dfs = run_concurrently(
            self.spark, [partial(self.as_stored, name) for name in names]
        )
        mismatches = [
            mismatch
            for name, df in zip(names, stored_dfs)
            for mismatch in find_schema_mismatches(SCHEMAS[name], df.schema, name)
        ]
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))

    def for_rewriting(self, *names: str) -> "Snapshot":
        """Validate the given tables and return a snapshot that includes their user-defined fields.

        Undeclared nested fields stay in place. Undeclared top-level columns are packed into
        `USER_COLUMNS` and unpacked when the table is published.
        """
        self.verify(*names)
        tables = {}
        for name in names:
            df = self.as_stored(name)
            declared_cols = SCHEMAS[name].names
            user_cols = df.drop(
                *declared_cols, *RUN_STATUS_COLUMNS.get(name, ())
            ).columns
            user_struct = struct(
                *[f"`{column.replace('`', '``')}`" for column in user_cols]
            )
            tables[name] = df.select(
                *declared_cols, *[user_struct.alias(USER_COLUMNS)] if user_cols else []
            )
        return self.with_tables(**tables)

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        if name not in self.paths:
            return name in self._frames
        parent, _, basename = self.paths[name].rpartition("/")
        return HadoopFolder(self.spark, parent or ".").has(basename)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its actual schema instead of the declared one."""
        if name in self.paths and name not in self._stored:
            self._stored[name] = self.spark.read.parquet(self.paths[name])
        return self._stored[name] if name in self.paths else self[name]

    def stored_without(self, name: str, fields: Container[str]) -> DataFrame:
        """Read a table like `as_stored`, pruning the given fields from the scan at any depth."""
        df = self.as_stored(name)
        schema = drop_fields(df.schema, fields)
        if name not in self.paths:
            return df.to(schema)
        return self.spark.read.schema(schema).parquet(self.paths[name])

    def _path(self, name: str) -> str:
        if name not in self.paths:
            raise LookupError(f"the snapshot does not hold {name}")
        return self.paths[name]


def with_user_columns_restored(df: DataFrame) -> DataFrame:
    """Unpack the user-defined columns that `Snapshot.for_rewriting` packed into a struct."""
    if USER_COLUMNS not in df.columns:
        return df
    return df.select("*", f"{USER_COLUMNS}.*").drop(USER_COLUMNS)


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    target_schema = reorder_fields(SCHEMAS.get(name), df.schema)
    return (
        df
        if target_schema.simpleString() == df.schema.simpleString()
        else df.to(target_schema)
    )
