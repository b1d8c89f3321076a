"""Load ERP extract files: one folder per table, CSV for flat tables and JSON Lines otherwise."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from depotkit.plans.copies import deduplicate_with_counts
from depotkit.plans.parallel import run_concurrently
from depotkit.sources.delimited import TIMESTAMP_FORMAT, csv_reader, write_csv
from depotkit.sources.schemas import SCHEMAS, TEXT, SchemaMismatch
from depotkit.sources.snapshot import Snapshot
from depotkit.sources.store import Draft, TableStore, Version

CSV_TABLES = {"inv_loc", "document_line_bin", "invoice_changes"}

# A row with a null in these columns cannot be joined to its document, lane or order.
REQUIRED_COLUMNS = {
    "document_line_bin": ["document_type", "document_no", "line_no"],
    "transfer_hdr": ["from_location_id", "to_location_id"],
    "oe_pick_ticket": ["order_no"],
}

QUARANTINE_TABLE = "quarantine"
LOAD_REPORT_TABLE = "load_report"

# Holds the raw text of a malformed record; null for rows that parse successfully.
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Gzip files are not splittable, so cap the rows per file to keep reads parallel.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def read_extract(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table's extract with its declared schema, plus the corrupt record column."""
    path = f"{folder}/{table_name}"
    schema = SCHEMAS[table_name]
    if table_name in CSV_TABLES:
        return _read_csv(spark, path, schema).select(
            *schema.names, CORRUPT_RECORD_COLUMN
        )
    return spark.read.schema(
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, TEXT)])
    ).json(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the CSV header as a string, plus `CORRUPT_RECORD_COLUMN`."""
    return _read_csv(spark, path, StructType())


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, splitting them where safe. Columns not in `schema` are read as strings.

    Columns are matched by name. The first file determines the column order and line separator, and
    all other files must have the same header. Only files with embedded line breaks are read in
    multiline mode, which uses one task per file. They are detected by unbalanced quotes on a line.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    first_line = lines_df.first()
    unbalanced_quotes_df = lines_df.where(
        regexp_count("value", lit('"')).bitwiseAND(1) == 1
    )
    multiline_files = [
        file
        for (file,) in unbalanced_quotes_df.select(_source_file_path(lines_df))
        .distinct()
        .collect()
    ]
    reader = csv_reader(spark).options(
        mode="PERMISSIVE",
        lineSep="\r\n" if first_line and first_line.value.endswith("\r") else "\n",
        multiLine=bool(multiline_files),
    )

    header = reader.csv(path).columns
    if missing := [column for column in schema.names if column not in header]:
        raise SchemaMismatch(f"the header of {path} lacks {', '.join(missing)}")
    fields = [
        schema[column] if column in schema.names else StructField(column, TEXT)
        for column in [*header, CORRUPT_RECORD_COLUMN]
    ]
    single_line_df = reader.csv(path, StructType(fields), multiLine=False)
    if not multiline_files:
        return single_line_df
    # Spark prunes on the file path during file listing, so no file is read twice.
    multiline_df = reader.csv(path, StructType(fields), multiLine=True)
    return single_line_df.where(
        ~_source_file_path(single_line_df).isin(multiline_files)
    ).union(multiline_df.where(_source_file_path(multiline_df).isin(multiline_files)))


def _source_file_path(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]


def load_extracts(
    store: TableStore, folder: str, tables: Iterable[str] = SCHEMAS
) -> Version:
    """Publish the extracts as one snapshot, along with quarantined rows and a load report.

    Rows are deduplicated on all columns. Each table is overwritten, so reloading the same extracts
    is idempotent.
    """

    def load_table(draft: Draft, table_name: str) -> DataFrame:
        extract_df = read_extract(store.spark, folder, table_name)
        # Parse once and reuse the result for the table, its quarantined rows and its counts.
        deduplicated_df = deduplicate_with_counts(
            extract_df.withColumn("reason", _rejection_reason(table_name))
        )
        columns = SCHEMAS[table_name].names
        draft.replace(
            **{
                table_name: deduplicated_df.where(col("reason").isNull()).select(
                    columns
                )
            }
        )
        record_json = to_json(
            struct(*columns), {"timestampNTZFormat": TIMESTAMP_FORMAT}
        )
        return deduplicated_df.select(
            lit(table_name).alias("table_name"),
            "reason",
            coalesce(CORRUPT_RECORD_COLUMN, record_json).alias("record"),
            "copies",
        )

    def populate_draft(draft: Draft) -> None:
        table_names = list(tables)
        audit_df = _union_by_name(
            run_concurrently(
                store.spark, [partial(load_table, draft, name) for name in table_names]
            )
        )
        draft.replace(
            **{
                QUARANTINE_TABLE: audit_df.where(col("reason").isNotNull()).drop(
                    "copies"
                )
            }
        )
        draft.replace(
            **{LOAD_REPORT_TABLE: _count_outcomes(draft, table_names, audit_df)}
        )

    return store.publish(populate_draft)


def _rejection_reason(table_name: str) -> Column:
    """Return the reason a row is quarantined, or null if it is valid."""
    reason = when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "unparsable")
    for column in REQUIRED_COLUMNS.get(table_name, []):
        reason = reason.when(col(column).isNull(), f"{column} is null")
    return reason


def _count_outcomes(
    draft: Draft, table_names: list[str], audit_df: DataFrame
) -> DataFrame:
    """Count each table's read and duplicate input rows, and its quarantined and loaded output rows."""
    one = lit(1)
    count_dfs = [
        audit_df.select(
            "table_name",
            col("copies").alias("rows_read"),
            (col("copies") - 1).alias("rows_repeated"),
        ),
        draft.written(QUARANTINE_TABLE).select(
            "table_name", one.alias("rows_quarantined")
        ),
        *[
            draft.written(name).select(
                lit(name).alias("table_name"), one.alias("rows_loaded")
            )
            for name in table_names
        ],
        audit_df.sparkSession.tvf.explode(lit(table_names)).toDF("table_name"),
    ]
    count_columns = ["rows_read", "rows_repeated", "rows_quarantined", "rows_loaded"]
    totals_df = (
        _union_by_name(count_dfs)
        .groupBy("table_name")
        .agg(*[F.sum(c).alias(c) for c in count_columns])
    )
    return totals_df.fillna(0)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def write_extracts(
    erp: Snapshot,
    folder: str,
    tables: Iterable[str] = SCHEMAS,
    compressed: bool = False,
) -> None:
    """Export a snapshot's tables in the extract format for use by another system.

    Set `compressed` to write gzip files, which load the same way as uncompressed ones.
    """
    options = _GZIP_OPTIONS if compressed else {}

    def write_table(table_name: str) -> None:
        path = f"{folder}/{table_name}"
        if table_name in CSV_TABLES:
            write_csv(erp[table_name], path, **options)
        else:
            erp[table_name].write.options(
                timestampNTZFormat=TIMESTAMP_FORMAT, **options
            ).json(path)

    run_concurrently(erp.spark, [partial(write_table, name) for name in tables])
