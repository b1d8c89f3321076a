"""Print audit: records the user who made each invoice's first change with a print date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from depotkit.sources import Draft, Snapshot, TableStore, Version

PRINT_AUDIT_TABLE = "print_audit"

# Maps each audit column of a new row to its source field in the first print event.
AUDIT_COLUMN_SOURCES = {
    "created_by": "changed_by",
    "date_created": "changed_at",
    "last_maintained_by": "changed_by",
    "date_last_modified": "changed_at",
}


def get_existing_audit(invoices: DataFrame) -> DataFrame:
    """Extract the existing audit rows nested in the invoices."""
    return invoices.where(col("audit_row").isNotNull()).select(
        "invoice_no", "audit_row.*"
    )


def _filter_print_events(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null print date, whether or not the change itself set it."""
    return changes.where(col("printed_date").isNotNull())


def _first_known_user() -> Column:
    """Return an aggregate for the first non-null `changed_by`, ordered by `change_id`."""
    return min_by("changed_by", when(col("changed_by").isNotNull(), col("change_id")))


def apply_changes(audit: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes, preserving any non-null `printed_by` and existing rows' audit columns.

    Uses a single aggregation that is unaffected by duplicates or arrival order, so the inputs may
    be streaming DataFrames.
    """
    existing_audit = audit.select(
        "invoice_no", struct("printed_by", *AUDIT_COLUMN_SOURCES).alias("recorded")
    )
    existing_row = F.max("recorded")
    first_print = F.min("change")
    return (
        _filter_print_events(changes)
        .withColumn("change", struct("change_id", "changed_by", "changed_at"))
        .unionByName(existing_audit, allowMissingColumns=True)
        .groupBy("invoice_no")
        .agg(
            coalesce(existing_row["printed_by"], _first_known_user()).alias(
                "printed_by"
            ),
            *[
                when(existing_row.isNull(), first_print[source])
                .otherwise(existing_row[name])
                .alias(name)
                for name, source in AUDIT_COLUMN_SOURCES.items()
            ],
        )
    )


def with_first_printer(erp: Snapshot) -> DataFrame:
    """Add `printed_by` to each invoice from its audit row, falling back to the change log."""
    first_printers = (
        _filter_print_events(erp.invoice_changes)
        .groupBy("invoice_no")
        .agg(_first_known_user())
    )
    return erp.invoice_hdr.join(
        first_printers.toDF("invoice_no", "printer"), "invoice_no", "left"
    ).select(
        *erp.invoice_hdr.columns,
        coalesce("audit_row.printed_by", "printer").alias("printed_by"),
    )


def update_print_audit(store: TableStore) -> Version:
    """Apply the change log to the stored audit table. The update is idempotent."""

    def upsert_audit(draft: Draft) -> None:
        erp = draft.start.snapshot()
        audit = get_existing_audit(erp.invoice_hdr)
        if draft.start.folders(PRINT_AUDIT_TABLE):
            stored_audit = draft.start.table(PRINT_AUDIT_TABLE)
            audit = stored_audit.unionByName(
                audit.join(stored_audit, "invoice_no", "left_anti")
            )
        draft.replace(**{PRINT_AUDIT_TABLE: apply_changes(audit, erp.invoice_changes)})

    return store.publish(upsert_audit)
