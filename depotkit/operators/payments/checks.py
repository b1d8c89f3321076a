"""The check register, which the bank uses to verify presented checks (positive pay)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import BooleanType, DateType, DecimalType

from depotkit.functions.decimals import MONEY_TYPE
from depotkit.functions.flags import is_yes
from depotkit.functions.lists import true_condition_names
from depotkit.functions.times import day_of, timestamp_literal
from depotkit.operators.masters import get_address_names
from depotkit.plans.ordered import running_max, with_running_aggregates
from depotkit.sources import Draft, Snapshot, TableStore, Version
from depotkit.sources.delimited import csv_reader, write_sorted_csv
from depotkit.sources.schemas import ID, TEXT, record

REGISTER_EXPORT = "check_register"
REGISTER_SCHEMA = record(
    payment_no=ID,
    bank_account=ID,
    check_no=ID,
    check_date=DateType(),
    payee=TEXT,
    amount=DecimalType(19, 2),
    is_void=BooleanType(),
)


def _get_checks(erp: Snapshot) -> DataFrame:
    return erp.payments.where(col("payment_type") == "C")


def check_register(erp: Snapshot, start_date: date) -> DataFrame:
    """Return all checks issued on or after `start_date`.

    Void and incomplete checks are included, as the bank rejects any check not in the register.
    """
    return (
        _get_checks(erp)
        .where(col("payment_date") >= timestamp_literal(start_date))
        .join(get_address_names(erp, "address_id", "payee"), "address_id", "left")
        .withColumns(
            {
                "check_date": day_of("payment_date"),
                "payee": coalesce("payee", lit("")),
                "amount": col("amount").cast(MONEY_TYPE),
                "is_void": is_yes("void_flag"),
            }
        )
        .select(REGISTER_SCHEMA.names)
    )


def export_register(store: TableStore, start_date: date) -> Version:
    """Publish the register as CSV partitioned by bank account, replacing the previous export."""

    def write_register(draft: Draft) -> None:
        register = check_register(draft.start.snapshot(), start_date)
        # Partition by a copy of `bank_account` so that the column is retained in the CSV files.
        write_sorted_csv(
            register.withColumn("account", col("bank_account")),
            draft.export_folder(REGISTER_EXPORT),
            order=["check_no", "payment_no"],
            folder_per=["account"],
        )

    return store.publish(write_register)


def read_exported_register(version: Version) -> DataFrame:
    """Read the check register from the exported CSV files."""
    reader = csv_reader(version.store.spark).schema(REGISTER_SCHEMA)
    return reader.csv(version.folders(REGISTER_EXPORT)).select(REGISTER_SCHEMA.names)


def find_check_number_exceptions(erp: Snapshot) -> DataFrame:
    """Find sequence gaps, duplicate check numbers and unnumbered checks per bank account."""
    check_numbers = (
        _get_checks(erp)
        .where(col("bank_account").isNotNull())
        .groupBy("bank_account", "check_no")
        .agg(sort_array(collect_list("payment_no")).alias("payment_nos"))
    )
    check_no = col("check_no")
    previous_no = col("previous_no")
    check_count = size("payment_nos")
    findings = true_condition_names(
        gap=check_no - previous_no > 1,
        reused=check_no.isNotNull() & (check_count > 1),
        unnumbered=check_no.isNull(),
    )
    # Maps each output column to (value for a preceding gap, value for a finding on this number).
    detail_columns = {
        "first_check_no": (previous_no + 1, check_no),
        "last_check_no": (check_no - 1, check_no),
        "check_count": (check_no - previous_no - 1, check_count),
        "payment_nos": (array(), col("payment_nos")),
    }
    return (
        with_running_aggregates(
            check_numbers,
            ["bank_account"],
            ["check_no"],
            previous_no=running_max(check_no),
        )
        .withColumn("finding", explode(findings))
        .select(
            "bank_account",
            "finding",
            *[
                when(col("finding") == "gap", gap_value)
                .otherwise(check_value)
                .alias(name)
                for name, (gap_value, check_value) in detail_columns.items()
            ],
        )
    )
