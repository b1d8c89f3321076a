"""Tests for jobs that write data: published output, unaffected data and rerun behavior."""

import csv
import re
from datetime import date
from decimal import Decimal
from html import unescape
from pathlib import Path

import pytest
from depotkit.operators.customers import queries as customers
from depotkit.operators.invoices import queries as invoices
from depotkit.operators.payments import checks, receipts
from depotkit.operators.payments import queries as payments
from depotkit.operators.pricing import price_lists
from depotkit.operators.pricing import queries as pricing
from depotkit.sources import TableStore, open_snapshot
from depotkit.specifications import load_specification
from tests.support import (
    assert_same_rows,
    ts,
    run_sql,
    values,
)


@pytest.fixture
def latest(spark, output):
    return TableStore(spark, output).current


def csv_rows(folder):
    """Read a folder's CSV files in filename order without Spark, as an external consumer would."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def assert_only_changed(spark, folder, output, table, column, expected_count):
    before_df, after_df = (
        open_snapshot(spark, source)[table] for source in (folder, output)
    )
    assert_same_rows(after_df.drop(column).collect(), before_df.drop(column).collect())
    assert after_df.exceptAll(before_df).count() == expected_count > 0


def test_first_non_null_printer_is_preserved_after_reset_and_reprint(
    spark, tables, output
):
    change_log = [
        ("ann", None),
        (None, "2024-01-02"),
        ("bo", "2024-01-02"),
        ("cy", "2024-01-04"),
    ]
    changes = [
        {
            "change_id": change_id,
            "invoice_no": "007",
            "changed_by": user,
            "printed_date": printed_date,
            "changed_at": f"2024-01-0{change_id}",
        }
        for change_id, (user, printed_date) in enumerate(change_log, start=1)
    ]
    expected = [("007", "bo", None, ts("2024-01-02"), None, ts("2024-01-02"))]
    for batch in (changes[::-1], changes[3:]):
        folder = tables(invoice_changes=batch)
        assert (
            values(invoices.invoice_first_printer(spark, folder, output=output))
            == expected
        )


def test_print_reset_is_idempotent_and_only_updates_printed_date(
    spark, awkward, output
):
    reset_count = (
        invoices.invoice_print_reset(spark, awkward, output=output)
        .where("was_reset")
        .count()
    )
    assert (
        invoices.invoice_print_reset(spark, awkward, output=output)
        .where("was_reset")
        .isEmpty()
    )
    assert_only_changed(
        spark, awkward, output, "invoice_hdr", "printed_date", reset_count
    )


def test_check_export_is_sorted_per_account_and_overwritten_on_rerun(
    spark, awkward, output, latest, as_if_large
):
    payments.check_register_export(
        spark, awkward, output=output, start_date=date(2000, 1, 1)
    )
    register = payments.check_register_export(spark, awkward, output=output).collect()
    (export_dir,) = latest().folders(checks.REGISTER_EXPORT)
    partitions = [csv_rows(folder) for folder in Path(export_dir).glob("account=*")]
    exported_accounts = sorted(
        sorted({row["bank_account"] for row in rows}) for rows in partitions
    )
    expected_accounts = {
        "" if check.bank_account is None else str(check.bank_account)
        for check in register
    }
    assert exported_accounts == [[account] for account in sorted(expected_accounts)]
    for rows in partitions:
        sort_keys = [
            (float(row["check_no"] or "-inf"), int(row["payment_no"])) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert all(re.fullmatch(r"(-?\d+\.\d\d)?", row["amount"]) for row in rows)
    assert_same_rows(
        [(int(row["payment_no"]), row["payee"]) for rows in partitions for row in rows],
        run_sql(awkward, load_specification("check_register"))
        .select("payment_no, payee")
        .fetchall(),
    )


def test_proof_lists_all_invoices_paid_by_selected_receipt(
    spark, tables, output, latest
):
    def make_receipt(payment_no, *applications):
        lines = [
            {"invoice_no": invoice_no, "applied_amount": amount}
            for invoice_no, amount in applications
        ]
        return {
            "payment_no": payment_no,
            "payment_type": "R",
            "amount": 20,
            "applications": lines,
        }

    folder = tables(
        payments=[
            make_receipt(1, ("A", 1)),
            make_receipt(2, ("B", 2), ("A", 3), ("A", 4.5), ("C", 1)),
        ]
    )
    result_df = payments.payment_receipts(
        spark, folder, output=output, invoices=["A", "B"]
    )
    assert values(result_df, "invoice_no", "receipt_no", "receipts_for_invoice") == [
        ("A", 2, 2),
        ("B", 2, 1),
    ]
    (proof,) = latest().table(receipts.PROOFS_TABLE).collect()
    assert proof.paid == [("A", Decimal("7.5")), ("B", 2), ("C", 1)]
    assert "<tr><td>A</td><td>7.5</td></tr>" in proof.body


def test_filtered_price_list_export_is_sorted_by_customer(
    spark, awkward, output, latest, as_if_large
):
    customer_ids = values(
        open_snapshot(spark, awkward).address.where("address_type = 'C'"), "address_id"
    )
    pricing.customer_price_list(
        spark, awkward, output=output, customers=customer_ids[:3], supplier=2
    )
    offers = (
        run_sql(awkward, load_specification("supplier_offers"))
        .filter("supplier_id = 2")
        .fetchall()
    )
    rows = csv_rows(latest().folders(price_lists.PRICE_LIST_EXPORT)[0])
    assert [
        (int(row["customer_id"]), int(row["inv_mast_uid"])) for row in rows
    ] == sorted(
        (customer_id, offer[0]) for customer_id in customer_ids[:3] for offer in offers
    )


def test_account_merge_reassigns_documents_but_not_checks(spark, awkward, output):
    merged = customers.customer_account_merge(spark, awkward, output=output).collect()
    for table, column, count_column in (
        ("oe_hdr", "customer_id", "orders_moved"),
        ("invoice_hdr", "customer_id", "invoices_moved"),
        ("payments", "address_id", "receipts_moved"),
    ):
        assert_only_changed(
            spark, awkward, output, table, column, sum(r[count_column] for r in merged)
        )
    rerun_df = customers.customer_account_merge(spark, awkward, output=output)
    assert set(
        values(rerun_df, "orders_moved", "invoices_moved", "receipts_moved")
    ) == {(0, 0, 0)}
