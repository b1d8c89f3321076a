"""Tests for on-demand proofs of payment. Customers and email addresses are synthetic test data."""

import pytest
from depotkit.operators.payments.queries import payment_proofs
from tests.support import assert_same_rows, values

LINE_COLUMNS = [
    "receipt_no",
    "line_type",
    "invoice_no",
    "line_amount",
    "invoice_total",
    "balance_after",
]


def make_receipt(payment_no, payer_id, payment_date, amount, *applied, **overrides):
    return {
        "payment_no": payment_no,
        "payment_type": "R",
        "address_id": payer_id,
        "payment_date": payment_date,
        "amount": amount,
        "applications": [
            {"invoice_no": invoice_no, "applied_amount": value}
            for invoice_no, value in applied
        ],
        **overrides,
    }


@pytest.fixture
def instalments(tables):
    return tables(
        address=[{"address_id": 1, "address_name": "Nuts & Bolts"}],
        invoice_hdr=[{"invoice_no": "007", "total_amount": 100}, {"invoice_no": "8"}],
        payments=[
            make_receipt(
                1, 1, "2024-02-01", 50, ("007", 20), ("007", 5), ("007", None), ("7", 1)
            ),
            make_receipt(
                2, 2, "2024-02-01", 60, ("007", 70), (None, 2), (None, 3), ("8", 4)
            ),
            make_receipt(3, None, None, None, ("007", 10)),
            make_receipt(4, 1, "2024-01-01", 99, ("007", 99), void_flag=" y"),
            make_receipt(5, 1, "2024-03-01", 40, applications=None),
            make_receipt(6, 1, "2024-01-01", 99, ("007", 99), payment_type="C"),
        ],
    )


def test_running_balances_follow_payment_order(spark, instalments):
    assert values(payment_proofs(spark, instalments), *LINE_COLUMNS) == [
        (1, "invoice", "007", 25, 100, 65),
        (1, "invoice", "7", 1, None, None),
        (1, "on_account", None, 24, None, None),
        (2, "invoice", None, 5, None, None),
        (2, "invoice", "007", 70, 100, -5),
        (2, "invoice", "8", 4, None, None),
        (2, "on_account", None, -19, None, None),
        (3, "invoice", "007", 10, 100, 90),
        (3, "on_account", None, None, None, None),
        (5, "on_account", None, 40, None, None),
    ]


def test_filters_return_matching_rows_with_unchanged_balances(spark, instalments):
    all_rows = payment_proofs(spark, instalments).collect()
    for filters, expected_receipt_nos in [
        ({"customer": 1}, {1, 5}),
        ({"receipt_nos": [2, 4, 9]}, {2}),
        ({"receipt_nos": [1, 2], "customer": 2}, {2}),
        ({"receipt_nos": []}, set()),
    ]:
        expected = [row for row in all_rows if row.receipt_no in expected_receipt_nos]
        assert_same_rows(
            payment_proofs(spark, instalments, **filters).collect(), expected
        )


def test_running_balance_of_skewed_invoice_is_correct_across_partitions(
    spark, tables, as_if_large
):
    folder = tables(
        invoice_hdr=[{"invoice_no": "1", "total_amount": 3000}],
        payments=[
            make_receipt(payment_no, 1, "2024-01-01", 1, ("1", 1))
            for payment_no in range(1, 3001)
        ],
    )
    lines_df = payment_proofs(spark, folder).where("line_type = 'invoice'")
    assert values(lines_df, "receipt_no", "balance_after") == [
        (n, 3000 - n) for n in range(1, 3001)
    ]
