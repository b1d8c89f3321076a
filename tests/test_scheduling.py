"""Tests that scheduled jobs are safe to run unattended. All email addresses are synthetic."""

import pytest
from depotkit.operators.payments.queries import payment_receipts
from depotkit.operators.payments.receipts import PROOFS_TABLE
from depotkit.sources import TableStore
from depotkit.streaming.queries import payment_receipt_stream
from tests.support import values


@pytest.fixture
def latest(spark, output):
    return TableStore(spark, output).current


def make_quote(order_no, expiration_date="2020-01-01"):
    return {"order_no": order_no, "is_quote": "Y", "expiration_date": expiration_date}


def make_receipt(payment_no):
    return {"payment_no": payment_no, "payment_type": "R", "amount": 20}


def test_writes_proof_for_requested_on_account_payment(spark, tables, output, latest):
    folder = tables(
        payments=[
            make_receipt(1),
            make_receipt(2) | {"applications": [{"invoice_no": "A"}]},
        ]
    )
    payment_receipts(spark, folder, output=output, receipt_nos=[1])
    assert values(latest().table(PROOFS_TABLE), "receipt_no", "on_account") == [(1, 20)]
