"""Tests that hot keys are split across tasks and very long documents scale without losing rows."""

import pytest
from pyspark.sql.functions import greatest, lit

from depotkit.catalog import ENTRY_POINTS
from depotkit.operators.deliveries.queries import delivery_lines
from depotkit.operators.transfers.queries import transfer_lines
from depotkit.plans.joins import join_summary
from tests.long_documents import generate_long_documents
from tests.support import (
    LARGE_DATA_CONF,
    assert_meets_specification,
    write_file,
    write_tables,
)

# Treat small partitions as skewed, but only split them when no extra shuffle is required.
SKEW_JOIN_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
HOT_KEY_ROWS = 4_000


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    for setting in SKEW_JOIN_CONF.items():
        session.conf.set(*setting)
    return session


@pytest.fixture
def was_split(capsys):
    """Return a function that checks whether an already executed DataFrame used an AQE skew join."""

    def has_skew_join(df):
        df.explain()
        return "skew=true" in capsys.readouterr().out

    return has_skew_join


def append_across_files(folder, table, rows):
    for file_index in range(4):
        write_file(
            f"{folder}/{table}.parquet/{file_index}.parquet", table, rows[file_index::4]
        )


def test_join_summary_splits_skewed_partitions(splitting, was_split):
    skewed_df = splitting.range(-HOT_KEY_ROWS, 100).withColumn(
        "key", greatest("id", lit(0))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == HOT_KEY_ROWS + 100
    assert was_split(joined_df)


def test_transfer_lines_splits_skewed_orders_across_partitions(splitting, tables):
    documents = generate_long_documents(1)
    folder = tables(**documents)
    orders = [
        {**documents["oe_hdr"][0], "order_no": order_no}
        for order_no in range(2, HOT_KEY_ROWS + 1)
    ]
    append_across_files(folder, "oe_hdr", orders)
    lines_df = transfer_lines(splitting, folder)
    assert (
        assert_meets_specification(lines_df, folder, "transfer_lines") == HOT_KEY_ROWS
    )
    assert max(lines_df.rdd.glom().map(len).collect()) < HOT_KEY_ROWS / 2


def test_delivery_lines_splits_skewed_scans_across_partitions(
    splitting, tables, was_split
):
    documents = generate_long_documents(2)
    folder = tables(**documents)
    scans = [
        {**documents["document_line_bin"][1], "rf_qty_picked": n}
        for n in range(HOT_KEY_ROWS)
    ]
    append_across_files(folder, "document_line_bin", scans)
    lines_df = delivery_lines(splitting, folder)
    assert assert_meets_specification(lines_df, folder, "delivery_lines") == 2
    assert was_split(lines_df)


@pytest.fixture(scope="module")
def long(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("long"), **generate_long_documents(5_000)
    )


@pytest.mark.parametrize(
    "name",
    [
        "delivery_lines",
        "transfer_lines",
        "open_transfer_status",
        "serial_history",
        "payment_receipts",
    ],
)
def test_reports_are_complete_for_long_documents(spark, long, name):
    assert assert_meets_specification(ENTRY_POINTS[name](spark, long), long, name) > 0
