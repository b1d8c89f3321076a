"""Tests that streaming results are independent of batching, input order, replays and restarts."""

import random
from pathlib import Path

import pytest

from depotkit.sources import TableStore, open_store
from depotkit.streaming import queries
from depotkit.streaming.tables import PARTS_PER_MERGE, parts_to_merge
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_meets_specification, ts, values, write_file

SOURCES = {
    "invoice_first_printer_stream": "invoice_changes",
    "invoice_print_batches_stream": "invoice_changes",
    "latest_bin_pick_stream": "document_line_bin",
    "bin_move_alerts_stream": "document_line_bin",
    "duplicate_customer_alerts_stream": "address",
    "mandatory_accessories_stream": "oe_hdr",
    "payment_receipt_stream": "payments",
}
APPEND_ONLY_SOURCES = {"invoice_changes", "document_line_bin"}


def write_stream_input(folder, table, rows):
    input_path = Path(folder, f"{table}.parquet")
    write_file(input_path / f"{len(list(input_path.iterdir()))}.parquet", table, rows)


@pytest.mark.parametrize(("name", "table"), SOURCES.items())
def test_stream_meets_specification_after_each_restart(
    spark, tables, output, name, table
):
    static_tables = generate_edge_case_tables(seed=2)
    stream_rows = static_tables.pop(table)
    random.Random(2).shuffle(stream_rows)
    folder = tables(**static_tables)
    for file_indices in (range(2), range(2, 4)):
        for file_index in file_indices:
            duplicates = stream_rows[:20] if table in APPEND_ONLY_SOURCES else []
            write_stream_input(folder, table, stream_rows[file_index::4] + duplicates)
        result_df = getattr(queries, name)(
            spark, folder, output=output, files_per_batch=1
        )
        assert assert_meets_specification(result_df, folder, name) > 0


@pytest.mark.parametrize("published", [True, False])
def test_interrupted_batch_is_applied_exactly_once(
    spark, small, output, monkeypatch, published
):
    original_commit = TableStore._commit

    def failing_commit(store, *args):
        if published:
            original_commit(store, *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(TableStore, "_commit", failing_commit)
        queries.invoice_print_batches_stream(spark, small, output=output)
    result_df = queries.invoice_print_batches_stream(spark, small, output=output)
    assert (
        assert_meets_specification(result_df, small, "invoice_print_batches_stream") > 0
    )


def test_late_event_merges_adjacent_print_batches(spark, tables, output):
    def make_print_event(minute):
        event_time = f"2024-06-28 16:{minute:02d}"
        change = {"change_id": minute, "invoice_no": "1", "changed_by": "kim"}
        return {**change, "printed_date": event_time, "changed_at": event_time}

    folder = tables(invoice_changes=[make_print_event(0), make_print_event(10)])
    batches_df = queries.invoice_print_batches_stream(spark, folder, output=output)
    assert values(batches_df, "print_count") == [1, 1]
    write_stream_input(
        folder, "invoice_changes", [make_print_event(5), make_print_event(10)]
    )
    batches_df = queries.invoice_print_batches_stream(spark, folder, output=output)
    assert values(batches_df) == [
        ("kim", ts("2024-06-28 16:00"), ts("2024-06-28 16:10"), 3)
    ]


def test_retracted_alert_does_not_reappear_after_compaction(spark, tables, output):
    def make_leg(move_no, quantity, time):
        move = {
            "document_type": "MV",
            "inv_mast_uid": 1,
            "document_no": move_no,
            "line_no": 1,
        }
        return {**move, "quantity": quantity, "date_created": f"2024-01-01 {time}"}

    move_nos = range(PARTS_PER_MERGE + 1)
    folder = tables(
        document_line_bin=[make_leg(move_no, -2, "08:00") for move_no in move_nos]
    )
    write_stream_input(
        folder,
        "document_line_bin",
        [make_leg(0, 2, "07:59"), make_leg(0, 2, "09:00:01")],
    )
    for move_no in move_nos[2:]:
        write_stream_input(folder, "document_line_bin", [make_leg(move_no, 2, "09:00")])
    alerts_df = queries.bin_move_alerts_stream(
        spark, folder, output=output, files_per_batch=1
    )
    assert values(alerts_df, "document_no", "put_away_at") == [
        (0, ts("2024-01-01 09:00:01")),
        (1, None),
    ]
    assert len(open_store(spark, folder, output).current().folders("move_alerts")) == 2


def test_compaction_keeps_part_count_logarithmic_in_batch_count():
    num_parts = max_parts = 0
    for batch_id in range(PARTS_PER_MERGE**4):
        assert parts_to_merge(batch_id) <= num_parts
        num_parts += 1 - parts_to_merge(batch_id)
        max_parts = max(max_parts, num_parts)
    assert (num_parts, max_parts) == (1, 4 * (PARTS_PER_MERGE - 1))
