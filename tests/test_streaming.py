"""Tests for file-based incremental jobs with late-arriving data, replayed input and interrupted runs."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.sources.merged import MergeOnReadTable
from shelfwise.streaming import queries
from tests.results import collect_by_key, values
from tests.rows import append_table_file, booked, listing, purchase, sale

STREAMING_JOBS = (
    queries.stream_store_hours,
    queries.stream_last_sale,
    queries.stream_purchase_matching,
)


def run_with_crash_after_write(job, *args):
    """Run a streaming job, injecting a failure after its first table merge but before the batch is committed."""
    original_merge = MergeOnReadTable.merge

    def merge_then_fail(*merge_args):
        original_merge(*merge_args)
        raise InterruptedError

    with mock.patch.object(MergeOnReadTable, "merge", merge_then_fail), pytest.raises(
        StreamingQueryException
    ):
        job(*args)


def get_row_counts_by_file(output_dir):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(output_dir, "tables").rglob("part-*.parquet")
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_small_batch_writes_only_new_rows_and_uses_no_state_store(
    spark, tables, output_dir, job
):
    data_dir = tables(
        receipt_lines=[
            sale(str(number), receipt=number, at=f"2026-01-01 {number:02}:00")
            for number in range(20)
        ],
        purchase_lines=[purchase(number=number) for number in range(20)],
    )
    job(spark, data_dir, output_dir=output_dir)
    initial_files = {
        path: path.read_bytes() for path in get_row_counts_by_file(output_dir)
    }
    append_table_file(data_dir, "receipt_lines", [sale()])
    append_table_file(data_dir, "purchase_lines", [purchase(number=99)])

    # Temporarily corrupt the existing files to verify that the batch does not read them.
    for path, content in initial_files.items():
        path.write_bytes(bytes(len(content)))
    result_df = job(spark, data_dir, output_dir=output_dir)
    for path, content in initial_files.items():
        path.write_bytes(content)
    assert result_df.count() == 21
    assert (
        max(
            count
            for path, count in get_row_counts_by_file(output_dir).items()
            if path not in initial_files
        )
        == 1
    )
    assert not list(Path(output_dir, "checkpoints").glob("*/state"))


def test_receipt_split_across_batches_counts_once_after_crash_recovery(
    spark, tables, output_dir
):
    data_dir = tables(
        receipt_lines=[sale(), sale(), sale(at="2026-01-05 09:59", receipt=2)]
    )
    append_table_file(data_dir, "receipt_lines", [sale(store="Old North")])
    queries.stream_store_hours(spark, data_dir, output_dir, files_per_batch=1)
    append_table_file(
        data_dir,
        "receipt_lines",
        [sale(), sale(receipt=3), sale(at="2025-01-01 00:00", receipt=4)],
    )
    run_with_crash_after_write(queries.stream_store_hours, spark, data_dir, output_dir)

    hourly_df = queries.stream_store_hours(spark, data_dir, output_dir)
    assert collect_by_key(hourly_df, "hour_start", "lines receipts revenue") == {
        datetime(2025, 1, 1, 0): (1, 1, 10),
        datetime(2026, 1, 5, 9): (1, 1, 10),
        datetime(2026, 3, 10, 12): (5, 2, 50),
    }


def test_store_hours_handles_first_batch_without_retail_lines(spark, tables):
    data_dir = tables(receipt_lines=[sale(store="Depot")])
    append_table_file(data_dir, "receipt_lines", [sale()])
    assert values(
        queries.stream_store_hours(spark, data_dir, files_per_batch=1), "lines receipts"
    ) == [(1, 1)]


def test_late_arriving_sale_does_not_overwrite_newer_sale(spark, tables, output_dir):
    data_dir = tables(
        receipt_lines=[sale("Tea", 10), sale("Tea", 12), sale("Nut", 1), sale("Oil", 5)]
    )
    queries.stream_last_sale(spark, data_dir, output_dir)
    new_lines = [
        sale("Tea", 99, at="2026-01-01"),
        sale("Nut", 2, at="2026-04-01", store=" Old North"),
    ]
    append_table_file(data_dir, "receipt_lines", new_lines)
    latest_df = queries.stream_last_sale(spark, data_dir, output_dir)
    assert collect_by_key(latest_df, "barcode", "last_price") == {
        "Tea": 12,
        "Nut": 2,
        "Oil": 5,
    }
    assert set(values(latest_df, "store")) == {"North"}


def test_document_status_reflects_new_records_after_crash_recovery(
    spark, tables, output_dir
):
    data_dir = tables(
        purchase_lines=[purchase(amount=60, number=1), purchase(amount=None, number=2)],
        control_docs=[
            booked("purchase", 100, number=1),
            booked("purchase", 100, number=3),
        ],
    )
    initial_df = queries.stream_purchase_matching(spark, data_dir, 2026, output_dir)
    assert collect_by_key(initial_df, "doc_number", "status") == {
        1: "bad",
        2: "only_ours",
        3: "only_ledger",
    }

    append_table_file(
        data_dir,
        "purchase_lines",
        [purchase(amount=40.49, number=1), purchase(amount=99.5, number=3)],
    )
    append_table_file(data_dir, "control_docs", [booked("purchase", 0, number=2)])
    run_with_crash_after_write(
        queries.stream_purchase_matching, spark, data_dir, 2026, output_dir
    )
    updated_df = queries.stream_purchase_matching(spark, data_dir, 2026, output_dir)
    assert collect_by_key(updated_df, "doc_number", "our_amount status") == {
        1: (100.49, "ok"),
        2: (0, "ok"),
        3: (99.5, "warn"),
    }


def test_incremental_mart_merges_late_lines_and_recategorises_earlier_months(
    spark, tables, output_dir
):
    matrix = [listing("old code", "Old"), listing("new code", "New")]
    initial_lines = [
        sale(barcode="old code", at="2026-01-10"),
        sale("Nut", at="2026-02-10"),
    ]
    new_lines = [
        sale(price=50, barcode="new code"),
        sale("Nut", at="2026-02-09", loaded_at="2026-03-10"),
    ]
    full_data_dir = tables(
        receipt_lines=initial_lines + new_lines, assortment_matrix=matrix
    )
    mart_df = queries.sales_mart_catch_up(
        spark, full_data_dir, output_dir=output_dir, through=date(2026, 2, 10)
    )
    assert collect_by_key(mart_df, "mo", "revenue") == {1: 10, 2: 10}

    # The first source omits the initial lines, so they can only come from the stored mart.
    for data_dir in (
        tables(receipt_lines=new_lines, assortment_matrix=matrix),
        full_data_dir,
    ):
        mart_df = queries.sales_mart_catch_up(spark, data_dir, output_dir=output_dir)
        assert collect_by_key(mart_df, "mo", "revenue") == {1: 10, 2: 20, 3: 50}
        assert values(mart_df.filter("product_name = 'Tea'"), "category") == [
            "New",
            "New",
        ]


def test_catch_up_completes_partially_loaded_day_without_data_loss(
    spark, tables, output_dir
):
    data_dir = tables(receipt_lines=[sale(price=10)])
    queries.sales_mart_catch_up(spark, data_dir, output_dir=output_dir)
    new_lines = [
        sale(price=1),
        sale(price=100, at="2026-03-10 18:00"),
        sale(price=1000, at="2026-03-11"),
    ]
    append_table_file(data_dir, "receipt_lines", new_lines)
    assert values(
        queries.sales_mart_catch_up(spark, data_dir, output_dir=output_dir), "revenue"
    ) == [1111]

    append_table_file(data_dir, "assortment_matrix", [listing("Tea", "Listed at last")])
    mart_df = queries.sales_mart_catch_up(spark, data_dir, output_dir=output_dir)
    assert values(mart_df, "revenue category") == [(1111, "Listed at last")]
