"""Tests for product sheet and stock report ingestion. The malformed sheets are synthetic."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from shelfwise.ingest import matrix, queries
from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.ingest.stock import parse, build_snapshot_rows
from shelfwise.plans.queries import stale_stock_report
from shelfwise.sources.columns import MissingColumnError
from shelfwise.sources.warehouse import Warehouse
from tests.results import collect_by_key, published, get_shuffle_columns, values
from tests.rows import product_sheet, stock, stock_sheet

HEADER = ["Barcode", "Store", "Quantity", "Cost", "Product"]


def test_matrix_sync_deduplicates_by_barcode_keeping_entire_first_row(spark, tables):
    sheet = product_sheet(
        dict(barcode=" 007\xa0", category=" ", cost="1 204,50", profit="#REF!"),
        dict(barcode="007", category="Later"),
        dict(barcode="\t", category="No barcode"),
    )
    df = queries.matrix_sync(spark, tables(matrix_sheet=sheet[::-1]))
    assert values(df, "barcode category cost profit accepted") == [
        ("007", None, 1204.5, None, False)
    ]


def test_undersized_or_empty_sheet_does_not_overwrite_stored_matrix(
    spark, tables, output_dir
):
    for barcodes, min_barcodes in [("ab", 2), ("c", 2), ("", 0)]:
        sheet = product_sheet(*(dict(barcode=barcode) for barcode in barcodes))
        queries.matrix_sync(
            spark, tables(matrix_sheet=sheet), output_dir, min_barcodes=min_barcodes
        )
        assert values(
            Warehouse(spark, output_dir).read(matrix.MATRIX_TABLE), "barcode"
        ) == ["a", "b"]
    assert published(output_dir, "loads/matrix_sync") == [
        dict(barcodes=0, suppliers=0, categories=0, accepted=False)
    ]


def test_csv_sheet_columns_are_mapped_by_header(spark, tmp_path):
    (tmp_path / "matrix_sheet.csv").write_text("Note,Product name, Barcode\nx,Tea,1\n")
    assert values(
        queries.matrix_sync(spark, str(tmp_path)), "barcode product_name supplier"
    ) == [("1", "Tea", None)]
    mirror = queries.matrix_sheet_mirror(spark, str(tmp_path))
    assert mirror.columns == ["row_no", "barcode", "product_name", "status_group"]


def test_sheet_without_barcode_column_raises(spark, tmp_path):
    (tmp_path / "matrix_sheet.csv").write_text("code,category\n1,Drinks\n")
    with pytest.raises(MissingColumnError):
        queries.matrix_sync(spark, str(tmp_path))


def test_sheet_mirror_preserves_raw_values_and_groups_statuses(
    spark, tables, output_dir
):
    sheet = product_sheet(
        dict(barcode=" 1 ", status="New, Profitable"),
        dict(barcode="\xa0"),
        dict(product_name=" TOTAL drinks", status="New"),
        dict(status="new"),
    )
    mirror = queries.matrix_sheet_mirror(spark, tables(matrix_sheet=sheet), output_dir)
    rows = collect_by_key(mirror, "row_no", "barcode status_group")
    assert rows == {1: (" 1 ", "Profitable"), 3: ("", None), 4: ("", "No data")}
    assert len(published(output_dir, "reports/matrix_status_counts")) == 2


def test_stock_rows_are_tagged_with_first_failed_validation(spark, tables, output_dir):
    rows = {
        "ok": ["123456.0", " North ", "1.5"],
        "barcode": ["12345", "N", "0"],
        "quantity": ["123456", "N", "1,5"],
        "store": ["123456", None, "1"],
        "service": ["123456", "Goods IN TRANSIT", "1"],
    }
    data_dir = tables(stock_reports=stock_sheet("1.3.2026", HEADER, *rows.values()))
    parsed = queries.stock_report_parse(spark, data_dir, output_dir)
    assert collect_by_key(parsed, "row_no", "verdict") == dict(enumerate(rows, 4))
    assert published(output_dir, "loads/dropped_service_sites") == [
        dict(store="Goods IN TRANSIT", rows=1)
    ]


def test_stock_files_are_mapped_independently_or_rejected_with_reason(
    spark, tables, output_dir
):
    reports = [
        *stock_sheet(
            "1.3.2026",
            ["qty in box", "STORE", "barcode", "Total quantity"],
            ["12", "North", "123456", "3"],
        ),
        *stock_sheet(
            "2026-03-02",
            ["barcode", "qty", None, "store"],
            ["123456", "4", "x", "South"],
        ),
        *stock_sheet("30.2.2026", HEADER, ["123456", "North", "1"]),
        *stock_sheet("3.3.2026", ["barcode", "store"], ["123456", "North"]),
    ]
    parsed = queries.stock_report_parse(
        spark, tables(stock_reports=reports), output_dir
    )
    assert values(parsed, "store quantity") == [("North", 3), ("South", 4)]
    rejected = {
        file["source_file"]: file["reason"]
        for file in published(output_dir, "loads/unusable_stock_files")
    }
    assert rejected == {
        "30.2.2026": "no valid date in the file name",
        "3.3.2026": "no quantity column",
    }


def test_stock_load_overwrites_only_loaded_dates_and_is_idempotent(
    spark, tables, output_dir
):
    position = ["123456", "Al's, 1"]
    reports = [
        *stock_sheet("a 31.03.2026", HEADER, [*position, "1", "7"], ["TOTAL"]),
        *stock_sheet(
            "b 31.03.2026",
            HEADER,
            [*position, "2", "9", "Tea"],
            [*position, "4", "8", "Chai"],
        ),
    ]
    existing = [stock(on="2026-02-28"), stock(on="2026-02-28"), stock(on="2026-03-31")]
    data_dir = tables(stock_reports=reports, stock_snapshots=existing)
    for _ in range(2):
        snapshots = queries.stock_snapshot_load(spark, data_dir, output_dir)
        assert values(
            snapshots,
            "snapshot_date record_id product_name quantity cost_price article",
        ) == [
            (date(2026, 2, 28), "r", "Tea", 5, 10, None),
            (date(2026, 2, 28), "r", "Tea", 5, 10, None),
            (date(2026, 3, 31), "123456_Al_s__1_20260331", "Tea", 7, 9, None),
        ]
    (summary,) = published(output_dir, "loads/stock_load")
    assert (summary["rows_read"], summary["rows_kept"], summary["value_at_cost"]) == (
        4,
        3,
        63,
    )


def test_stock_reports_load_from_csv_directory(spark, tables):
    data_dir = tables()
    reports_dir = Path(data_dir, "stock_reports.csv")
    reports_dir.mkdir()
    (reports_dir / "stock 01.03.2026.csv").write_text(
        "Stock,,\n,,\nStore,Barcode,Qty\nNorth,123456,2\n"
    )
    loaded = queries.stock_snapshot_load(spark, data_dir)
    assert values(loaded, "source_file barcode quantity") == [
        ("stock 01.03.2026.csv", "123456", 2)
    ]


def test_cost_column_is_read_after_many_empty_columns(spark, tables):
    data_dir, padding = tables(), "," * 63
    Path(data_dir, "stock_reports.csv").mkdir()
    sheet = f"Stock\n,\nStore,Barcode,Qty{padding}Cost\nNorth,123456,2{padding}7\n"
    Path(data_dir, "stock_reports.csv", "01.03.2026.csv").write_text(sheet)
    assert values(queries.stock_report_parse(spark, data_dir), "cost_price") == [7]


def test_oversized_numbers_are_stored_and_flagged_without_failing_reports(
    spark, tables, output_dir
):
    rows = [["111111", "North", "2", "1" + "0" * 19], ["222222", "North", "1e40", "3"]]
    rows += [["333333", "North", quantity, "10"] for quantity in ("0.1", "0.2")]
    data_dir = tables(stock_reports=stock_sheet("1.3.2026", HEADER, *rows))
    stored = queries.stock_snapshot_load(spark, data_dir, output_dir)
    assert values(stored, "quantity cost_price") == [(0.3, 10), (2, 1e19), (1e40, 3)]
    assert {
        row["barcode"] for row in published(output_dir, "loads/oversized_stock_rows")
    } == {"111111", "222222"}
    assert collect_by_key(
        stale_stock_report(spark, data_dir, output_dir), "barcode", "value"
    ) == {"111111": 0, "333333": 3}


def test_failed_matrix_write_preserves_previous_matrix(spark, tables, output_dir):
    def sync_matrix(barcode):
        queries.matrix_sync(
            spark,
            tables(matrix_sheet=product_sheet(dict(barcode=barcode))),
            output_dir,
            1,
        )

    def read_stored_barcodes():
        return values(
            open_sources_and_warehouse(spark, "nowhere", output_dir)[0].table(
                matrix.MATRIX_TABLE
            ),
            "barcode",
        )

    def fail_during_write(warehouse, table, df, write=Warehouse.write):
        write(warehouse, table, df.filter(raise_error("disk full").isNull()))

    for barcode in "ab":
        sync_matrix(barcode)
        with mock.patch.object(Warehouse, "write", fail_during_write), pytest.raises(
            Exception, match="disk full"
        ):
            sync_matrix("lost")
        assert read_stored_barcodes() == [barcode]


def test_stock_load_merges_in_single_shuffle_by_barcode_and_date(spark, tables):
    sheet = stock_sheet(
        "1.4.2026",
        HEADER,
        *(["123456", site, "2", "7", "Tea"] for site in ("North", "North", "East")),
    )
    merged = build_snapshot_rows(
        parse(*open_sources_and_warehouse(spark, tables(stock_reports=sheet), None))
    )
    assert [keys for _, keys in get_shuffle_columns(merged)] == [
        {"barcode", "snapshot_date"}
    ]
    assert collect_by_key(merged, "store", "quantity") == {"North": 4, "East": 2}
