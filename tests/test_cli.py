"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from shelfwise.cli import discover_queries, main
from tests.results import collect_by_key
from tests.rows import sale

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert set(discover_queries()) <= set(help_words)


def test_options_are_passed_to_query(tables, capsys):
    main(
        [
            "trading_shops",
            tables(receipt_lines=[sale(at="2025-05-05"), sale(store="South")]),
            "--year",
            "2025",
        ]
    )
    stdout = capsys.readouterr().out
    assert "North" in stdout and "South" not in stdout


def test_save_writes_result_and_fails_if_path_exists(spark, tables, output_dir):
    data_dir = tables(receipt_lines=[sale(quantity=6)])
    arguments = [
        "shortage_list",
        data_dir,
        "--thresholds",
        '{"shortage_min_sold": 5}',
        "--save",
        output_dir,
    ]
    main(arguments)
    assert collect_by_key(spark.read.parquet(output_dir), "barcode", "month_need") == {
        "Tea": 2
    }
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)


def test_unknown_filter_is_rejected_and_named_in_error(tables, capsys):
    with pytest.raises(SystemExit):
        main(["slice_kpis", tables(), "--slices", '{"mine": {"shops": ["North"]}}'])
    assert "unexpected keyword argument 'shops'" in capsys.readouterr().err


def test_report_builder_accepts_json_request(tables, capsys):
    request = '{"mine": {"source": "sales", "metric": "profit", "members": "store", "selection": {"search": "nut"}}}'
    main(
        [
            "report_builder",
            tables(receipt_lines=[sale(), sale("Nut", store="South")]),
            "--requests",
            request,
        ]
    )
    stdout = capsys.readouterr().out
    assert "South" in stdout and "North" not in stdout
