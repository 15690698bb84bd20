"""Tests for CSV sheet ingestion, column resolution and table storage."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfwise.concurrency import run_concurrently
from shelfwise.sources.columns import MissingColumnError, find_column
from shelfwise.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    scratch_scope,
    materialise,
)
from shelfwise.sources.merged import MergeOnReadTable
from shelfwise.sources.sheets import read_raw_sheets, read_sheet
from shelfwise.sources.warehouse import UnmanagedFolderError, Warehouse
from tests.results import collect_by_key, published, values


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def counters(spark, warehouse):
    def sum_amounts(df):
        return df.groupBy("name", "part").agg(F.sum("amount").alias("amount"))

    table = MergeOnReadTable(
        warehouse,
        "counters",
        "name string, amount int, part int",
        sum_amounts,
        partition_by="part",
    )
    table.merge("first", create_counter_df(spark, "('a', 1, 0), ('b', 1, 1)"))
    return table


def create_counter_df(spark, values_sql):
    return spark.sql(f"VALUES {values_sql}").toDF("name", "amount", "part")


def merge_counter_increment(table, change_id="second"):
    return table.merge(
        change_id, create_counter_df(table.warehouse.spark, "('a', 10, 0)")
    )


def test_find_column_prefers_exact_match_over_partial_match():
    assert find_column(["store_code", "Shop"], ["store", "shop"]) == "Shop"
    assert find_column(["id", "Store_code"], ["store", "shop"]) == "Store_code"
    with pytest.raises(MissingColumnError):
        find_column(["id"], ["store"])


def test_read_sheet_preserves_row_order_and_multiline_cells(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text('barcode,remark\n9,"two\nlines"\n1,"a ""quote"""\n')
    rows = values(read_sheet(spark, str(path)), "row_no barcode remark")
    assert rows == [(2, "9", "two\nlines"), (3, "1", 'a "quote"')]


def test_read_raw_sheets_numbers_rows_per_file(spark, tmp_path):
    (tmp_path / "stock 1+1.csv").write_text("title\na,b\n")
    (tmp_path / "other.csv").write_text("x,y\n")
    rows = values(read_raw_sheets(spark, str(tmp_path)), "source_file row_no cells")
    assert rows == [
        ("other.csv", 1, ["x", "y"]),
        ("stock 1+1.csv", 1, ["title", None]),
        ("stock 1+1.csv", 2, ["a", "b"]),
    ]


def test_read_raw_sheets_does_not_truncate_wide_rows(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        'title\n5" pipe,"two,\n""lines"""' + "," * 200 + '6" pipe\n'
    )
    _, wide_row = values(read_raw_sheets(spark, str(tmp_path)), "row_no cells")
    assert wide_row == (2, ['5" pipe', 'two,\n"lines"', *[None] * 199, '6" pipe'])


def test_materialise_writes_to_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.sparkContext, "getCheckpointDir", return_value=str(tmp_path)
    ):
        df = materialise(spark.range(3))
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or str(tmp_path)
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert values(df, "id") == [0, 1, 2]


def test_scratch_scope_deletes_only_data_materialised_in_scope(spark):
    unscoped_df = materialise(spark.range(1))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(lambda: materialise(spark.range(1)))
    dfs = (unscoped_df, scoped_df, materialise(spark.range(1)))
    assert [Folder(spark, df.inputFiles()[0]).exists() for df in dfs] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        Folder.scratch(cluster_spark, "stage")


def test_warehouse_rejects_non_empty_unmanaged_folder(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(UnmanagedFolderError):
        Warehouse(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]


def test_warehouse_overwrites_full_table_or_partitions(spark, warehouse):
    warehouse.replace(
        "days", spark.sql("VALUES (1, 'old'), (2, 'old')").toDF("day", "state"), "day"
    )
    warehouse.replace_partitions(
        "days", spark.sql("SELECT 2 AS day, 'new' AS state"), "day"
    )
    assert collect_by_key(warehouse.read("days"), "day", "state") == {
        1: "old",
        2: "new",
    }
    warehouse.replace("days", spark.sql("SELECT 3 AS day, 'only' AS state"), "day")
    assert warehouse.partitions("days", "day") == ["3"]


def test_derived_table_older_than_base_table_is_stale(spark, warehouse):
    for table_name in ("base", "derived"):
        assert not warehouse.has_in_order("base", "derived")
        warehouse.write(table_name, spark.range(1))
    assert warehouse.has_in_order("base", "derived")
    warehouse.write("base", spark.range(2))
    assert not warehouse.has_in_order("base", "derived")


def test_published_report_preserves_nulls_and_decimal_precision(
    spark, warehouse, output_dir
):
    df = spark.sql(
        "SELECT string(NULL) AS name, ' \"é\"\\n' AS text, 12345678901234567890.12345BD AS amount"
    )
    assert warehouse.report_set().publish("report", df).collect() == df.collect()
    assert published(output_dir, "reports/report")[0]["name"] is None


def test_merge_is_idempotent_and_does_not_rewrite_existing_files(counters):
    initial_files = set(counters.read().inputFiles())
    assert [merge_counter_increment(counters), merge_counter_increment(counters)] == [
        True,
        False,
    ]
    assert collect_by_key(counters.read(), "name", "amount") == {"a": 11, "b": 1}
    assert len(set(counters.read().inputFiles()) ^ initial_files) == 1


def test_read_prunes_unrequested_partitions(counters):
    df = counters.read(partitions=[1, 7])
    assert values(df, "name") == ["b"] and all(
        "part=1" in path for path in df.inputFiles()
    )


@pytest.mark.parametrize(
    "step",
    [(Warehouse, "write"), (Folder, "touch")],
    ids=["while writing", "before committing"],
)
def test_interrupted_merge_is_not_visible_and_applies_once_on_retry(counters, step):
    with mock.patch.object(*step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        merge_counter_increment(counters)
    assert collect_by_key(counters.read(), "name", "amount") == {"a": 1, "b": 1}
    merge_counter_increment(counters)
    assert collect_by_key(counters.read(), "name", "amount") == {"a": 11, "b": 1}


def test_compaction_rewrites_only_small_files_and_last_merge_can_be_redone(
    spark, warehouse
):
    table = MergeOnReadTable(warehouse, "log", "id bigint")
    table.merge("history", spark.range(0, 50_000, numPartitions=1))
    [base_file] = table.read().inputFiles()
    for change_id in range(16):
        table.merge(str(change_id), spark.range(0, 1, numPartitions=1))
    table.redo_last(spark.range(0, 5, numPartitions=1))
    assert table.read().count() == 50_020
    assert (
        base_file in table.read().inputFiles() and len(table.read().inputFiles()) <= 8
    )
