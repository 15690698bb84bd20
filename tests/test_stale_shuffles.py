"""Tests that the stale stock report shuffles its wide rows only once."""

from shelfwise.inventory.stale import NEVER_SOLD_DAYS, idle_stock
from shelfwise.sources.tables import Sources
from tests.results import collect_by_key, get_shuffle_columns
from tests.rows import sale, stock


def test_idle_stock_shuffles_product_names_once_and_joins_sales_on_non_null_keys(
    awkward_spark, tables
):
    data_dir = tables(
        stock_snapshots=[
            stock(),
            stock(store="Old North"),
            stock(barcode=None),
            stock(store=None),
        ],
        receipt_lines=[sale(), sale("Nut"), sale(barcode=None), sale(store=None)],
    )
    idle_df = idle_stock(Sources(awkward_spark, data_dir))
    assert (
        sum("product_name" in columns for columns, _ in get_shuffle_columns(idle_df))
        == 1
    )
    assert all(
        keys == {"barcode"}
        for columns, keys in get_shuffle_columns(idle_df)
        if columns & {"quantity", "sum"}
    )
    assert collect_by_key(idle_df, "barcode store", "quantity idle_days") == {
        ("Tea", "North"): (10, 21),
        (None, "North"): (5, NEVER_SOLD_DAYS),
        ("Tea", None): (5, NEVER_SOLD_DAYS),
    }
