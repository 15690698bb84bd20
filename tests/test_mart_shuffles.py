"""The sales marts minimize shuffles and shuffled columns while producing exact results."""

import random
from collections import defaultdict
from decimal import Decimal
from unittest import mock

import pytest

from shelfwise.operators import distinct
from shelfwise.operators.sizes import sort_for_compression, dictionary_encode, decoded
from shelfwise.sales.marts import CUBE_MART, LINE_MART, MONTH_MART, Sales, stored_sales
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from tests.results import assert_same_rows, collect_by_key, get_shuffle_columns, values
from tests.rows import listing, sale


def test_mart_writes_do_not_shuffle_lines_per_grain_or_with_derived_columns(
    either_spark, tables
):
    lines = [
        sale(),
        sale(),
        sale("Deli soup", barcode=None, cost=None),
        sale(store="Hall", at="2026-04-01", receipt=2),
    ]
    sources = Sources(
        either_spark, tables(receipt_lines=lines, assortment_matrix=[listing("Tea")])
    )
    with mock.patch.object(
        Warehouse, "write", autospec=True, side_effect=Warehouse.write
    ) as write_spy:
        stored = stored_sales(sources, Warehouse(either_spark))
    shuffles = {
        call.args[1]: get_shuffle_columns(call.args[2])
        for call in write_spy.call_args_list
    }

    assert shuffles[LINE_MART] and all(
        cols.isdisjoint({"revenue", "profit", "mo"}) for cols, _ in shuffles[LINE_MART]
    )
    assert [keys for _, keys in shuffles[MONTH_MART]] == [{"product_name", "_lane"}]
    assert [keys for _, keys in shuffles[CUBE_MART] if "grain" not in keys] == [
        {"_value"}
    ]
    assert_same_rows(stored.lines.collect(), Sales(sources).lines.collect())
    assert_same_rows(stored.months.collect(), Sales(sources).months.collect())


def test_distinct_counts_are_exact_across_chunks(spark):
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "256")
    ids = [None] * 20 + [5] * 40 + list(range(-30, 30))
    rows = [
        (rng.choice(ids), rng.choice(["a", "b", None]), i % 3, Decimal(i) / 100)
        for i in range(600)
    ]
    rows.append((None, "c", 0, Decimal(1)))
    groups = defaultdict(list)
    for id_value, shop, day, amount in rows:
        for group_key in (
            ("all", None, None),
            ("shop", shop, None),
            ("both", shop, day),
        ):
            groups[group_key].append((id_value, amount))

    df = session.createDataFrame(
        rows, "id bigint, shop string, day int, amount decimal(3,2)"
    )
    grains = {"all": (), "shop": ("shop",), "both": ("shop", "day")}
    with mock.patch.object(distinct, "CHUNK_ROWS", 20):
        counts = collect_by_key(
            distinct.count_values(df, grains, "id", "n", ["amount"]),
            "grain shop day",
            "n amount",
        )
    assert counts == {
        group_key: (
            len({id_value for id_value, _ in group_rows} - {None}),
            sum(amount for _, amount in group_rows),
        )
        for group_key, group_rows in groups.items()
    }
    assert distinct.count_values(df.filter("day > 9"), grains, "id", "n").isEmpty()


def test_compression_sort_is_not_optimized_away_before_aggregation(spark, capsys):
    sort_for_compression(spark.range(9).selectExpr("id % 3 AS key"), "key").groupBy(
        "key"
    ).count().explain()
    assert "Sort [key" in capsys.readouterr().out


def test_dictionary_encoding_preserves_nulls_and_rejects_unknown_values(spark):
    df = spark.sql("VALUES ('a'), ('b'), (NULL)").toDF("shop")
    assert values(
        decoded(dictionary_encode(df, "shop", ["a", "b"]), "shop", ["a", "b"]), "shop"
    ) == [None, "a", "b"]
    with pytest.raises(Exception, match="INVALID_INDEX_OF_ZERO"):
        decoded(dictionary_encode(df, "shop", ["a"]), "shop", ["a"]).collect()
