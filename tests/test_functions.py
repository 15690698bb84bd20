"""Tests for column expressions. The malformed cells and unusual names are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import array_join

from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.goods import (
    is_piece_goods,
    own_production_group,
    technical_rule,
)
from shelfwise.functions.numbers import Ratio, parse_displayed_number, percent
from shelfwise.functions.text import folded, leading_words, trimmed
from shelfwise.ingest.stock import parse_file_name_date
from tests.results import collect_by_key, values


def assert_maps(spark, schema, expression, expected):
    """Assert that the expression maps each input row (a key of `expected`) to its expected value."""
    df = spark.createDataFrame(
        [key if isinstance(key, tuple) else (key,) for key in expected], schema
    )
    assert (
        collect_by_key(
            df.withColumn("result", expression), " ".join(df.columns), "result"
        )
        == expected
    )


def test_trimming_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a  b\xa0\n": "a  b", " 　": "", "​x": "​x", None: None}
    assert_maps(spark, "text string", trimmed("text"), expected)


def test_displayed_numbers_are_parsed_and_invalid_values_are_null(spark):
    valid = {
        "1 204,50": 1204.5,
        "1\xa0204": 1204.0,
        "35%": 35.0,
        "\t-,5": -0.5,
        "+1e3": 1000.0,
        "7.": 7.0,
    }
    invalid = dict.fromkeys(
        ["-", "#REF!", "1,2,3", "NaN", "Infinity", "1d", "0x10", "", None]
    )
    assert_maps(spark, "cell string", parse_displayed_number("cell"), valid | invalid)


def test_ratio_threshold_comparison_is_exact(spark):
    large_value = Decimal(10**20)
    expected = {
        (Decimal("0.24"), Decimal("0.30")): True,
        (8 * large_value + 1, 10 * large_value): False,
        (Decimal(-9), Decimal(-10)): False,
        (Decimal(9), Decimal(-10)): True,
        (Decimal(1), Decimal(0)): None,
    }
    assert_maps(
        spark,
        "part decimal(38,5), whole decimal(38,5)",
        Ratio.of("part", "whole") <= 0.8,
        expected,
    )


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert_maps(
        spark,
        "part int, whole int",
        percent("part", "whole"),
        {(1, 8): 12.5, (1, 0): None, (1, None): None},
    )


def test_own_production_group_matches_trimmed_name_prefix(spark):
    expected = {
        "\xa0Deli salad": "Deli",
        "Delight": "Deli",
        "Hot-Dog": "Hot-Dog",
        "bakery bun": None,
        "A Deli": None,
    }
    assert_maps(spark, "product_name string", own_production_group(), expected)


def test_piece_goods_exclude_only_listed_categories_and_suppliers(spark):
    expected = {
        ("Packaging", "X"): False,
        ("Beer", "Orvella Tap"): False,
        ("packaging", "X"): True,
        (None, None): True,
    }
    assert_maps(spark, "category string, supplier string", is_piece_goods(), expected)


def test_technical_rule_returns_first_match(spark):
    expected = {
        ("Paper bag", "Food of PRIME"): "supplier",
        ("Cabbage", "Prime"): "consumable",
        ("COFFEE BEANS", "X"): "machine",
        ("Coffee  beans", "X"): "none",
        ("Wiener 1kg", "X"): "hot_dog",
        ("Wiener 300g", "X"): "none",
    }
    assert_maps(
        spark, "product_name string, supplier string", technical_rule(), expected
    )


def test_leading_words_ignore_case_punctuation_and_double_spaces(spark):
    expected = {
        '"Чай"  Green, 20g': "чай green",
        "Cola-0.5": "cola 0",
        "Salt": "salt",
        "--": "",
    }
    assert_maps(
        spark, "name string", array_join(leading_words("name", 2), " "), expected
    )


def test_folding_normalizes_homoglyphs_and_punctuation(spark):
    expected = {
        "Mill-St. 5": "mиll st 5",
        " MІLL  st,5": "mиll st 5",
        "Ґає": "гае",
        "й": "й",
    }
    assert_maps(spark, "name string", folded("name"), expected)


def test_dates_are_parsed_from_file_names(spark):
    expected = {
        "stock 18.08.2026.xlsx": "2026-08-18",
        "1_2_2026 part 3": "2026-02-01",
        "export 2026-8-5": "2026-08-05",
        "2025-01-01 for 3-4-2026": "2026-04-03",
        "31.02.2026 or 2026-03-01": None,
        "undated": None,
    }
    assert_maps(
        spark, "name string", parse_file_name_date("name").cast("string"), expected
    )


def test_year_filter_boundaries_are_time_zone_independent(awkward_spark):
    inside = [datetime(2026, 1, 1), datetime(2026, 12, 31, 23, 59, 59, 999999)]
    outside = [datetime(2025, 12, 31, 23, 59, 59, 999999), datetime(2027, 1, 1)]
    df = awkward_spark.createDataFrame(
        [(ts,) for ts in inside + outside], "moment timestamp_ntz"
    )
    assert values(filter_by_year(df, "moment", 2026), "moment") == inside
