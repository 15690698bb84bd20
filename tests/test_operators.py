"""Tests for the generic operators against brute-force results, above and below their size thresholds."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfwise.operators.components import connected_components
from shelfwise.operators.cooccurrence import Baskets, Census
from shelfwise.operators.grouping import aggregate_by_grain, count_ids
from shelfwise.operators.itemsets import frequent_sets
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_rank, with_running_totals
from shelfwise.operators.shaping import explode_by_conditions, merge_on_keys
from shelfwise.operators.sizes import is_broadcastable
from shelfwise.sources.folders import materialise
from tests.results import collect_by_key, values


def table(spark, rows, schema):
    return materialise(spark.createDataFrame(rows, schema))


def with_fixed_partitions(spark, num_partitions):
    """Return a new session with a fixed shuffle partition count and with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def generate_random_baskets(seed):
    """Generate baskets of 1 to 12 lines from a small set of items, including duplicates and nulls."""
    rng = random.Random(seed)
    items = [*"abcdefghijkl", None]
    weights = [*range(12, 0, -1), 2]
    return {
        basket: rng.choices(items, weights, k=rng.randint(1, 12))
        for basket in range(120)
    }


def prepare_baskets(spark, baskets, short_limit=4):
    lines_df = table(
        spark,
        [(basket, item) for basket in baskets for item in baskets[basket]],
        "basket int, item string",
    )
    return Baskets.of(lines_df.dropna(), Census.of(lines_df, short_limit))


def count_itemsets(baskets, sizes):
    distinct_items = [sorted(set(items) - {None}) for items in baskets.values()]
    return Counter(
        itemset
        for items in distinct_items
        for size in sizes
        for itemset in combinations(items, size)
    )


def test_is_broadcastable_requires_known_small_size(spark, awkward_spark):
    assert is_broadcastable(materialise(spark.range(10)))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(materialise(awkward_spark.range(10)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    facts_df = either_spark.range(40, numPartitions=5).selectExpr(
        "id", "nullif(id % 4, 3) AS key"
    )
    lookup_df = materialise(
        either_spark.sql("VALUES (0L, 'a'), (1L, 'b'), (1L, 'c'), (NULL, 'd')").toDF(
            "key", "label"
        )
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert Counter(lookup_join(facts_df, lookup_df, "key", how).collect()) == Counter(
        expected_df.collect()
    )


def test_lookup_join_spreads_skewed_key_across_partitions_without_broadcast(spark):
    session = with_fixed_partitions(spark, 200)
    facts_df = session.range(8000, numPartitions=8).selectExpr("least(id, 1L) AS key")
    joined_df = lookup_join(
        facts_df, session.range(5).selectExpr("id AS key", "id AS label"), "key"
    )
    rows_per_task = Counter(
        values(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(rows_per_task.values()) <= 2000


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark):
    session = with_fixed_partitions(spark, 8)
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(8000, numPartitions=8).selectExpr(
        "int(least(id, 1)) AS key", "id"
    )
    lookup_df = (
        session.range(5).groupBy(col("id").alias("key")).agg(F.max("id").alias("label"))
    )
    totals_df = (
        lookup_join(facts_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("id"), F.sum("label"))
    )
    assert sorted(totals_df.collect()) == [(0, 0, 0), (1, 7999, 7999)]
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan and "Generate" not in plan


@pytest.mark.parametrize("ranges", [1, 3, 20])
def test_running_totals_include_all_tied_rows_across_range_partitions(spark, ranges):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice("aab"), 7 if row_id % 3 == 0 else rng.randint(-20, 50))
        for row_id in range(300)
    ]
    expected = {
        row_id: (
            sum(
                other
                for _, other_group, other in rows
                if other_group == group and other >= amount
            ),
            sum(other for _, other_group, other in rows if other_group == group),
        )
        for row_id, group, amount in rows
    }
    amounts_df = table(
        with_fixed_partitions(spark, ranges), rows, "row int, shop string, amount int"
    )
    totals_df = with_running_totals(amounts_df, ["amount"], -col("amount"), ["shop"])
    assert collect_by_key(totals_df, "row", "running_amount total_amount") == expected


def test_with_rank_has_no_gaps_and_groups_null_keys(either_spark):
    rows = [(None if number % 4 == 0 else "large", number) for number in range(200)]
    ranked_df = with_rank(
        table(either_spark, rows, "shop string, number int"), -col("number"), ["shop"]
    )
    expected = {
        number: sum(other >= number for other_shop, other in rows if other_shop == shop)
        for shop, number in rows
    }
    assert collect_by_key(ranked_df, "number", "rank") == expected


def test_aggregate_by_grain_distinguishes_null_key_from_grand_total(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "shop string, amount int")
    totals_df = aggregate_by_grain(
        df, {"total": (), "shop": ("shop",)}, F.sum("amount").alias("amount")
    )
    assert values(totals_df, "grain shop amount") == [
        ("shop", None, 2),
        ("shop", "a", 1),
        ("total", None, 3),
    ]


def test_count_ids_is_exact_across_bigint_range(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    rows = [("a", id_) for id_ in ids * 2] + [("b", id_) for id_ in ids[:3]]
    counts_df = count_ids(
        spark.createDataFrame(rows, "shop string, id bigint"),
        {"all": (), "shop": ("shop",)},
        "id",
        "n",
    )
    assert collect_by_key(counts_df, "shop", "n") == {None: 10, "a": 10, "b": 3}


def test_explode_by_conditions_emits_one_row_per_matching_condition(spark):
    exploded_df = explode_by_conditions(
        spark.range(4), "group", {"even": expr("id % 2 = 0"), "high": expr("id > 1")}
    )
    assert values(exploded_df, "id group") == [
        (0, "even"),
        (2, "even"),
        (2, "high"),
        (3, "high"),
    ]


def test_merge_on_keys_is_null_safe(spark):
    left_df = spark.sql("VALUES (NULL, 1), ('a', 2)").toDF("key", "x")
    right_df = spark.sql("SELECT NULL AS key, 3 AS y")
    assert collect_by_key(
        merge_on_keys([left_df, right_df], ["key"]), "key", "x y"
    ) == {None: (1, 3), "a": (2, None)}


def test_connected_components_handles_long_chains_stars_and_cycles(either_spark):
    chain = list(range(100, 400))
    random.Random(2).shuffle(chain)
    star = [(1000, leaf) for leaf in range(900, 1000)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges_df = table(
        either_spark,
        [*zip(chain, chain[1:]), *star, *cycle, (7, 7)],
        "one int, other int",
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(900, 1001), 900)
        | {1: 1, 2: 1, 3: 1, 7: 7}
    )
    assert (
        collect_by_key(connected_components(edges_df), "node", "component") == expected
    )


@pytest.mark.parametrize("min_count", [1, 12, 35])
def test_frequent_pairs_are_exact_across_short_and_long_baskets(
    either_spark, min_count
):
    baskets = generate_random_baskets(min_count)
    expected = {
        pair: count
        for pair, count in count_itemsets(baskets, [2]).items()
        if count >= min_count
    }
    assert expected
    assert (
        collect_by_key(
            prepare_baskets(either_spark, baskets).frequent_pairs(min_count),
            "a b",
            "baskets",
        )
        == expected
    )


def test_pairs_are_counted_once_when_baskets_span_multiple_tiles(spark):
    rng = random.Random(5)
    baskets = {
        basket: [f"{item:03}" for item in rng.sample(range(200), 150)]
        for basket in range(5)
    }
    expected = {
        pair: count
        for pair, count in count_itemsets(baskets, [2]).items()
        if count >= 2
    }
    assert (
        collect_by_key(
            prepare_baskets(spark, baskets).frequent_pairs(2), "a b", "baskets"
        )
        == expected
    )


def test_count_pairs_includes_pairs_that_never_cooccur(spark):
    baskets = generate_random_baskets(3) | {200: ["z"]}
    pairs = [("a", "b"), ("a", "l"), ("k", "l"), ("a", "z")]
    counts_df = prepare_baskets(spark, baskets).count_pairs(
        table(spark, pairs, "a string, b string")
    )
    assert collect_by_key(counts_df, "a b", "baskets") == {
        pair: count_itemsets(baskets, [2])[pair] for pair in pairs
    }


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    """Expanding the 200,000-item basket would produce 20 billion pairs."""
    large_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_df = spark.range(29).selectExpr(
        "id AS basket", "explode(array(5L, 6L)) AS item"
    )
    lines_df = large_df.union(small_df)
    baskets = Baskets.of(lines_df, Census.of(lines_df))
    assert baskets.total == 30
    assert collect_by_key(baskets.frequent_pairs(30), "a b", "baskets") == {(5, 6): 30}


def test_frequent_sets_are_exact_at_every_size(either_spark):
    baskets, min_count = generate_random_baskets(4), 4
    expected = {
        itemset: count
        for itemset, count in count_itemsets(baskets, range(2, 13)).items()
        if count >= min_count
    }
    pairs_df = table(
        either_spark,
        [pair[::-1] for pair in expected if len(pair) == 2],
        "item string, partner string",
    )
    itemsets_df = frequent_sets(
        prepare_baskets(either_spark, baskets, short_limit=7), pairs_df, min_count
    )
    assert max(map(len, expected)) >= 5
    assert sorted(
        (tuple(row.itemset), row.baskets) for row in itemsets_df.collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("short_limit", [4, 12])
def test_of_listed_items_counts_pairs_and_empty_baskets_without_precomputed_stats(
    spark, short_limit
):
    baskets = generate_random_baskets(7) | {1000: [None]}
    lines_df = table(
        spark,
        [(basket, item) for basket in baskets for item in baskets[basket]],
        "basket int, item string",
    )
    prepared_baskets = Baskets.of_listed_items(lines_df, short_limit)
    expected = {
        pair: count
        for pair, count in count_itemsets(baskets, [2]).items()
        if count >= 10
    }
    assert prepared_baskets.total == len(baskets)
    assert {
        (row.a, row.b): row.baskets
        for row in prepared_baskets.frequent_pairs(10).collect()
    } == expected
