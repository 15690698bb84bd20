"""Category prediction from the tokens in a product name.

Each token votes for the categories it appears under in the assortment matrix, weighted by how
specific it is to each. A barcode's own label is excluded from the counts when it is scored
(leave-one-out), so the suggestions for labelled barcodes measure the model's accuracy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import union_by_name
from shelfwise.operators.sizes import repartition_if_small
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources

# A vote is the token's smoothed share in a category, raised to this power.
VOTE_EXPONENT = 3
SMOOTHING = 1
# Votes are scaled to integers up to this value, so that scores do not depend on summation order.
VOTE_SCALE = 10**9
# Added to every name, so that a name with only unseen tokens falls back to the largest category.
PRIOR_TOKEN = ""


def suggest_categories(sources: Sources) -> DataFrame:
    """Every named barcode with its `known_category`, if any, and its `suggested_category`."""
    barcodes = materialise(_named_barcodes(sources))
    tokens = repartition_if_small(barcodes, "barcode").select(
        "*", explode(_tokenise("product_name")).alias("word")
    )
    token_counts = (
        tokens.filter("known_category IS NOT NULL")
        .groupBy("word", col("known_category").alias("category"))
        .count()
    )
    model = token_counts.groupBy("word").agg(
        F.sum("count").alias("uses"),
        collect_list(struct("category", "count")).alias("by_category"),
    )

    candidates = lookup_join(tokens, materialise(model), "word").select(
        *barcodes.columns, "uses", inline_outer("by_category")
    )
    count_excluding_self = col("count") - col("category").eqNullSafe(
        col("known_category")
    ).cast("int")
    total_excluding_self = col("uses") - col("known_category").isNotNull().cast("int")
    share = count_excluding_self / (total_excluding_self + SMOOTHING)
    vote = when(
        count_excluding_self > 0, F.pow(share, VOTE_EXPONENT) * VOTE_SCALE
    ).cast("bigint")
    scores = candidates.groupBy(*barcodes.columns, "category").agg(
        F.sum(vote).alias("score")
    )
    sort_key = when(col("score").isNotNull(), struct(-col("score"), "category"))
    return scores.groupBy(*barcodes.columns).agg(
        min_by("category", sort_key).alias("suggested_category")
    )


def _named_barcodes(sources: Sources) -> DataFrame:
    listed = sources.table("assortment_matrix").selectExpr(
        "barcode", "product_name AS listed_name", "category"
    )
    sold = (
        sources.table("receipt_lines")
        .selectExpr("barcode", "product_name AS sold_name")
        .distinct()
    )
    name = coalesce(F.min("listed_name"), F.min("sold_name")).alias("product_name")
    barcodes = (
        union_by_name([listed, sold])
        .groupBy("barcode")
        .agg(name, F.min("category").alias("known_category"))
    )
    return barcodes.dropna(subset=["barcode", "product_name"])


def _tokenise(column: str) -> Column:
    # Uppercasing first also normalises letters whose upper and lower cases differ in length, such as ß.
    casefolded = lower(upper(column))
    return array_union(
        regexp_extract_all(casefolded, lit(r"[\p{L}\p{N}]+"), 0),
        array(lit(PRIOR_TOKEN)),
    )
