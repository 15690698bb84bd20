"""Terms parsing and rename detection for the manually maintained supplier directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_date,
    translate,
)

from shelfwise.functions.numbers import percent
from shelfwise.functions.text import blank_to_null, first_matching_label, trimmed
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources

LEADING_NUMBER_PATTERN = r"\A[+-]?([0-9]+([.,][0-9]+)?|[.,][0-9]+)"
# Lower bounds of the bonus bands, in percent.
BONUS_BANDS = {"high": 20, "mid": 10}


def return_terms(sources: Sources) -> DataFrame:
    """Deduplicate return terms to one row per brand, taking all fields from the same directory row."""
    terms = struct(
        "returns_allowed",
        "returns_percent",
        blank_to_null("returns_text").alias("returns_text"),
    )
    branded_df = sources.table("supplier_directory").filter(
        col("matrix_supplier").isNotNull()
    )
    deduplicated_df = branded_df.groupBy(col("matrix_supplier").alias("supplier")).agg(
        F.max(terms).alias("terms")
    )
    return deduplicated_df.select("supplier", "terms.*")


def parse_terms(sources: Sources) -> DataFrame:
    """Parse the bonus, delivery route and return policy from each directory row's free-text fields."""
    bonus_text, delivery, returns = (
        lower(trimmed(column)) for column in ("retro_bonus", "delivery", "returns_text")
    )
    bonus_pct = translate(
        regexp_extract(bonus_text, LEADING_NUMBER_PATTERN, 0), ",", "."
    ).try_cast("double")
    band_rules = {
        "none": bonus_pct.isNull(),
        **{band: bonus_pct >= min_pct for band, min_pct in BONUS_BANDS.items()},
    }
    policy_rules = {
        "yes": returns.isin("yes", "available"),
        "no": returns == "no",
        "conditional": returns != "",
    }
    return sources.table("supplier_directory").select(
        "incoming_supplier",
        "matrix_supplier",
        bonus_pct.alias("bonus_pct"),
        first_matching_label(band_rules, "low").alias("bonus_band"),
        first_matching_label(
            {route: delivery.contains(route) for route in ("shop", "depot")}
        ).alias("route"),
        first_matching_label(policy_rules).alias("return_policy"),
    )


def find_likely_renames(sources: Sources) -> DataFrame:
    """Find counterparty pairs that share barcodes, where one's last delivery precedes the other's first.

    Barcodes are first grouped by their set of counterparties, so pairs are generated once per
    distinct set, and only for counterparties whose delivery periods do not overlap.
    """
    lines_df = sources.table("purchase_lines").select(
        blank_to_null("supplier").alias("name"),
        "barcode",
        to_date("incoming_datetime").alias("day"),
    )
    date_bounds = (F.min("day").alias("first"), F.max("day").alias("last"))
    deliveries_df = materialise(
        lines_df.dropna().groupBy("name", "barcode").agg(*date_bounds)
    )
    party_stats = struct(
        "name",
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        count("*").alias("barcodes"),
    )
    enriched_df = lookup_join(
        deliveries_df,
        deliveries_df.groupBy("name").agg(party_stats.alias("firm")),
        "name",
    )
    barcode_parties_df = enriched_df.groupBy("barcode").agg(
        sort_array(collect_list("firm")).alias("firms")
    )
    party_sets_df = barcode_parties_df.groupBy("firms").agg(count("*").alias("shared"))
    pairs_df = party_sets_df.withColumn("old", explode("firms")).withColumn(
        "new",
        explode(F.filter("firms", lambda party: party["first"] > col("old.last"))),
    )
    candidates_df = (
        pairs_df.groupBy("old", "new")
        .agg(F.sum("shared").alias("shared_barcodes"))
        .select(
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
            col("old.last").alias("old_last"),
            col("new.first").alias("new_first"),
            "shared_barcodes",
            percent("shared_barcodes", "old.barcodes").alias("shared_pct"),
        )
    )

    known_renames_df = (
        sources.table("supplier_directory")
        .groupBy(
            col("incoming_supplier").alias("old_name"),
            col("renamed_to").alias("new_name"),
        )
        .agg(bool_or("rename_confirmed").alias("confirmed"))
    )
    status = first_matching_label(
        {"confirmed": col("confirmed"), "rejected": ~col("confirmed")}, "new"
    )
    return lookup_join(
        candidates_df, known_renames_df, ["old_name", "new_name"]
    ).select(*candidates_df.columns, status.alias("status"))
