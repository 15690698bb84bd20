"""Plan stock transfers from shops with unsold stock (donors) to shops running low (receivers).

Candidates offer the same stock to every receiver. The planner allocates it greedily, best-selling
receivers first, subject to two budgets per product name and shop: donor stock and unmet receiver
demand. Budgets are not shared across product names, so each name is planned independently.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    least,
    lit,
    row_number,
    try_divide,
)

from shelfwise.functions.numbers import null_to_zero, sum_or_zero, sum_columns
from shelfwise.inventory.marts import month_need
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import union_by_name, union_with_label
from shelfwise.sources.folders import materialise
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

DONOR_MIN_STOCK = 3
RECEIVER_MIN_SOLD = 5
RECEIVER_MAX_STOCK = 2

SIDES = ("donor", "receiver")
VIOLATION_COLUMNS = ("zero_moves", "overdrawn_donors", "overfilled_receivers")
PLAN_SCHEMA = """
    barcode string, donor string, receiver string, product_name string, receiver_sold bigint,
    suggested_qty bigint, move_qty bigint, value bigint, donor_left bigint"""


class InfeasiblePlanError(RuntimeError):
    """Raised when a plan has a non-positive move quantity or exceeds donor stock or receiver demand."""


def candidates(positions: DataFrame) -> DataFrame:
    """Return all retail donor-receiver pairs per barcode. Expects at most one row per barcode and shop."""
    sold = col("sold90")
    stock = col("stock_positive")
    is_donor = (sold == 0) & (stock >= DONOR_MIN_STOCK)
    is_receiver = (sold >= RECEIVER_MIN_SOLD) & (stock <= RECEIVER_MAX_STOCK)
    eligible = materialise(
        positions.where(~col("wholesale") & (is_donor | is_receiver)).drop(
            "sold_name", "stock"
        )
    )
    donors = eligible.where(is_donor).select(
        "barcode",
        col("store").alias("donor"),
        coalesce("stock_name", "barcode").alias("product_name"),
        "category",
        "supplier",
        "unit_cost",
        _whole(stock).alias("donor_stock"),
    )
    receivers = eligible.where(is_receiver).select(
        "barcode",
        col("store").alias("receiver"),
        _whole(stock).alias("receiver_stock"),
        _whole(sold).alias("receiver_sold"),
        month_need().alias("month_need"),
    )
    route_columns = (
        "barcode",
        "donor",
        "receiver",
        "product_name",
        "category",
        "supplier",
    )
    metric_columns = ("donor_stock", "receiver_stock", "receiver_sold", "month_need")
    quantity = least("donor_stock", _unmet_demand())
    return donors.join(receivers.where(_unmet_demand() > 0), "barcode").select(
        *route_columns,
        *metric_columns,
        quantity.alias("move_qty"),
        _whole(quantity * col("unit_cost")).alias("value"),
    )


def plan(offers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Allocate stock across materialised `candidates`. Raise `InfeasiblePlanError` if a budget is exceeded."""
    min_value = thresholds.min_move_value
    budgeted_offers = offers.where(col("value") >= min_value)
    for side in SIDES:
        budgets = offers.groupBy("product_name", side).agg(
            F.max(_quantity_limit(side)).alias(f"{side}_budget")
        )
        budgeted_offers = lookup_join(budgeted_offers, budgets, ["product_name", side])
    pruned_offers = _prune_offers(budgeted_offers, min_value).drop(
        "category", "supplier"
    )
    sorted_offers = pruned_offers.repartition("product_name").sortWithinPartitions(
        "product_name", *_allocation_order()
    )
    moves = materialise(
        sorted_offers.mapInPandas(_make_allocator(min_value), PLAN_SCHEMA)
    )
    validate_plan(moves, offers)
    return moves


def validate_plan(moves: DataFrame, offers: DataFrame) -> None:
    """Raise `InfeasiblePlanError` if any move is empty or the moves exceed a budget derived from `offers`."""
    violations = (
        _compute_plan_metrics(moves, offers).select(*VIOLATION_COLUMNS).first().asDict()
    )
    if any(violations.values()):
        raise InfeasiblePlanError(f"The move plan cannot be carried out: {violations}")


def audit(offers: DataFrame, moves: DataFrame) -> DataFrame:
    """Return totals and budget violation counts for the candidates and the plan, using the candidates' budgets."""
    return union_with_label(
        "stage",
        {
            "candidates": _compute_plan_metrics(offers, offers),
            "plan": _compute_plan_metrics(moves, offers),
        },
    )


def _compute_plan_metrics(moves: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row of totals and violation counts. Each move counts against both donor and receiver budgets."""
    entries = []
    for side in SIDES:
        key_columns = (lit(side).alias("side"), "product_name", col(side).alias("shop"))
        entries += [
            moves.select(*key_columns, "move_qty", "value"),
            offers.select(*key_columns, _quantity_limit(side).alias("budget")),
        ]
    budget_usage = (
        union_by_name(entries)
        .groupBy("side", "product_name", "shop")
        .agg(
            count("move_qty").alias("pairs"),
            count_if(col("move_qty") <= 0).alias("zero_moves"),
            null_to_zero(F.max("budget")).alias("budget"),
            *sum_columns("move_qty", "value"),
        )
    )
    is_donor = col("side") == "donor"
    over_budget = col("move_qty") > col("budget")
    return budget_usage.where("pairs > 0").agg(
        sum_or_zero("pairs", where=is_donor).alias("pairs"),
        count_distinct("product_name").alias("products"),
        count_if(is_donor).alias("donors_used"),
        sum_or_zero("move_qty", where=is_donor).alias("quantity"),
        sum_or_zero("value", where=is_donor).alias("value"),
        sum_or_zero("zero_moves", where=is_donor).alias("zero_moves"),
        count_if(is_donor & over_budget).alias("overdrawn_donors"),
        count_if(~is_donor & over_budget).alias("overfilled_receivers"),
    )


def _whole(amount: Column) -> Column:
    return F.round(amount).cast("bigint")


def _unmet_demand() -> Column:
    return col("month_need") - col("receiver_stock")


def _quantity_limit(side: str) -> Column:
    return col("donor_stock") if side == "donor" else _unmet_demand()


def _allocation_order() -> list[Column | str]:
    return [desc("receiver_sold"), desc("value"), "donor", "receiver", "barcode"]


def _prune_offers(budgeted_offers: DataFrame, min_value: int) -> DataFrame:
    """Drop offers the allocator is guaranteed to skip, limiting skew from product names with many barcodes.

    For a donor-receiver pair, offers are equivalent if they have the same quantity and need the same number of
    units to reach `min_value`. They are allocated in order until the budget is too low, and the rest are skipped.
    The remaining rows per product name are bounded by its shops and budgets, regardless of barcode count.
    """
    # Values are rounded, so a partial allocation reaches `min_value` at an exact value of `min_value` - 0.5.
    units_needed = try_divide(col("move_qty") * (2 * min_value - 1), col("value") * 2)
    offer_window = Window.partitionBy(
        "product_name", *SIDES, "move_qty", floor(units_needed), ceil(units_needed)
    )
    preceding_qty = (
        row_number().over(offer_window.orderBy(*_allocation_order())) - 1
    ) * col("move_qty")
    has_remaining_budget = preceding_qty < least("donor_budget", "receiver_budget")
    return (
        budgeted_offers.withColumn("has_chance", has_remaining_budget)
        .where("has_chance")
        .drop("has_chance")
    )


def _make_allocator(
    min_value: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a greedy allocator for offers sorted by product name and priority. Its state is a running total per shop."""

    def allocate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_product = None
        sent = Counter()
        received = Counter()
        for offers in batches:
            allocations = {}
            for offer in offers.itertuples():
                if offer.product_name != current_product:
                    current_product = offer.product_name
                    sent = Counter()
                    received = Counter()
                available_qty = offer.donor_budget - sent[offer.donor]
                quantity = min(
                    offer.move_qty,
                    available_qty,
                    offer.receiver_budget - received[offer.receiver],
                )
                value = round(Fraction(offer.value * quantity, offer.move_qty))
                if quantity > 0 and value >= min_value:
                    sent[offer.donor] += quantity
                    received[offer.receiver] += quantity
                    allocations[offer.Index] = (
                        offer.move_qty,
                        quantity,
                        value,
                        available_qty - quantity,
                    )
            if allocations:
                routes = offers.loc[
                    list(allocations),
                    ["barcode", "donor", "receiver", "product_name", "receiver_sold"],
                ]
                columns = ["suggested_qty", "move_qty", "value", "donor_left"]
                yield routes.join(
                    pd.DataFrame.from_dict(allocations, orient="index", columns=columns)
                )

    return allocate
