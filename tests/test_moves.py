"""Tests for stock move candidates, and for the move plan against a single-process greedy reference."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import Row

from shelfwise.inventory import moves, queries
from shelfwise.sources.folders import materialise
from shelfwise.thresholds import Thresholds
from tests.results import collect_by_key
from tests.rows import sale, stock


def generate_random_offers(seed):
    """Generate offers among five stores, skewed so that two thirds of the barcodes share one product name."""
    rng = random.Random(seed)
    offers = []
    for i in range(150):
        name = "Popular" if i % 3 else f"Name {i % 7}"
        unit_cost = rng.choice([0, 24.5, 49.9, 75, 300])
        stores = rng.sample("ABCDE", 4)
        donors = {store: rng.randint(3, 12) for store in stores[:2]}
        receivers = {store: rng.choice([9, 18, 30]) for store in stores[2:]}
        for donor, on_hand in donors.items():
            for receiver, sold_qty in receivers.items():
                quantity = min(on_hand, sold_qty // 3 - 1)
                keys = dict(
                    barcode=f"{i:03}", donor=donor, receiver=receiver, product_name=name
                )
                metrics = dict(
                    donor_stock=on_hand,
                    receiver_stock=1,
                    receiver_sold=sold_qty,
                    month_need=sold_qty // 3,
                )
                offers.append(
                    Row(
                        **keys,
                        **metrics,
                        move_qty=quantity,
                        value=round(quantity * unit_cost),
                    )
                )
    return offers


def build_greedy_plan(offers, min_value):
    remaining = {}
    for offer in offers:
        limits = {
            ("gives", offer.donor): offer.donor_stock,
            ("gets", offer.receiver): offer.month_need - 1,
        }
        for key, limit in limits.items():
            remaining[offer.product_name, *key] = max(
                limit, remaining.get((offer.product_name, *key), 0)
            )
    plan = {}
    for offer in sorted(
        offers,
        key=lambda o: (-o.receiver_sold, -o.value, o.donor, o.receiver, o.barcode),
    ):
        donor_key = (offer.product_name, "gives", offer.donor)
        receiver_key = (offer.product_name, "gets", offer.receiver)
        quantity = min(offer.move_qty, remaining[donor_key], remaining[receiver_key])
        value = round(Fraction(offer.value * quantity, offer.move_qty))
        if quantity and value >= min_value:
            remaining[donor_key] -= quantity
            remaining[receiver_key] -= quantity
            plan[offer.barcode, offer.donor, offer.receiver] = (
                quantity,
                value,
                remaining[donor_key],
            )
    return plan


@pytest.fixture(scope="module")
def one_donor(tables):
    """Build tables where North has 10 unsold units, South needs 8 and East needs 6. Hall (wholesale) is ineligible."""
    units_sold = {"South": 24, "East": 20, "Hall": 90}
    return tables(
        receipt_lines=[
            sale(quantity=units, store=store) for store, units in units_sold.items()
        ],
        stock_snapshots=[
            stock(quantity=9.5, cost=100),
            stock(quantity=0.5, store="East"),
        ],
    )


def test_candidates_offer_the_same_stock_to_every_retail_receiver(spark, one_donor):
    candidates_df = queries.move_candidates(spark, one_donor)
    assert collect_by_key(
        candidates_df,
        "donor receiver",
        "donor_stock receiver_stock month_need move_qty value",
    ) == {
        ("North", "South"): (10, 0, 8, 8, 800),
        ("North", "East"): (10, 1, 7, 6, 600),
    }


def test_plan_allocates_stock_in_descending_order_of_receiver_sales(spark, one_donor):
    plan_df = queries.move_plan(spark, one_donor)
    assert collect_by_key(
        plan_df, "receiver", "suggested_qty move_qty value donor_left"
    ) == {
        "South": (8, 8, 800, 2),
        "East": (6, 2, 200, 0),
    }


def test_audit_reports_overdrawn_donors_only_for_candidates(spark, one_donor):
    stages = collect_by_key(
        queries.move_plan_audit(spark, one_donor),
        "stage",
        "pairs quantity overdrawn_donors",
    )
    assert stages == {"candidates": (2, 14, 1), "plan": (2, 10, 0)}


def test_validate_plan_rejects_overdrawn_donors(spark, one_donor):
    candidates_df = materialise(queries.move_candidates(spark, one_donor))
    with pytest.raises(moves.InfeasiblePlanError, match="'overdrawn_donors': 1"):
        moves.validate_plan(candidates_df, candidates_df)


@pytest.mark.parametrize("min_value", [0, 150, 400])
def test_plan_matches_greedy_reference_when_product_spans_arrow_batches(
    spark, min_value
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    offers = generate_random_offers(min_value)
    plan_df = moves.plan(
        materialise(session.createDataFrame(offers)),
        Thresholds(min_move_value=min_value),
    )
    assert collect_by_key(
        plan_df, "barcode donor receiver", "move_qty value donor_left"
    ) == build_greedy_plan(offers, min_value)
