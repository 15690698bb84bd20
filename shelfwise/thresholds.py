"""Business thresholds that can be configured per run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for stock transfers, shortage detection and market basket analysis.

    Attributes:
        min_move_value: Minimum value for a stock transfer to cover its handling cost.
        shortage_min_sold: Minimum units sold in 90 days for a stockout to count as a shortage.
        elsewhere_min_stock: Minimum units another store must hold to count as a source of stock.
        pair_min_receipts: Minimum receipts containing both products. Below this, lift is too noisy.
        link_min_lift: Minimum lift for two products to count as complements.
        subs_max_lift: Lift below which two products in the same category count as substitutes.
        shortlist_items: Number of best-selling items considered for the cross-selling shortlist.
        shortlist_pairs: Number of those items' most frequent pairs used as shortlist candidates.
        category_pair_min_receipts: Minimum shared receipts for a category pair to be published.
    """

    min_move_value: int = 150
    shortage_min_sold: int = 30
    elsewhere_min_stock: int = 3
    pair_min_receipts: int = 30
    link_min_lift: float = 2.0
    subs_max_lift: float = 1.0
    shortlist_items: int = 800
    shortlist_pairs: int = 4000
    category_pair_min_receipts: int = 300


DEFAULT_THRESHOLDS = Thresholds()
