"""Product classification rules and the keyword lists they use."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    rlike,
)

from shelfwise.functions.text import (
    contains_all,
    contains_any,
    first_matching_label,
    prefix_pattern,
)

# Default labels for goods missing from the assortment matrix.
NO_CATEGORY = "Other (not in matrix)"
NO_BRAND = "(not in matrix)"

# Own-production goods are identified by a name prefix, which is also their category.
OWN_PRODUCTION = ("Deli", "Bakery", "Hot-Dog")
KITCHEN_GROUPS = ("Deli", "Bakery")

# Goods that are poured, cooked or handed out, so no stock is tracked under their sales barcode.
NON_PIECE_CATEGORIES = (
    "Machine drinks",
    "Ready meals",
    "Draught beer",
    "Packaging",
    "Disposables",
)
NON_PIECE_SUPPLIERS = ("Orvella Tap",)

# Categories that are meant to sell out every day.
DAILY_CATEGORIES = ("Bread",)

# Lowercase substrings of supplier and product names that identify internal-use goods.
TECHNICAL_SUPPLIERS = (("brewmat",), ("prime", "food"))
CONSUMABLES = (
    "bag",
    "film",
    "stretch",
    "label",
    "price tag",
    "tape",
    "tray",
    "container",
    "sleeve",
    "sack",
    "glove",
    "napkin",
)
MACHINE_SUPPLIES = (
    "coffee beans",
    "milk powder",
    "paper cup",
    "plastic cup",
    "cup lid",
    "stirrer",
)
HOT_DOG_MEATS = ("sausage", "wiener")
HOT_DOG_PACK = "1kg"
NOT_TECHNICAL = "none"


def own_production_group() -> Column:
    """Extract the own-production category from the `product_name` prefix, or null if there is none."""
    return nullif(
        regexp_extract("product_name", prefix_pattern(OWN_PRODUCTION), 1), lit("")
    )


def is_kitchen_product() -> Column:
    """Return true if `product_name` starts with a deli or bakery prefix."""
    return rlike("product_name", lit(prefix_pattern(KITCHEN_GROUPS)))


def is_piece_goods() -> Column:
    """Return true if the product is stocked by the piece, based on its `category` and `supplier`."""
    is_non_piece = col("category").isin(*NON_PIECE_CATEGORIES) | col("supplier").isin(
        *NON_PIECE_SUPPLIERS
    )
    return ~coalesce(is_non_piece, lit(False))


def technical_rule() -> Column:
    """Return the first internal-use rule that matches `product_name` or `supplier`, else `NOT_TECHNICAL`."""
    name = lower("product_name")
    supplier = lower("supplier")
    rules = {
        "supplier": reduce(
            operator.or_,
            (contains_all(supplier, keywords) for keywords in TECHNICAL_SUPPLIERS),
        ),
        "consumable": contains_any(name, CONSUMABLES),
        "machine": contains_any(name, MACHINE_SUPPLIES),
        "hot_dog": contains_any(name, HOT_DOG_MEATS) & name.contains(HOT_DOG_PACK),
    }
    return first_matching_label(rules, otherwise=NOT_TECHNICAL)
