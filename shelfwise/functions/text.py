"""Expressions for cleaning and matching manually entered text."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Every character with the Unicode White_Space property. Spark's built-in trim strips only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps letters used interchangeably in site names to their normalized form.
CHAR_REPLACEMENTS = {"і": "и", "ї": "и", "i": "и", "є": "е", "ґ": "г"}


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return nullif(trimmed(text), lit(""))


def has_text(text: Column | str) -> Column:
    """Return true if the trimmed text is non-empty; null for null input."""
    return trimmed(text) != ""


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the literal substrings."""
    pattern = "|".join(re.escape(substring) for substring in substrings)
    return text.rlike(pattern) if pattern else lit(False)


def prefix_pattern(prefixes: Iterable[str]) -> str:
    """Build a regex that captures any of the literal prefixes in group 1, ignoring leading whitespace."""
    return r"(?U)\A\s*(" + "|".join(map(re.escape, prefixes)) + ")"


def contains_all(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the text contains all of the literal substrings."""
    return reduce(operator.and_, map(text.contains, substrings))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def leading_words(text: Column | str, count: int) -> Column:
    """Return the first `count` lowercased tokens made up of digits and ASCII or Cyrillic letters."""
    words = regexp_extract_all(lower(text), lit(r"[0-9a-z\p{IsCyrillic}]+"), 0)
    return F.slice(words, 1, count)


def folded(text: Column | str) -> Column:
    """Normalize a name for matching, ignoring case, punctuation and look-alike letters."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    normalized = translate(
        lower(normalize_nfc(text)),
        "".join(CHAR_REPLACEMENTS),
        "".join(CHAR_REPLACEMENTS.values()),
    )
    return trim(regexp_replace(normalized, "[^a-zа-я0-9]+", " "))
