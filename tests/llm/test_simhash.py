"""Tests for SimHash fingerprints and covering masks against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfwise.llm.simhash import (
    find_covering_links,
    build_covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from tests.llm.brute_force import fingerprint
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    generate_text,
    table,
)
from tests.results import values


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_differing_bits(radius):
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_splitting_skewed_buckets_preserves_connected_components(awkward_spark):
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(63) - 2**62 for _ in range(4)]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(62), rng.randint(2, 4)))
        )
    fingerprints = set(fingerprints)
    links_df = find_covering_links(
        table(awkward_spark, [(value,) for value in fingerprints], "fingerprint long"),
        3,
        part_size=3,
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert find_connected_components(fingerprints, links_df.collect()) == expected
    assert 10 < len(set(expected.values())) < 200


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(5)
    original = generate_text(rng, 500).split()
    near_duplicates = [
        " ".join(word for word in original if rng.random() > 0.01) for _ in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "ONE",
        "one",
        "one\xa0two",
        "Ä b",
        "ä B",
        "a\x0bb\x0cc",
        "a b c",
        "ha " * 50,
    ]
    texts = dict(enumerate([*near_duplicates, *edge_cases, generate_text(rng, 30_000)]))
    rows = [
        *texts.items(),
        (3, texts[3]),
        (None, "one"),
        (None, "a text without an id"),
    ]

    fingerprints = {text: fingerprint(text) for _, text in rows}
    roots = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()))
    )
    min_id_by_root = {
        roots[fingerprints[text]]: doc_id for doc_id, text in reversed(texts.items())
    }
    component_ids = [min_id_by_root.get(roots[fingerprints[text]]) for _, text in rows]
    expected = [
        (doc_id, fingerprints[text], min_id, min_id == doc_id)
        for (doc_id, text), min_id in zip(rows, component_ids)
    ]
    groups = values(
        group_by_simhash(table(spark, rows)), "doc_id fingerprint component_id kept"
    )
    assert Counter(
        (doc_id, value % 2**64, *rest) for doc_id, value, *rest in groups
    ) == Counter(expected)
    assert any(roots[value] != value for value in roots)


def test_keeps_one_row_per_group_and_preserves_extra_columns(spark):
    docs_df = table(
        spark,
        [
            (2, "the same words"),
            (2, "the same words"),
            (5, "The  same words"),
            (7, None),
            (8, ""),
        ],
    )
    assert values(
        drop_near_duplicates(docs_df), f"doc_id {CONFLICTING_COLUMN_NAMES[0]}"
    ) == [(2, "extra"), (7, "extra")]


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(table(spark, [])).collect() == []
