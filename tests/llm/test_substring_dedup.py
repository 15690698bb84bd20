"""Tests for substring deduplication and induced suffix sorting against brute-force results."""

import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.induced_sorting import sort_suffixes
from shelfwise.llm.spill import Workspace
from shelfwise.llm.substring_dedup import (
    drop_repeated_substrings,
    mark_duplicate_windows,
)
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import generate_text, table

REPEATED_BYTES_STRATEGY = st.builds(
    lambda pattern, repeats: bytes(pattern) * repeats,
    st.lists(st.integers(0, 2)),
    st.integers(1, 4),
)


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(row.removed), bytes(row.kept))
        for row in df.collect()
    )


def corpus():
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(60)
    ]
    texts += [
        original,
        original,
        original[:700] + "é" + original[701:],
        original[500:599],
        original[500:600],
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "abc" * 500,
        "€" * 90,
        "x€" + "ü" * 60,
        "y¬" + "ü" * 60,
        "",
        None,
    ]
    texts += [generate_text(rng, 20_000) + passage]
    # A substring that spans two adjacent documents must not count as an earlier occurrence.
    spanning_text = generate_text(rng, 25)
    rows = list(
        enumerate(
            [
                *rng.sample(texts, len(texts)),
                spanning_text[:70],
                spanning_text[70:],
                spanning_text,
            ]
        )
    )
    return [*rows, *[(500, generate_text(rng, 80))] * 3, (None, rows[-1][1] + passage)]


@given(
    st.binary(max_size=80) | REPEATED_BYTES_STRATEGY,
    st.sampled_from([2, 300]),
    st.sampled_from([3, 1000]),
)
@settings(deadline=None, max_examples=150, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, block_size):
    suffix_index = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, Workspace(None, block=block_size)
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_index.suffixes.tolist() == expected
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert suffix_index.common[1:-1].tolist() == [
        min(length, max_lcp) for length in lcp_lengths
    ]


@given(REPEATED_BYTES_STRATEGY, st.randoms())
@settings(deadline=None, max_examples=50, database=None)
def test_keeps_first_occurrence_of_each_window_across_blocks(text, rng):
    workspace = Workspace(None, block=3)
    window_starts = [start for start in range(len(text) - 1) if rng.random() < 0.7]
    suffix_index = sort_suffixes(np.frombuffer(text, np.uint8), 2, workspace)
    is_duplicate = mark_duplicate_windows(
        suffix_index, np.isin(np.arange(len(text)), window_starts), 2, workspace
    )
    first_occurrences = {
        text[start : start + 2]: start for start in reversed(window_starts)
    }
    assert set(np.flatnonzero(is_duplicate)) == set(window_starts) - set(
        first_occurrences.values()
    )


def test_spilling_keeps_peak_memory_below_input_size(tmp_path):
    text = np.random.default_rng(0).integers(4, size=400_000, dtype=np.uint8)
    in_memory = sort_suffixes(text, 16, Workspace(None))
    tracemalloc.start()
    on_disk = sort_suffixes(
        text, 16, Workspace(str(tmp_path), resident_bytes=8192, block=2048)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert np.array_equal(on_disk.suffixes, in_memory.suffixes) and np.array_equal(
        on_disk.common, in_memory.common
    )
    assert list(tmp_path.iterdir()) == []


def test_spilling_without_spill_dir_raises():
    with pytest.raises(RuntimeError, match="spill_dir"):
        sort_suffixes(np.zeros(100, np.uint8), 4, Workspace(None, resident_bytes=10))


@pytest.mark.parametrize(
    "options",
    [
        {"length": 100},
        {"length": 12, "crowd": 16, "shard_bytes": 20_000, "resident_bytes": 4096},
    ],
    ids=["production", "crowded anchors and spilled shards"],
)
def test_removed_bytes_match_brute_force(spark, options):
    rows = corpus()
    assert collect_dedup_results(
        drop_repeated_substrings(table(spark, rows), **options)
    ) == remove_duplicate_substrings(rows, options["length"])


def test_texts_sharing_an_id_stay_separate_and_partial_utf8_is_replaced(awkward_spark):
    result_df = drop_repeated_substrings(
        table(awkward_spark, [(1, "sharedé"), (1, "sharedè")]), length=5
    )
    assert Counter(row.text[:6] for row in result_df.collect()) == {"shared": 1, "�": 1}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_substrings(table(spark, [])).collect() == []
