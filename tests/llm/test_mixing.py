"""Tests for source mixing: per-source targets, the block schedule and document sampling."""

import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm.mixing import mix_sources, apply_mix
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, table
from tests.results import values

SCHEMA = "doc_id long, text string, source string"
BLOCK_WORDS = 10
# Sources in code point order: B, a, c, d, null. Their weights are 3, 1, 2, 3, 1 and they total 10,000 words.
SOURCE_SIZES = {"B": 500, "a": 6000, "c": 1500, "d": 0, None: 2000}
# With a 15,000-word budget, B, c and d hit the epoch cap immediately. The null source hits it
# after their excess is redistributed.
TARGET_SIZES = {"B": 1000, "a": 7000, "c": 3000, "d": 0, None: 4000}


def corpus():
    rng = random.Random(6)
    rows = [
        (0, None, "d"),
        (1, " \t", "a"),
        (2, "long " * 3000, "a"),
        *[(None, "no\xa0id here", "c")] * 2,
    ]
    for source, remaining_words in {"B": 500, "a": 3000, "c": 1496, None: 2000}.items():
        while remaining_words:
            n_words = min(rng.randint(1, 60), remaining_words)
            rows.append((len(rows), "\n".join(["word"] * n_words), source))
            remaining_words -= n_words
    return rows


def run_mix_sources(docs):
    return mix_sources(
        docs, (3, 1, 2), budget=1.5, max_epochs=2, block_words=BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, corpus(), SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return run_mix_sources(docs)


@pytest.fixture(scope="module")
def documents(mix):
    return mix.documents.collect()


@pytest.fixture(scope="module")
def schedule(mix):
    return sorted(mix.schedule.collect(), key=lambda row: row.slot)


def test_excess_from_capped_sources_is_redistributed_by_weight(documents):
    assert len(documents) == len(corpus())
    assert {row.source: row.source_size for row in documents} == SOURCE_SIZES
    assert {row.source: row.target for row in documents} == pytest.approx(TARGET_SIZES)


def test_sources_meet_targets_within_max_epochs(documents):
    assert {
        source: sum(row.taken for row in documents if row.source == source)
        for source in SOURCE_SIZES
    } == TARGET_SIZES
    assert all(row.size <= row.taken <= 2 * row.size for row in documents)


def test_each_slot_has_one_full_block_from_one_source(schedule):
    word_counts = Counter()
    for row in schedule:
        word_counts[row.slot, row.source] += row.words
    assert set(word_counts.values()) == {BLOCK_WORDS}
    assert len(word_counts) == len({row.slot for row in schedule}) == 1500


def test_document_segments_are_contiguous(schedule):
    next_offset = defaultdict(int)
    for row in schedule:
        assert row.first_word == next_offset[row.row, row.epoch]
        next_offset[row.row, row.epoch] += row.words


def test_every_schedule_prefix_approximates_target_proportions(schedule):
    slot_counts = Counter()
    for source in {row.slot: row.source for row in schedule}.values():
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - slot_counts.total() * target / 15_000) < 5
            for name, target in TARGET_SIZES.items()
        )


def test_mix_is_independent_of_partitioning_and_row_order(awkward_spark, mix):
    reordered_mix = run_mix_sources(table(awkward_spark, corpus()[::-1], SCHEMA))
    columns = "slot doc_id source epoch first_word words"
    assert values(reordered_mix.schedule, columns) == values(mix.schedule, columns)


def test_apply_mix_returns_whole_documents_in_slot_order(
    docs, mix, documents, schedule
):
    mixed = apply_mix(docs, mix).collect()
    repeat_counts = [
        (row.doc_id, (2 * row.taken + row.size) // (2 * row.size))
        for row in documents
        if row.size
    ]
    assert Counter(row.doc_id for row in mixed) == Counter(
        doc_id for doc_id, count in repeat_counts for _ in range(count)
    )
    assert {tuple(row[:3]) for row in mixed} <= set(corpus()) and mixed[0][
        CONFLICTING_COLUMN_NAMES[0]
    ] == "extra"
    first_slot = {row.doc_id: row.slot for row in reversed(schedule)}
    slots = [
        first_slot[doc_id] for doc_id in dict.fromkeys(row.doc_id for row in mixed)
    ]
    assert slots == sorted(slots)


def test_named_weights_exclude_unlisted_sources_even_if_budget_is_unmet(spark):
    docs = table(
        spark, [(1, "a b c", "x"), (2, "d e", None), (3, "f g h i", "unnamed")], SCHEMA
    )
    mix = mix_sources(docs, {"x": 1, None: 5})
    assert values(mix.documents, "doc_id target taken") == [
        (1, 3, 3),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_mix_sources(table(spark, [], SCHEMA)).documents.collect() == []
