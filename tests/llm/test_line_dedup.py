"""Tests for line deduplication and its suffix array, compared with brute-force results."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix
from unittest import mock

import pytest

from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.prefix_doubling import suffix_array
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, sort_distinct_documents, table
from tests.results import collect_by_key

LONG_LINE = "a line that is long enough"
HANDCRAFTED_ROWS = [
    (1, "head\none\ntwo\nthree\ntail"),
    (2, "other\n  one \n\n \ntwo\r\nthree\nend\none\ntwo"),
    (3, "three\ntail"),
    (4, f"{LONG_LINE}\nfirst"),
    (5, f"\nsecond\n{LONG_LINE}"),
    (6, "head\none\ntwo\nthree\ntail"),
    (7, None),
    (8, ""),
    (9, " \n\n"),
    (10, "kept\nin both\nrows"),
    (10, "kept\nin both\nrows"),
    (11, "same id\nand same start\nbut then\nthis"),
    (11, "same id\nand same start\nbut then\nthat"),
    (12, "\n".join(["again"] * 6)),
    (None, "kept\nin both\nrows\nwithout an id"),
    (13, "\n".join([*(f"line {i}" for i in range(50_000)), "one", "two", "three"])),
]


def generate_random_rows():
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "x" * 20, "y" * 20]
    return [
        (100 + i, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for i in range(60)
    ]


def brute_force_line_dedup(rows, min_lines, long_line):
    documents = [
        (doc_id, text.split("\n")) for doc_id, text in sort_distinct_documents(rows)
    ]
    occurrences_by_run = defaultdict(list)
    for doc_id, lines in documents:
        for start, line in enumerate(lines):
            min_run_length = 1 if len(line) >= long_line else min_lines
            if start + min_run_length <= len(lines):
                occurrences_by_run[tuple(lines[start : start + min_run_length])].append(
                    (doc_id, start, lines[start:])
                )
    removed = set()
    for occurrences in occurrences_by_run.values():
        prefix_length = len(commonprefix([suffix for _, _, suffix in occurrences]))
        removed |= {
            (doc_id, start + offset)
            for doc_id, start, _ in occurrences[1:]
            for offset in range(prefix_length)
        }
    return {
        i: "\n".join(line for pos, line in enumerate(lines) if (i, pos) not in removed)
        for i, lines in documents
    }


@pytest.fixture(scope="module")
def rows(spark):
    return drop_repeated_lines(
        table(spark, HANDCRAFTED_ROWS + generate_random_rows()),
        min_lines=3,
        long_line=20,
    ).collect()


@pytest.fixture(scope="module")
def by_id(rows):
    return {row.doc_id: row for row in rows}


def test_line_dedup_matches_brute_force(rows):
    assert {
        row.doc_id: row.text for row in rows if (row.doc_id or 0) >= 100
    } == brute_force_line_dedup(generate_random_rows(), 3, 20)


def test_ignores_padding_and_blank_lines_and_keeps_short_runs(by_id):
    assert by_id[1].text == HANDCRAFTED_ROWS[0][1]
    assert (by_id[2].text, by_id[2].removed_runs) == ("other\nend\none\ntwo", [(1, 4)])
    assert by_id[3].text == "three\ntail"


def test_single_long_line_is_deduplicated(by_id):
    assert (by_id[4].text, by_id[5].text) == (f"{LONG_LINE}\nfirst", "\nsecond")


def test_duplicate_document_is_emptied_as_single_run(by_id):
    duplicate = by_id[6]
    assert (
        duplicate.text,
        duplicate.n_lines,
        duplicate.n_removed_lines,
        duplicate.removed_runs,
    ) == ("", 5, 5, [(0, 5)])


def test_overlapping_duplicates_keep_first_line(by_id):
    assert by_id[12].text == "again"


def test_null_and_blank_texts_are_unchanged(by_id):
    assert [(by_id[doc_id].text, by_id[doc_id].n_lines) for doc_id in (7, 8, 9)] == [
        (None, 0),
        ("", 0),
        (" \n\n", 0),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(rows, by_id):
    assert [row.n_removed_lines for row in rows if row.doc_id == 10] == [0, 0]
    assert Counter(row.n_removed_lines for row in rows if row.doc_id == 11) == {
        0: 1,
        3: 1,
    }
    assert by_id[None].text == "without an id"


def test_long_text_is_not_truncated(by_id):
    assert by_id[13].removed_runs == [(50_000, 50_003)]
    assert by_id[13].text.endswith("line 49999")


def test_conflicting_columns_are_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_identical_segments_are_deduplicated_before_suffix_sort(awkward_spark):
    duplicates = [
        (doc_id, f"own {doc_id}\none\ntwo\nthree") for doc_id in range(500, 0, -1)
    ]
    same_lines_reordered = (501, "three\ntwo\none")
    with mock.patch(
        "shelfwise.llm.line_dedup.suffix_array", wraps=suffix_array
    ) as suffix_array_spy:
        texts = collect_by_key(
            drop_repeated_lines(
                table(awkward_spark, [*duplicates, same_lines_reordered])
            ),
            "doc_id",
            "text",
        )
    assert suffix_array_spy.call_args.args[0].count() == 6
    assert texts == {doc_id: f"own {doc_id}" for doc_id, _ in duplicates} | dict(
        [duplicates[-1], same_lines_reordered]
    )


def test_suffix_array_is_sorted_with_correct_lcp_values(awkward_spark):
    rng = random.Random(2)
    sequences = [
        [7] * 7,
        *(rng.choices(range(3), k=rng.randint(1, 8)) for _ in range(30)),
    ]
    # Add long common prefixes that diverge at every offset, so mismatches fall in each part of all three passes.
    sequences += [[7] * 40 + [1], [7] * 37 + [2, 7], [0, 1, 2] * 12]
    elements = [
        (seq_id, offset, symbol)
        for seq_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    symbols = [
        (seq_id, 100 * seq_id + offset, symbol) for seq_id, offset, symbol in elements
    ]
    result = suffix_array(
        table(awkward_spark, symbols, "sequence long, position long, symbol long")
    )

    ranks = collect_by_key(result.suffixes, "position", "rank")
    lcp_by_rank = collect_by_key(result.entries, "rank", "lcp")
    ranked = sorted(
        {
            (ranks[100 * seq_id + offset], tuple(sequences[seq_id][offset:]))
            for seq_id, offset, _ in elements
        }
    )
    suffixes = [suffix for _, suffix in ranked]
    assert suffixes == sorted(set(suffixes))
    assert lcp_by_rank == {
        rank: len(commonprefix([a, b])) for (rank, b), a in zip(ranked, [(), *suffixes])
    }
    assert len(lcp_by_rank) == len(suffixes)
