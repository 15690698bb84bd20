"""Tests that run the corpus pipeline stages in sequence on a synthetic corpus with known edge cases."""

import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfwise.llm.corpus import DOCUMENT_COLUMNS
from shelfwise.llm.queries import load_piece_model
from tests.llm.corpora import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK, COPY, QUOTING, RECASED, NULL, EMPTY, REPEATED, LONG = (
    range(80),
    range(80, 90),
    *range(90, 97),
)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(14)

    def generate_article():
        return "\n".join(
            generate_text(rng, rng.randint(20, 60)).capitalize() for _ in range(4)
        )

    texts = {doc_id: generate_article() for doc_id in [*CLEAN, REPEATED, None]}
    texts |= {doc_id: generate_article().replace(" ", " ### ") for doc_id in JUNK}
    texts |= {
        COPY: texts[1],
        QUOTING: f"{generate_article()}\n{texts[2]}",
        RECASED: texts[3].lower(),
        NULL: None,
        EMPTY: "",
        LONG: "\n".join(generate_article() for _ in range(30)),
    }
    sources = ["web", "books", None]
    rows = [
        (i, text, None, sources[(i or 0) % 3], len(text) if text else None)
        for i, text in texts.items()
    ]
    return rows + [row for row in rows if row[0] == REPEATED]


def write_corpus(spark, corpus_dir, documents):
    table(spark, documents, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = table(spark, [(doc_id, 1) for doc_id in CLEAN], "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def data_dir(spark, documents, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents)


@pytest.fixture(scope="module")
def after(spark, documents, data_dir):
    """Return the output rows by stage name. Conflicting columns are added to each stage's input."""
    rows, stage_outputs = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = rows = stage(
            spark, table(spark, rows, SCHEMA), data_dir
        ).collect()
    return stage_outputs


def ids(rows):
    return Counter(row[0] for row in rows)


def test_intermediate_stages_return_document_columns(after):
    assert [tuple(rows[0].asDict()) for rows in after.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4


def test_quality_stage_drops_junk_null_and_empty_texts(documents, after):
    assert ids(documents) - ids(after["quality"]) == Counter([*JUNK, NULL, EMPTY])


def test_line_dedup_removes_duplicate_lines_and_updates_n_chars(documents, after):
    assert ids(after["quality"]) - ids(after["line_dedup"]) == {COPY: 1}
    [shortened] = set(after["line_dedup"]) - set(documents)
    assert (shortened.doc_id, shortened.text.count("\n"), shortened.n_chars) == (
        QUOTING,
        3,
        len(shortened.text),
    )


def test_simhash_dedup_removes_near_and_exact_duplicates(after):
    assert ids(after["line_dedup"]) - ids(after["simhash_dedup"]) == {
        RECASED: 1,
        REPEATED: 1,
    }


def test_source_mixing_upsamples_whole_documents(after):
    assert set(after["source_mixing"]) <= set(after["simhash_dedup"])
    assert set(ids(after["source_mixing"]).values()) == {1, 2}


def test_sentencepiece_encodes_every_mixed_row(after):
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=load_piece_model().whole
    )
    decoded = Counter(
        (row.doc_id, processor.decode(row.ids)) for row in after["sentencepiece"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in after["source_mixing"])


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3]),
        ("simhash_dedup", [1, 3]),
        ("source_mixing", [3, 3, 3, None, None]),
        ("sentencepiece", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_output_column_conflicts(
    spark, data_dir, name, kept
):
    text = generate_text(random.Random(15), 20_000)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, text, None),
        (3, text, None),
        (None, text, "a"),
    ]
    docs = table(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        SCHEMA,
    )
    output_columns = (
        "score",
        "n_lines",
        "n_removed_lines",
        "fingerprint",
        "kept",
        "slot",
        "taken",
        "ids",
        "n_tokens",
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert ids(
        stage(
            spark, docs.withColumns(dict.fromkeys(output_columns, lit("x"))), data_dir
        ).collect()
    ) == Counter(kept)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
