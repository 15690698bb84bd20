"""Tests for corpus queries on sample data, using reference SQL, reference implementations or held-out labels."""

from hashlib import sha256

import pytest
import sentencepiece

from shelfwise.llm import queries
from shelfwise.twins import build_sql_query
from tests.llm.brute_force import fingerprint, remove_duplicate_substrings
from tests.llm.corpora import create_corpus_database
from tests.results import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def texts(sample_data):
    return (
        create_corpus_database(sample_data / "sf0.001")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )


@pytest.mark.parametrize(
    "query", [queries.line_deduplicated_texts, queries.nearest_vectors]
)
def test_query_matches_reference_sql(spark, sample_data, query):
    result_df = query(spark, str(sample_data / "sf0.01"))
    expected = create_corpus_database(sample_data / "sf0.01").sql(
        build_sql_query(query.__name__)
    )
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_substring_removals(spark, sample_data, texts):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_duplicate_substrings(
            texts, 100
        )
    }
    result_df = queries.substring_removals(spark, str(sample_data / "sf0.001"))
    assert (
        collect_by_key(result_df, "doc_id", "n_bytes n_removed n_spans kept_sha256")
        == expected
    )


def test_piece_digests(spark, sample_data, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=queries.load_piece_model().whole
    )

    def compute_digests(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        )

    result_df = queries.piece_digests(spark, str(sample_data / "sf0.001"))
    expected = {
        doc_id: compute_digests(tokenizer.encode(text)) for doc_id, text in texts
    }
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens ids_sha256 decoded_sha256")
        == expected
    )


def test_fingerprints_are_sixteen_hex_digits(spark, sample_data, texts):
    result_df = queries.simhash_components(spark, str(sample_data / "sf0.001"))
    expected = {doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts}
    assert collect_by_key(result_df, "doc_id", "fingerprint") == expected


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold_per_class(
    spark, sample_data, query, label, least
):
    connection = create_corpus_database(sample_data / "sf0.1")
    connection.register("scores", query(spark, str(sample_data / "sf0.1")).toArrow())
    accuracy_sql = f"SELECT avg((predicted = {label})::INT) FROM scores JOIN labels USING (doc_id) WHERE held_out"
    [(class_a_accuracy,), (class_b_accuracy,)] = connection.sql(
        f"{accuracy_sql} GROUP BY {label}"
    ).fetchall()
    assert min(class_a_accuracy, class_b_accuracy) >= least
