"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    element_at,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from shelfwise.llm.corpus import read_table
from shelfwise.llm.embedding_dedup import group_by_embedding
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.mixing import MixPlan, mix_sources
from shelfwise.llm.pieces import PieceModel, encode_pieces, load_model
from shelfwise.llm.quality import QualityModel, fit_quality, score_quality
from shelfwise.llm.simhash import group_by_simhash
from shelfwise.llm.substring_dedup import drop_repeated_substrings
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from shelfwise.llm.voronoi_search import nearest_by_inner_product

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def held_out() -> Column:
    """Flag the 25% holdout split, whose labels are excluded from classifier training. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return load_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on non-holdout positive labels, using the whole corpus as unlabelled data."""
    positive_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out() & (col("quality") == 1)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), positive_labels)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus counts of the removed lines and runs."""
    deduplicated = drop_repeated_lines(_read_texts(spark, data_dir))
    n_removed_runs = size("removed_runs").alias("n_removed_runs")
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed_lines", n_removed_runs
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that fall in previously seen 100-byte substrings, and hash the remaining bytes."""
    n_removed = col("n_bytes") - length("kept")
    return drop_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component, and whether it is kept."""
    return group_by_embedding(read_table(spark, data_dir, "embeddings"))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and the number of source bytes spanned."""
    return encode_pieces(
        _read_texts(spark, data_dir), load_piece_model(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1))
        .cast("long")
        .alias("n_spanned_bytes"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, its near-duplicate component, and whether it is kept."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_by_simhash(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vec_id divisible by 100, return the ten other vectors with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(vectors.filter("vec_id % 100 = 0"), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix selects from each document, with its source's size and target."""
    mix = plan_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    return _select_predictions(
        score_quality(
            _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
        ),
        QUALITY_THRESHOLD,
    )


QUERIES = (
    quality_scores,
    toxicity_scores,
    line_deduplicated_texts,
    substring_removals,
    simhash_components,
    embedding_components,
    nearest_vectors,
    source_mix,
    piece_digests,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )
