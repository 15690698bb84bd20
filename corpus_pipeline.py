"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last
return the `documents` schema. Extra columns are dropped regardless of name. Texts are never
truncated, all columns are nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfwise.llm.corpus import DOCUMENT_COLUMNS, read_table
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.mixing import apply_mix
from shelfwise.llm.pieces import encode_pieces
from shelfwise.llm.quality import score_quality
from shelfwise.llm.queries import (
    QUALITY_THRESHOLD,
    load_piece_model,
    train_quality_model,
    plan_standard_mix,
)
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.sources.folders import Folder, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier trained on `sf_dir`.

    Null texts and texts with no words are also dropped. Duplicate rows are all kept or all dropped.
    """
    scored = score_quality(docs, train_quality_model(spark, sf_dir))
    return scored.filter(col("score") >= QUALITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left with no lines.

    Null and blank texts are kept. Duplicate rows count as one document, and a null doc_id sorts last.
    """
    cleaned = drop_repeated_lines(docs).filter(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance up to 3).

    Null and blank texts form one cluster. A null doc_id sorts last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document as many times as the standard mix samples it, in schedule order.

    Null and blank texts are never sampled. A null source is its own source, and duplicate rows count separately.
    """
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan_standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, replacing it with token `ids`, their byte `offsets` and `n_tokens`.

    All rows are kept; null and empty texts produce no ids.
    """
    encoded = encode_pieces(docs.select(*DOCUMENT_COLUMNS), load_piece_model())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared folder and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = Folder.scratch(spark, name) / "documents"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output.path)
        docs = spark.read.parquet(output.path)
    return docs
