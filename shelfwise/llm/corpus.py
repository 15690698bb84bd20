"""Shared helpers for the corpus operators: table loading, tokenisation and document keys.

`doc_id` may be null or duplicated, so documents are identified by `DOC_KEY`: the id, with nulls
sorting last, and a hash of the text, which breaks ties between different texts with the same id.
Rows with the same key are treated as one document and all get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64

from shelfwise.operators.sizes import estimate_size_in_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOC_KEY = ("key_id", "key_hash")
MAX_ID = 2**63 - 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Spark does not divide files into input splits smaller than this.
MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Add the `DOC_KEY` columns and nest the row in a `doc` struct to avoid collisions with intermediate columns."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("key_id"),
        xxhash64("text").alias("key_hash"),
        struct("*").alias("doc"),
    )


def unpack_documents(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `doc` struct and add the result columns, replacing existing columns of the same name."""
    doc = col("doc")
    for name, column in result_columns.items():
        doc = doc.withField(name, column)
    return rows.select(doc.alias("doc")).select("doc.*")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input files are too small to give every core a split."""
    spark = rows.sparkSession
    file_bytes = estimate_size_in_bytes(rows) / float(
        spark.conf.get("spark.sql.sources.fileCompressionFactor")
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if file_bytes < parallelism * MIN_SPLIT_BYTES
        else rows
    )


def sample_by_hash(
    rows: DataFrame, sample_size: int, *columns: str | Column
) -> DataFrame:
    """Sample up to `sample_size` rows with the lowest hash of `columns`, independent of partitioning.

    A pre-filter limits the total task output to about twice that many rows, regardless of the task count.
    """
    row_hash = xxhash64(lit("draw"), *columns)
    fraction = (2 * sample_size + 100) / max(rows.count(), 1)
    return (
        rows.filter(row_hash <= (2 * fraction - 1) * 2**63)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def sample_documents(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows of `labels` and join each to its `utf8` text on `doc_id`.

    Ids are sampled first, so only their texts are shuffled. If an id has several texts, the minimum is used.
    """
    sample = broadcast(
        sample_by_hash(
            labels.distinct(), sample_size, *labels.columns
        ).withColumnRenamed("doc_id", "chosen_id")
    )
    texts = docs.select("doc_id", text_bytes().alias("utf8")).join(
        sample, expr("doc_id <=> chosen_id")
    )
    return texts.groupBy(*labels.columns).agg(F.min("utf8").alias("utf8"))
