"""Turn raw documents into packed training sequences using the ``colophon.llm`` operators.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, recomputing ``n_chars`` where the text changes. The last stage returns token chunks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from colophon.llm.groups import store
from colophon.llm.line_dedup import dedup_lines
from colophon.llm.packing import pack_documents
from colophon.llm.quality_rules import drop_rejected
from colophon.llm.queries import BYTE_TOKENIZER, read, resolve_tokenizer_path
from colophon.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    redact_secrets,
)
from colophon.llm.simhash import drop_near_duplicates


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents that lose every line.

    Documents that had no lines to begin with are retained, as are duplicate rows.
    """
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    n_removed = col("n_removed_lines")
    filtered = deduplicated.filter((n_removed == 0) | (n_removed < col("n_lines")))
    updated_doc = col("document").withField("text", col("text")).alias("document")
    return _update_char_counts(filtered.select(updated_doc).select("document.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped."""
    return _update_char_counts(
        redact_secrets(docs, RandomnessModel.fit(generate_training_samples(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row (null text as empty) and pack its chunks into 1,024-token sequences."""
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and read back, so executor
    loss never causes an earlier stage to be recomputed.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
