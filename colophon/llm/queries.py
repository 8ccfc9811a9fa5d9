"""Queries that run each operator with production settings on the full tables of a data directory.

The directory holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). The environment variable ``TOKENIZER_DIR`` points to the
tokenizer files, which only need to be readable on the machine that submits the job.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from colophon.llm.groups import store
from colophon.llm.labels import in_fold
from colophon.llm.line_dedup import dedup_lines
from colophon.llm.packing import pack_documents
from colophon.llm.pivot_search import PivotIndex, quantise
from colophon.llm.quality_classifier import QualityModel, with_features
from colophon.llm.quality_rules import BASE_RULES, apply_rules
from colophon.llm.secret_scan import (
    PATTERNS,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from colophon.llm.sentence_pieces import encode_pieces
from colophon.llm.simhash import simhash_components
from colophon.llm.substring_dedup import dedup_substrings
from colophon.llm.toxicity import ToxicityModel
from colophon.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def _load_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(column).alias("label"))


def _prediction_columns(held_out: Column, cut: float) -> list[Column | str]:
    predicted = (col("score") >= cut).cast("int").alias("predicted")
    return ["doc_id", held_out.alias("held_out"), "score", predicted]


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a one-third holdout."""
    held_out = in_fold(1, 3)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    features = store(with_features(documents).drop("text"), "quality-features")
    model = QualityModel.fit(
        features, _load_labels(spark, data_dir, "quality", held_out)
    )
    return model.score(features).select(*_prediction_columns(held_out, 0.5))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches.

    A pattern's span covers its whole match, so an assignment span includes the keyword.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    model = RandomnessModel.fit(generate_training_samples(documents))
    return scan_secrets(documents, model, whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages, with a 25% holdout."""
    held_out = in_fold(2, 4)
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.fit(
        documents, _load_labels(spark, data_dir, "toxic", held_out)
    )
    return model.score(documents).select(
        *_prediction_columns(held_out, 0.3), "passages"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    digest = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    components = simhash_components(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(documents, resolve_tokenizer_path(PIECE_MODEL))
    n_pieces = coalesce(array_size("ids"), lit(0)).cast("long").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "ids", "round_trip")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its failed rules, and whether it is kept."""
    evaluated = apply_rules(read(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = [base_failed.alias("base_failed"), "kept", "failed_rules"]
    return evaluated.select("doc_id", *count_columns, *result_columns)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    index = PivotIndex.build(quantise(read(spark, data_dir, "embeddings")))
    queries = index.rows.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return index.search(queries, k=10)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score::BIGINT AS score
FROM scored WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already appear in an earlier document."""
    deduplicated = dedup_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_chars = aggregate(
        "removed", lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )
    return deduplicated.select(
        "doc_id",
        size("removed").cast("long").alias("n_removed_spans"),
        n_chars.alias("n_removed_chars"),
        "removed",
        "text",
    )
