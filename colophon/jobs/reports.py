"""Answer the summary questions from stored articles or directly from a dump."""

from collections.abc import Callable, Mapping
from functools import cache, reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from colophon.operators import questions
from colophon.operators.authors import mention_counts
from colophon.operators.records import (
    bad_rows,
    classify_dump_lines,
    conform_to_schema,
    get_valid_records,
    materialize_classified_rows,
    extract_valid_ids,
    fill_missing_numbers,
)
from colophon.schemas import (
    ALL_IDS_SCHEMA,
    AUTHOR_IDS_SCHEMA,
    AUTHORS_SCHEMA,
    ID_SCHEMA,
    RECORD_SCHEMA,
    TABLE_SCHEMA,
)
from colophon.sources.dumps import delivery_digest, read_lines
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.stores import FORMATS, read_store, write_store
from colophon.workspace import checkpoint

MODES = ("api", "sql")

# Maps each question to its read schema, followed by one implementation per entry in MODES.
QUESTIONS = {
    "count_articles": (
        ID_SCHEMA,
        questions.count_articles_api,
        questions.count_articles_sql,
    ),
    "distinct_authors": (
        AUTHOR_IDS_SCHEMA,
        questions.distinct_authors_api,
        questions.distinct_authors_sql,
    ),
    "most_articles": (
        AUTHORS_SCHEMA,
        questions.most_articles_api,
        questions.most_articles_sql,
    ),
}


def ask(
    spark: SparkSession,
    store_path: str,
    question: str = "most_articles",
    store_format: str = "parquet",
    mode: str = "api",
    articles: DataFrame | None = None,
) -> DataFrame:
    """Answer one question from a store, reading only the fields that it needs.

    A caller with several questions can read the store once and pass its rows as ``articles``.
    """
    if question not in QUESTIONS:
        raise ValueError(
            f"Unknown question {question!r}; choose from {', '.join(QUESTIONS)}."
        )
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}.")
    schema, *implementations = QUESTIONS[question]
    if articles is None:
        articles = read_store(spark, store_path, store_format, schema)
    return implementations[MODES.index(mode)](articles)


def build_answer_matrix(
    spark: SparkSession, store_paths: Mapping[str, str]
) -> DataFrame:
    """Build a comparison table of the answers to every question, in both modes, for each store.

    ``store_paths`` maps each store format to its path.
    """
    answers = (
        _answer_all_questions(spark, path, store_format)
        for store_format, path in store_paths.items()
    )
    return reduce(DataFrame.union, answers)


def _answer_all_questions(
    spark: SparkSession, store_path: str, store_format: str
) -> DataFrame:
    """Answer every question in both modes with a single scan of the store.

    Ids and authors are persisted to executor disk until the answers are materialized. Only a JSON
    Lines store with corrupt lines is rescanned for each answer.
    """
    corrupt_record_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    schema = StructType([*ID_SCHEMA, *AUTHORS_SCHEMA]).add(corrupt_record_col, "string")
    articles = read_store(spark, store_path, store_format, schema)
    counts = mention_counts(articles)

    def answer_question(
        question: str, mode: str, cached_articles: DataFrame | None
    ) -> DataFrame:
        result = ask(spark, store_path, question, store_format, mode, cached_articles)
        author_id = col("id") if "id" in result.columns else lit(None).cast("bigint")
        return result.select(
            lit(question).alias("question"),
            lit(store_format).alias("format"),
            lit(mode).alias("mode"),
            author_id.alias("author_id"),
            col(result.columns[-1]).alias("answer"),
        )

    try:
        articles.persist(StorageLevel.DISK_ONLY)
        # Both modes find the top authors from these counts; Spark matches the cache by query plan.
        counts.persist(StorageLevel.DISK_ONLY)
        # The values Spark recovers from a corrupt line depend on the fields in the read schema.
        has_corrupt_records = (
            store_format == "json"
            and articles.dropna(subset=corrupt_record_col).count() > 0
        )
        cached_articles = None if has_corrupt_records else articles
        answers = (
            answer_question(*combination, cached_articles)
            for combination in product(QUESTIONS, MODES)
        )
        return checkpoint(reduce(DataFrame.union, answers))
    finally:
        counts.unpersist()
        articles.unpersist()


def report_on_corrupt_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Build a JSON Lines store's summary report, counting every non-blank line as an article."""
    return questions.build_summary_report(
        extract_valid_ids(read_lines(spark, store_path))
    )


def dump_to_report(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Load a dump into a Parquet and a JSON Lines store and return the summary report for each.

    The reports can differ because the JSON Lines store fills missing ids with 0. The stores and
    the quarantine are snapshot tables under ``output_path``; rerunning the same dump writes only
    the tables that were not completed. A dump with a new or modified file is reloaded in full.
    """
    label = f"dump_{delivery_digest(spark, dump_path)}"

    @cache
    def get_classified_lines() -> DataFrame:
        return materialize_classified_rows(
            classify_dump_lines(read_lines(spark, dump_path), RECORD_SCHEMA)
        )

    def load_table(
        name: str, store_format: str, transform: Callable[[DataFrame], DataFrame]
    ) -> str:
        table = SnapshotTable(spark, f"{output_path}/{name}")
        if table.current() is None or table.current().label != label:
            with table.drafting(label) as path:
                write_store(transform(get_classified_lines()), path, store_format)
        return table.current().path

    load_table("quarantine", "parquet", bad_rows)
    transforms = {
        "parquet": lambda lines: conform_to_schema(
            get_valid_records(lines), TABLE_SCHEMA
        ),
        "json": lambda lines: fill_missing_numbers(get_valid_records(lines)),
    }
    paths = {
        name: load_table(name, name, transform)
        for name, transform in transforms.items()
    }

    def build_report(store_format: str) -> DataFrame:
        stored = read_store(spark, paths[store_format], store_format, ALL_IDS_SCHEMA)
        return questions.build_summary_report(stored).select(
            lit(store_format).alias("store"), "*"
        )

    return reduce(DataFrame.union, map(build_report, FORMATS))
