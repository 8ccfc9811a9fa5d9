"""Input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from colophon.schemas import FEED_SCHEMA, TABLE_SCHEMA

SCHEMAS = {
    "articles": TABLE_SCHEMA,
    "article_feed": FEED_SCHEMA,
    "author_responses": "author_id bigint, response string",
    "author_pair_labels": "pair_id bigint, author_a bigint, author_b bigint, same_person int",
    "dump_lines": "line_id bigint, file_name string, line_text string",
    "dump_arrays": "file_id bigint, body string",
    "record_lines": "line_id bigint, line_text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job to read the Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article catalog."""
    return read_table(spark, data_dir, "articles")
