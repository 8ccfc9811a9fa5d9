"""Test data builders and helpers for order-independent row comparisons."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from colophon.schemas import FEED_SCHEMA, TABLE_SCHEMA

FEED_START = datetime(2021, 3, 1, tzinfo=UTC)


def author(author_id, name=None, org=None) -> dict:
    return {"id": author_id, "name": name, "org": org}


def article(article_id, authors=None, **fields) -> dict:
    """Build an article row. Integers in ``authors`` become author structs with only the id set."""
    if authors is not None:
        authors = [
            author(entry) if isinstance(entry, int) else entry for entry in authors
        ]
    return {"id": article_id, "authors": authors, **fields}


def update(update_id, article_id, authors=None, minute=0, delay=0, **fields) -> dict:
    """Build a feed row changed ``minute`` minutes after ``FEED_START`` and received ``delay`` minutes later."""
    changed_at = FEED_START + timedelta(minutes=minute)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(minutes=delay),
    }
    return {
        "update_id": update_id,
        **timestamps,
        **article(article_id, authors, **fields),
    }


def catalog(spark, *articles: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(articles, to_arrow_schema(TABLE_SCHEMA))
    )


def make_feed_table(updates) -> pa.Table:
    return pa.Table.from_pylist(updates, to_arrow_schema(FEED_SCHEMA))


def feed(spark, *updates: dict) -> DataFrame:
    return spark.createDataFrame(make_feed_table(updates))


def load_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_files(folder: Path, **texts: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.json").write_bytes(text.encode())
    return str(folder)


def plain(value):
    """Convert rows, lists and structs to nested tuples, rounding floats to nine significant digits."""
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    return value


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
