"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba ren tion al mi so ver ing ca de pol ur est no ly fi".split()
FUNCTION_WORDS = "the of and to in is that".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row added precedence text_hash id key line first least group_size serial a.b".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, duplicate IDs and rows, and empty, blank, Unicode and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, "one"),
        (5, "naïve 😀 ÉCOLE x y\x0bz\x00 中文\n﻿end \n"),
        (6, generate_text(60, 6)),
        (6, generate_text(60, 6)),
        (7, generate_text(70, 7)),
        (7, generate_text(80, 8)),
        (None, generate_text(70, 7)),
        (None, generate_text(55, 9)),
        (None, None),
        (-(2**63), generate_text(30, 10)),
        (8, generate_text(40_000, 11)),
    ]


def make_document_table(rows) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def documents(spark, rows) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(2)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, each filled with its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def are_conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def labels(spark, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
