"""Article stores: unpartitioned directories of Parquet or JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.functions.strict_json import STRICT_OPTIONS

FORMATS = ("parquet", "json")

_READ_OPTIONS = {"parquet": {}, "json": STRICT_OPTIONS}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "ignoreNullFields": "true"},
}


def _validate_format(store_format: str) -> str:
    if store_format not in FORMATS:
        raise ValueError(
            f"Unknown format {store_format!r}; choose from {', '.join(FORMATS)}."
        )
    return store_format


def read_store(
    spark: SparkSession,
    path: str,
    store_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet or JSON Lines store.

    With a ``schema``, only the declared fields are read, including nested ones, and fields missing
    from the files are null. Without one, Parquet uses its stored schema and JSON Lines requires an
    extra pass for schema inference.
    """
    reader = spark.read.format(_validate_format(store_format)).options(
        **_READ_OPTIONS[store_format]
    )
    return reader.load(path, schema=schema)


def write_store(
    df: DataFrame, path: str, store_format: str = "parquet", mode: str = "append"
) -> DataFrame:
    """Write ``df`` to a store and return the entire store, read back with the schema of ``df``.

    Appending leaves existing files untouched and does not deduplicate. JSON Lines output is UTF-8
    with one object per line and null fields omitted.
    """
    writer = df.write.format(_validate_format(store_format)).options(
        **_WRITE_OPTIONS[store_format]
    )
    writer.mode(mode).save(path)
    return read_store(df.sparkSession, path, store_format, df.schema)
