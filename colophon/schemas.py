"""Article schema definitions.

The *table schema* is the layout of the Parquet catalog. The *record schema* is the layout of
JSON Lines stores and of the update feed: it adds ``doi`` and orders some fields differently, so
rows must always be converted by field name (see ``operators.records.conform_to_schema``).
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMA = build_struct(
    id=LongType(),
    title=StringType(),
    year=IntegerType(),
    n_citation=IntegerType(),
    doc_type=StringType(),
    page_start=StringType(),
    page_end=StringType(),
    publisher=StringType(),
    issue=StringType(),
    volume=StringType(),
    references=ArrayType(LongType()),
    authors=ArrayType(build_struct(id=LongType(), org=StringType(), name=StringType())),
)

RECORD_SCHEMA = build_struct(
    id=LongType(),
    authors=ArrayType(build_struct(id=LongType(), name=StringType(), org=StringType())),
    title=StringType(),
    year=IntegerType(),
    n_citation=IntegerType(),
    doc_type=StringType(),
    page_start=StringType(),
    page_end=StringType(),
    publisher=StringType(),
    volume=StringType(),
    issue=StringType(),
    doi=StringType(),
    references=ArrayType(LongType()),
)

TABLE_WITH_DOI_SCHEMA = StructType([*TABLE_SCHEMA, RECORD_SCHEMA["doi"]])

FEED_SCHEMA = StructType(
    build_struct(
        update_id=LongType(), changed_at=TimestampType(), received_at=TimestampType()
    ).fields
    + RECORD_SCHEMA.fields
)

# Pruned read schemas let a JSON scan skip unused fields instead of converting them.
ID_SCHEMA = StructType([TABLE_SCHEMA["id"]])
AUTHORS_SCHEMA = StructType([TABLE_SCHEMA["authors"]])
AUTHOR_IDS_SCHEMA = build_struct(authors=ArrayType(build_struct(id=LongType())))
ALL_IDS_SCHEMA = StructType(ID_SCHEMA.fields + AUTHOR_IDS_SCHEMA.fields)
