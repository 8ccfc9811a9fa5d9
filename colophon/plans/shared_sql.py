"""DuckDB CTEs and SQL fragments shared by multiple queries."""

TABLE_FIELDS = (
    "id, title, year, n_citation, doc_type, page_start, page_end, publisher, issue, volume,"
    ' "references", authors'
)
RECORD_FIELDS = (
    "id, authors, title, year, n_citation, doc_type, page_start, page_end, publisher, volume,"
    ' issue, doi, "references"'
)

MENTIONS = """mentions AS (
    SELECT *, author.id AS author_id, author.name AS name, author.org AS org
    FROM (SELECT id AS article_id, title, year, publisher, unnest(authors) AS author,
                 generate_subscripts(authors, 1)::INT AS author_position
          FROM articles))"""

COUNTS = f"""{MENTIONS}, counts AS (
    SELECT author_id AS id, count(*) AS n_articles
    FROM mentions WHERE author_id IS NOT NULL GROUP BY ALL),
leaders AS (SELECT * FROM counts WHERE n_articles = (SELECT max(n_articles) FROM counts))"""

MASTER = f"""{COUNTS}, master AS (
    SELECT author_id AS id, name, org, count(*) OVER (PARTITION BY author_id) AS n_articles
    FROM mentions WHERE author_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, org NULLS LAST) = 1)"""

AUTHORSHIP = """authorship AS (
    SELECT DISTINCT id AS article_id, author.id AS author_id
    FROM (SELECT id, unnest(authors) AS author FROM articles)
    WHERE id IS NOT NULL AND author.id IS NOT NULL)"""

COAUTHORS = f"""{AUTHORSHIP}, coauthors AS (
    SELECT DISTINCT x.author_id AS a, y.author_id AS b
    FROM authorship x JOIN authorship y USING (article_id) WHERE a <> b)"""

LINKS = """links AS (
    SELECT DISTINCT * FROM (SELECT id AS citing_id, unnest("references") AS cited_id FROM articles)
    WHERE citing_id <> cited_id)"""

FACTS = """facts AS (
    SELECT id AS article_id, min(year) AS year, max(n_citation) AS n_citation,
           min(nullif(publisher, '')) AS publisher
    FROM articles WHERE id IS NOT NULL GROUP BY ALL)"""

UPDATES = "updates AS (SELECT DISTINCT * FROM article_feed)"

LATEST = """latest AS (
    SELECT * FROM article_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)"""


def cleaned(expr: str) -> str:
    marker_pattern = r"#[^#\n\r\x{85}\x{2028}\x{2029}]*#"
    return f"""replace(replace(regexp_replace({expr}, '{marker_pattern}', '', 'g'), '\\', ''), '"', '?')"""


def trimmed(expr: str) -> str:
    return f"nullif(trim({cleaned(expr)}, ' '), '')"


def select_with_table_schema(relation: str) -> str:
    """Build a SELECT that converts a relation from the record schema to the table schema."""
    return f"""SELECT {TABLE_FIELDS} FROM (SELECT * REPLACE (
        [CASE WHEN a IS NOT NULL THEN {{id: a.id, org: a.org, name: a.name}} END
         FOR a IN authors] AS authors) FROM {relation})"""


def select_with_zero_defaults(relation: str) -> str:
    """Build a SELECT that fills null numeric fields with 0 in a relation with the record schema."""
    return f"""SELECT {RECORD_FIELDS} FROM (SELECT * REPLACE (
        coalesce(id, 0) AS id, coalesce(year, 0) AS year, coalesce(n_citation, 0) AS n_citation,
        [CASE WHEN a IS NOT NULL THEN {{id: coalesce(a.id, 0), name: a.name, org: a.org}} END
         FOR a IN authors] AS authors) FROM {relation})"""


def as_integer(json_expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that casts a JSON integer to ``sql_type``; other types and overflow yield null."""
    return (
        f"CASE WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast(({json_expr})::VARCHAR AS {sql_type}) END"
    )


def as_text(json_expr: str) -> str:
    """Build SQL that extracts a JSON string; other types and empty strings yield null."""
    return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN nullif(({json_expr})->>'$', '') END"


def _is_null_or(json_expr: str, condition: str) -> str:
    return f"(coalesce(json_type({json_expr}), 'NULL') = 'NULL' OR {condition})"


def _is_integer(json_expr: str, sql_type: str = "BIGINT") -> str:
    return _is_null_or(json_expr, f"{as_integer(json_expr, sql_type)} IS NOT NULL")


def _is_list(json_expr: str, element_condition: str) -> str:
    invalid_elements = (
        f"[1 FOR e IN json_extract({json_expr}, '$[*]') IF NOT {element_condition}]"
    )
    return _is_null_or(
        json_expr, f"json_type({json_expr}) = 'ARRAY' AND len({invalid_elements}) = 0"
    )


_IS_AUTHOR = _is_null_or("e", "json_type(e) = 'OBJECT' AND " + _is_integer("e->'id'"))

# The predicate and projection below expect a JSON column named doc.
IS_RECORD = " AND ".join(
    [
        "coalesce(json_type(doc) = 'OBJECT', false)",
        _is_integer("doc->'id'"),
        _is_integer("doc->'year'", "INT"),
        _is_integer("doc->'n_citation'", "INT"),
        _is_list("doc->'references'", _is_integer("e")),
        _is_list("doc->'authors'", _IS_AUTHOR),
    ]
)
PARSED = """unnest(json_transform(doc, '{
    "id": "BIGINT", "authors": [{"id": "BIGINT", "name": "VARCHAR", "org": "VARCHAR"}],
    "title": "VARCHAR", "year": "INT", "n_citation": "INT", "doc_type": "VARCHAR",
    "page_start": "VARCHAR", "page_end": "VARCHAR", "publisher": "VARCHAR", "volume": "VARCHAR",
    "issue": "VARCHAR", "doi": "VARCHAR", "references": ["BIGINT"]}'))"""


def parsed_lines(table: str, payload_expr: str) -> str:
    """Build the ``lines`` CTE (with doc, is_blank and is_record) and the parsed ``records`` CTE."""
    return rf"""lines AS (
    SELECT *, regexp_full_match(payload, '\s*') AS is_blank, {IS_RECORD} AS is_record
    FROM (SELECT *, {payload_expr} AS payload, try_cast(payload AS JSON) AS doc FROM {table})),
records AS (SELECT line_id, {PARSED} FROM lines WHERE is_record)"""


DUMP = parsed_lines("dump_lines", "ltrim(line_text, ',')")
RECORD_STORE = parsed_lines("record_lines", "line_text")
