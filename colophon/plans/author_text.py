"""Author names and affiliations: cleaning, conflicts and JSON profiles."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs import exports
from colophon.operators import profiles, spellings
from colophon.plans import shared_sql as sql
from colophon.sources.tables import read_articles, read_table
from colophon.workspace import scratch_path


def clean_author_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with its cleaned value."""
    return spellings.clean_field_values(read_articles(spark, data_dir), "name")


CLEAN_NAMES_SQL = f"""
WITH {sql.MENTIONS}
SELECT name, {sql.cleaned("name")} AS clean_name, count(*) AS n_mentions
FROM mentions GROUP BY ALL"""


def clean_author_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw affiliation with its cleaned value."""
    return spellings.clean_field_values(read_articles(spark, data_dir), "org")


CLEAN_ORGS_SQL = f"""
WITH {sql.MENTIONS}
SELECT org, {sql.cleaned("org")} AS clean_org, count(*) AS n_mentions FROM mentions GROUP BY ALL"""


def clean_author_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markers, backslashes and quotes from each distinct raw (id, name, org)."""
    return spellings.clean_authors(read_articles(spark, data_dir))


CLEAN_AUTHORS_SQL = f"""
WITH {sql.MENTIONS}
SELECT DISTINCT author_id AS id, name, org,
       {sql.cleaned("name")} AS clean_name, {sql.cleaned("org")} AS clean_org
FROM mentions WHERE author IS NOT NULL"""


def author_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting names or orgs, counting variants before and after cleaning."""
    return spellings.find_spelling_conflicts(read_articles(spark, data_dir))


SPELLING_CONFLICTS_SQL = f"""
WITH {sql.MENTIONS}, usual AS (
    SELECT author_id, {sql.cleaned("name")} AS usual_name FROM mentions WHERE name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, usual_name) = 1)
SELECT author_id AS id, count(DISTINCT name) AS n_names, count(DISTINCT org) AS n_orgs,
       count(DISTINCT {sql.cleaned("name")}) AS n_clean_names,
       count(DISTINCT {sql.cleaned("org")}) AS n_clean_orgs, usual_name
FROM mentions LEFT JOIN usual USING (author_id)
WHERE author_id IS NOT NULL GROUP BY ALL HAVING n_names > 1 OR n_orgs > 1"""


def shared_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple ids, whether different people or duplicates of one author."""
    return spellings.find_shared_names(read_articles(spark, data_dir))


SHARED_NAMES_SQL = rf"""
WITH {sql.MENTIONS}
SELECT trim(regexp_replace(lower({sql.cleaned("name")}), '[ \t\n\r\xA0]+', ' ', 'g'), ' ')
           AS name_key,
       count(DISTINCT author_id) AS n_ids, min(author_id) AS first_id, count(*) AS n_mentions
FROM mentions WHERE author_id IS NOT NULL AND name_key <> '' GROUP BY ALL HAVING n_ids > 1"""


def fill_missing_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in a mention's missing id when its name and org match exactly one author."""
    return spellings.recover_author_ids(read_articles(spark, data_dir))


RECOVERED_IDS_SQL = f"""
WITH {sql.MENTIONS}, keyed AS (
    SELECT *, {sql.trimmed("name")} AS name_key, {sql.trimmed("org")} AS org_key FROM mentions),
known AS (
    SELECT name_key, org_key, count(DISTINCT author_id) AS n, min(author_id) AS candidate
    FROM keyed GROUP BY ALL)
SELECT article_id, author_position, coalesce(n, 0) AS n_candidates,
       CASE WHEN n = 1 THEN candidate END AS author_id
FROM keyed LEFT JOIN known USING (name_key, org_key)
WHERE author IS NOT NULL AND keyed.author_id IS NULL"""


def _profile_sql(trailing_args: str) -> str:
    return f"""json_object('name', coalesce({sql.cleaned("name")}, 'null'),
        'org', coalesce({sql.cleaned("org")}, 'null'), 'numArticles', {trailing_args})::VARCHAR"""


def author_json_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON profile with an article count of 1 for every mention."""
    return profiles.build_mention_profiles(read_articles(spark, data_dir))


MENTION_PROFILES_SQL = f"""
WITH {sql.MENTIONS}
SELECT article_id, author_id, {_profile_sql("'1'")} AS profile
FROM mentions WHERE author IS NOT NULL"""


def author_json_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON profile per author, with the author's article count."""
    return exports.write_profiles(
        read_articles(spark, data_dir), scratch_path(spark, "profiles")
    )


AUTHOR_PROFILES_SQL = f"""
WITH {sql.MASTER}
SELECT id, n_articles, {_profile_sql("n_articles::VARCHAR, 'id', id::VARCHAR")} AS profile
FROM master"""


def author_json_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's stored profile, falling back to a new one with a count of zero.

    Stored profiles are returned unchanged, even if empty or malformed.
    """
    responses = read_table(spark, data_dir, "author_responses")
    return profiles.get_profiles_with_fallback(
        read_articles(spark, data_dir), responses
    )


PROFILES_WITH_FALLBACK_SQL = f"""
WITH {sql.MASTER}
SELECT id, response IS NOT NULL AS is_stored,
       coalesce(response, {_profile_sql("'0', 'id', id::VARCHAR")}) AS profile
FROM master LEFT JOIN author_responses ON id = author_id"""
