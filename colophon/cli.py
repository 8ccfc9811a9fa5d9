"""Load, check and analyse a publication catalog.

With just a store as its argument, the command finds the authors with the most articles.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from colophon import plans
from colophon.jobs import (
    deliveries,
    exports,
    history,
    ingest,
    maintenance,
    replay,
    reports,
)
from colophon.operators.questions import run_sql
from colophon.schemas import FEED_SCHEMA, TABLE_SCHEMA
from colophon.session import build_session
from colophon.sources.snapshots import resolve_current_path
from colophon.sources.stores import FORMATS, read_store, write_store
from colophon.streaming.articles import LatestArticles, UpdateArchive
from colophon.streaming.authors import CitationAlerts, Leaderboard, NewAuthors
from colophon.streaming.batched_load import BATCH_BYTES, load_in_batches
from colophon.streaming.feed import read_feed
from colophon.streaming.totals import CatalogTotals, HourlyProgress

_LOADERS = {
    "dump-to-parquet": ingest.dump_to_parquet,
    "dump-to-jsonl": ingest.dump_to_jsonl,
    "arrays-to-parquet": ingest.arrays_to_parquet,
}
_FEED_JOBS = {
    "archive": UpdateArchive,
    "latest": LatestArticles,
    "totals": CatalogTotals,
    "progress": HourlyProgress,
    "leaderboard": Leaderboard,
}
_FEED_JOBS_WITH_CATALOG = {"new-authors": NewAuthors, "alerts": CitationAlerts}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``colophon.plans`` that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module_info.name and parameters == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def _articles(
    spark: SparkSession, path: str, store_format: str = "parquet"
) -> DataFrame:
    return read_store(
        spark, resolve_current_path(spark, path), store_format, TABLE_SCHEMA
    )


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store_path = resolve_current_path(spark, args.store)
    return reports.ask(spark, store_path, args.question, args.format, args.mode)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql(_articles(spark, args.store, args.format), args.statement)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    mode = "overwrite" if args.overwrite else "append"
    return _LOADERS[args.route](
        spark, args.source, args.store, args.quarantine, mode, args.strict
    )


def _load_batched(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_in_batches(spark, args.dump, args.folder, args.batch_bytes)


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    replay.replay_quarantine(spark, args.quarantine, args.store, args.format)
    return replay.read_unrepaired_lines(spark, args.quarantine)


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return exports.split_store(spark, args.store, args.format, args.folder)


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return history.record_delivery(
        read_store(spark, args.delivery, schema=FEED_SCHEMA), args.table
    )


def _as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return history.articles_as_of(spark, args.table, datetime.fromisoformat(args.time))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reports.dump_to_report(spark, args.dump, args.folder)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintenance.validate(
        _articles(spark, args.store), args.table, args.quarantine
    )


def _primary_key(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    articles = _articles(spark, args.store)
    return maintenance.enforce_primary_key(articles, args.table, args.quarantine)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintenance.compact_by_year(
        _articles(spark, args.store), args.table, args.rows_per_file
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    updates = read_store(spark, args.delivery, schema=FEED_SCHEMA)
    return deliveries.upsert_articles(updates, args.table, args.quarantine)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job in _FEED_JOBS:
        job = _FEED_JOBS[args.job](spark, args.folder)
    elif args.catalog:
        job = _FEED_JOBS_WITH_CATALOG[args.job](
            spark, args.folder, _articles(spark, args.catalog)
        )
    else:
        raise SystemExit(f"The job {args.job} needs --catalog.")
    return job.catch_up(read_feed(spark, args.feed))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.query](spark, args.data_dir)


def _parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="colophon", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        usage: str, handler: Callable, summary: str, **choices
    ) -> argparse.ArgumentParser:
        name, *positionals = usage.split()
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for positional in positionals:
            subparser.add_argument(positional, choices=choices.get(positional))
        subparser.add_argument(
            "--output", help="save the result as Parquet instead of previewing it"
        )
        subparser.set_defaults(action=handler)
        return subparser

    ask_parser = add_command(
        "ask store", _ask, "answer a headline question from a store (the default)"
    )
    ask_parser.add_argument(
        "--question", choices=reports.QUESTIONS, default="most_articles"
    )
    ask_parser.add_argument("--format", choices=FORMATS, default="parquet")
    ask_parser.add_argument("--mode", choices=reports.MODES, default="api")

    views = "catalog_articles, catalog_mentions and catalog_author_ids"
    sql_parser = add_command("sql store statement", _sql, f"query the views {views}")
    sql_parser.add_argument("--format", choices=FORMATS, default="parquet")

    load_parser = add_command(
        "load route source store quarantine", _load, "load raw files", route=_LOADERS
    )
    load_parser.add_argument(
        "--overwrite", action="store_true", help="replace instead of append"
    )
    load_parser.add_argument("--strict", action="store_true", help="fail on bad input")

    batched_parser = add_command(
        "load-batched dump folder", _load_batched, "load in restartable batches"
    )
    batched_parser.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)

    replay_parser = add_command(
        "replay quarantine store", _replay, "load the lines that can be mended"
    )
    replay_parser.add_argument("--format", choices=FORMATS, default="json")

    split_parser = add_command(
        "split store folder", _split, "write a store's two author tables"
    )
    split_parser.add_argument("--format", choices=FORMATS, default="parquet")

    add_command(
        "history delivery table",
        _history,
        "add updates to the history of article versions",
    )
    add_command(
        "as-of table time",
        _as_of,
        "read a history's articles as they stood at an ISO time",
    )
    add_command(
        "report dump folder",
        _report,
        "load into both kinds of store and report on each",
    )
    add_command(
        "validate store table quarantine",
        _validate,
        "publish the rows with id and title",
    )
    add_command(
        "primary-key store table quarantine",
        _primary_key,
        "publish one row per article id",
    )
    add_command(
        "upsert delivery table quarantine",
        _upsert,
        "merge updates into a published table",
    )

    compact_parser = add_command(
        "compact store table", _compact, "publish large files grouped by year"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE
    )

    jobs = _FEED_JOBS | _FEED_JOBS_WITH_CATALOG
    stream_parser = add_command(
        "stream job feed folder", _stream, "catch up with the feed", job=jobs
    )
    stream_parser.add_argument(
        "--catalog", help="the loaded articles, for new-authors and alerts"
    )

    add_command(
        "run query data_dir",
        _run,
        "run a named query on a data folder",
        query=discover_queries(),
    )

    skip_default_command = not argv or argv[0] in (*subparsers.choices, "-h", "--help")
    return parser.parse_args(argv if skip_default_command else ["ask", *argv])


def main(argv: Sequence[str] | None = None) -> None:
    args = _parse_args(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("colophon").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        write_store(result, args.output, mode="errorifexists")
    else:
        result.show(truncate=60)
