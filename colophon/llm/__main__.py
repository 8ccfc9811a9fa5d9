"""Run one corpus query on a data folder: python -m colophon.llm QUERY FOLDER [--output PATH]."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from colophon.llm import queries
from colophon.session import build_session
from colophon.sources.stores import write_store


def main(argv: Sequence[str] | None = None) -> None:
    registry = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="colophon.llm", description=queries.__doc__)
    parser.add_argument("query", choices=registry)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="save the result as Parquet instead of previewing it"
    )
    args = parser.parse_args(argv)
    result = registry[args.query](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    )
    if args.output:
        write_store(result, args.output, mode="errorifexists")
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
