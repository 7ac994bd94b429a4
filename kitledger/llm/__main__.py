"""Run a single corpus operator on a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kitledger.llm import queries
from kitledger.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and inspect.signature(function).return_annotation is DataFrame
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kitledger.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and its companions",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
