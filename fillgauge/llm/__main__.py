"""Apply one corpus operator to its table in a data folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fillgauge.llm import queries
from fillgauge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m fillgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in queries.QUERIES:
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
