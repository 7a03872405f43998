"""Apply one corpus operator to the tables of a folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfsight.llm import queries
from shelfsight.session import build_session

OPERATORS = (
    queries.quality_rules,
    queries.line_dedup,
    queries.substring_dedup,
    queries.near_dedup,
    queries.secret_findings,
    queries.personal_data,
    queries.toxicity_scores,
    queries.curriculum_mix,
    queries.sequence_packing,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfsight.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for query in OPERATORS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of input tables, each called <name>.parquet",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(
        spark or build_session(f"shelfsight {args.query.__name__}"), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
