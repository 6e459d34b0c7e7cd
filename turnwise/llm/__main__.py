"""Command-line entry point: run a predefined corpus query and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from turnwise.llm import queries
from turnwise.session import build_session

COMMANDS = (
    queries.scan_secrets,
    queries.find_benchmark_leaks,
    queries.classify_quality,
    queries.archive_pages,
    queries.classify_toxicity,
    queries.link_embeddings,
    queries.encode_documents,
    queries.count_tokens,
    queries.group_near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m turnwise.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
