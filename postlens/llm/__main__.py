"""Run a corpus operator on a full table from a data directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlens.llm import queries
from postlens.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.formatted_chats,
    queries.token_shards,
    queries.contamination,
    queries.bpe_round_trip,
    queries.languages,
    queries.secrets,
    queries.web_archive_round_trip,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and show the result or write it to Parquet."""
    parser = ArgumentParser("postlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables", help="a folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--save",
            help="write the rows to this new Parquet folder instead of showing the first",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or build_session(), args.tables)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
