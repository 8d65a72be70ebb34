"""Run a corpus operator on a folder of Parquet tables and save the result, replacing any previous output."""

import argparse
from collections.abc import Sequence

from wattloom.llm import queries
from wattloom.session import build_session
from wattloom.sources.saved_tables import SavedTable

_QUERIES = (
    queries.collapsed_conversations,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.mixed_sources,
    queries.exact_duplicates,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.archived_tokens,
    queries.embedding_clusters,
    queries.source_divergences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process's command-line arguments by default) and run the selected query."""
    parser = argparse.ArgumentParser(prog="wattloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "input_folder", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output_folder", help="the folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    table = SavedTable(spark, args.output_folder)
    result = table.replace(args.query(spark, args.input_folder))
    print(f"{result.count()} rows in {table.versions[-1].path}")
