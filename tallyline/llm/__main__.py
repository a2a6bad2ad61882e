"""Run a predefined corpus query: ``python -m tallyline.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tallyline.llm import queries
from tallyline.session import build_session
from tallyline.sinks.versioned_table import replace_table

QUERIES = {
    "near-duplicates": queries.near_duplicate_components,
    "exact-duplicates": queries.exact_duplicate_groups,
    "repeated-lines": queries.texts_without_repeated_lines,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_verdicts,
    "personal-data": queries.personal_data_spans,
    "licenses": queries.license_findings,
    "urls": queries.url_verdicts,
    "mixing": queries.mixture_draws,
    "packing": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query and write its result as a new version of the table at ``OUTPUT``."""
    query_help = "\n".join(
        f"{name:18} {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "python -m tallyline.llm",
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument("output", help="folder to write to")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.query, args.master)
    replace_table(QUERIES[args.query](spark, args.data_dir), args.output).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
