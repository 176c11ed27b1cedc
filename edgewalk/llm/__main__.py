"""Generate a corpus report: ``python -m edgewalk.llm REPORT TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from edgewalk.llm import queries
from edgewalk.session import get_session

REPORTS = {
    "top-matches": queries.top_inner_products,
    "secrets": queries.secret_report,
    "near-duplicates": queries.near_duplicate_groups,
    "contamination": queries.contamination_report,
    "quality": queries.quality_grades,
    "licenses": queries.license_report,
    "page-texts": queries.page_texts,
    "personal-data": queries.pii_report,
    "fluency": queries.fluency_scores,
    "tokens": queries.token_digests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="edgewalk.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True)
    for name, report_fn in REPORTS.items():
        subparser = subparsers.add_parser(name, help=report_fn.__doc__)
        subparser.add_argument("tables", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    REPORTS[args.report](get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
