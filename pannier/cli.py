"""The command line: mine text files and write the frequent itemsets as lines of text."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pannier.jobs.text_files import mine_text
from pannier.operators.thresholds import Threshold
from pannier.runtime.session import build_session, enable_progress_logging
from pannier.sources.text import PLAIN_FORMAT, TUPLE_FORMAT

#: Both methods run on the cluster. They differ in item type, output format and write mode.
METHODS = {
    "parallel": {"item_type": "integer", "layout": TUPLE_FORMAT, "replace": False},
    "sequential": {"item_type": "string", "layout": PLAIN_FORMAT, "replace": True},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``python -m pannier``."""
    parser = argparse.ArgumentParser(prog="pannier", description=__doc__)
    parser.add_argument(
        "method",
        choices=METHODS,
        help="parallel: integer items, '(pattern,support)' lines in a new folder; "
        "sequential: string items, 'pattern support' lines in a subfolder that is printed "
        "and supersedes the earlier output",
    )
    parser.add_argument(
        "threshold", type=share, help="share of the lines that must hold a pattern"
    )
    parser.add_argument(
        "input", help="file, folder or glob of text with one basket per line"
    )
    parser.add_argument("splitter", help="Java regex between the items of a line")
    parser.add_argument(
        "slices", type=int, help="least number of partitions for the input"
    )
    parser.add_argument(
        "groups", type=positive_integer, help="least number of mining tasks"
    )
    parser.add_argument(
        "print", help="exactly 'Yes' lists the patterns on standard output"
    )
    parser.add_argument(
        "--output", default="patterns", help="result folder (default: %(default)s)"
    )
    parser.add_argument(
        "--quarantine", help="set lines with an invalid id aside in this folder"
    )
    return parser


def share(text: str) -> float:
    """Parse a support fraction, which must be finite and non-negative."""
    return Threshold(float(text)).share


def positive_integer(text: str) -> int:
    """Parse an integer, raising ``ValueError`` if it is less than 1."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the mining job. Invalid arguments exit with status 2 before Spark starts."""
    args = build_parser().parse_args(argv)
    enable_progress_logging()
    report = mine_text(
        spark or build_session(),
        args.input,
        args.threshold,
        args.splitter,
        num_slices=args.slices,
        num_groups=args.groups,
        output=args.output,
        quarantine=args.quarantine,
        **METHODS[args.method],
    )
    print_patterns = args.print == "Yes"
    if print_patterns:
        for row in report.patterns.select("pattern", "support").toLocalIterator():
            print(*row)
    if print_patterns or args.method == "sequential":
        print(f"count = {report.n_patterns}")
    if report.folder != args.output:
        print(f"output = {report.folder}")
