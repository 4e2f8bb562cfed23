"""List the built-in reports, or run one and write its result to a table.

Auxiliary outputs, such as quarantined records and dictionaries, are written to a subdirectory of
that table, and the subdirectory's path is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pannier import plans
from pannier.runtime.scratch import new_scratch_path
from pannier.runtime.session import build_session, enable_progress_logging
from pannier.sources.stored import StoredTable

Report = Callable[[SparkSession, str], DataFrame]


def find_reports() -> dict[str, Report]:
    """Return this package's public ``(spark, data_dir)`` functions by ``module.function`` name."""
    reports = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                reports[f"{module_info.name}.{name}"] = function
    return reports


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    reports = find_reports()
    parser = argparse.ArgumentParser(prog="pannier.plans", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every report and what it is for")
    run_parser = subparsers.add_parser("run", help="run one report")
    run_parser.add_argument(
        "report", choices=reports, metavar="report", help="a name from the list"
    )
    run_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    run_parser.add_argument(
        "--output", required=True, help="table that the rows replace"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, report in reports.items():
            print(f"{name}\n    {inspect.getdoc(report).splitlines()[0]}")
    else:
        enable_progress_logging()
        spark = spark or build_session()
        report, options = reports[args.report], {}
        if "folder" in inspect.signature(report).parameters:
            options["folder"] = new_scratch_path(spark, "files", within=args.output)
        StoredTable(spark, args.output).replace(report(spark, args.data_dir, **options))
        if options:
            print(f"files = {options['folder']}")


if __name__ == "__main__":
    main()
