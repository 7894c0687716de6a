"""Run warehouse commands from a scheduler. Exits with status 1 if a data quality check fails."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql.functions import col

from tallyhouse.functions.dates import parse_day
from tallyhouse.jobs import JOBS, get_job_description, run_job
from tallyhouse.loading import raw
from tallyhouse.loading.lookup import load_lookup, read_seed_lookup
from tallyhouse.models.catalog import LOOKUP, MODELS, RAW
from tallyhouse.models.dimensions import STANDARD_CALENDAR
from tallyhouse.models.stored import register_views, read_stored_models
from tallyhouse.plans.build import build_warehouse, report_build_results
from tallyhouse.plans.refresh import refresh_and_publish
from tallyhouse.quality.checks import (
    evaluate_on_available_tables,
    get_failed_check_names,
    build_failing_rows_report,
    build_check_report,
)
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.quality.jobs import OFFENDING_ROWS
from tallyhouse.quality.suite import STANDARD_CHECKS
from tallyhouse.session import start_session
from tallyhouse.sources.sheets import read_sheet, union_sheets
from tallyhouse.sources.warehouse import Warehouse

# Maximum rows printed to the terminal. The full result is always stored.
_PREVIEW_ROWS = 100


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load sheets into the raw table, either as a full backfill or for a single day."""
    spark = warehouse.spark
    multiline = not args.one_line_rows
    sheets = union_sheets(
        {path: read_sheet(spark, path, multiline) for path in args.sheets}
    )
    raw.load(
        warehouse,
        sheets,
        _now(),
        everything=args.backfill,
        day=args.date,
        strict=args.strict,
    )
    return True


def _update_lookup(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Validate a CSV file of non-merchandise codes and, if valid, store it as the lookup table."""
    if args.file is None:
        warehouse.store(LOOKUP, read_seed_lookup(warehouse.spark))
        return True
    validation_report = load_lookup(warehouse, args.file, f"{_now():%Y%m%dT%H%M%S}")
    validation_report.show()
    return validation_report.first().passed


def _build(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Build and test the models from the raw and lookup tables."""
    inputs = warehouse.read(RAW), warehouse.read(LOOKUP)
    build_results = build_warehouse(
        warehouse, *inputs, rebuild=args.only, calendar=args.calendar
    )
    report_build_results(warehouse.spark, build_results).show(truncate=False)
    return all(result.is_usable for result in build_results)


def _refresh(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Incrementally refresh the marts from new loads, and publish if all checks pass."""
    check_results = refresh_and_publish(warehouse, warehouse.read(LOOKUP))
    report = warehouse.store(
        "test_results", build_check_report(warehouse.spark, check_results)
    )
    if failed_checks := get_failed_check_names(check_results):
        report.filter("not passed").show(len(failed_checks), truncate=False)
    return not failed_checks


def _test(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Run the standard checks on the stored models; store `test_results` and `offending_rows`."""
    spark = warehouse.spark
    models = read_stored_models(warehouse)
    check_results = evaluate_on_available_tables(STANDARD_CHECKS, models)
    report = warehouse.store("test_results", build_check_report(spark, check_results))
    failing_rows = warehouse.store(
        OFFENDING_ROWS, build_failing_rows_report(spark, check_results, models)
    )
    report.show(len(check_results), truncate=False)
    if failed_checks := get_failed_check_names(check_results):
        failing_rows.show(_PREVIEW_ROWS, truncate=False)
    return not failed_checks


def _check_freshness(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Show the age of the latest load. Stale data is a warning, not a failure."""
    check_freshness(warehouse.read(RAW), [_now()]).show()
    return True


def _drop(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Drop a table if it exists, and list its unused directories."""
    table = warehouse.table(args.table)
    table.drop_if_exists()
    print(*table.unused_folders(), sep="\n")
    return True


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a Spark SQL query over the stored models, and store the full result as `results/NAME`."""
    register_views(warehouse)
    df = warehouse.spark.sql(args.query)
    # Joins can produce duplicate column names, which stored tables do not allow.
    unique_names = (
        f"{n}_{i}" if n in df.columns[:i] else n for i, n in enumerate(df.columns)
    )
    result = warehouse.store(f"results/{args.name}", df.toDF(*unique_names))
    write_order = col("_metadata.file_name"), col("_metadata.row_index")
    result.orderBy(*write_order).show(_PREVIEW_ROWS, truncate=False)
    return True


def _run(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a built-in job on a directory of input tables, and store the result as `results/JOB`."""
    result = warehouse.store(
        f"results/{args.job}", run_job(args.job, args.tables, warehouse)
    )
    result.show(_PREVIEW_ROWS)
    return True


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "sheets", nargs="+", help="each sheet as Parquet or as a .csv file"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any row is bad"
    )
    load_parser.add_argument(
        "--one-line-rows",
        action="store_true",
        help="no CSV cell holds a line break, so that many tasks can share a large file",
    )
    mode_group = load_parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--backfill", action="store_true", help="replace the whole table"
    )
    mode_group.add_argument(
        "--date", type=parse_day, help="replace this day, written YYYY-MM-DD"
    )
    add_command("lookup", _update_lookup).add_argument(
        "file", nargs="?", help="default: the starter codes"
    )
    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--only",
        nargs="*",
        default=tuple(MODELS),
        metavar="MODEL",
        help="redo these, their dependents and what the last build left unfinished",
    )
    build_parser.add_argument(
        "--calendar",
        nargs=2,
        type=parse_day,
        default=STANDARD_CALENDAR,
        metavar=("FIRST", "LAST"),
        help="span of the date dimension",
    )
    add_command("refresh", _refresh)
    add_command("test", _test)
    add_command("freshness", _check_freshness)
    add_command("drop", _drop).add_argument("table")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--name", default="sql", help="the NAME to store the result under"
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    run_parser.add_argument("tables", help="folder of the input tables")
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    run_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {get_job_description(name)}" for name in JOBS
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig()
    return 0 if args.run(Warehouse(start_session(), args.warehouse), args) else 1
