"""Jobs that load a directory of input tables into the warehouse."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import parse_day
from tallyhouse.loading import exports, raw
from tallyhouse.loading.lookup import load_lookup, resolve_lookup_csv
from tallyhouse.loading.requests import replay_requests
from tallyhouse.loading.validation import rejected_rows, count_verdicts
from tallyhouse.models.catalog import LOOKUP, RAW, StarSchema
from tallyhouse.models.stored import preserve_raw_history
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.sheets import read_sheets
from tallyhouse.sources.warehouse import Warehouse

# The run time is passed in rather than read from the clock, so reruns are deterministic.
DEFAULT_RUN_TIME = datetime(2011, 12, 10, 6)
DEFAULT_DAY = date(2011, 3, 15)
LOOKUP_VERSIONS = (LOOKUP, "stock_code_draft")


def load_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw table with typed, timestamped rows from both sheets, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw.load(
        warehouse,
        read_sheets(spark, data_dir),
        run_time,
        everything=True,
        strict=strict,
    )
    return warehouse.read(RAW)


def load_one_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: str | date = DEFAULT_DAY,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload one day of the raw table from the sheets, and return the full table."""
    day = parse_day(day)
    sheets = read_sheets(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store_missing(StarSchema.over(spark, data_dir), RAW)
    raw.load(warehouse, sheets, run_time, day=day)
    return warehouse.read(RAW)


def load_request_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the queued load requests, and return a log of their changes to the raw table."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store_missing(StarSchema.over(spark, data_dir), RAW)
    requests = read_input(spark, data_dir, "load_requests")
    return replay_requests(warehouse, read_sheets(spark, data_dir), requests)


def load_validation_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sheet rows and return counts by verdict, without loading the raw table."""
    sheets = read_sheets(spark, data_dir)
    Warehouse(spark, warehouse_dir).store(
        raw.REJECTED_SHEET_ROWS, rejected_rows(sheets)
    )
    return count_verdicts(sheets)


def load_csv_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each export line exactly once, and return all loaded and rejected lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    preserve_raw_history(warehouse, data_dir)
    exports.load_exports(warehouse, read_input(spark, data_dir, "export_lines"))
    return exports.get_line_statuses(warehouse)


def load_stock_code_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the current lookup and then its draft from CSV, and return the validation results."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = [
        load_lookup(warehouse, resolve_lookup_csv(spark, data_dir, version), version)
        for version in LOOKUP_VERSIONS
    ]
    return reduce(DataFrame.unionByName, results)
