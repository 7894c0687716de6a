"""Readers for the source workbook's sheets, each saved as Parquet or CSV."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.schemas import SHEET
from tallyhouse.sources.csv_files import read_csv, read_header
from tallyhouse.sources.inputs import input_path

SHEET_NAMES = ("sheet_year_one", "sheet_year_two")
REQUIRED_CELLS = ("invoice", "stockcode", "quantity", "invoicedate", "price", "country")


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing any of the eight source columns."""


def _normalize_header(header: str) -> str:
    return header.lower().replace(" ", "_")


def read_sheet(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a sheet with its declared schema: `.csv` and `.csv.gz` as CSV, otherwise as Parquet.

    Headers may use the workbook spelling (`Customer ID`) or the column name (`customer_id`).
    They are validated first, because an explicit schema would fill a missing column with nulls.
    A CSV file is only splittable with `line_breaks=False`, which declares no multiline values.
    """
    is_csv = path.lower().endswith((".csv", ".csv.gz"))
    headers = read_header(spark, path) if is_csv else spark.read.parquet(path).columns
    columns = [_normalize_header(header) for header in headers]
    dtypes = {
        field.name: field.dataType.simpleString() for field in StructType.fromDDL(SHEET)
    }
    if missing := [name for name in dtypes if name not in columns]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    if is_csv:
        dtypes["customer_id"] = "string"
    schema = ", ".join(
        f"`{header}` {dtypes.get(name, 'string')}"
        for header, name in zip(headers, columns)
    )
    if not is_csv:
        return spark.read.schema(schema).parquet(path).toDF(*columns).select(*dtypes)
    df = read_csv(spark, path, schema, line_breaks).toDF(*columns).select(*dtypes)
    return df.withColumn("customer_id", _parse_customer_id())


def _parse_customer_id() -> Column:
    """Parse `customer_id` as a bigint. Accepts `7.0`, as nullable IDs often export as floats."""
    raw_id = col("customer_id")
    parsed_id = regexp_replace(raw_id, r"\.0\z", "").try_cast("bigint")
    parse_error = raise_error(concat(lit("not a customer id: "), raw_id))
    return coalesce(parsed_id, when(raw_id != "", parse_error))


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sheets without deduplicating, tagging each row with its `sheet_name`."""
    tagged_dfs = (df.withColumn("sheet_name", lit(name)) for name, df in sheets.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both sheets from the input directory."""
    return union_sheets(
        {name: read_sheet(spark, input_path(data_dir, name)) for name in SHEET_NAMES}
    )
