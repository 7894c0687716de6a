"""Test data builders. Every row field has a default, so tests specify only the relevant ones."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.models.catalog import StarSchema
from tallyhouse.schemas import INPUT_SCHEMAS, LOOKUP, RAW_INVOICE, SHEET
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.sheets import union_sheets
from tallyhouse.sources.tables import Table

DEFAULT_LOOKUP_ROWS = [
    ("POST", "postage"),
    ("D", "adjustment"),
    ("BANK CHARGES", "fee"),
]


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_line(
    invoice="1",
    code="10001",
    quantity=1,
    price="1.00",
    when="2011-01-10 10:00",
    customer=7,
    country="Norvale",
    description="MUG",
    loaded=None,
) -> tuple:
    """Build a raw invoice line, by default loaded at 03:00 on the day after the sale."""
    when = to_datetime(when)
    loaded = to_datetime(loaded) or datetime(
        when.year, when.month, when.day, 3
    ) + timedelta(days=1)
    return (
        invoice,
        code,
        description,
        quantity,
        when,
        Decimal(price),
        customer,
        country,
        loaded,
    )


def make_sheet_row(
    invoice="1",
    code="10001",
    quantity=1,
    price=1.0,
    when="2011-01-10 10:00",
    customer=7,
    country="Norvale",
    description="MUG",
) -> tuple:
    return (
        invoice,
        code,
        description,
        quantity,
        to_datetime(when),
        price,
        customer,
        country,
    )


def make_raw_df(spark, lines) -> DataFrame:
    return create_literal_df(spark, lines, RAW_INVOICE)


def make_lookup_df(spark, lookup_rows=DEFAULT_LOOKUP_ROWS) -> DataFrame:
    return create_literal_df(spark, lookup_rows, LOOKUP)


def make_sheets_df(spark, rows) -> DataFrame:
    return union_sheets({"sheet": create_literal_df(spark, rows, SHEET)})


def make_star_schema(spark, lines, lookup_rows=DEFAULT_LOOKUP_ROWS) -> StarSchema:
    return StarSchema(make_raw_df(spark, lines), make_lookup_df(spark, lookup_rows))


def write_parquet(path: Path, rows, schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_data_files(table: Table) -> set[str]:
    return {urlparse(uri).path for uri in table.read().inputFiles()}


def collect_new_file_values(
    previous_files: set[str], table: Table, column: str
) -> list:
    """Return the sorted `column` values from the table's data files not in `previous_files`."""
    arrow_tables = (
        pq.ParquetFile(path).read([column])
        for path in get_data_files(table) - previous_files
    )
    return sorted(
        value
        for arrow_table in arrow_tables
        for value in arrow_table[column].to_pylist()
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_partitionings(column: str, plans: list[str]) -> list[str]:
    """Return the partitioning of each shuffle whose input includes `column`."""
    exchange_pattern = r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)"
    exchanges = re.findall(
        exchange_pattern, re.sub(r"#\d+L?", "", "\n".join(plans)), re.MULTILINE
    )
    return [
        partitioning
        for columns, partitioning in exchanges
        if column in re.findall(r"\w+", columns)
    ]
