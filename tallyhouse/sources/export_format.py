"""Schema and strict line parser for the daily CSV exports.

Spark's CSV reader repairs stray quotes and parses numbers and dates leniently. Truncated or
malformed lines must be rejected instead, so fields are split and validated with regexes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    when,
)

from tallyhouse.schemas import SOURCE_HEADERS

HEADER_LINE = ",".join(SOURCE_HEADERS)
LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"


class Field(NamedTuple):
    name: str
    data_type: str = "string"
    pattern: str | None = None
    """Regex that the entire field must match. The first capture group is the value."""
    required: bool = True


EXPORT_SCHEMA = (
    Field("invoice_id"),
    Field("stock_code"),
    Field("description", required=False),
    Field("quantity", "bigint", r"(-?\d{1,18})"),
    Field(
        "invoice_date",
        "timestamp_ntz",
        r"((?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)",
    ),
    Field("unit_price", "decimal(10,2)", r"(-?\d{1,7}(?:\.\d{1,20})?)"),
    Field("customer_id", "bigint", r"(\d{1,18})(?:\.0)?", required=False),
    Field("country"),
)

# Matches one RFC 4180 field and its trailing comma, anchored to the end of the previous match.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null if it is empty."""
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), inner).otherwise(field)
    )


def _cast_field(field: Field, cell: Column) -> Column:
    if field.pattern is None:
        return cell
    return regexp_extract(cell, rf"\A{field.pattern}\z", 1).try_cast(field.data_type)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding `status` and eight typed columns that are null unless it is loaded.

    Empty lines and headers are skipped. Any other line that does not match the format is rejected.
    """
    text = col("line_text")
    fields = col("_fields")
    cells = {
        field: _unquote_field(get(fields, index))
        for index, field in enumerate(EXPORT_SCHEMA)
    }
    is_valid = (size(fields) == len(EXPORT_SCHEMA)) & (array_join(fields, ",") == text)
    for field, cell in cells.items():
        has_value = col(field.name).isNotNull()
        is_valid &= has_value if field.required else has_value | cell.isNull()
    status = (
        when(text.isin("", HEADER_LINE), SKIPPED)
        .when(is_valid, LOADED)
        .otherwise(REJECTED)
    )
    is_loaded = col("status") == LOADED
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(_NEXT_FIELD))
    return (
        lines_df.withColumn("_fields", raw_fields)
        .withColumns(
            {field.name: _cast_field(field, cell) for field, cell in cells.items()}
        )
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(
                when(is_loaded, col(field.name)).alias(field.name)
                for field in EXPORT_SCHEMA
            ),
        )
    )
