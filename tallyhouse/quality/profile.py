"""Column profiling to surface nulls, inconsistent spellings, skew and drift that checks miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    grouping,
    isnotnull,
    lit,
    max_by,
    min_by,
    month,
    struct,
    substring_index,
    when,
    year,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import integer_sum
from tallyhouse.functions.text import normalize_code

WHOLE_TABLE = "all"


def profile_columns(
    df: DataFrame, columns: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Compute exact statistics per column and `period`: each month of `timestamp_col`, and overall.

    Min, max and mode are returned as strings but use the column's native ordering, which also
    breaks ties. `normalized_values` counts distinct strings after stock code normalization.
    A single scan pre-aggregates values by month, so a hot value shuffles one row per task.
    """
    types = dict(df.dtypes)

    def cast_to_string(column: str) -> Column:
        text = col(column).cast("string")
        return (
            substring_index(text, ".", 1) if types[column] == "timestamp_ntz" else text
        )

    column_name = coalesce(*(when(grouping(column) == 0, column) for column in columns))
    month_label = format_string("%04d-%02d", year("month"), month("month"))
    value_counts_df = (
        df.withColumn("month", month_start(timestamp_col))
        .groupingSets([["month", column] for column in columns], "month", *columns)
        .agg(column_name.alias("column_name"), count("*").alias("rows"))
        .withColumn("period", explode(array(month_label, lit(WHOLE_TABLE))))
        .groupBy("period", "column_name", *columns)
        .agg(F.sum("rows").alias("rows"))
        .withColumn("value", coalesce(*map(cast_to_string, columns)))
    )

    # Each row populates only the column it profiles, so a struct of all columns sorts by that one.
    has_value = isnotnull("value")
    sort_key = when(has_value, struct(*columns))
    frequency_sort_key = when(has_value, struct(-col("rows"), *columns))
    is_text = col("column_name").isin(
        [column for column in columns if types[column] == "string"]
    )
    normalized_count = count_distinct(when(is_text, normalize_code("value")))
    return value_counts_df.groupBy("period", "column_name").agg(
        integer_sum("rows").alias("row_count"),
        integer_sum("rows", ~has_value).alias("null_rows"),
        count("value").alias("distinct_values"),
        when(is_text, normalized_count).alias("normalized_values"),
        min_by("value", sort_key).alias("min_value"),
        max_by("value", sort_key).alias("max_value"),
        min_by("value", frequency_sort_key).alias("top_value"),
        F.max(when(has_value, col("rows")).otherwise(0)).alias("top_rows"),
    )
