"""Read and write CSV files with a header so that strings round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting, with no whitespace trimming on read or write.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a null marker that never occurs, an unquoted empty field is null and a quoted one is "".
_UNUSED_NULL_MARKER = "￿"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to the directory `path`. Fails if it already exists."""
    df.write.options(header=True, **DIALECT).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(header=True, **DIALECT).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema. A header or type mismatch fails the job.

    `multiline` allows line breaks in fields, but stops Spark from splitting a file across tasks.
    """
    return spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_MARKER,
        **DIALECT,
    ).csv(path, schema=schema)
