"""Input table readers. Each table is a `<name>.parquet` file or directory under `data_dir`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import INPUT_SCHEMAS
from tallyhouse.session import with_setting

# Rows are roughly 20 times larger in memory than in Parquet.
_SORTABLE_SPLIT_BYTES = 16 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session whose input splits are small enough for a task to sort in memory."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _SORTABLE_SPLIT_BYTES)
    return with_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python workers to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
