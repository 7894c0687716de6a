"""Streaming sources for Parquet tables."""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import with_setting
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BatchingOptions:
    """Batch sizing and state partitioning options. These do not affect a stream's result."""

    bytes_per_batch: int = 1 << 30
    """Maximum total file size per batch. A larger file is read whole, in a batch of its own."""
    least_batches: int = 3
    """Approximate minimum number of batches, even for a small backlog."""
    state_partitions: int | None = None
    """Number of state store partitions, fixed on first run; defaults to the shuffle partitions."""


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str, bytes_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `landing_dir`, oldest file first."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(landing_dir)


def read_backlog_stream(
    warehouse: Warehouse, path: str, schema: str, options: BatchingOptions
) -> DataFrame:
    """Read an existing table as a stream.

    A directory is streamed in place. Spark cannot stream a single file or split one across batches,
    so a single-file table is first rewritten, once, as sequential files in the warehouse.
    """
    spark = warehouse.spark
    if not Folder(spark, path).is_folder():
        path = _ensure_batch_files(warehouse, path, schema, options.least_batches)
    target_bytes = (
        math.ceil(Folder(spark, path).size() / options.least_batches)
        or options.bytes_per_batch
    )
    if options.state_partitions:
        spark = with_setting(
            spark, "spark.sql.shuffle.partitions", options.state_partitions
        )
    return read_landing_stream(
        spark, path, schema, min(target_bytes, options.bytes_per_batch)
    )


def _ensure_batch_files(
    warehouse: Warehouse, path: str, schema: str, num_batches: int
) -> str:
    spark = warehouse.spark
    name = f"landing/{path.rsplit('/', 1)[-1]}"
    record = warehouse.record(name)
    if not record.read():
        df = spark.read.schema(schema).parquet(path)
        landing_dir = f"{name}/{uuid.uuid4().hex}"
        rows_per_file = math.ceil(
            df.count() / (num_batches * df.rdd.getNumPartitions())
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{warehouse.root}/{landing_dir}"
        )
        Folder(spark, f"{warehouse.root}/{landing_dir}").date_in_name_order()
        record.write({"folder": landing_dir})
    return f"{warehouse.root}/{record.read()['folder']}"
