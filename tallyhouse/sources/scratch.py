"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


@cache
def _application_folder(context: SparkContext, root: str) -> str:
    return TemporaryFolder(context, root).path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the application or `passing_scratch` block ends."""
    folder = _scoped_scratch_dir.get() or _application_folder(
        spark.sparkContext, get_scratch_root(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    Intended for work that persists its results to tables, such as each micro-batch of a
    long-running stream.
    """
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    token = _scoped_scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that reads the copy.

    This truncates the lineage and survives executor loss. Unlike a cached or checkpointed
    DataFrame, the copy supports column pruning and has size statistics for join planning.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "step"))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch files."""
    path = scratch_path(spark, "step")
    with passing_scratch(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
