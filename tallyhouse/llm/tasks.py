"""Helpers for distributing texts to Python workers in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import bounded_slices, from_lists, run_offsets, to_lists
from tallyhouse.sources.files import TemporaryFolder
from tallyhouse.sources.scratch import get_scratch_root

BATCH_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
# Added to each row's text size so that empty rows also count toward the batch size limit.
_ROW_OVERHEAD_BYTES = 64
_NULL_ID_SORT_KEY = 2**63 - 1


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    _ship_once(spark.sparkContext, get_scratch_root(spark))


@cache
def _ship_once(context: SparkContext, shared: str) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(context, shared)
    name = f"{Path(folder.path).name}.zip"
    folder.publish(name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/{name}")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string, so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of about `BATCH_BYTES` each, without splitting any text.

    Arrow and NumPy use separate allocators, and workers are reused across stages. Unused memory
    from both is first released to the OS; otherwise the worker would retain both peaks at once.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return bounded_slices(estimate_row_bytes(texts), BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each batch of texts from `iter_batch_slices`."""
    ship_package(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `key` so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by `doc_id`, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY))


def partition_into_blocks(
    docs: DataFrame, block_bytes: int, *extra_columns: Column
) -> tuple[DataFrame, int]:
    """Hash-partition documents into numbered blocks of about `block_bytes`.

    Returns a DataFrame with `block`, `precedence`, `text` and `extra_columns`, and the number of
    blocks. Each block pre-aggregates its texts before the shuffle, and results are routed back by
    block id. All passes over the blocks within one query reuse a single shuffle of the texts.
    """
    ship_package(docs.sparkSession)
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    num_blocks = (docs.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block")
    return (
        docs.select(
            block_id, doc_sort_key().alias("precedence"), "text", *extra_columns
        ),
        num_blocks,
    )


def pack_by_key(
    key_column: str, key_values: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into lists, one row per key. This shuffles far faster than a row per value."""
    order = np.argsort(key_values, kind="stable")
    offsets = run_offsets(key_values[order])
    lists = {name: to_lists(values[order], offsets) for name, values in columns.items()}
    return pa.table(
        {key_column: key_values[order[offsets[:-1]]].astype(np.int64), **lists}
    )


def with_sender(table: pa.Table, block: pa.Table) -> pa.Table:
    """Add a `sender` column containing the id of the source `block`."""
    return table.append_column("sender", pa.repeat(block["block"][0], len(table)))


def flatten_list_columns(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten list columns into NumPy arrays.

    A scalar column must come after a list column in `columns`, and is repeated to align with it.
    """
    flattened = []
    for name in columns:
        if pa.types.is_list(table[name].type):
            values, offsets = from_lists(table[name])
        else:
            values = np.repeat(table[name].to_numpy(), np.diff(offsets))
        flattened.append(values)
    return flattened
