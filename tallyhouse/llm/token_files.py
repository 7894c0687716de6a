"""Store token ids in compressed binary files that support random access.

Dataset directory layout:

    data/*.planes   Token ids of complete documents, in chunks of `chunk_ids` (a file's last chunk
                    may be smaller). Each chunk is transposed into bit or byte planes, least
                    significant first, and each plane is stored as one zstandard frame.
    index/          A `Table` with one row per file: its `ChunkLayout`, its `start` token offset in
                    the dataset, the byte offsets of its planes, and its document ids and lengths.

Executors write the data files directly, using unique names for each task attempt. Only files
listed in the index belong to the dataset, and the index is committed last, atomically. A lost
executor therefore cannot corrupt a dataset, and an interrupted job commits nothing and can be rerun.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, least, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import bounded_slices, lengths_to_offsets
from tallyhouse.llm.tasks import sanitize_utf8, ship_package
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokenizing import Encoder
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

_INDEX_SCHEMA = (
    "file string, start long, n_ids long, chunk_ids int, plane_bits int, planes int, "
    "plane_offsets array<long>, doc_ids array<long>, doc_lengths array<long>"
)
_READ_BATCH_TOKENS = 1 << 21
# The index is about 1% of the size of the source text.
_PARTS_PER_INDEX_FILE = 100
# Per-document index overhead, in token ids. Bounds the index row size for a file of empty texts.
_IDS_PER_ENTRY = 32


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk format: `chunk_ids` ids stored as `planes` planes of `plane_bits` (1 or 8) bits per id."""

    chunk_ids: int
    plane_bits: int
    planes: int

    def compress(self, ids: np.ndarray) -> Iterator[bytes]:
        """Split `ids` into chunks and yield one compressed frame per plane of each chunk."""
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        for start in range(0, len(ids), self.chunk_ids):
            chunk = ids[start : start + self.chunk_ids]
            for plane_idx in range(self.planes):
                plane = (chunk >> plane_idx * self.plane_bits).astype(np.uint8)
                yield compressor.compress(
                    np.packbits(plane & 1) if self.plane_bits == 1 else plane
                )

    def decompress(self, frames: Iterable[bytes], count: int) -> np.ndarray:
        """Decompress one chunk's frames into `count` token ids."""
        ids = np.zeros(count, "<u4")
        for plane_idx, frame in enumerate(frames):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            values = (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            )
            ids |= values.astype(np.uint32) << plane_idx * self.plane_bits
        return ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize each document, append `end_id`, and write a dataset sorted by `doc_id`.

    `path` must not contain a committed dataset, and all executors must be able to access it through
    pyarrow (shared disk, HDFS or an object store). Files roll over at about `file_ids` token ids.
    Texts are shuffled once to range-partition them by `doc_id`; token ids are never shuffled.

    A null or empty text is encoded as just `end_id`. Every row is written. Rows with the same
    `doc_id` are ordered by a hash of their text, null ids sort last, and other columns are ignored.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    spark = docs.sparkSession
    if _index(spark, path).exists():
        raise FileExistsError(f"{path} already holds a dataset")
    ship_package(spark)
    uri = Folder(spark, path).uri()
    encoder = Encoder(tokenizer_path)
    id_bits = max(encoder.greatest_id, end_id).bit_length()
    layout = ChunkLayout(chunk_ids, plane_bits, -(-id_bits // plane_bits))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    entry_schema = StructType.fromDDL(f"part int, {_INDEX_SCHEMA}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        doc_batches = broadcast_encoder.value.encode_documents(batches, end_id)
        for file_idx, first_batch in enumerate(doc_batches):
            name = f"data/{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.planes"
            entry = _write_file(
                uri, name, chain([first_batch], doc_batches), layout, file_ids
            )
            entry |= {"part": partition_id, "start": start}
            yield pa.RecordBatch.from_pylist([entry], to_arrow_schema(entry_schema))
            start += entry["n_ids"]

    # Break ties by hash so range partitioning can split duplicate ids without sampling full texts.
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    entries = materialize(
        docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
        .orderBy(*sort_keys)
        .mapInArrow(write_partition, entry_schema)
        .repartition(floor(col("part") / _PARTS_PER_INDEX_FILE))
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        entries.groupBy("part")
        .agg(F.sum("n_ids").alias("size"))
        .select(
            "part",
            coalesce(F.sum("size").over(preceding_window), lit(0)).alias("origin"),
        )
    )
    index = entries.join(partition_offsets, "part").withColumn(
        "start", col("origin") + col("start")
    )
    _index(spark, path).overwrite(index.drop("part", "origin"))


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap token positions `range(start, stop)`, by default all of them.

    Returns the columns `doc_id`, `start` (the document's token offset), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. Only the chunks containing these documents are read.
    Raises `MissingTableError` if the dataset was never committed.
    """
    ship_package(spark)
    uri = Folder(spark, path).uri()
    index = _index(spark, path).read()
    index = index.where((col("start") < stop) & (col("start") + col("n_ids") > start))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from _read_file(
                    uri, batch.slice(row_idx, 1).to_pylist()[0], start, stop
                )

    # Use one task per file, or fewer tasks if the files are small.
    (num_tasks,) = index.agg(
        least(F.count("*"), ceil(F.sum("n_ids") / _READ_BATCH_TOKENS))
    ).first()
    return index.repartition(max(num_tasks, 1)).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _index(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/index")


def _resolve_path(uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{uri.replace('s3a://', 's3://', 1)}/{name}")


def _write_file(
    uri: str,
    name: str,
    doc_batches: Iterator[pa.RecordBatch],
    layout: ChunkLayout,
    file_ids: int,
) -> dict:
    """Write batches of documents until the file is full, and return its index entry."""
    fs, path = _resolve_path(uri, name)
    fs.create_dir(path.rpartition("/")[0])
    doc_ids = []
    lengths = []
    plane_sizes = []
    n_ids = 0
    pending = np.empty(0, np.int32)
    with fs.open_output_stream(path) as file:
        for batch in doc_batches:
            doc_ids += batch["doc_id"].to_pylist()
            lengths += batch["ids"].value_lengths().to_pylist()
            n_ids += len(batch["ids"].values)
            pending = np.append(pending, batch["ids"].values.to_numpy())
            full_chunks, pending = np.split(
                pending, [len(pending) - len(pending) % layout.chunk_ids]
            )
            plane_sizes += [file.write(frame) for frame in layout.compress(full_chunks)]
            if n_ids + _IDS_PER_ENTRY * len(doc_ids) >= file_ids:
                break
        plane_sizes += [file.write(frame) for frame in layout.compress(pending)]
    return asdict(layout) | {
        "file": name,
        "n_ids": n_ids,
        "plane_offsets": lengths_to_offsets(np.array(plane_sizes)),
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
    }


def _read_file(
    uri: str, entry: dict, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(entry["doc_ids"], pa.int64())
    lengths = np.array(entry["doc_lengths"])
    offsets = lengths_to_offsets(lengths)
    doc_starts = entry["start"] + offsets[:-1]
    matching_rows = np.flatnonzero((doc_starts < stop) & (doc_starts + lengths > start))
    fs, path = _resolve_path(uri, entry["file"])
    with fs.open_input_file(path) as file:
        for batch_slice in bounded_slices(lengths[matching_rows], _READ_BATCH_TOKENS):
            rows = matching_rows[batch_slice]
            ids = _read_ids(file, entry, offsets[rows[0]], offsets[rows[-1] + 1])
            ids_by_doc = Texts(
                ids.view(np.uint8), 4 * lengths_to_offsets(lengths[rows])
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "start": doc_starts[rows],
                    "n_tokens": lengths[rows],
                    "ids": ids_by_doc.to_arrow(pa.binary()),
                }
            )


def _read_ids(file: pa.NativeFile, entry: dict, start: int, stop: int) -> np.ndarray:
    """Read a range of token ids from a file, using its index entry to locate the chunks."""
    layout = ChunkLayout(entry["chunk_ids"], entry["plane_bits"], entry["planes"])
    chunks = []
    for chunk_idx in range(
        start // layout.chunk_ids, (stop - 1) // layout.chunk_ids + 1
    ):
        offsets = entry["plane_offsets"][
            chunk_idx * layout.planes : (chunk_idx + 1) * layout.planes + 1
        ]
        compressed = file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[begin:end]
            for begin, end in pairwise(np.subtract(offsets, offsets[0]))
        )
        count = min(layout.chunk_ids, entry["n_ids"] - chunk_idx * layout.chunk_ids)
        chunks.append(layout.decompress(frames, count))
    return np.concatenate(chunks)[start % layout.chunk_ids :][: stop - start]
