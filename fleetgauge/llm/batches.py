"""Helpers for applying Python functions to text in Spark tasks, in Arrow batches of a few megabytes."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetgauge
from fleetgauge.storage.folders import Scratch

CHUNK_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. If loaded from a zip, ``--py-files`` has already shipped it."""
    package_dir = Path(fleetgauge.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch = Scratch(spark)
    spark.sparkContext.addPyFile(
        scratch.write_bytes(f"{scratch.name}.zip", zip_buffer.getvalue())
    )
    _contexts_with_library.add(spark.sparkContext)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the worker's per-task GC, as scanning them often takes longer than the task."""
    gc.collect()
    gc.freeze()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    distribute_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for columns in function(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # The worker process outlives the task, so release memory that later stages need.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches with about ``chunk_bytes`` of the ``text`` column. Longer texts are not split."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunk_by_size(byte_lengths(batch["text"]), chunk_bytes):
                yield function(batch[chunk])

    return map_partitions(rows, process_partition, schema)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``target_size``."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(items: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each item as a little-endian uint64, zero-padded past the end of the array."""
    padded = np.concatenate([items.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(items), "<u8", padded, strides=(items.itemsize,))
