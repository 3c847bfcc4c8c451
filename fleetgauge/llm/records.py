"""Store token ids as length-delimited binary records, with a separate index for random access.

A store contains ``shards/*.records`` and the Parquet table ``index``. Records use TFRecord framing,
with all numbers little-endian::

    length: uint64 | masked CRC-32C of length: uint32 | payload | masked CRC-32C of payload: uint32
    payload = doc_id: int64 | doc_id is null: uint8 | bytes per id, 2 or 4: uint8 | ids

The index stores ``shard``, ``file``, ``offset``, ``length``, ``doc_id`` and ``n_tokens`` for every record.
In shard order, documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of
the text. Every row produces a record; for null or empty text, the only token is the end-of-sequence id.

Each task attempt writes uniquely named files, and Spark commits the index. A lost executor can therefore
leave an orphaned shard, but readers never open it. Tasks access storage through ``pyarrow.fs``.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import (
    Columns,
    to_binary_array,
    byte_lengths,
    chunk_by_size,
    map_partitions,
    lengths_to_offsets,
)
from fleetgauge.llm.crc32c import masked_crc32c
from fleetgauge.llm.vocabularies import JsonTokenizer
from fleetgauge.storage.folders import Folder

SHARD_BYTES = 256 * 2**20

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_FRAME_BYTES = _HEADER_BYTES + _CHECKSUM.size
_CHUNK_BYTES = 4 * 2**20
_INDEX_SCHEMA = "shard bigint, file string, offset bigint, length bigint, doc_id bigint, n_tokens bigint"


class CorruptRecord(ValueError):
    """Raised when a shard is truncated or a checksum does not match."""


class TokenRecordStore:
    """Reads and writes sharded token records at a storage location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Tokenize each text, append ``eos_id`` and write the records. The index must not already exist.

        Texts are sorted before tokenization because range partitioning evaluates its input twice.
        """
        tokenizer = JsonTokenizer(tokenizer_path)
        id_dtype = np.dtype(
            "<u2" if max(tokenizer.id_count(), eos_id + 1) <= 2**16 else "<u4"
        )
        tokenizer_bc = self._spark.sparkContext.broadcast(tokenizer)
        shards_uri = self._folder.uri("shards")

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[list[bytes], list, np.ndarray]]:
            for batch in batches:
                for chunk in chunk_by_size(
                    byte_lengths(batch["text"]), min(_CHUNK_BYTES, shard_bytes)
                ):
                    doc_ids = batch["doc_id"][chunk].to_pylist()
                    id_lists = tokenizer_bc.value.encode(batch["text"][chunk])
                    ids = np.insert(
                        id_lists.values.to_numpy().astype(id_dtype),
                        id_lists.offsets.to_numpy()[1:],
                        eos_id,
                    )
                    token_counts = id_lists.value_lengths().to_numpy() + 1
                    yield frame_records(
                        _encode_payloads(doc_ids, ids, token_counts)
                    ), doc_ids, token_counts

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_system, root = fs.FileSystem.from_uri(shards_uri)
            file_system.create_dir(root)
            partition_id = TaskContext.get().partitionId()
            shard_counter = count()
            chunks = encode_chunks(batches)
            chunk = next(chunks, None)
            while chunk:
                shard_number = next(shard_counter)
                file_name = (
                    f"{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex}.records"
                )
                with file_system.open_output_stream(f"{root}/{file_name}") as shard:
                    while chunk and shard.tell() < shard_bytes:
                        records, doc_ids, token_counts = chunk
                        offsets = shard.tell() + lengths_to_offsets(
                            [len(record) for record in records]
                        )
                        shard.write(b"".join(records))
                        shard_columns = [partition_id << 32 | shard_number] * len(
                            records
                        ), [file_name] * len(records)
                        yield *shard_columns, offsets[:-1], np.diff(
                            offsets
                        ), doc_ids, token_counts
                        chunk = next(chunks, None)

        texts = corpus.texts(docs).select("ref.*", "text")
        sorted_texts = texts.repartitionByRange(
            "doc_id", "digest"
        ).sortWithinPartitions("doc_id", "digest")
        map_partitions(sorted_texts, write_shards, _INDEX_SCHEMA).write.parquet(
            self._folder / "index"
        )

    def index(self) -> DataFrame:
        """Read the index table, which has one row per record."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._folder / "index")

    def read(self, packed: bool = False) -> DataFrame:
        """Scan all shards and return ``doc_id``, ``start`` (the total token count of earlier records) and ``ids``.

        If ``packed``, ``ids`` is a binary column of little-endian 32-bit integers instead of an array.
        """
        shards_uri = self._folder.uri("shards")

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_system, root = fs.FileSystem.from_uri(shards_uri)
            for shard in (row for batch in batches for row in batch.to_pylist()):
                start = shard["start"]
                with file_system.open_input_stream(
                    f"{root}/{shard['file']}", buffer_size=2**20
                ) as stream:
                    for records in _chunk_records(
                        _iter_records(stream, shard["bytes"])
                    ):
                        doc_ids, ids = _decode_payloads(unframe_records(records))
                        offsets = ids.offsets.to_numpy().astype(np.int64)
                        if packed:
                            ids = to_binary_array(
                                ids.values.to_numpy().astype("<u4"), 4 * offsets
                            )
                        yield doc_ids, start + offsets[:-1], ids
                        start += offsets[-1]

        totals = F.sum("n_tokens").alias("tokens"), F.sum("length").alias("bytes")
        # The unpartitioned window is safe because it only processes one row per shard.
        start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shards = (
            self.index()
            .groupBy("shard", "file")
            .agg(*totals)
            .withColumn("start", start)
        )
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        schema = (
            f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
        )
        return map_partitions(shards.repartition(num_partitions), scan_shards, schema)

    def read_shuffled(self, seed: int) -> DataFrame:
        """Return ``doc_id`` and ``ids`` in a pseudorandom order determined by ``seed``. Only the index is shuffled."""
        return self.fetch(
            self.index().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "shard", "offset")
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Read ``doc_id`` and ``ids`` by offset for the given index entries, preserving their order."""
        shards_uri = self._folder.uri("shards")

        def read_at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_system, root = fs.FileSystem.from_uri(shards_uri)
            for batch in batches:
                for chunk in chunk_by_size(
                    batch["length"].to_numpy(), 8 * _CHUNK_BYTES
                ):
                    chunk_entries = batch[chunk].to_pandas()
                    records = [b""] * len(chunk_entries)
                    for file_name, file_entries in chunk_entries.sort_values(
                        "offset"
                    ).groupby("file"):
                        with file_system.open_input_file(
                            f"{root}/{file_name}"
                        ) as shard:
                            for entry in file_entries.itertuples():
                                records[entry.Index] = shard.read_at(
                                    entry.length, entry.offset
                                )
                    yield _decode_payloads(unframe_records(records))

        return map_partitions(
            entries.select("file", "offset", "length"),
            read_at_offsets,
            "doc_id bigint, ids array<int>",
        )


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload with a length prefix and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(
        lengths,
        masked_crc32c(lengths).tolist(),
        payloads,
        masked_crc32c(payloads).tolist(),
    )
    return [
        length + _CHECKSUM.pack(len_crc) + data + _CHECKSUM.pack(data_crc)
        for length, len_crc, data, data_crc in parts
    ]


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Extract the payloads from framed records. Raises ``CorruptRecord`` if any length or checksum is invalid."""
    payloads = [record[_HEADER_BYTES : -_CHECKSUM.size] for record in records]
    if frame_records(payloads) != records:
        raise CorruptRecord("a record's length or checksum is wrong")
    return payloads


def _iter_records(stream: pa.NativeFile, remaining_bytes: int) -> Iterator[bytes]:
    """Yield framed records from the stream until ``remaining_bytes`` have been consumed."""
    while remaining_bytes:
        length_prefix = stream.read(_LENGTH.size)
        length = int.from_bytes(length_prefix, "little") + _FRAME_BYTES
        if len(length_prefix) < _LENGTH.size or length > remaining_bytes:
            raise CorruptRecord("a shard ends inside a record")
        yield length_prefix + stream.read(length - _LENGTH.size)
        remaining_bytes -= length


def _chunk_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += len(record)
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _encode_payloads(
    doc_ids: list[int | None], ids: np.ndarray, token_counts: np.ndarray
) -> list[bytes]:
    return [
        _HEAD.pack(doc_id or 0, doc_id is None, ids.itemsize) + ids[start:end].tobytes()
        for doc_id, (start, end) in zip(
            doc_ids, pairwise(lengths_to_offsets(token_counts).tolist())
        )
    ]


def _decode_payloads(payloads: list[bytes]) -> tuple[list[int | None], pa.ListArray]:
    headers = [_HEAD.unpack_from(payload) for payload in payloads]
    ids = [
        np.frombuffer(payload, f"<u{header[2]}", offset=_HEAD.size)
        for payload, header in zip(payloads, headers)
    ]
    id_lists = pa.ListArray.from_arrays(
        lengths_to_offsets([len(arr) for arr in ids]),
        np.concatenate(ids).astype(np.int32),
    )
    return [None if is_null else doc_id for doc_id, is_null, _ in headers], id_lists
