"""Token ids of a corpus in compact binary files.

A file holds the ids of consecutive documents, cut into chunks of equally many. The 32-bit ids
of a chunk are transposed into four byte planes, each compressed on its own: the high bytes are
nearly constant, and the low ones no longer break their runs. An index at the end lists where
each chunk lies and how many ids each document has. A file, byte by byte:

    chunks, each: four Zstandard frames (lowest byte first), then a line break
    index: an Arrow stream with a row for each document (key, n_ids); its metadata has `part`,
        the number of the file, and `chunks`, a JSON list with [start, ids, bytes of each plane]
    length of the index (8 bytes, little endian), b"PLANES1", a line break

Spark's text writer stores the parts. It puts the bytes of a value down unchanged, followed by a
line break, on any file system, and a task that is run again leaves no second copy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.llm.arrow_text import slices
from citysense.llm.byte_tokens import token_memory
from citysense.operators.joins import broadcast_if_small

CHUNK = 1 << 16
#: UTF-8 bytes of text in one file, about.
FILE_BYTES = 32 << 20
MAGIC = b"PLANES1"


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The compressed byte planes of a chunk of ids, and the length of each."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    frames = [zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(plane)) for plane in planes]
    return b"".join(frames), [len(frame) for frame in frames]


def unpack(data: memoryview, count: int, lengths: list[int]) -> np.ndarray:
    planes, at = np.empty((count, 4), np.uint8), 0
    for i, length in enumerate(lengths):
        planes[:, i] = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[at:at + length]), np.uint8)
        at += length
    return planes.reshape(-1).view("<u4")


class _File:
    """Turns a stream of ids into the parts of one file."""

    def __init__(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0
        self.chunks: list[list[int]] = []
        self.index: list[pa.RecordBatch] = []

    def add(self, keys: pa.Array, ids: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        self.index.append(pa.record_batch([keys, pa.array(counts, pa.int64())], ["key", "n_ids"]))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= CHUNK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % CHUNK
            for start in range(0, whole, CHUNK):
                yield self.chunk(ids[start:start + CHUNK])
            self.waiting, self.held = [ids[whole:].copy()], len(ids) - whole

    def chunk(self, ids: np.ndarray) -> bytes:
        data, lengths = pack(ids)
        self.chunks.append([self.written, len(ids), *lengths])
        self.written += len(data) + 1
        return data

    def finish(self, part: int) -> Iterator[bytes]:
        if self.held:
            yield self.chunk(np.concatenate(self.waiting))
        table = pa.Table.from_batches(self.index).replace_schema_metadata({"part": str(part), "chunks": json.dumps(self.chunks)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        index = sink.getvalue().to_pybytes()
        yield index + len(index).to_bytes(8, "little") + MAGIC


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, put `end_id` after each, and write the ids to a new folder.

    Documents are stored in ascending order of their key, null first; those with one key follow
    each other by a hash of their text. Null texts count as empty. `tokenizer_json` is the content
    of a file of the tokenizers library with byte-level pieces; no other special ids are added."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, file = token_memory(tokenizer_json), _File()
        for batch in batches:
            for part in slices(batch):
                ids, counts = memory.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                for data in file.add(part.column("key"), ids, counts + 1):
                    yield pa.record_batch([pa.array([data], pa.binary())], ["value"])
        if file.index:
            for data in file.finish(TaskContext.get().partitionId()):
                yield pa.record_batch([pa.array([data], pa.binary())], ["value"])

    order = ["key", F.xxhash64("text").alias("mark"), F.monotonically_increasing_id().alias("tie")]
    spread = rows.select(*order, "text").repartitionByRange(1 + size // FILE_BYTES, "key", "mark", "tie").sortWithinPartitions("key", "mark", "tie")
    spread.select("key", "text").mapInArrow(packed, "value binary").select(F.col("value").cast("string")).write.text(folder)


def read_token_files(spark: SparkSession, folder: str, key_type: str = "long") -> DataFrame:
    """The documents of a folder: key; start, the ids before it in all files; n_ids; ids, as
    little-endian unsigned 32-bit integers in one binary value."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder).where("length > 0").select("content")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _documents(memoryview(content.as_buffer()))

    read = files.mapInArrow(unpacked, f"part int, key {key_type}, place long, n_ids long, ids binary")
    sizes = read.groupBy("part").agg(F.sum("n_ids").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return read.join(broadcast_if_small(starts), "part").select("key", (F.col("before") + F.col("place")).alias("start"), "n_ids", "ids")


def _documents(data: memoryview) -> Iterator[pa.RecordBatch]:
    """The documents of one file, about a chunk of ids at a time."""
    end = len(data) - 1 - len(MAGIC)
    if bytes(data[end:-1]) != MAGIC:
        raise ValueError("not a complete token file")
    length = int.from_bytes(data[end - 8:end], "little")
    table = pa.ipc.open_stream(pa.py_buffer(data[end - 8 - length:end - 8])).read_all()
    part, chunks = int(table.schema.metadata[b"part"]), json.loads(table.schema.metadata[b"chunks"])
    counts = table.column("n_ids").to_numpy()
    ends = np.cumsum(counts)
    first, held, base = 0, np.zeros(0, "<u4"), 0
    for start, count, *lengths in chunks:
        held = np.concatenate([held, unpack(data[start:start + sum(lengths)], count, lengths)])
        last = int(np.searchsorted(ends, base + len(held), side="right"))
        if last > first:
            size = int(ends[last - 1]) - base
            offsets = np.concatenate([[0], ends[first:last] - base]) * 4
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(held[:size].tobytes())])
            yield pa.record_batch([
                pa.array(np.full(last - first, part), pa.int32()), table.column("key")[first:last].combine_chunks(), pa.array(ends[first:last] - counts[first:last]),
                pa.array(counts[first:last]), ids.cast(pa.binary())], ["part", "key", "place", "n_ids", "ids"])
            held, base, first = held[size:], base + size, last
