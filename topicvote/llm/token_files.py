"""Token ids of documents in seekable zstandard files.

A store is a folder with ``tokens/`` (the files) and ``index/`` (a Parquet table
with one row per file).  Files follow each other in ascending document id.

Each file is a sequence of independent zstandard frames that hold the ids of
whole documents as little-endian unsigned 32-bit integers, then a skippable
frame that lists the documents, then the public seekable format's seek table:
a skippable frame with each frame's compressed size, decompressed size and
checksum (the low 32 bits of XXH64).  Any zstandard tool can decompress a file,
and a reader that wants some documents decompresses only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of ids after which a frame is closed.  A longer document has its own frame.
FRAME_BYTES = 1 << 20
SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Stands for a missing document id.
NO_ID = -(1 << 63)
INDEX = "part int, file string, first_id long, last_id long, n_documents long, n_tokens long"


def _filesystem(uri: str):
    """The file system of a URI or absolute path, and the path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/")
                                  and not uri.startswith("file://") else uri)


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, sink):
        import zstandard

        self._sink, self._compressor = sink, zstandard.ZstdCompressor(level=3)
        self._frame: list[bytes] = []
        self._size = 0
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self._frame_of: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self._size and self._size + len(ids) > FRAME_BYTES:
            self._close_frame()
        self._frame.append(ids)
        self._size += len(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self._frame_of.append(len(self._frames))

    def _close_frame(self) -> None:
        import xxhash

        data = b"".join(self._frame)
        packed = self._compressor.compress(data)
        self._sink.write(packed)
        self._frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._frame, self._size = [], 0

    def close(self) -> None:
        import numpy as np

        if self._frame:
            self._close_frame()
        table = self._compressor.compress(b"".join((
            np.array(self.doc_ids, "<i8").tobytes(), np.array(self.lengths, "<u4").tobytes(),
            np.array(self._frame_of, "<u4").tobytes())))
        self._sink.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(table)) + table)
        entries = b"".join(struct.pack("<III", *f) for f in [*self._frames, (len(table) + 8, 0, 0)])
        footer = struct.pack("<IBI", len(self._frames) + 1, 0x80, SEEKABLE)
        self._sink.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(entries) + 9) + entries + footer)


class TokenFileReader:
    """Reads all or some documents of one file."""

    def __init__(self, source):
        import numpy as np
        import zstandard

        self._source, self._decompressor = source, zstandard.ZstdDecompressor()
        size = source.size()
        n, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        self._frames = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype("i8")
        self._starts = np.concatenate([[0], np.cumsum(self._frames[:, 0])])
        table = self._decompressor.decompress(self._at(int(self._starts[n - 1]) + 8, int(self._frames[-1, 0]) - 8))
        k = len(table) // 16
        self.doc_ids = np.frombuffer(table, "<i8", k)
        self.lengths = np.frombuffer(table, "<u4", k, 8 * k).astype("i8")
        self._frame_of = np.frombuffer(table, "<u4", k, 12 * k)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _at(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)

    def _frame(self, k: int) -> bytes:
        import xxhash

        data = self._decompressor.decompress(self._at(int(self._starts[k]), int(self._frames[k, 0])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._frames[k, 2]:
            raise ValueError(f"frame {k} is damaged: its checksum differs")
        return data

    def frames(self, wanted=None) -> Iterator[list[tuple[int | None, int, bytes]]]:
        """Per frame, (document id, ids before it in this file, its ids); only frames that hold a wanted id."""
        import numpy as np

        rows = np.arange(len(self.doc_ids)) if wanted is None \
            else np.flatnonzero(np.isin(self.doc_ids, np.fromiter(wanted, "i8")))
        for k in np.unique(self._frame_of[rows]):
            data, base = self._frame(int(k)), int(self.starts[np.searchsorted(self._frame_of, k)])
            out = []
            for r in rows[self._frame_of[rows] == k]:
                at = 4 * (int(self.starts[r]) - base)
                out.append((None if self.doc_ids[r] == NO_ID else int(self.doc_ids[r]), int(self.starts[r]),
                            data[at:at + 4 * int(self.lengths[r])]))
            yield out


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files and their index."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """One row per file, with ``start``: the ids in all files before it."""
        files = self.spark.read.schema(INDEX).parquet(f"{self.path}/index")
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))

    def documents(self, wanted: list[int] | None = None) -> DataFrame:
        """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of all or the wanted documents."""
        files = self.index()
        if wanted is not None:
            files = files.where(F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"),
                                         lambda d: d.between(F.col("first_id"), F.col("last_id"))))
        n_files = self.spark.read.schema(INDEX).parquet(f"{self.path}/index").count()
        spread = files.select("file", "start").repartition(max(1, n_files), "file")

        def read(batches):
            import pyarrow as pa

            for batch in batches:
                for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                    fs, path = _filesystem(file)
                    with fs.open_input_file(path) as source:
                        for rows in TokenFileReader(source).frames(wanted):
                            ids, starts, data = zip(*rows)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(ids, pa.int64()), pa.array([s + start for s in starts], pa.int64()),
                                 pa.array(data, pa.binary())], ["doc_id", "start", "ids"])

        return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def write(docs: DataFrame, ids: Column, path: str, id_col: str = "doc_id") -> TokenStore:
    """Write each document's ids (32-bit integers as binary) in ascending id order.

    Documents without an id come first; equal ids follow each other in any
    order.  A repeated task writes a new file, and the index names only those of
    the tasks that counted, so a lost executor leaves no wrong row.  An empty
    table gives a store without files.
    """
    spark = docs.sparkSession
    ordered = (docs.repartitionByRange(F.col(id_col).asc_nulls_first())
               .sortWithinPartitions(F.col(id_col).asc_nulls_first())
               .select(F.col(id_col).cast("long").alias("doc_id"), ids.alias("ids")))
    folder = f"{path}/tokens"

    def save(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        writer = None
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                if writer is None:
                    part = TaskContext.get().partitionId()
                    file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst"
                    fs, local = _filesystem(file)
                    fs.create_dir(local.rpartition("/")[0], recursive=True)
                    sink = fs.open_output_stream(local, compression=None)
                    writer = TokenFileWriter(sink)
                writer.add(doc_id, data)
        if writer is not None:
            writer.close()
            sink.close()
            row = {"part": part, "file": file, "first_id": writer.doc_ids[0], "last_id": writer.doc_ids[-1],
                   "n_documents": len(writer.doc_ids), "n_tokens": sum(writer.lengths)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("file", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    ordered.mapInArrow(save, INDEX).write.parquet(f"{path}/index")
    return TokenStore(spark, path)
