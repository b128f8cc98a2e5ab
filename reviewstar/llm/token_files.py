"""Token sequences in Arrow files: equal-length rows of ids and masks, read without copying.

Documents are encoded in id order and laid end to end. Every file cuts its
stream into sequences of one length, stored as fixed-size lists, so sequence
``i`` of a memory-mapped file is found by arithmetic and used in place. The last
sequence of a file is filled up with zeros; its mask says which ids are real.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.llm.stages import store
from reviewstar.llm.tokens import PieceEncoder
from reviewstar.session import output_root, ship_package
from reviewstar.sources.archives import arrow_uri

BATCH_SEQUENCES = 256


class SequenceWriter:
    """Appends ids to one Arrow file of sequences of ``length`` ids."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, np.dtype(dtype)
        ids = pa.list_(pa.from_numpy_dtype(self.dtype), length)
        self.writer = ipc.new_file(sink, pa.schema({"ids": ids, "mask": pa.list_(pa.bool_(), length)}))
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def append(self, ids: np.ndarray) -> int:
        """Add a document's ids; returns its place in the file's stream."""
        start = self.written + self.held
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._flush(whole_only=True)
        return start

    def _flush(self, whole_only: bool) -> None:
        size = BATCH_SEQUENCES * self.length
        stream = np.concatenate(self.waiting).astype(self.dtype) if self.waiting else np.empty(0, self.dtype)
        end = len(stream) // size * size if whole_only else len(stream)
        for at in range(0, end, size):
            part = stream[at:min(at + size, end)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, dtype=self.dtype)
            padded[:len(part)] = part
            columns = [padded, np.arange(len(padded)) < len(part)]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
            self.writer.write_batch(pa.record_batch(lists, names=["ids", "mask"]))
        self.written += end
        self.waiting, self.held = [stream[end:]], len(stream) - end

    def close(self) -> None:
        self._flush(whole_only=False)
        self.writer.close()


class SequenceReader:
    """Random access to the sequences and the token stream of one file."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
        if isinstance(filesystem, fs.LocalFileSystem):
            self.file = ipc.open_file(pa.memory_map(path))
        else:
            self.file = ipc.open_file(filesystem.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _flat(self, number: int) -> np.ndarray:
        if number != self.at:
            self.at, self.batch = number, self.file.get_batch(number).column("ids").flatten().to_numpy()
        return self.batch

    def sequence(self, number: int) -> np.ndarray:
        """Ids of one sequence, as a view of the file."""
        at = number % BATCH_SEQUENCES * self.length
        return self._flat(number // BATCH_SEQUENCES)[at:at + self.length]

    def span(self, start: int, n: int) -> np.ndarray:
        """``n`` ids of the stream from ``start`` on."""
        size = BATCH_SEQUENCES * self.length
        parts = [self._flat(b)[max(0, start - b * size):start + n - b * size] for b in range(start // size, (start + n - 1) // size + 1)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)


def write_sequences(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 2, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", wide_ids: bool = False,
) -> DataFrame:
    """Write all documents as Arrow files of token sequences and return where each one lies.

    Returns ``id_col, file, at, start, n_tokens``: the file, the place in its
    stream, the ids of all documents before, and the ids of this one with its
    ``end_id``. ``folder`` defaults to a new one under the output folder. Ids
    take two bytes, or four with ``wide_ids``, which vocabularies of over
    65,536 entries need. NULL texts count as empty; ids of NULL come first;
    rows repeating an id are all written, side by side. Other columns are not
    read. An empty table writes no file and gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(PieceEncoder(tokenizer))
    target = (folder or f"{output_root(spark)}/token-sequences-{uuid.uuid4().hex}").rstrip("/")
    dtype = np.uint32 if wide_ids else np.uint16
    end = np.array([end_id], dtype="<u4")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(arrow_uri(target))
        part, out, sink = TaskContext.get().partitionId(), None, None
        # A name of its own for each attempt: the index lists the attempt that succeeded.
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            if out is None and len(batch):
                filesystem.create_dir(base, recursive=True)
                sink = filesystem.open_output_stream(f"{base}/{name}")
                out = SequenceWriter(sink, length, dtype)
            rows = []
            for doc, ids in zip(batch["id"], encoder.value.encode([t or "" for t in batch["text"]])):
                ids = np.concatenate([ids, end])
                rows.append((doc, part, f"{target}/{name}", out.append(ids), len(ids)))
            yield pd.DataFrame(rows, columns=["id", "part", "file", "at", "n_tokens"])
        if out is not None:
            out.close()
            sink.close()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    ordered = source.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    index = store(ordered.mapInPandas(written, f"id {id_type}, part int, file string, at long, n_tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return index.join(files, "part").select(
        F.col("id").alias(id_col), "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens"
    )


def read_documents(index: DataFrame) -> DataFrame:
    """``index`` with ``ids``: every listed document's tokens read back, as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri = reader = None
        for batch in batches:
            ids = []
            for file, at, n in zip(batch["file"], batch["at"], batch["n_tokens"]):
                if file != uri:
                    uri, reader = file, SequenceReader(file)
                ids.append(reader.span(at, n).astype("<u4").tobytes())
            yield batch.assign(ids=ids)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    # A stated number of tasks: Spark would size them by the index, which is small, not by the files behind it.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "file").sortWithinPartitions("file", "at").mapInPandas(read, f"{schema}, ids binary")
