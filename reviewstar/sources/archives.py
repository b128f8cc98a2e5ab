"""Gzip archives: validation and line-by-line decompression on executors.

Spark reads a gzip file in one task and cannot tell a truncated archive from a
complete one (with ``ignoreCorruptFiles`` it silently keeps the readable
part). These jobs therefore run one Python task per batch of archives:
``mapInPandas`` streams every archive with ``zlib`` to its end, so a damaged
archive is reported and contributes no line at all. Memory per task is
bounded by the chunk size, not the archive size.

Archive bytes come either from a binary ``content`` column (a table such as
the one ``spark.read.format("binaryFile")`` returns) or, for large files,
from the file itself, opened on the executor through ``pyarrow.fs`` so any
shared file system the cluster mounts works.
"""

from __future__ import annotations

import math
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.session import ship_package

GZIP_MAGIC = b"\x1f\x8b"
CHUNK = 1 << 20
LINES_PER_BATCH = 20_000

FAILURE_SCHEMA = "path string, error string"
LINE_SCHEMA = "source_path string, output_name string, line_number bigint, line string"


class ArchiveError(Exception):
    """The archive is empty, not gzip, or damaged; ``kind`` names which."""

    def __init__(self, kind: str):
        super().__init__(kind)
        self.kind = kind


def _chunks_of(data: bytes) -> Iterator[bytes]:
    view = memoryview(data)
    for start in range(0, len(view), CHUNK):
        yield bytes(view[start:start + CHUNK])


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more gzip members, checking every CRC and length.

    Raises ``ArchiveError('empty' | 'not_gzip' | 'corrupt')``. Bytes are yielded
    as they are inflated, so callers must not act on them before the
    generator finishes without error.
    """
    it = iter(chunks)
    buf = b""
    for block in it:
        buf += block
        if len(buf) >= 2:
            break
    if not buf:
        raise ArchiveError("empty")
    if buf[:2] != GZIP_MAGIC:
        raise ArchiveError("not_gzip")
    d = zlib.decompressobj(wbits=31)
    try:
        while True:
            if buf:
                out = d.decompress(buf)
                buf = b""
                if out:
                    yield out
            if d.eof:
                rest = d.unused_data
                while len(rest) < 2:
                    block = next(it, None)
                    if block is None:
                        break
                    rest += block
                if not rest:
                    return
                if rest[:2] != GZIP_MAGIC:
                    raise ArchiveError("corrupt")
                d = zlib.decompressobj(wbits=31)
                buf = rest
                continue
            block = next(it, None)
            if block is None:
                raise ArchiveError("corrupt")
            buf = block
    except zlib.error as exc:
        raise ArchiveError("corrupt") from exc


def archive_error(chunks: Iterable[bytes]) -> str | None:
    """Return None for a complete, valid archive, else 'empty', 'not_gzip' or 'corrupt'."""
    try:
        for _ in inflate(chunks):
            pass
    except ArchiveError as exc:
        return exc.kind
    return None


def split_lines(blocks: Iterable[bytes]) -> Iterator[str]:
    """Lines of a byte stream split on '\\n' only, decoded as UTF-8; a final newline adds no line."""
    for chunk in line_chunks(blocks):
        yield from chunk


def line_chunks(blocks: Iterable[bytes]) -> Iterator[list[str]]:
    """The lines of a byte stream, one list per block of input.

    Each block's complete lines are decoded in one call: '\\n' never occurs
    inside a multi-byte UTF-8 sequence, so decoding a run of whole lines at
    once gives the same text as decoding line by line, at C speed.
    """
    carry = b""
    for block in blocks:
        data = carry + block
        cut = data.rfind(b"\n")
        if cut < 0:
            carry = data
            continue
        carry = data[cut + 1:]
        yield data[:cut].decode("utf-8", errors="replace").split("\n")
    if carry:
        yield [carry.decode("utf-8", errors="replace")]


def output_name(path: str) -> str:
    """Base name without the final '.gz' (``x.json.gz`` gives ``x.json``)."""
    base = posixpath.basename(path)
    return base[:-3] if base.endswith(".gz") else base


def arrow_uri(uri: str) -> str:
    """A URI pyarrow accepts: Hadoop-style 'file:/x' becomes 'file:///x', bare paths stay."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri


def open_chunks(uri: str) -> Iterator[bytes]:
    """Stream a file's bytes from any file system pyarrow can open."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    with filesystem.open_input_stream(path, compression=None) as stream:
        while True:
            block = stream.read(CHUNK)
            if not block:
                return
            yield block


def _source(row) -> Iterator[bytes]:
    content = row.get("content") if hasattr(row, "get") else None
    if content is not None:
        return _chunks_of(bytes(content))
    return open_chunks(row["uri"])


# ----------------------------------------------------------------------------- Spark jobs

MAX_FILE_TASKS = 20_000
TASK_BYTES = 64 << 20
TASKS_PER_CORE = 4


def spread_files(files: DataFrame, max_tasks: int = MAX_FILE_TASKS) -> DataFrame:
    """Spread files over tasks by their bytes before per-file Python work.

    A file list is a few bytes per file, so adaptive execution would coalesce
    it into one or two partitions and a whole batch of multi-gigabyte archives
    would run in one task. An explicit partition count is never coalesced.
    There are a few tasks per core, and more where they would hold over
    ``TASK_BYTES`` each, but never more than files or ``max_tasks``: starting a
    task takes longer than reading a small file. Sizes come from the ``length``
    column, else from ``content``; without either, or where a size is unknown,
    a file counts as a whole task. Streaming inputs are left as they arrive.
    """
    if files.isStreaming:
        return files
    known = F.col("length") if "length" in files.columns else F.octet_length("content") if "content" in files.columns else F.lit(None)
    size = F.least(F.coalesce(known.cast("double"), F.lit(float(TASK_BYTES))), F.lit(float(TASK_BYTES)))
    n, total = files.agg(F.count(F.lit(1)), F.sum(size)).first()
    wanted = max(TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism, math.ceil((total or 0) / TASK_BYTES))
    return files.repartition(max(1, min(n, wanted, max_tasks)), "path")


def _only_gz(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").endswith(".gz"))


def archive_failures(files: DataFrame) -> DataFrame:
    """``(path, error)`` for every '.gz' file that is not one or more complete gzip members.

    ``files`` has ``path`` and either ``content`` (binary) or ``uri`` (where an
    executor can open the file). Empty files are 'empty', files without the
    gzip signature 'not_gzip', everything else that fails 'corrupt'.
    """
    cols = [c for c in ("path", "length", "content", "uri") if c in files.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                err = archive_error(_source(row))
                if err is not None:
                    out.append((row["path"], err))
            yield pd.DataFrame(out, columns=["path", "error"])

    ship_package(files.sparkSession)
    return spread_files(_only_gz(files).select(*cols)).mapInPandas(run, FAILURE_SCHEMA)


def archive_lines(files: DataFrame, dest_uri: str | None = None, validate: bool = True) -> DataFrame:
    """One row per line of every valid '.gz' archive: source path, output name, line number, line.

    With ``validate`` an archive is first read to its end to prove it valid,
    so a damaged archive yields nothing; pass ``validate=False`` for files
    already checked by ``archive_failures``. With ``dest_uri`` and a
    ``target`` column (path relative to ``dest_uri``), the plain text is also
    written there, under a temporary name renamed when complete, so a retried
    task leaves exactly one whole file. Lines leave the task as Arrow record
    batches of bounded size (``mapInArrow``), without a pandas round trip.
    """
    cols = [c for c in ("path", "length", "content", "uri", "target") if c in files.columns]
    dest = dest_uri.rstrip("/") if dest_uri else None

    def run(batches):
        import pyarrow as pa

        filesystem = root = None
        if dest:
            from pyarrow import fs

            filesystem, root = fs.FileSystem.from_uri(arrow_uri(dest))
        for batch in batches:
            for row in batch.to_pylist():
                if validate and archive_error(_source(row)) is not None:
                    continue
                name = output_name(row["path"])
                sink = tmp = target = None
                if filesystem is not None and row.get("target"):
                    target = posixpath.join(root, row["target"])
                    filesystem.create_dir(posixpath.dirname(target), recursive=True)
                    tmp = f"{target}.tmp-{uuid.uuid4().hex}"
                    sink = filesystem.open_output_stream(tmp, compression=None)

                def blocks():
                    for block in inflate(_source(row)):
                        if sink is not None:
                            sink.write(block)
                        yield block

                number = 0
                pending: list[str] = []
                for chunk in line_chunks(blocks()):
                    pending.extend(chunk)
                    while len(pending) >= LINES_PER_BATCH:
                        out, pending = pending[:LINES_PER_BATCH], pending[LINES_PER_BATCH:]
                        yield _line_batch(pa, row["path"], name, number, out)
                        number += len(out)
                if sink is not None:
                    sink.close()
                    filesystem.move(tmp, target)
                if pending:
                    yield _line_batch(pa, row["path"], name, number, pending)

    ship_package(files.sparkSession)
    return spread_files(_only_gz(files).select(*cols)).mapInArrow(run, LINE_SCHEMA)


def _line_batch(pa, path: str, name: str, start: int, lines: list[str]):
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([path] * n, pa.string()),
            pa.array([name] * n, pa.string()),
            pa.array(range(start + 1, start + n + 1), pa.int64()),
            pa.array(lines, pa.string()),
        ],
        names=["source_path", "output_name", "line_number", "line"],
    )


def file_status(files: DataFrame) -> DataFrame:
    """``(path, length, status)``: 'ok' for a complete '.gz' archive, its error for a damaged one, else 'ignored'.

    Works on batch and streaming DataFrames with ``path``, ``length`` and
    either ``content`` or ``uri``.
    """
    cols = [c for c in ("path", "length", "content", "uri") if c in files.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if not str(row["path"]).endswith(".gz"):
                    status = "ignored"
                else:
                    status = archive_error(_source(row)) or "ok"
                out.append((row["path"], row["length"], status))
            yield pd.DataFrame(out, columns=["path", "length", "status"])

    ship_package(files.sparkSession)
    return spread_files(files.select(*cols)).mapInPandas(run, "path string, length bigint, status string")


def decompressed_target(path_col: str = "path"):
    """Relative output path of a landed archive: ``decompressed/<its path below landing, without .gz>``.

    Every archive has a target of its own, also beside others with its base name.
    """
    return F.concat(F.lit("decompressed/"), F.regexp_replace(F.regexp_replace(F.col(path_col), "^landing/", ""), r"\.gz$", ""))


def write_files(rows: DataFrame, root_uri: str, path_col: str = "path") -> DataFrame:
    """Write each row's binary ``content`` as a file at ``<root_uri>/<path>``, from the executors.

    Files are written under a temporary name and renamed, so a retried task
    leaves whole files only. Returns ``(path, bytes)`` per written file.
    """
    dest = root_uri.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(arrow_uri(dest))
        for pdf in batches:
            out = []
            for path, content in zip(pdf[path_col], pdf["content"]):
                target = posixpath.join(base, path)
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                data = bytes(content) if content is not None else b""
                tmp = f"{target}.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp, compression=None) as sink:
                    sink.write(data)
                filesystem.move(tmp, target)
                out.append((path, len(data)))
            yield pd.DataFrame(out, columns=["path", "bytes"])

    ship_package(rows.sparkSession)
    spread = spread_files(rows.select(F.col(path_col).alias("path"), "content"))
    return spread.withColumnRenamed("path", path_col).mapInPandas(run, "path string, bytes bigint")
