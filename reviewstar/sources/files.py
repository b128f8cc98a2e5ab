"""File listings, dump loaders and exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.functions.product_json import WHOLE_OBJECT
from reviewstar.session import materialize, ship_package
from reviewstar.sources.archives import arrow_uri, open_chunks, spread_files

REVIEW_SCHEMA = (
    "reviewerID string, asin string, reviewerName string, helpful array<bigint>, reviewText string, "
    "overall double, summary string, unixReviewTime bigint, reviewTime string"
)


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def list_files(spark: SparkSession, root: str, sub: str = "") -> DataFrame:
    """``(path, length, modification_time, uri)`` of every file under ``root/sub`` at the time of the call.

    ``path`` is relative to ``root``. Empty files and names starting with ``_`` or
    ``.`` are listed too, which Spark's own file sources pass over. Each folder
    directly under ``root/sub`` is listed by a task of its own.
    """
    base = arrow_uri(_uri(root).rstrip("/"))
    top = f"{base}/{sub}" if sub else base
    filesystem, folder = fs.FileSystem.from_uri(top)
    scheme, skipped = top[:len(top) - len(folder)], len(folder) - (len(sub) + 1 if sub else 0) + 1
    found = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))

    def described(files: list) -> pd.DataFrame:
        rows = [(f.path[skipped:], f.size, (f.mtime_ns or 0) // 1000, scheme + f.path) for f in files if f.type == fs.FileType.File]
        return pd.DataFrame(rows, columns=["path", "length", "micros", "uri"], dtype=object)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inner, _ = fs.FileSystem.from_uri(top)
        for batch in batches:
            for name in batch["folder"]:
                yield described(inner.get_file_info(fs.FileSelector(name, recursive=True)))

    ship_package(spark)
    schema = "path string, length long, micros long, uri string"
    rows = spark.createDataFrame(list(described(found).itertuples(index=False, name=None)), schema)
    folders = [(f.path,) for f in found if f.type == fs.FileType.Directory]
    if folders:
        inner = spark.createDataFrame(folders, "folder string").repartition(len(folders), "folder")
        rows = rows.unionByName(inner.mapInPandas(listed, schema))
    return materialize(rows.select("path", "length", F.timestamp_micros("micros").alias("modification_time"), "uri"))


def write_whole(folder: str, name: str, data: bytes) -> str:
    """Write a file and return its URI. It is renamed when complete, so that a repeated task leaves one whole file."""
    filesystem, path = fs.FileSystem.from_uri(arrow_uri(_uri(folder)))
    unfinished = f"{path}/{name}.tmp-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(unfinished, compression=None) as sink:
        sink.write(data)
    filesystem.move(unfinished, f"{path}/{name}")
    return f"{_uri(folder)}/{name}"


def read_whole(uri: str) -> bytes:
    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    with filesystem.open_input_stream(path, compression=None) as source:
        return source.read()


def review_record(line: Column) -> Column:
    """The review in a JSON line; the job fails unless the line is exactly one well-formed object."""
    # As an element of a list, nothing may follow the object; on its own, the JSON reader ignores it.
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{REVIEW_SCHEMA}>>", {"mode": "FAILFAST"})
    wrong = F.raise_error(F.concat(F.lit("not one JSON object: "), F.substring(line, 1, 200)))
    return F.when(line.rlike(WHOLE_OBJECT) & (F.size(found) == 1), found[0]).otherwise(wrong)


def load_ndjson(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read newline-delimited review JSON (plain or gzip) with the declared schema.

    A line that is malformed, or holds anything but one object, makes the read
    fail, so a caller that writes the result replaces nothing when a line is
    bad. Blank lines are skipped.
    """
    lines = spark.read.text(paths).where(F.col("value").rlike(r"\S"))
    return lines.select(review_record(F.col("value")).alias("r")).select("r.*")


def load_raw_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Each line of the given text files, unchanged, as ``json_string``.

    Lines split on '\\n' only, so commas, quotes, tabs, carriage returns,
    U+00FE and non-ASCII text survive; nothing is parsed.
    """
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "json_string")


def export_by_base_name(spark: SparkSession, storage_root: str, prefix: str, dest: str) -> DataFrame:
    """Copy every file under ``<storage_root>/<prefix>`` to ``<dest>/<base name>``.

    When several files share a base name, the one whose full path sorts last
    wins, as if copied in path order over one another. Executors copy whole
    files, each to a temporary name that is renamed when complete;
    a rerun replaces them. Returns ``(base_name, source_path, line_count,
    byte_count)`` per exported name, with paths relative to ``storage_root``;
    a final newline adds no line.
    """
    target = arrow_uri(_uri(dest).rstrip("/"))
    base_name = F.regexp_extract("path", r"([^/]*)$", 1).alias("base_name")
    winners = list_files(spark, storage_root, prefix).groupBy(base_name).agg(
        F.max_by("uri", "path").alias("uri"), F.max_by("length", "path").alias("length"), F.max("path").alias("path"))

    def copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = fs.FileSystem.from_uri(target)
        filesystem.create_dir(folder, recursive=True)
        for batch in batches:
            rows = []
            for name, path, uri in zip(batch["base_name"], batch["path"], batch["uri"]):
                lines = size = 0
                last = b"\n"
                unfinished = f"{folder}/{name}.tmp-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(unfinished, compression=None) as sink:
                    for block in open_chunks(uri):
                        sink.write(block)
                        lines, size, last = lines + block.count(b"\n"), size + len(block), block[-1:]
                filesystem.move(unfinished, f"{folder}/{name}")
                rows.append((name, path, lines + (last != b"\n"), size))
            yield pd.DataFrame(rows, columns=["base_name", "source_path", "line_count", "byte_count"])

    copies = spread_files(winners).mapInPandas(copied, "base_name string, source_path string, line_count long, byte_count long")
    return materialize(copies)
