"""Web archives with an index: records are written once and read by byte range.

Every task writes one WARC file in which each record is a gzip member of its
own, and reports offset, length, URL and digest of every record. Reading starts
from that index: the chosen records are sorted by place, neighbouring ranges
are merged into one request, and nothing else of the files is touched.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import store
from reviewstar.session import output_root, ship_package
from reviewstar.sources.archives import arrow_uri

MAX_GAP = 64 << 10
MAX_READ = 8 << 20
INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, 20 bits at a time."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record: the page's response, or a revisit without its payload."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    clean = "".join((url or "").split())
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [
            f"WARC-Refers-To: {name(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def parse(member: bytes) -> tuple:
    """Fields of ``RECORD`` from one compressed record. A response's digest and size are those of its payload."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    bare = lambda key: fields.get(key, "")[len("<urn:page:"):-1] or None
    kind = fields["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest, payload = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return bare("WARC-Record-ID"), fields["WARC-Target-URI"] or None, kind, bare("WARC-Refers-To"), digest, size, payload


def write_archive(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for every page and return the index: ``file, offset, length, url, digest``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes the page with the
    smallest id is stored as a response and the others as revisits of it. NULL
    html is an empty payload. A page whose id is NULL is always a response.
    Rows repeating id and html get equal records. White space is removed from
    URLs. Other columns are not read. An empty table writes no file.
    """
    spark = pages.sparkSession
    ship_package(spark)
    target = (folder or f"{output_root(spark)}/warc-{uuid.uuid4().hex}").rstrip("/")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    small = store(source.select("id", "digest", F.octet_length("payload").alias("n")).where(F.col("n") >= min_revisit_bytes))
    first = small.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = small.join(first, "digest").where("id != refers_to").select("id", "digest", F.col("refers_to").cast("string")).distinct()

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(arrow_uri(target))
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None and len(batch):
                filesystem.create_dir(base, recursive=True)
                out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
            rows = []
            for page, url, payload, digest, refers_to in batch.itertuples(index=False):
                member = record(page, url, payload, digest, refers_to, date)
                out.write(member)
                rows.append((f"{target}/{name}", offset, len(member), url, digest))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    records = source.join(revisits, ["id", "digest"], "left").select(F.col("id").cast("string"), "url", "payload", "digest", "refers_to")
    return store(records.mapInPandas(written, INDEX))


def ranges(places: Iterator[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs into runs worth reading in one request."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > MAX_GAP or offset + length - run[0][0] > MAX_READ):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (any selection of an archive's index), with their payloads."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                filesystem, path = fs.FileSystem.from_uri(arrow_uri(file))
                with filesystem.open_input_file(path) as source:
                    for run in ranges(zip(rows["offset"], rows["length"])):
                        first = run[0][0]
                        data = source.read_at(sum(run[-1]) - first, first)
                        yield pd.DataFrame(
                            [parse(data[o - first:o - first + n]) for o, n in run], columns=[c.split()[0] for c in RECORD.split(", ")]
                        )

    area = F.expr(f"offset div {16 * MAX_READ}")  # a large file is read by several tasks
    # A stated number of tasks: Spark would size them by the index, which is small, not by the records behind it.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("file", "offset", "length").repartition(tasks, "file", area).sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)
