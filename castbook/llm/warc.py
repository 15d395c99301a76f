"""Writing pages as WARC archives and merging their indexes into one.

A page whose payload another page has too is written as a revisit that refers
to it. The archives are read back record by record. Each file gives a run of
captures in order of URL key, time and record; ranges of keys go to tasks, and
each task merges its parts of all runs with a loser tree. Together the tasks'
outputs are one index, ordered through all its parts.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, table
from castbook.sources.shared import new_output_dir

#: Records in an archive file.
FILE_RECORDS = 2000
CAPTURE = ("url_key string, captured_at string, page_id string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to string, file string, record_offset long")


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()
    except ValueError:
        return url.lower()


def record(page_id, url: str | None, date: str, payload: bytes, refers_to) -> bytes:
    """One WARC record without its last line feed."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: text/html", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r"


def records_in(archive: bytes):
    """(offset, headers, payload) of each record; payloads are skipped by their length."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        body = end + 4
        stop = body + int(headers["Content-Length"])
        yield at, headers, archive[body:stop]
        at = stop + 4


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, html_col: str, crawl_date: str, least_bytes: int) -> None:
    """Writes gzipped WARC files. Of equal payloads of ``least_bytes`` or more,
    the row with the largest id is the response; rows without an id are
    responses."""
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    latest = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("id").alias("latest"))
    pages = pages.join(latest, "digest", "left").select("id", "url", "html", F.when(F.col("latest") > F.col("id"), F.col("latest")).alias("refers_to"))

    def write(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            found = [record(i, url, crawl_date, html.encode(), refers) for i, url, html, refers in rows]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string())], names=["value"])

    pages.mapInArrow(write, "value string").write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """A row of CAPTURE for each record under ``path``, in order within each
    file. A payload that doesn't match its digest fails the job."""

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for at, head, payload in records_in(gzip.decompress(content.as_py())):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = head["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: the record at {at} doesn't match its digest")
                    page = lambda field, head=head: head[field][10:-1] if field in head else None
                    rows.append((url_key(head["WARC-Target-URI"]), head["WARC-Date"], page("WARC-Record-ID"), int(head["X-Payload-Length"]),
                                 digest, kind, page("WARC-Refers-To"), name.rpartition("/")[2], at))
                rows.sort(key=order)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow, strict=True)], names=names)

    names = [x.split()[0] for x in CAPTURE.split(", ")]
    arrow = [pa.int64() if x.endswith("long") else pa.string() for x in CAPTURE.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, CAPTURE)


def order(capture: tuple) -> tuple:
    """URL key, time, page (none first), then place."""
    return capture[0], capture[1], capture[2] or "", capture[7], capture[8]


def merge_runs(runs: list[list[tuple]]):
    """All captures of the sorted ``runs`` in order, by a loser tree: each inner
    node holds the run that lost there, so the next winner costs one comparison
    on each level."""
    heads = [0] * len(runs)
    key = lambda r: (0, order(runs[r][heads[r]])) if r >= 0 and heads[r] < len(runs[r]) else (1,)
    size = 1 << max(0, len(runs) - 1).bit_length()
    winners, losers = [-1] * size + [*range(len(runs)), *[-1] * (size - len(runs))], [-1] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if key(a) <= key(b) else (b, a)
    best = winners[1]
    while best >= 0 and heads[best] < len(runs[best]):
        yield runs[best][heads[best]]
        heads[best] += 1
        node = (best + size) // 2
        while node:
            if key(losers[node]) < key(best):
                best, losers[node] = losers[node], best
            node //= 2


def merged_index(captures: DataFrame) -> DataFrame:
    """``captures`` in order through all partitions, with ``position`` within
    each one. Ranges are cut by URL key, time and page, so one site can span many."""
    keys = ["url_key", "captured_at", F.coalesce("page_id", F.lit(""))]

    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[7], []).append(row)
            schema = batch.schema
        rows = list(merge_runs(list(runs.values())))
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(range(len(rows)), pa.int64())], names=[*schema.names, "position"])

    parts = captures.repartitionByRange(*keys).sortWithinPartitions("file", *keys, "record_offset")
    return parts.mapInArrow(merge, f"{CAPTURE}, position long")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  crawl_date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Archives ``pages`` under ``path`` and returns the merged index of what is
    read back: a row for each page.

    Null payloads and URLs are archived as empty. Repeated rows get a record
    each; those with the largest id of their payload are all responses.
    """
    write_archives(pages, path, id_col, url_col, html_col, crawl_date, least_bytes)
    found = merged_index(read_captures(pages.sparkSession, path))
    kind = column_type(pages, id_col)
    return found.withColumns({"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page and returns the index: page_id, payload_bytes,
    payload_digest, record_type, refers_to and where the record is."""
    found = archive_pages(table(spark, sf_dir, "pages"), new_output_dir(spark, "archives"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "file", "record_offset", "position")
