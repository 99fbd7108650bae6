"""Web captures in WARC archives, and their assembly from separate records.

A capture is written as three records: the request, the response (or a revisit
that points to an earlier response with the same payload) and metadata.  The
request and the metadata name the response's record in ``WARC-Concurrent-To``.
Reading joins the three through that identifier into one nested row.
"""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.arrow_batches import BATCH_BYTES, slices
from lakecurate.llm.shared_files import new_file, open_file
from lakecurate.llm.tables import broadcast_if_small, saved
from lakecurate.session import Tables, scratch_dir

MIN_REVISIT_BYTES = 100  # smaller payloads are always stored
CHUNK = 32 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def captures(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, payload, digest, first_page, first_url`` for every row of ``pages (page_id, url, html)``.

    ``first_page`` is set where the capture revisits an equal payload of
    ``min_bytes`` or more with a smaller id.  Null pages have an empty payload;
    repeated rows with the smallest id are all responses, and a row without an
    id revisits any equal payload that has one.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = saved(own.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("rows"))
        .where("rows > 1").drop("rows"), "first-captures")
    return own.join(broadcast_if_small(firsts, firsts.count()), "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page")).alias("first_page"), "first_url")


def _record(kind: str, record_id: str, date: str, fields: dict[str, str | None], body: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
             *(f"{name}: {value}" for name, value in fields.items() if value is not None),
             f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + packer.flush()


def _target(url: str | None) -> str | None:
    """A URL as a header value: blanks and control characters would break the header; all else stays as it is."""
    return None if url is None else quote(url, safe=string.punctuation)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write the captures of ``pages`` to ``folder``, one archive per task; returns their places (``uri``)."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        batches = slices(batches, "payload")
        batch = next(batches, None)
        if batch is None:
            return
        uri = f"{folder}/captures-{part:06d}.warc.gz"
        with new_file(uri) as out:
            while batch is not None:
                for page in batch.to_pylist():
                    response, request, metadata = (
                        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{part}/{row}/{kind}').urn}>" for kind in range(3))
                    row += 1
                    target = _target(page["url"])
                    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            f"Content-Length: {len(page['payload'])}\r\n\r\n").encode()
                    fields = {"WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{page['digest']}",
                              "Content-Type": "application/http; msgtype=response"}
                    if page["first_page"] is None:
                        out.write(_record("response", response, date, fields, head + page["payload"]))
                    else:
                        out.write(_record("revisit", response, date, fields | {
                            "WARC-Profile": PROFILE, "WARC-Refers-To-Target-URI": _target(page["first_url"]),
                            "WARC-Refers-To-Date": date}, head))
                    path = urlsplit(target or "", allow_fragments=False).path if "[" not in (target or "") else "/"
                    out.write(_record("request", request, date, {
                        "WARC-Target-URI": target, "WARC-Concurrent-To": response,
                        "Content-Type": "application/http; msgtype=request"}, f"GET /{path.lstrip('/')} HTTP/1.1\r\n\r\n".encode()))
                    notes = {"page-id": page["page_id"], "first-page-id": page["first_page"]}
                    out.write(_record("metadata", metadata, date, {
                        "WARC-Target-URI": target, "WARC-Concurrent-To": response,
                        "Content-Type": "application/warc-fields"},
                        "".join(f"{name}: {value}\r\n" for name, value in notes.items() if value is not None).encode()))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"uri": [uri]})

    return saved(captures(pages, min_bytes).mapInArrow(write, "uri string"), "archives")


def records_in(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and body of each record of an archive, read in small pieces."""
    with open_file(uri) as archive:
        data, parts, member = archive.read(CHUNK), [], zlib.decompressobj(31)
        while data:
            parts.append(member.decompress(data))
            if not member.eof:
                data = archive.read(CHUNK)
                continue
            data = member.unused_data or archive.read(CHUNK)
            head, _, body = b"".join(parts).partition(b"\r\n\r\n")
            headers = {name.lower(): value for name, _, value in
                       (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
            yield headers, body[:int(headers["content-length"])]
            parts, member = [], zlib.decompressobj(31)


def read_records(archives: DataFrame, *kinds: str) -> DataFrame:
    """``record_id, concurrent_to, type, target, digest, head, payload`` of the records of these types.

    ``head`` is the HTTP head, or the whole body where the record holds no HTTP
    response; ``payload`` is what follows it, null for a revisit.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string()) for name in
                            ("record_id", "concurrent_to", "type", "target", "digest", "head")] + [("payload", pa.binary())])
        rows, size = [], 0
        for uri in (uri for batch in batches for uri in batch.column("uri").to_pylist()):
            for headers, body in records_in(uri):
                if headers["warc-type"] not in kinds:
                    continue
                head, payload = body, None
                if headers["warc-type"] == "response":
                    head, _, payload = body.partition(b"\r\n\r\n")
                rows.append({"record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"),
                             "type": headers["warc-type"], "target": headers.get("warc-target-uri"),
                             "digest": headers.get("warc-payload-digest"), "head": head.decode(), "payload": payload})
                size += len(body) + 200
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    count = max(1, archives.count())
    return archives.repartitionByRange(count, "uri").mapInArrow(
        read, "record_id string, concurrent_to string, type string, target string, digest string, head string, "
              "payload binary")


def assemble(archives: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` and ``metadata``.

    Captures whose request or metadata record is missing keep their response
    and have null in its place.  There is a row per capture on every side, so
    the joins are shuffled, whatever size the list of archives suggests.
    """
    responses = read_records(archives, "response", "revisit").select("record_id", F.struct(
        "type", "target", "digest", "head", "payload").alias("response"))
    requests = read_records(archives, "request").select(
        F.col("concurrent_to").alias("record_id"), F.struct("target", "head").alias("request"))
    metadata = read_records(archives, "metadata").select(F.col("concurrent_to").alias("record_id"), F.struct(
        F.expr("try_cast(regexp_extract(head, '(?m)^page-id: (-?[0-9]+)', 1) AS LONG)").alias("page_id"),
        F.expr("try_cast(regexp_extract(head, '(?m)^first-page-id: (-?[0-9]+)', 1) AS LONG)").alias("first_page_id"))
        .alias("metadata"))
    about = requests.hint("merge").join(metadata, "record_id", "full")
    return responses.join(about.hint("merge"), "record_id", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives and report each capture as read back."""
    archives = write_archives(Tables(spark, tables_dir).read("pages"), scratch_dir(spark, "warc"))
    payload = F.col("response.payload")
    stated = F.regexp_extract("response.head", r"Content-Length: (\d+)", 1).cast("long")
    return assemble(archives).select(
        "metadata.page_id",
        F.coalesce(F.octet_length(payload).cast("long"), stated).alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), F.substring_index("response.digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.col("metadata.first_page_id").alias("refers_to"))
