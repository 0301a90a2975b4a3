"""Web captures as WARC archives: writing pages, reading archives, assembling captures.

Each page is written as three records: a request and a metadata record that
name the response record in ``WARC-Concurrent-To``, and the response itself.
Of pages with equal payloads, the one with the smallest id is the response and
the others are revisit records that refer to it and carry no payload. Reading
joins the records of a capture through those identifiers into one nested row.

Null html is an empty payload and a null url is kept as null. Repeated rows
give equal records and come back as often as they went in. A page without an id
is a response only if no page with an id has its payload. An empty table gives
no archive files and no captures.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
END = "\r\n\r\n"
# Captures per archive file; a file is read whole by one task.
FILE_CAPTURES = 5_000
READ_BATCH = 500

RECORD_TYPE = ("record_id string, type string, concurrent_to string, refers_to string, "
               "target_uri string, content_type string, digest string, length long, payload binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column."""
    hexes = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexes, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(*parts: Column) -> Column:
    """A record id that depends on the given values only."""
    h = F.md5(F.to_json(F.struct(*[p.alias(f"v{i}") for i, p in enumerate(parts)])))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(kind, record_id: Column, content_type: str, block: Column, **headers) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.concat(F.lit("WARC-Date: "),
                      F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    lines += [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value)
              for name, value in headers.items()]  # concat_ws leaves out null ones
    return F.concat(F.concat_ws(LINE, *lines), F.lit(END), block)


def write_captures(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", compression: str = "gzip") -> None:
    """Write ``pages`` as WARC archives into the new ``folder``.

    The archives are text files whose "line" is a capture, so executors write
    them through Spark to any storage it reaches.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min(F.struct(
        F.col("page_id").isNull(), "page_id", "url")).alias("first"))
    rows = rows.join(first, F.col("digest") == F.col("_digest"))

    revisit = ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    own = _urn(F.col("page_id"), F.col("url"), F.col("digest"))
    link = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    site = F.regexp_extract(link, r"^[a-zA-Z]+://([^/?#]*)", 1)
    path = F.regexp_replace(link, r"^[a-zA-Z]+://[^/?#]*|#.*$", "")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"
                          "Content-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    request = _record(
        F.lit("request"), _urn(own, F.lit("request")), "application/http; msgtype=request",
        F.concat(F.lit("GET "), F.coalesce(path, F.lit("/")), F.lit(f" HTTP/1.1{LINE}Host: "),
                 F.coalesce(site, F.lit("")), F.lit(END)),
        Target_URI=link, Concurrent_To=own)
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        "application/http; msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "html")),
        Target_URI=link, Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        Refers_To=F.when(revisit, _urn(F.col("first.page_id"), F.col("first.url"),
                                       F.col("digest"))),
        Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    metadata = _record(
        F.lit("metadata"), _urn(own, F.lit("metadata")), "application/json",
        F.to_json(F.struct("page_id", "url")), Target_URI=link, Concurrent_To=own)
    (rows.select(F.concat_ws(END, request, response, metadata).alias("value"))
     .write.option("lineSep", END).option("compression", compression)
     .option("maxRecordsPerFile", FILE_CAPTURES).text(folder))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, compressed or not, as rows of :data:`RECORD_TYPE`."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode("utf-8", "replace").split(LINE)[1:]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = head_end + 4 + int(head["content-length"])
        payload = data[head_end + 4:at]
        if head.get("content-type", "").startswith("application/http"):
            payload = payload[payload.index(b"\r\n\r\n") + 4:]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-concurrent-to"),
               head.get("warc-refers-to"), head.get("warc-target-uri"), head.get("content-type"),
               digest, len(payload), payload)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, one row each."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD_TYPE.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for record in parse_records(data):
                    rows.append(record)
                    if len(rows) == READ_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(parse, RECORD_TYPE)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Records meet on the id they share: a response's own, or the one named in
    ``concurrent_to``. Records of repeated captures are counted, not collected,
    and the capture is returned that often.
    """
    body = F.struct("type", "record_id", "refers_to", "target_uri", "digest", "length", "payload")
    kind = F.when(F.col("type") == "revisit", "response").otherwise(F.col("type"))
    met = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.first(F.when(kind == k, body), ignorenulls=True).alias(k)
          for k in ("request", "response", "metadata")],
        F.count(F.when(kind == "response", 1)).alias("copies"))
    return (met.where(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .drop("copies", "copy"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with the length and digest of its full payload.

    A revisit takes both from the response it refers to.
    """
    known = captures.select(
        F.get_json_object(F.col("metadata.payload").cast("string"), "$.page_id").cast("long")
        .alias("page_id"), F.col("response.record_id").alias("record_id"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers"),
        F.col("response.length").alias("length"), F.col("response.digest").alias("digest"))
    full = known.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("_id")).agg(
        F.first("page_id").alias("_page"), F.first("length").alias("_length"),
        F.first("digest").alias("_digest"))
    joined = known.join(full, F.col("refers") == F.col("_id"), "left")
    return joined.select("page_id", F.coalesce("_length", "length").alias("payload_bytes"),
                         F.coalesce("_digest", "digest").alias("payload_digest"), "record_type",
                         F.col("_page").alias("refers_to"))
