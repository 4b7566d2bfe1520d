"""Write web captures as WARC archives and assemble them again.

Each capture is a transaction of three records: the request, the response and a metadata
record. Request and metadata name the response in their concurrent-to field. A payload that
another capture holds already is not stored again: such a capture gets a revisit record that
refers to the response with the payload.

Records are built by Spark expressions and written by Spark's text writer, whose line
separator is the blank line that ends a record, so archives can go to any store that Spark
writes. Archives are compressed whole.

A null html is an empty payload, a null url becomes ``about:blank``. Rows equal in page_id, url
and html are one capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records per archive file, at most; bounds what one reading task holds.
RECORDS_PER_FILE = 20_000
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """Upper-case base32 form of a SHA-1 digest given in hexadecimal.

    Five hexadecimal digits are 20 bits, which make four base32 characters.
    """

    def characters(part: Column) -> Column:
        bits = F.conv(F.substr(digest, part * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(
            *(F.substr(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0))
        )

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), characters), "")


def _record_id(kind: str, key: Column) -> Column:
    pattern = "^(.{8})(.{4})(.{4})(.{4})(.{12})$"
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat(F.lit(kind), key)), pattern, "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column, record_id: Column, content_type: str, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank line; fields that are null are left out."""
    lines = [
        F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        *(F.concat(F.lit(f"{name}: "), value) for name, value in fields),
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def _with_revisits(pages: DataFrame, work_dir: str, min_bytes: int) -> DataFrame:
    """Pages with ``refers_to``: the record that holds their payload, null where it's their own.

    Only ids and digests are grouped. Repeated payloads go to a small table first, so Spark
    knows its size when it decides how to join it to the page texts.
    """
    slim = pages.select("record_id", "page_id", "digest", "bytes").where(F.col("bytes") >= min_bytes)
    holders = slim.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id")).alias("holder"), F.count("*").alias("captures")
    )
    repeated = slim.join(holders.where("captures > 1"), "digest").where("record_id <> holder.record_id")
    repeated.select("record_id", F.col("holder.record_id").alias("refers_to")).distinct().write.parquet(work_dir)
    return pages.join(pages.sparkSession.read.parquet(work_dir), "record_id", "left")


def write_archives(pages: DataFrame, path: str, work_dir: str, min_bytes: int = 0) -> None:
    """Write the pages (page_id, url, html) as gzip-compressed WARC files into a new folder.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    page_id stores the payload and the others revisit it. ``work_dir`` is a new folder for the
    list of revisits.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank"))
    known = pages.select("page_id", url.alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    key = F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "digest", "url")
    found = _with_revisits(known.withColumn("record_id", _record_id("response", key)), work_dir, min_bytes)

    target = ("WARC-Target-URI", F.col("url"))
    belongs = ("WARC-Concurrent-To", F.col("record_id"))
    revisit = F.col("refers_to").isNotNull()
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        F.col("record_id"),
        "application/http; msgtype=response",
        [
            target,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
            ("WARC-Refers-To", F.col("refers_to")),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ],
        F.when(revisit, head).otherwise(F.concat(head, "html")),
    )
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    place = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    request = _record(F.lit("request"), _record_id("request", F.col("record_id")), "application/http; msgtype=request", [target, belongs], asked)
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record(F.lit("metadata"), _record_id("metadata", F.col("record_id")), "application/warc-fields", [target, belongs], fields)
    records = found.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines as lower-case names and values; the first line has no colon name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def _split_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record, found by their stated lengths."""
    stream = io.BytesIO(content)
    file = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
    while line := file.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        fields = _fields(b"".join(head))
        yield fields, file.read(int(fields["content-length"]))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in a folder, one row each.

    ``payload_digest`` is computed from the payload where the record holds one and else taken
    from its header, as is ``payload_bytes``. ``payload`` stays null without ``payloads``.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for fields, block in _split_archive(content):
                    kind = fields.get("warc-type")
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size, digest, inner = None, None, {}
                    if kind == "response":
                        size = len(payload)
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    elif kind == "revisit":
                        size = int(_fields(head).get("content-length", 0))
                        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
                    elif kind == "metadata":
                        inner = _fields(b"\r\n" + block)
                    rows.append(
                        (
                            fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"),
                            fields.get("warc-concurrent-to"), fields.get("warc-refers-to"), inner, size, digest,
                            payload if payloads and kind == "response" else None,
                        )
                    )
                    if len(rows) == 1_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    schema = (
        "record_id string, type string, url string, captured_at string, concurrent_to string, refers_to string, "
        "fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its request and its metadata.

    Crawlers differ in which record names which, so a request counts as a response's own when
    either names the other, and metadata when it names one of the two. Captures lacking a
    request or metadata have null there.
    """
    main = records.where(F.col("type").isin("response", "revisit")).dropDuplicates(["record_id"])
    names = main.select(
        F.col("record_id").alias("capture"),
        F.explode(F.array_distinct(F.array("record_id", F.coalesce("concurrent_to", "record_id")))).alias("name"),
    )
    others = records.where(F.col("type").isin("request", "metadata")).select(
        F.coalesce("concurrent_to", "record_id").alias("name"), "type", F.struct("record_id", "fields").alias("record")
    )
    parts = (
        others.join(names, "name")
        .groupBy("capture")
        .agg(
            F.min_by(F.when(F.col("type") == "request", F.col("record")), F.when(F.col("type") == "request", F.col("record.record_id"))).alias("request"),
            F.min_by(F.when(F.col("type") == "metadata", F.col("record")), F.when(F.col("type") == "metadata", F.col("record.record_id"))).alias("metadata"),
        )
    )
    return main.drop("fields", "concurrent_to").join(parts, main["record_id"] == parts["capture"], "left").drop("capture")
