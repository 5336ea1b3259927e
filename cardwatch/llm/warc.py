"""WARC archives of crawled pages: writing with segmented records, and reading with reassembly.

A page is stored as the HTTP response that carried it, in chunked transfer framing.  A response longer
than a segment continues in records of the type ``continuation``, which name the first record, count
up, and state the total length in the last one.  A payload that the archive already holds becomes a
``revisit`` record without the payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.corpus import new_folder, table

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
FILE_RECORDS = 500  # with SEGMENT_BYTES this bounds a file, which one task reads whole
REVISIT_BYTES = 100  # shorter payloads are stored again

_RECORD_FIELDS = "record_id string, record_type string, refers_to string, origin_id string, segment int, total long, digest string, block binary"
PAGE_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _bytes(*parts: str | Column) -> Column:
    """Parts joined into one binary value; strings are taken as they are."""
    return F.concat(*[F.encode(F.lit(p), "UTF-8") if isinstance(p, str) else p for p in parts])


def _text(value: Column) -> Column:
    return F.encode(value.cast("string"), "UTF-8")


def _join(parts: Column) -> Column:
    """An array of binary values as one."""
    return F.unhex(F.array_join(F.transform(parts, F.hex), ""))


def _slices(value: Column, size: int) -> Column:
    """A binary value in consecutive parts of ``size`` bytes; one empty part for an empty value."""
    last = F.greatest(F.ceil(F.octet_length(value) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(value, i * size + 1, F.lit(size)))


def chunked(payload: Column, size: int = CHUNK_BYTES) -> Column:
    """A payload in HTTP chunked transfer framing."""
    framed = F.transform(_slices(payload, size), lambda c: _bytes(_text(F.lower(F.hex(F.octet_length(c)))), "\r\n", c, "\r\n"))
    return F.when(F.octet_length(payload) == 0, _bytes("0\r\n\r\n")).otherwise(_bytes(_join(framed), "0\r\n\r\n"))


def first_copies(pages: DataFrame) -> DataFrame:
    """Digest and smallest page_id of every payload that several pages share and that is long enough for a revisit."""
    return (pages.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
            .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1").drop("n"))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html); other columns are ignored.

    A null html is an empty payload, a null url ``urn:unknown``.  Rows that repeat a page_id get a record
    each.  Of equal payloads, the row with the smallest page_id holds the bytes; rows without a page_id always do.
    """
    rows = pages.select(
        "page_id", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
        F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"[\x00-\x20\x7F]", "%20").alias("url"),
    ).withColumn("digest", F.sha2("payload", 256))
    rows = rows.join(first_copies(rows), "digest", "left")
    revisit = F.coalesce(F.col("first_page") < F.col("page_id"), F.lit(False))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http = F.when(revisit, _bytes(f"{head}Content-Length: ", _text(F.octet_length("payload")), "\r\n\r\n")).otherwise(
        _bytes(f"{head}Transfer-Encoding: chunked\r\n\r\n", chunked(F.col("payload"), chunk_bytes)))
    rows = rows.select("url", "digest", "first_page", revisit.alias("revisit"), http.alias("http"), F.when(
        F.octet_length(http) > segment_bytes, F.concat(name, F.lit("#"), F.monotonically_increasing_id(), F.lit(">"))
    ).otherwise(F.concat(name, F.lit(">"))).alias("name"))
    parts = rows.select("*", F.octet_length("http").alias("total"), F.posexplode(_slices(F.col("http"), segment_bytes)).alias("place", "block"))
    n, whole, first = F.col("place") + 1, F.col("total") <= segment_bytes, F.col("place") == 0
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.when(first, F.col("name")).otherwise(F.concat(F.regexp_replace("name", ">$", "."), n, F.lit(">")))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(first, F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("first_page"), F.lit(">"))),
        F.when(~whole, F.concat(F.lit("WARC-Segment-Number: "), n)),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: "), F.col("name"))),
        F.when(~whole & (n * segment_bytes >= F.col("total")), F.concat(F.lit("WARC-Segment-Total-Length: "), F.col("total"))),
        F.when(first, "Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")), F.lit("\r\n"))
    # A record ends with two line ends, which the text writer puts after each row.
    (parts.select(_bytes(_text(header), F.col("block")).cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        stop = start + int(fields["content-length"])
        if data[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} doesn't end where its length says")
        yield fields, data[start:stop]
        at = stop + 4


def dechunk(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions are skipped, trailers ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than its size says")
        at = end + 4 + size


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import gzip

    for frame in frames:
        for content in frame["content"]:
            yield pd.DataFrame([(
                f.get("warc-record-id"), f["warc-type"], f.get("warc-refers-to"), f.get("warc-segment-origin-id"), int(f.get("warc-segment-number", 0)),
                int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None, f.get("warc-payload-digest"), block)
                for f, block in parse_records(gzip.decompress(content))], columns=[x.split()[0] for x in _RECORD_FIELDS.split(", ")]).astype({"total": "Int64"})


def reassembled(records: DataFrame) -> DataFrame:
    """Records with their whole blocks: segments are grouped by the first record's identifier and put in order.

    Fails if a segment is missing or the blocks don't have the total length that the last one states.
    """
    key = F.coalesce("origin_id", "record_id").alias("record_id")
    parts = records.filter("segment > 0").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "refers_to", "digest")])
    joined = parts.withColumn("block", _join(F.col("parts.block")))
    whole = (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    columns = ["record_id", "record_type", "refers_to", "digest", "block"]
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing or too short: "), F.col("record_id"))).cast("binary"))
    return records.filter("segment = 0").select(columns).unionByName(joined.withColumn("block", checked).select(columns))


def _pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").rstrip(">").split("#")[0]
        return int(digits) if digits else None

    for frame in frames:
        rows = []
        for r in frame.itertuples():
            head, _, body = r.block.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
            stated = r.digest.removeprefix("sha256:")
            if r.record_type == "revisit":
                rows.append((number(r.record_id), int(fields["content-length"]), stated, r.record_type, number(r.refers_to), None))
                continue
            payload = dechunk(body) if fields.get("transfer-encoding") == "chunked" else body
            if hashlib.sha256(payload).hexdigest() != stated:
                raise ValueError(f"the payload of {r.record_id} doesn't have its digest")
            rows.append((number(r.record_id), len(payload), stated, r.record_type, None, payload))
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in PAGE_FIELDS.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive folder: page_id, size and digest of the full payload, record type, the page a revisit refers to, payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return reassembled(files.mapInPandas(_records, _RECORD_FIELDS)).mapInPandas(_pages, PAGE_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's record says of its payload."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")
