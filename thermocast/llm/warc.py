"""Write pages as WARC archives, read archives back and assemble their transactions.

Every capture is three records: the response (or a revisit, where an equal
payload is stored elsewhere), its request and its metadata. The last two name
the first in ``WARC-Concurrent-To``, and reading joins them by that name.

Spark's text files write and read the archives, so any storage that Spark
reaches will do. What ends a record is also the line separator: each row
written is one record. Reading splits at the start of the next record, and the
declared length tells whether a payload itself holds that mark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.columns import without

END = "\r\n\r\n"
#: What a record of any version begins with. A separator that began with the line ends before it could be
#: overlooked: after a block that ends in a line end too, they may lie across two of the reader's buffers.
MARK = "WARC/"
HTTP_OK = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("uri", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.string())])
RECORD_FIELDS = ("record_id string, record_type string, concurrent_to string, uri string, payload_digest string, "
                 "payload_bytes long, payload binary, fields string")


def record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of a record up to its end mark. Headers whose value is null are left out."""
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def header_safe(value: Column) -> Column:
    """``value`` with its white space and control characters as ``%20``, since a header is one line."""
    return F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit: int = 1000, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write three records for each page to gzipped archives in the new folder ``path``.

    Of equal payloads of at least ``least_revisit`` bytes, those with the
    largest page number are stored and the others revisit them. Null html is
    an empty payload. Null page numbers come below all others.
    """
    rows = pages.select(F.col(page).alias("page"), header_safe(F.col(url)).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= least_revisit
    stored = (rows.where(large).groupBy("digest")
              .agg(F.max(F.struct("page", "url")).alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    rows = rows.join(stored, "digest", "left").withColumn(
        "revisits", F.col("first").isNotNull() & ~F.col("first.page").eqNullSafe(F.col("page")))

    def new_id() -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))

    rows = rows.withColumn("id", new_id())
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    side = [*common, ("WARC-Concurrent-To", F.col("id"))]
    response = record(
        F.when(F.col("revisits"), "revisit").otherwise("response"), F.col("id"), [
            *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(F.col("revisits"), SAME_PAYLOAD)),
            ("WARC-Refers-To-Target-URI", F.when(F.col("revisits"), F.col("first.url"))),
            ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(F.col("revisits"), HTTP_OK).otherwise(F.concat(F.lit(HTTP_OK), "html")))
    request = record(F.lit("request"), new_id(), [*side, ("Content-Type", F.lit("application/http; msgtype=request"))],
                     F.lit(f"GET / HTTP/1.1{END}"))
    metadata = record(F.lit("metadata"), new_id(), [*side, ("Content-Type", F.lit("application/warc-fields"))],
                      F.concat(F.lit("page: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit("\r\n")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def parse(raw: bytes, payloads: bool) -> dict:
    """The fields of one record. Only a response has a payload: what follows its HTTP headers."""
    head, _, block = raw.partition(END.encode())
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(headers["Content-Length"])]
    kind = headers["WARC-Type"]
    row = {"record_id": headers["WARC-Record-ID"], "record_type": kind, "uri": headers.get("WARC-Target-URI"),
           "concurrent_to": headers.get("WARC-Concurrent-To"),
           "payload_digest": headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None}
    if kind == "response":
        payload = block.partition(END.encode())[2]
        row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                "payload": payload if payloads else None}
    elif kind == "metadata":
        row["fields"] = block.decode("utf-8", "replace")
    return row


def whole(raw: bytes) -> bool:
    """Whether ``raw`` holds all of the block that its header declares; more than that and an end mark is an error."""
    head, end, block = raw.partition(END.encode())
    lengths = [line[15:] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not end or not lengths or len(block) < int(lengths[0]):
        return False
    if block[int(lengths[0]):] not in (b"", END.encode()):
        raise ValueError("an archive holds more than a record declares")
    return True


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the gzipped archives under ``path``; ``payloads=False`` reads but doesn't return payloads."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = b""
        for batch in batches:
            rows = []
            for piece in batch.column(0).to_pylist():
                # a gzipped archive is read by one task, in order, so the rest of a record comes next
                if not pending and not piece:
                    continue  # what comes before an archive's first record
                pending += MARK.encode() + piece
                if whole(pending):
                    rows.append(parse(pending, payloads))
                    pending = b""
            yield pa.RecordBatch.from_pylist(rows, RECORD)
        if pending:
            raise ValueError("an archive ends within a record")

    pieces = spark.read.option("lineSep", MARK).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(split, RECORD_FIELDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    A revisit stands in ``response`` without a payload. A record that names no
    other is a capture of its own; missing sides are null. Metadata records may be many.
    """
    def side(*kinds: str) -> Column:
        return F.when(F.col("record_type").isin(*kinds), F.struct(
            "record_type", "uri", "payload_digest", "payload_bytes", "payload"))

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.max(side("response", "revisit")).alias("response"), F.max(side("request")).alias("request"),
        F.collect_list(F.when(F.col("record_type") == "metadata", F.col("fields"))).alias("metadata"))


def resolve_revisits(found: DataFrame) -> DataFrame:
    """``found`` captures with ``page``, ``stored_page`` and ``payload_bytes``, taken for revisits from the original.

    ``stored_page`` is null where the payload is stored with the capture itself.
    """
    found = without(found, "page", "stored_page", "payload_bytes").withColumn("page", F.regexp_extract(
        F.array_join("metadata", ""), r"(?m)^page: ([0-9-]+)", 1).try_cast("long"))
    kind, digest = F.col("response.record_type"), F.col("response.payload_digest")
    wanted = found.where(kind == "revisit").select(digest.alias("digest")).distinct()
    stored = (found.where(kind == "response").select(digest.alias("digest"), "page", "response.payload_bytes")
              .join(wanted, "digest", "left_semi").groupBy("digest")
              .agg(F.max("page").alias("stored_page"), F.max("payload_bytes").alias("stored_bytes")))
    joined = found.join(stored, (kind == "revisit") & (digest == stored["digest"]), "left")
    return joined.select(*[found[c] for c in found.columns], "stored_page", F.coalesce(
        F.col("response.payload_bytes"), "stored_bytes").alias("payload_bytes"))
