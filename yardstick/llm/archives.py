"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC file starts with a record that names the version of the format and the fields of all further header lines. Each
header line ends with the length of what follows. A WARC record needs more than ARC has: an id, a type and digests, which
are derived from where the record stood and from its payload. Spark's own reader and writer move the files, so any storage
will do, and a task that runs twice leaves one copy.
"""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How many fields a header line has in each version of ARC.
FIELDS = {b"1": 5, b"2": 10}
RECORDS_PER_FILE = 5_000
RECORDS_AT_ONCE = 200
BREAK = "\r\n"


def _opened(content: bytes) -> io.BufferedReader:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """A document as the server sent it, in head and body; without a head all of it is body."""
    head, gap, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return head + gap, body


def arc_records(content: bytes) -> Iterator[tuple]:
    """Each document of an ARC file: offset, url, ip, 14-digit date, content type, HTTP head and payload.

    The URL may hold spaces, so the other fields are counted from the end of the line. Version 2 also has a result code, a
    checksum, a redirect, an offset and a file name, which WARC has no use for. A line that doesn't fit its version, or a
    document that ends too early, raises ValueError.
    """
    file = _opened(content)
    first = file.readline().rstrip(b"\r\n")
    if not first.startswith(b"filedesc:"):
        raise ValueError("an ARC file starts with its version record")
    version = file.read(int(first.rsplit(b" ", 1)[1])).split(b" ", 1)[0]
    fields = FIELDS[version]
    while True:
        offset = file.tell()
        line = file.readline()
        if not line:
            return
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        parts = line.rsplit(b" ", fields - 1)
        if len(parts) != fields:
            raise ValueError(f"header line at {offset} has {len(parts)} fields; version {version.decode()} has {fields}")
        url, ip, date, kind = (part.decode("utf-8", "replace") for part in parts[:4])
        size = int(parts[-1])
        block = file.read(size)
        if len(block) != size:
            raise ValueError(f"the document at {offset} ends too early")
        yield (offset, url, ip, date, kind, *_split_http(block))


def read_arc(files: DataFrame) -> DataFrame:
    """One row per document of the ARC ``files`` (path, content), plain or gzipped."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                yield from _batches(((path, *record) for record in arc_records(content.as_py())), ARC_COLUMNS)

    return files.select("path", "content").mapInArrow(parsed, ", ".join(f"{name} {kind}" for name, kind in ARC_COLUMNS.items()))


ARC_COLUMNS = {"path": "string", "offset": "bigint", "url": "string", "ip": "string", "date": "string", "content_type": "string",
               "http_head": "binary", "payload": "binary"}
WARC_COLUMNS = {"record_id": "string", "record_type": "string", "url": "string", "date": "string", "payload_digest": "string",
                "refers_to": "string", "http_head": "binary", "payload": "binary"}
_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _batches(records: Iterator[tuple], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in columns.items()])
    rows = []
    for record in records:
        rows.append(record)
        if len(rows) == RECORDS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), schema.types)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), schema.types)], schema=schema)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(*parts: Column) -> Column:
    """A name-based id: the same record gets the same one whenever it is converted."""
    name = F.md5(F.concat_ws(" ", *parts).cast("binary"))
    groups = [F.substring(name, 1, 8), F.substring(name, 9, 4), F.concat(F.lit("3"), F.substring(name, 14, 3)),
              F.concat(F.lit("8"), F.substring(name, 18, 3)), F.substring(name, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def convert_arc(files: DataFrame, folder: str, number: Column | None = None, revisit_from: int = 0) -> None:
    """Convert the ARC ``files`` (path, content) to gzipped WARC files below ``folder``.

    Of documents with equal payloads of at least ``revisit_from`` bytes, the one with the smallest ``number`` (an expression
    over the columns of ``read_arc``; else the first by path and offset) becomes a response record; the others become revisit
    records that name it and keep only their HTTP head. Dates that aren't 14 digits become the start of 1970.
    """
    documents = (read_arc(files).withColumn("payload_digest", sha1_base32(F.col("payload")))
                 .withColumn("record_id", record_id(F.col("path"), F.col("offset")))
                 .withColumn("number", (number if number is not None else F.lit(None)).cast("long")))
    order = F.struct(F.col("number").isNull().alias("last"), "number", "path", "offset")
    same = (documents.where(F.length("payload") >= revisit_from)
            .select("payload_digest", F.struct(order.alias("order"), "record_id", "url").alias("original"))
            .groupBy(F.col("payload_digest").alias("digest")).agg(F.min("original").alias("original"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    found = documents.join(same, F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.col("original").isNotNull() & (F.col("original.record_id") != F.col("record_id")) & (F.length("payload") >= revisit_from)
    found = found.withColumn("revisit", revisit)

    date = F.when(F.col("date").rlike("^[0-9]{14}$"), F.regexp_replace("date", "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")).otherwise("1970-01-01T00:00:00Z")
    whole = F.length("http_head") > 0
    block = F.when(F.col("revisit"), F.col("http_head")).otherwise(F.concat("http_head", "payload"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(BREAK))

    head = F.concat(
        F.lit("WARC/1.1" + BREAK), field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Target-URI", F.col("url")), field("WARC-Date", date),
        field("WARC-IP-Address", F.col("ip")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha1:"), sha1_base32(block))),
        F.when(F.col("revisit"), F.concat(
            field("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            field("WARC-Refers-To", F.col("original.record_id")), field("WARC-Refers-To-Target-URI", F.col("original.url")))).otherwise(""),
        field("Content-Type", F.when(whole, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.length(block).cast("string")), F.lit(BREAK))
    # The text writer puts out the bytes of a string as they are, so a payload in any encoding stays what it was.
    (found.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", BREAK + BREAK).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(content: bytes) -> Iterator[tuple]:
    """Each record of a WARC file: id, type, url, date, payload digest, id of the record it refers to, HTTP head, payload."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) != size:
            raise ValueError("the last record ends too early")
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"],
               fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, fields.get("warc-refers-to"), *_split_http(block))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files below ``folder``, plain or gzipped."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _batches(warc_records(content.as_py()), WARC_COLUMNS)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        parsed, ", ".join(f"{name} {kind}" for name, kind in WARC_COLUMNS.items()))


def page_report(records: DataFrame) -> DataFrame:
    """What ``read_warc`` found, by the page number in each record's HTTP head (``X-Page-Id``).

    Returns page_id, payload_bytes and payload_digest (of the full payload, also for a revisit), record_type, and refers_to,
    the page that a revisit repeats. A response's digest is computed from the payload that was read.
    """
    page = F.regexp_extract(F.col("http_head").cast("string"), r"X-Page-Id: (-?[0-9]+)", 1)
    records = records.select(
        "record_id", "record_type", "refers_to", F.when(page != "", page.cast("long")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"))
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("original"), F.col("payload_bytes").alias("original_bytes"))
    return (records.join(originals, F.col("refers_to") == F.col("original_id"), "left")
            .select("page_id", F.when(F.col("record_type") == "revisit", F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                    "payload_digest", "record_type", F.col("original").alias("refers_to")))
