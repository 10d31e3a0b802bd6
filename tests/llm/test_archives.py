"""Legacy archives, made up here in both versions, become WARC files that hold the same payloads."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from yardstick.llm import archives
from yardstick.plans.workspace import new_output_dir


def _arc(version, documents):
    two = version == 2
    about = f"{version} 0 test\n".encode()
    parts = [f"filedesc://t 0.0.0.0 20050101000000 text/plain {'200 - - 0 t ' if two else ''}{len(about)}\n".encode(), about]
    for page, payload in documents:
        block = f"HTTP/1.1 200 OK\r\nX-Page-Id: {page}\r\n\r\n".encode() + payload
        parts += [f"\nhttp://a/b c 192.0.2.1 20050101000000 text/html {'200 - - 0 t ' if two else ''}{len(block)}\n".encode(), block]
    return b"".join(parts)


def test_archives_keep_payloads_and_name_the_first_of_equal_ones(spark):
    payloads = {1: b"WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1", 2: b"", 3: b"\xff\x00 not utf-8", 4: b"", 5: b"\xff\x00 not utf-8", 0: b"\xff\x00 not utf-8"}
    items = list(payloads.items())
    files = spark.createDataFrame([("one", _arc(1, items[:3])), ("two", gzip.compress(_arc(2, items[3:])))], "path string, content binary")
    folder = new_output_dir(spark, "test-warc")
    page = F.regexp_extract(F.col("http_head").cast("string"), "X-Page-Id: ([0-9]+)", 1)
    archives.convert_arc(files, folder, page)
    found = {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to)
             for row in archives.page_report(archives.read_warc(spark, folder)).collect()}
    first = {1: None, 2: None, 4: 2, 0: None, 3: 0, 5: 0}
    assert found == {i: (len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), "revisit" if first[i] is not None else "response", first[i])
                     for i, x in payloads.items()}


def test_a_header_that_does_not_fit_its_version_is_an_error():
    with pytest.raises(ValueError):
        list(archives.arc_records(_arc(1, [(1, b"x")]).replace(b"1 0 test", b"2 0 test")))
