import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from careplan.llm.warc import WarcReader, archive_pages, opened, page_records, read_archives

PAGES = [(1, "http://a/", "x" * 99), (2, "http://b/", "x" * 99), (3, None, "é" * 50), (9, "http://c/\r\nx", "é" * 50), (5, "u", "é" * 50),
         (6, "u", None), (7, "u", ""), (8, "u", "<p>\r\n\r\n</p>" * 40_000), (None, "u", "é" * 50)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")


def test_payloads_come_back_and_repeats_are_stored_once(spark, tmp_path):
    back = {r["record_id"]: r for r in archive_pages(pages(spark), str(tmp_path / "w")).collect() if r["record_id"]}
    for page_id, _, html in PAGES[:-1]:
        row, data = back[f"<urn:page:{page_id}>"], (html or "").encode()
        again = page_id in (9, 5)
        assert row["record_type"] == ("revisit" if again else "response")
        assert row["refers_to"] == ("<urn:page:3>" if again else None)
        assert row["payload"] == (None if again else data)
        assert row["content_length"] == len(data)
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(data).hexdigest()


def test_header_conditions_reach_the_reader(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "w"))
    revisits = read_archives(spark, str(tmp_path / "w")).where(F.col("record_type") == "revisit")
    assert revisits.count() == 3
    reader, kind, size = WarcReader("", True), EqualTo(("record_type",), "revisit"), EqualTo(("content_length",), 5)
    assert list(reader.pushFilters([kind, size])) == [size] and reader.wanted == {"record_type": {"revisit"}}
    heads = read_archives(spark, str(tmp_path / "w"), payload=False).collect()
    assert len(heads) == len(PAGES) and {r["payload"] for r in heads} == {None}


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"body" * 30_000
    records = [record("warcinfo", b"software: made up"), record("response", http), record("request", b"")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    found = read_archives(spark, str(tmp_path)).collect()
    assert sorted(r["record_type"] for r in found) == sorted(["warcinfo", "response", "request"] * 2)


def test_files_are_common_gzip_and_no_pages_make_no_records(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path / "w"))
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "w").glob("*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(PAGES)
    assert archive_pages(pages(spark, []), str(tmp_path / "none")).count() == 0


def test_dates_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        date = page_records(spark.createDataFrame([(1, "http://a.example", "x")], "page_id long, url string, html string")).first()["date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    made = datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    assert abs((datetime.now(timezone.utc) - made).total_seconds()) < 600


def test_stores_are_found_by_the_names_that_spark_uses(monkeypatch, tmp_path):
    assert opened(str(tmp_path))[1] == opened(f"file://{tmp_path}")[1] == str(tmp_path)
    with pytest.raises(ValueError, match="dbfs:/archives"):
        opened("dbfs:/archives")

    class Asked:
        from_uri = staticmethod(lambda uri: uri)
    monkeypatch.setattr(fs, "FileSystem", Asked)
    assert opened("s3a://bucket/folder") == "s3://bucket/folder"
