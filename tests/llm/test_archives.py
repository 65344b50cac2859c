"""The pages, record headers among them, are made up for the tests."""

import gzip
import hashlib

from pyspark.sql import functions as F

from prosopo.llm.archives import read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
BODIES = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, FAKE, FAKE * 3 + "tail", FAKE * 3 + "tail", "ends\r\n", "ends\r\n\r\n",
          "\r\n\r\n\r\n" * 50, "\r", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n", "x" * 3_000_000]


def _read(spark, rows, path, **options):
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), path, **options)
    return read_archives(spark, path).collect()


def test_round_trip(spark, tmp_path):
    rows = [(100 - i, f"http://example.com/{i}\r\nX: y", b, "x") for i, b in enumerate(BODIES)]
    got = {int(r.record_id[10:-1]): r for r in _read(spark, rows, str(tmp_path / "a"), file_records=4)}
    assert sorted(got) == sorted(r[0] for r in rows)
    for page, url, body, _ in rows:
        data, same = (body or "").encode(), [p for p, _, b, _ in rows if (b or "") == (body or "")]
        digest = hashlib.sha256(data).hexdigest()
        assert got[page].stated_digest == f"sha256:{digest}"
        assert got[page].url == url.replace("\r\n", " ")
        if len(data) >= 100 and page != min(same):
            assert (got[page].record_type, got[page].refers_to) == ("revisit", f"<urn:page:{min(same)}>")
        else:
            assert (got[page].record_type, got[page].refers_to) == ("response", None)
            assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), digest)


def test_files_follow_the_format(spark, tmp_path):
    _read(spark, [(1, "u", "body", None)], str(tmp_path / "a"))
    data = b"".join(gzip.open(f).read() for f in (tmp_path / "a").glob("*.gz"))
    head, block = data.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert f"Content-Length: {len(block) - 4}".encode() in head and block.endswith(b"body\r\n\r\n")


def test_odd_rows(spark, tmp_path):
    long = "y" * 200
    got = _read(spark, [(None, None, long, None), (4, None, long, None), (4, None, long, None), (None, "u", None, None)], str(tmp_path / "a"))
    assert sorted((r.record_type, r.record_id or "", r.refers_to or "") for r in got) == [
        ("response", "", ""), ("response", "<urn:page:4>", ""), ("response", "<urn:page:4>", ""), ("revisit", "", "<urn:page:4>")]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(empty.filter(F.lit(True)), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0
