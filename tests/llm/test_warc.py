"""Archives written and read back."""

import base64
import gzip
import hashlib

from capflow.llm import warc

# Made-up pages: equal payloads, nulls, payloads that look like records, odd addresses.
PAGES = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nX: y", "<p>é</p>"), (2, None, None), (4, "http://c/", ""),
         (5, "http://d/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "http://e/", "\n" * 9), (None, "http://f/", "<p>é</p>"),
         (7, "http://g/", "x" * 3_000_000), (8, "http://h/", "once"), (8, "http://h/", "once")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"), "2026-01-01T00:00:00Z", per_file=2)
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(captures) == len(PAGES)
    found = []
    for c in captures:
        fields = dict(x.split(": ") for x in c.metadata.fields.splitlines() if x)
        page = fields.get("page") and int(fields["page"])
        html = next(h or "" for i, _, h in PAGES if i == page)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert c.response.payload_digest == digest
        assert c.response.payload == (b"" if c.response.record_type == "revisit" else html.encode())
        assert f"Content-Length: {len(html.encode())}" in c.response.fields and c.request.fields.startswith("GET ")
        found.append((page, c.response.record_type, fields.get("refers-to-page")))
    revisits = {(3, None), (1, None), (4, "2")}
    assert {(p, r) for p, kind, r in found if kind == "revisit"} == revisits
    assert sorted(str(p) for p, kind, _ in found if kind == "response") == ["2", "5", "6", "7", "8", "8", "None"]


def test_reads_archives_of_others(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\n\r\nhi"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nwarc-record-id: <a>\r\nContent-Type: application/http\r\n" \
             b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(record))
    (tmp_path / "two.warc").write_bytes(record.replace(b"<a>", b"<b>"))
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    assert sorted((r.capture_id, bytes(r.response.payload), r.request) for r in rows) == [("<a>", b"hi", None), ("<b>", b"hi", None)]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).count() == 0
