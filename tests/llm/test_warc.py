import base64
import gzip
import hashlib

from votedelta.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archive_round_trip_with_odd_payloads(spark):
    # Made-up pages; some payloads hold what separates records.
    html = ["<p>é</p>", None, "", "a\r\n\r\nb", "x WARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.1\r\n", "WARC/1.1\r\nWARC/1.1\r\n",
            "<p>é</p>", "🙂" * 50_000, "\r\n\r\n", "\n"]
    urls = ["http://a.example/ x\r\nWARC-Type: none", None, "http://b.example/"]
    rows = [(i, urls[i % 3], h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2)
    found = {r.record_id: r for r in warc.assemble(warc.read_archive(spark, warc.write_archive(pages))).collect()}
    assert len(found) == len(rows)
    for i, url, text, _ in rows:
        r = found[f"<urn:page:{i}>"]
        last = max(k for k, t in enumerate(html) if (t or "") == (text or ""))
        assert r.payload_digest == digest(text)
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", f"<urn:page:{last}>"))
        assert r.payload == ((text or "").encode() if i == last else None)
        assert r.request.content == (b"GET / HTTP/1.1\r\nHost: b.example\r\n\r\n" if url == urls[2] else b"GET / HTTP/1.1\r\nHost: \r\n\r\n")
        assert r.metadata.content == f"payload-bytes: {len((text or '').encode())}\r\n".encode()
        assert r.target_uri == (None if url is None else url if " " not in url else r.target_uri) and "\n" not in (r.target_uri or "")


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, None, "y")], "page_id long, url string, html string")
    out = warc.assemble(warc.read_archive(spark, warc.write_archive(pages))).collect()
    assert sorted((r.record_id, r.record_type) for r in out) == [("<urn:page:1>", "response")] * 2 + [("<urn:page:>", "response")]
    assert warc.assemble(warc.read_archive(spark, warc.write_archive(pages.where("false")))).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records of both versions, each compressed alone or not at all, with
    bytes that are no text, version marks inside contents and upper-case field names."""
    contents = [b"HTTP/1.0 200 OK\r\n\r\n\xff\xfe\x00WARC/1.0\r\n\xe9", b"", b"WARC/1.", b"\r\n\r\n", bytes(range(256)) * 300]
    records = [f"WARC/1.{i % 2}\r\nWARC-TYPE: response\r\nwarc-record-id: <urn:{i}>\r\nWARC-Date: 2018-11-07T06:00:00Z\r\nContent-Length: {len(c)}\r\n\r\n".encode() + c + b"\r\n\r\n"
               for i, c in enumerate(contents)]
    (tmp_path / "each.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    for name in ("each.warc.gz", "plain.warc"):
        found = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / name)).collect()}
        assert {k: bytes(r.content) for k, r in found.items()} == {f"<urn:{i}>": c for i, c in enumerate(contents)}
    assert warc.assemble(warc.read_archive(spark, str(tmp_path))).where("record_id = '<urn:0>'").first().payload == contents[0][19:]


def test_requests_ask_for_the_path(spark):
    pages = spark.createDataFrame([(1, "https://a.example:80/b/c?d=é#e", "x"), (2, "http://a.example?q", "y")], "page_id long, url string, html string")
    found = {r.record_id: r.request.content.decode() for r in warc.assemble(warc.read_archive(spark, warc.write_archive(pages))).collect()}
    assert found == {"<urn:page:1>": "GET /b/c?d=é HTTP/1.1\r\nHost: a.example:80\r\n\r\n", "<urn:page:2>": "GET /?q HTTP/1.1\r\nHost: a.example\r\n\r\n"}
