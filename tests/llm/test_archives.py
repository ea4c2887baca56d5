"""Web archives: exact round trip, revisits, and single lookups through the index."""

import base64
import hashlib

from jobtide.llm.archives import CaptureIndex, parse_records, read_archives, read_index, url_key, write_archives, write_index


def test_round_trip_and_lookup(spark, scratch):
    pages = [(i, f"https://www.Site{i % 7}.example.com/p/{i % 50}?q={i}#x", f"<p>{i}\r\n\r\nWARC/1.1\r\n\n é</p>", "x") for i in range(300)]
    pages += [(300 + i, "http://copy.example/", pages[5][2], "x") for i in range(40)] + [(400, None, None, "x"), (401, "odd url\r\n [", "", "x"), (402, "http://big.example", "é" * 500_000, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, sha1 string").repartition(4)
    write_archives(table, f"{scratch}/warc", "2026-01-01T00:00:00Z")
    captures = read_archives(spark, f"{scratch}/warc")
    write_index(captures, f"{scratch}/index", entries_per_block=20)
    got = {r.page_id: r for r in read_index(spark, f"{scratch}/index").collect()}
    assert got.keys() == {p[0] for p in pages}
    first = {}
    for i, _, html, _ in pages:
        data = (html or "").encode()
        target = first.setdefault(data, i)
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if target == i else ("revisit", target))
    index = CaptureIndex(spark, f"{scratch}/index")
    assert [c["page_id"] for c in index.captures("http://copy.example")] == list(range(300, 340))
    assert index.captures("http://absent.example/") == []
    (capture,) = index.captures(pages[123][1])
    ((_, _, headers, payload),) = parse_records(index.record(capture))
    assert payload.decode() == pages[123][2] and headers["WARC-Record-ID"] == "<urn:page:123>"
    assert url_key("http://www.B.example.com:80/X?y#z") == "com,example,b)/x?y"


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, f"{scratch}/warc", "2026-01-01T00:00:00Z")
    write_index(read_archives(spark, f"{scratch}/warc"), f"{scratch}/index")
    assert read_index(spark, f"{scratch}/index").collect() == []
    assert CaptureIndex(spark, f"{scratch}/index").captures("http://a.example") == []
