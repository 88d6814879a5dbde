"""Archives and URL lists on small made-up captures."""

import base64
import gzip
import hashlib
from datetime import datetime

from blockseal.llm import url_filter, web_archives


def arc(version, captures):
    more = {1: "", 2: "200 - - 0 a.arc "}[version]
    block = f"{version} 0 Example\nURL IP-address Archive-date Content-type {'Archive-length' if version == 1 else 'Result-code Checksum Location Offset Filename Archive-length'}\n"
    out = f"filedesc://a.arc 0.0.0.0 19960101000000 text/plain {more}{len(block)}\n{block}\n".encode()
    for url, date, body in captures:
        content = b"HTTP/1.1 200 OK\r\n\r\n" + body
        out += f"{url} 1.2.3.4 {date} text/html {more}{len(content)}\n".encode() + content + b"\n"
    return out


def test_conversion_round_trip(spark, tmp_path):
    first = arc(1, [("http://a.com/x y", "19990101000000", b"hello"), ("http://a.com/", "19990101000001", b""),
                    ("http://b.com/", "19990103000000", "é\n\r\n WARC/1.1\n".encode() * 9)])
    second = arc(2, [("http://c.com/", "19980101000000", b"hello"), ("http://d.com/", "20000101000000", b"")])
    files = [("a/one.arc", b"no header line\n" + first), ("a/two.arc.gz", gzip.compress(second[:90]) + gzip.compress(second[90:])),
             ("a/empty.arc", b"")]
    archives = spark.createDataFrame(files, "path string, content binary")
    web_archives.convert_archives(archives, str(tmp_path / "out"))
    rows = web_archives.read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted(r.record_type for r in rows) == ["response"] * 3 + ["revisit"] * 2 + ["warcinfo"] * 2
    by_url = {r.url: r for r in rows if r.record_type != "warcinfo"}
    assert by_url["http://a.com/x y"].refers_to_id == by_url["http://c.com/"].record_id
    assert by_url["http://d.com/"].refers_to_date == by_url["http://a.com/"].date
    for url, body in (("http://c.com/", b"hello"), ("http://a.com/x y", b"hello"), ("http://b.com/", "é\n\r\n WARC/1.1\n".encode() * 9)):
        assert by_url[url].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert by_url[url].payload_bytes == len(body)
    assert bytes(by_url["http://b.com/"].payload) == "é\n\r\n WARC/1.1\n".encode() * 9


def test_captures_judged_by_entries_in_force(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("bad.com", "block", day(5)), ("bad.com", "remove", day(10)), ("Bad.com/ok", "allow", day(1)),
         ("ads.good.com", "block", day(1)), (None, "block", day(1)), ("late.com", "block", None)],
        "pattern string, action string, changed_at timestamp")
    cases = [("http://bad.com/", 4, True), ("http://bad.com/", 5, False), ("http://www.BAD.com:80/x", 9, False),
             ("http://bad.com/", 10, True), ("http://bad.com/ok/page?q", 6, True), ("http://bad.com/okay", 6, False),
             ("https://u@ads.good.com", 2, False), ("http://good.com/", 2, True), (None, 6, True), ("no url", 6, True),
             ("http://notbad.com/", 6, True), ("http://bad.com/", 5, False)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(cases)] + [(99, "http://bad.com/", None)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.kept for r in url_filter.judge_captures(captures, changes).collect()}
    assert got == {i: kept for i, (*_, kept) in enumerate(cases)} | {99: True}
    assert url_filter.judge_captures(captures.limit(0), changes).collect() == []
    assert url_filter.judge_captures(captures, changes.limit(0)).where("NOT kept").count() == 0
