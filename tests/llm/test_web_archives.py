"""Archives by other writers, and hosts judged by few or many of their links. All
records and pages are made up."""

from __future__ import annotations

import gzip

from civicflow.llm import urls, warc


def _member(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    digests = {"WARC-Block-Digest": f"sha1:{warc.digest(http + b'<p>')}", "WARC-Payload-Digest": f"sha1:{warc.digest(b'<p>')}"}
    named = lambda kind, k: {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{k}>"}
    page = {"WARC-Target-URI": "http://h/", "Content-Type": "application/http; msgtype=response"}
    members = [_member(named("warcinfo", 1) | {"Content-Type": "application/warc-fields"}, b"software: x\r\n"),
               _member(named("response", 2) | page | digests, http + b"<p>"),
               _member(named("response", 3) | page, http + b"<p>"),
               _member(named("revisit", 4) | page | {"WARC-Refers-To": "<urn:uuid:2>"}, http),
               _member(named("metadata", 5), b"")]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(members))
    rows = warc.read_archives(spark.createDataFrame([(f"file:{tmp_path}/x.warc.gz",)], "path string")).collect()
    got = {r.record_id: (r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.refers_to_id, r.verified) for r in rows}
    assert got == {"urn:uuid:1": ("warcinfo", b"software: x\r\n", 13, None, False), "urn:uuid:2": ("response", b"<p>", 3, None, True),
                   "urn:uuid:3": ("response", b"<p>", 3, None, False), "urn:uuid:4": ("revisit", None, None, "urn:uuid:2", False),
                   "urn:uuid:5": ("metadata", b"", 0, None, False)}
    assert all(r.page_id is None and r.refers_to is None for r in rows)


def test_any_gzip_reader_sees_the_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://h/", "<p>one"), (2, None, None)], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"file:{tmp_path}/out").collect()
    plain = b"".join(gzip.decompress(open(r.path.removeprefix("file:"), "rb").read()) for r in files)
    assert plain.count(b"WARC/1.1\r\n") == 2 and b"\r\n\r\n<p>one\r\n\r\n" in plain


def test_one_link_does_not_block_a_large_host(spark):
    link = '<a href="https://bad.com/de/x">x</a>'
    pages = [(0, "https://bad.com/de/x", "")] + [(i, f"http://large.net/{i}", link if i == 1 else "") for i in range(1, 200)]
    pages += [(i, f"http://small.net/{i}", link if i % 4 else '<a href="http://fine.net">x</a>') for i in range(200, 240)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {(r.host, r.verdict) for r in urls.judge_urls(frame).collect()}
    assert got == {("bad.com", "block"), ("large.net", "allow"), ("small.net", "block")}


def test_standing_spreads_until_it_is_settled(spark):
    # a ring of hosts: every score is that of a seed plus what comes round, damped at each step
    n = 70
    links = spark.createDataFrame([(f"h{i}", f"h{(i + 1) % n}", 1.0) for i in range(n)], "source string, target string, share double")
    seeds = spark.createDataFrame([(f"h{i}", 1.0 if i == 0 else 0.0) for i in range(n)], "host string, seed double")
    got = {r.host: r.score for r in urls.spread(seeds, links).collect()}
    assert all(abs(got[f"h{i}"] - 0.85 ** i) < 0.01 for i in range(n))
