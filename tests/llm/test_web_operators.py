"""The web archive reader and the URL filter, on archives and pages that the tests build."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random
import struct
import zipfile

import pyarrow as pa
import pytest

from tillroll.llm import jobs, url_filters, web_archives
from tillroll.llm.storage import Scratch


def record(number: int, payload: bytes | None, refers_to: int | None = None) -> bytes:
    block = b"" if payload is None else b"HTTP/1.1 200 OK\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: {'revisit' if payload is None else 'response'}\r\nWARC-Record-ID: <r:{number}>\r\n"
    head += f"WARC-Refers-To: <r:{refers_to}>\r\n" if refers_to is not None else ""
    head += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def package(records: list[bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    out, index, offset = io.BytesIO(), "", 0
    for data in records:
        index += f"x 2020 {json.dumps({'filename': 'd.warc.gz', 'offset': str(offset), 'length': str(len(data))})}\n"
        offset += len(data)
    with zipfile.ZipFile(out, "w", method) as z:
        z.writestr("archive/d.warc.gz", b"".join(records))
        z.writestr("indexes/i.cdxj", index)
        z.comment = b"a comment PK\5\6 with a false end"
    return out.getvalue()


def test_records_are_read_in_place(spark, target):
    payloads = [b"", b"<html>" * 9000, "ünï\r\n\r\nx".encode()]
    with open(f"{target}/a.wacz", "wb") as f:
        f.write(package([*(record(k, p) for k, p in enumerate(payloads)), record(3, None, 1), record(4, None, 77)]))
    with open(f"{target}/b.wacz", "wb") as f:
        f.write(package([]))
    records = web_archives.without_payloads(web_archives.read_records(web_archives.packages(spark, target)))
    rows = web_archives.resolve_revisits(records).collect()
    found = {r.record_id: (r.payload_bytes, r.payload_digest) for r in rows}
    expected = {f"<r:{k}>": (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for k, p in enumerate(payloads)}
    assert found == expected | {"<r:3>": expected["<r:1>"], "<r:4>": (None, None)}


def test_zip64_directory():
    """A small package whose directory is rewritten to hold all its numbers as ZIP64."""
    data = package([record(0, b"x")])
    plain = web_archives.members(pa.BufferReader(data))
    directory = b"".join(
        b"PK\1\2" + struct.pack("<HHHHHHLLLHHHHHLL", 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, len(m.name), 28, 0, 0, 0, 0, 2**32 - 1)
        + m.name.encode() + struct.pack("<HHQQQ", 1, 24, m.size, m.size, m.start) for m in plain
    )
    start = len(data)
    end64 = b"PK\6\6" + struct.pack("<QHHLLQQQQ", 44, 45, 45, 0, 0, len(plain), len(plain), len(directory), start)
    locator = b"PK\6\7" + struct.pack("<LQL", 0, start + len(directory), 1)
    end = b"PK\5\6" + struct.pack("<HHHHLLH", 0, 0, 2**16 - 1, 2**16 - 1, 2**32 - 1, 2**32 - 1, 0)
    assert web_archives.members(pa.BufferReader(data + directory + end64 + locator + end)) == plain


def test_compressed_and_damaged_packages_fail_with_a_reason():
    compressed = pa.BufferReader(package([record(0, b"x")], zipfile.ZIP_DEFLATED))
    with pytest.raises(ValueError, match="compressed"):
        list(web_archives.record_places(compressed))
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archives.members(pa.BufferReader(b"x" * 100))


def test_pages_come_back_from_their_archives(spark, target):
    """Equal payloads refer to the page with the greatest id; repeated pages stay repeated."""
    html = ["<p>a</p>", None, "", "<p>a</p>", "ü" * 70_000, "<p>a</p>"]
    rows = [(k, f"http://x.org/{k}", h) for k, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, rows[0], rows[5]], "page_id long, url string, html string")
    pages.write.parquet(f"{target}/pages.parquet")
    expected = []
    for page_id, _, h in [*rows, rows[0], rows[5]]:
        payload = (h or "").encode()
        first = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        kind = ("response", None) if first == page_id else ("revisit", first)
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    assert sorted(map(tuple, jobs.archived_pages(spark, target).collect()), key=str) == sorted(expected, key=str)


RULES = {"net/": "block", "example.net/en/": "allow", "bad.org/": "block", "good.org/": "allow"}


def test_urls_are_judged_by_rule_then_by_links(spark):
    link = '<a href="https://{}/x">'.format
    rows = [
        ("http://A.Example.NET/en/1?q", None), ("http://example.net/fr/", ""), ("http://notexample.net/en/", ""),
        ("http://x.net", ""), ("ftp://h://x/y#z", ""), ("nothing", ""), (None, None),
        ("http://farm.com/", link("BAD.org") * 3), ("http://fan.com/", link("good.org")),
        ("http://good.org/", link("friend.com")), ("http://bad.org/", link("victim.com")),
        ("http://friend.com/", link("bad.org") + link("good.org")), ("http://victim.com/?http://net/", ""),
    ]
    pages = spark.createDataFrame([(k, u, h, "clash") for k, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")
    found = sorted(url_filters.judge_pages(pages, RULES, Scratch(spark, "t")).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/", "net/", "block"),
        ("notexample.net", "/en/", "net/", "block"), ("x.net", "", None, "allow"), ("h:", "//x/y", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"),
        ("farm.com", "/", None, "block"), ("fan.com", "/", None, "allow"),
        ("good.org", "/", "good.org/", "allow"), ("bad.org", "/", "bad.org/", "block"),
        ("friend.com", "/", None, "allow"), ("victim.com", "/", None, "allow"),
    ]
    assert url_filters.judge_pages(pages.limit(0), RULES, Scratch(spark, "t")).collect() == []


def test_hosts_that_share_a_blocked_neighbour_are_all_blocked(spark):
    link = '<a href="https://{}/x">'.format
    rows = [("http://bad.org/", "")] + [(f"http://farm{k}.com/", link("bad.org")) for k in range(20)]
    rows += [("http://farm-of-farms.com/", link("farm1.com") + link("farm2.com"))]
    rows += [("http://news.com/", link("bad.org") + "".join(link(f"site{k}.com") for k in range(9)))]
    pages = spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    found = {r.host: r.verdict for r in url_filters.judge_pages(pages, RULES, Scratch(spark, "t")).collect()}
    assert {host for host, verdict in found.items() if verdict == "allow"} == {"news.com"}


def test_one_bad_link_on_a_large_site_is_not_held_against_it(spark):
    rows = [("http://bad.org/", "")] + [(f"http://site.com/{k}", "") for k in range(500)]
    rows += [("http://site.com/x", '<a href="http://bad.org/">')]
    pages = spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(rows)], "page_id long, url string, html string")
    found = url_filters.judge_pages(pages.union(pages), RULES, Scratch(spark, "t"))
    assert {(r.host, r.verdict) for r in found.collect()} == {("bad.org", "block"), ("site.com", "allow")}


def test_distrust_is_the_personalised_pagerank_of_blocked_hosts(spark):
    """Walks from each host over a made-up graph, followed step by step."""
    pick = random.Random(4)
    hosts = [f"h{k}.com" for k in range(12)] + ["bad.org", "x.bad.org"]
    links = {h: [pick.choice([o for o in hosts if o != h]) for _ in range(pick.randint(1, 5))] for h in hosts}
    rows = [(k, f"http://{h}/", "".join(f'<a href="http://{t}/">' for t in links[h])) for k, h in enumerate(hosts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.host: r.distrust for r in url_filters.judge_pages(pages, RULES, Scratch(spark, "t")).collect()}
    for start in hosts:
        at, met = {start: 1.0}, 0.0
        for _ in range(200):
            met += sum(p for h, p in at.items() if h.endswith("bad.org"))
            onward: dict[str, float] = {}
            for h, p in at.items():
                for target in links[h]:
                    onward[target] = onward.get(target, 0.0) + url_filters.DAMPING * p / len(links[h])
            at = onward
        assert abs(found[start] - met) <= url_filters.TOLERANCE, start
