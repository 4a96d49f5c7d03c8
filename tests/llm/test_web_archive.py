"""Web archives: pages come back from the written files as they went in."""

import base64
import gzip
import hashlib
import os

from chainlens.llm.web_archive import assemble_captures, read_records, write_archive
from chainlens.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest string"
SAME = "<p>é ß 汉</p>"


def captures_of(spark, rows, **options):
    folder = scratch_path(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, **options)
    return {c.capture_id: c for c in assemble_captures(read_records(spark, folder)).collect()}


def page_of(capture):
    found = capture.metadata[0].headers.get("page-id")
    return None if found is None else int(found)


def test_round_trip(spark):
    rows = [
        (5, "http://a.example.com/x?y=1#part", SAME, "x"), (3, "http://b.example.com", SAME, "x"), (9, None, SAME, None),
        (1, "http://c.example.com/ a", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc", "x"),
        (2, "http://d.example.com/", None, "x"), (4, "", "", "x"), (7, "http://e.example.com/", "long " * 60_000, "x"),
        (7, "http://e.example.com/", "long " * 60_000, "x"), (None, "http://f.example.com/", SAME, "x"),
        (8, "http://g.example.com/", "ends on the mark WARC/1.1\r\n", "x"),
    ]
    captures = captures_of(spark, rows)
    found = {page_of(c): c for c in captures.values()}
    texts = {page_id: (html or "").encode() for page_id, _, html, _ in rows}
    assert len(captures) == len(found) == len(texts)
    revisits = {5: 3, 9: 3, None: 3, 4: 2}
    for page_id, capture in found.items():
        response = capture.response
        assert response.payload_digest == base64.b32encode(hashlib.sha1(texts[page_id]).digest()).decode()
        assert (response.payload_bytes, response.intact) == (len(texts[page_id]), True)
        assert len(capture.requests) == len(capture.metadata) == 1
        if page_id in revisits:
            assert response.type == "revisit" and response.payload == b""
            assert page_of(captures[response.refers_to]) == revisits[page_id]
        else:
            assert response.type == "response" and bytes(response.payload) == texts[page_id]
    assert found[5].requests[0].headers == {"host": "a.example.com"}


def test_small_payloads_are_repeated(spark):
    captures = captures_of(spark, [(i, "http://a.example.com/", SAME, "x") for i in range(4)], least_bytes=100)
    assert [c.response.type for c in captures.values()] == ["response"] * 4


def test_empty_table(spark):
    assert captures_of(spark, []) == {}


def record(kind, name, *links, block=b""):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"WARC-Concurrent-To: <{link}>" for link in links),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_links_in_any_direction(spark):
    folder = scratch_path(spark, "test-archive")
    os.makedirs(folder)
    files = [
        [record("warcinfo", "w"), record("response", "r1", block=b"one"), record("request", "q1", "r1"), record("metadata", "m1", "q1")],
        [record("request", "q2"), record("response", "r2", "q2", block=b"\xff\x00"), record("metadata", "m3", "gone")],
        [record("request", "q3", "gone"), record("response", "cut", block=b"cut off")[:-8]],
    ]
    for i, records in enumerate(files):
        with open(f"{folder}/{i}.warc.gz", "wb") as out:
            out.write(b"".join(map(gzip.compress, records)))
    got = {
        c.capture_id: (c.response and bytes(c.response.payload), *([r.record_id for r in part or []] for part in (c.requests, c.metadata)))
        for c in assemble_captures(read_records(spark, folder, "WARC/1.0")).collect()}
    assert got == {
        "<r1>": (b"one", ["<q1>"], ["<m1>"]), "<r2>": (b"\xff\x00", ["<q2>"], []),
        "<gone>": (None, ["<q3>"], ["<m3>"]), "<w>": (None, [], ["<w>"]),
    }
