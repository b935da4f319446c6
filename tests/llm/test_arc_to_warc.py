"""ARC to WARC: both header versions, round trip of payloads, revisits."""

from __future__ import annotations

import gzip
import hashlib

from tidemark.llm.arc_to_warc import convert_archive, key_of, parse_arc, read_arc, read_warc, record_id, to_warc, write_warc

PAGES = {
    -7: b"a" * 200, 1: b"", 2: b"short", 3: b"short", 4: b"a" * 200, 5: b"\r\n\r\nWARC/1.0\r\n\r\n" * 20, 6: "é日本".encode() * 40,
    9: b"a" * 200, 2**62: bytes(range(256)) * 3, 11: b"z" * 300_000,
}


def arc_record(version: int, payload: bytes) -> bytes:
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + payload
    middle = b"" if version == 1 else b" 200 abc - 77 old.arc"
    return b"http://a.example/p 192.0.2.7 19991231235959 text/html" + middle + b" %d\n" % len(block) + block


def test_payloads_come_back(spark, tmp_path):
    rows = [(key, 1 + i % 2, bytearray(arc_record(1 + i % 2, payload))) for i, (key, payload) in enumerate(PAGES.items())]
    parsed = parse_arc(spark.createDataFrame(rows, "key long, version long, record binary").repartition(3))
    write_warc(to_warc(parsed), f"{tmp_path}/warc")
    got = {r.key: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert set(got) == set(PAGES)
    for key, payload in PAGES.items():
        r = got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", -7) if key in (4, 9) else ("response", None))
        assert bytes(r.payload) == (b"" if key in (4, 9) else payload)
        assert (r.url, r.date) == ("http://a.example/p", "1999-12-31T23:59:59Z")


def test_archive_files(spark, tmp_path):
    versions = {1: b"1 0 me\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 me\nfields\n"}
    for version, names in versions.items():
        first = b"filedesc://old.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(names) + names
        data = first + b"".join(b"\n" + arc_record(version, p) for p in PAGES.values())
        (tmp_path / f"v{version}.arc.gz").write_bytes(gzip.compress(data))
    report = convert_archive(read_arc(spark, str(tmp_path)))
    want = sorted(hashlib.sha256(p).hexdigest() for p in PAGES.values()) * 2
    assert sorted(r.payload_digest for r in report.collect()) == sorted(want)


def test_odd_records(spark):
    schema = "key long, version long, record binary"
    assert convert_archive(spark.createDataFrame([], schema)).count() == 0
    r = convert_archive(spark.createDataFrame([(1, 1, None), (2, None, bytearray(b"no header"))], schema)).collect()
    assert [(x.payload_bytes, x.record_type) for x in r] == [(0, "response")] * 2


def test_identifiers_hold_the_key(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 123456789]
    frame = spark.createDataFrame([(k,) for k in keys], "key long")
    assert [key_of(r[0]) for r in frame.select(record_id(frame["key"])).collect()] == keys
