"""Web archives: exact round trips, revisits, foreign archives and damage."""

import glob

import zstandard
from pyspark.sql import functions as F

from ratewise.llm import web_archives

# Made-up pages: repeated, empty and missing payloads, a repeated row, line ends and odd letters.
PAGES = [(i, f"http://a.example/{i}", f"<html>page {i} of the same kind of site, é {'x' * i}</html>") for i in range(40)] + [
    (50, "http://b.example/ 1\r\nX: y", "twice"), (51, None, "twice"), (52, "u", "P*M\x18\0\0\0\0 (µ/ý"), (53, "u", ""), (54, "u", None),
    (55, "u", "\r\n\r\nWARC/1.1\r\n"), (56, "u", "again"), (56, "u", "again"), (57, "u", "long " * 200_000), (None, "u", "again"),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "page_id BIGINT, url STRING, html STRING, payload STRING")


def test_archives_give_back_every_page(spark, scratch):
    web_archives.write_archives(pages(spark, PAGES).repartition(3), f"{scratch}/warc")
    rows = web_archives.read_archives(spark, f"{scratch}/warc").collect()
    assert len(rows) == len(PAGES) and not any(r.error for r in rows)
    assert {r.target_uri for r in rows if r.record_id == "urn:page:50"} == {"http://b.example/%201%0D%0AX:%20y"}
    kept = {r.record_id: bytes(r.payload) for r in rows if r.record_type == "response"}
    got = sorted((r.record_id, kept[r.refers_to or r.record_id]) for r in rows)
    assert got == sorted((f"urn:page:{i}", (html or "").encode()) for i, _, html in PAGES)
    assert {(r.record_id, r.refers_to) for r in rows if r.refers_to} == {
        ("urn:page:50", "urn:page:51"), ("urn:page:53", "urn:page:54"), ("urn:page:None", "urn:page:56"),
    }
    for r in rows:
        body = kept[r.refers_to or r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), web_archives.digest_of(body))
        assert r.record_type == "response" or r.payload is None


def test_short_payloads_are_always_stored(spark, scratch):
    web_archives.write_archives(pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")]), f"{scratch}/warc", least_bytes=3)
    assert web_archives.read_archives(spark, f"{scratch}/warc", payloads=False).where("record_type = 'revisit'").count() == 1


def test_an_empty_table_gives_no_records(spark, scratch):
    web_archives.write_archives(pages(spark, []), f"{scratch}/warc")
    assert web_archives.read_archives(spark, f"{scratch}/warc").count() == 0


def test_damage_is_reported_and_other_records_stay(spark, scratch):
    good = web_archives._record("urn:x:1", "http://a", b"body", None, "2026-01-01T00:00:00Z")
    plain = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Date: d\r\nContent-Length: 3\r\nX: a\r\n b\r\n\r\nabc\r\n\r\n"
    bad = [good.replace(b"body", b"bodx"), good.replace(b"Content-Length: 4", b"Content-Length: 5"), plain.replace(b": 3", b": 4"),
           plain.replace(b"WARC-Date: d\r\n", b""), b"junk"]
    # A dictionary may be stored as it is, frames may lack their size, and skippable frames may stand anywhere.
    words = zstandard.train_dictionary(2048, [f"WARC record number {i} of {i * i} words".encode() * 3 for i in range(200)])
    body = words.as_bytes()
    data = b"\x5d\x2a\x4d\x18" + len(body).to_bytes(4, "little") + body + b"\x51\x2a\x4d\x18\x02\0\0\0ab"
    for record in (good, plain, *bad):
        data += zstandard.ZstdCompressor(dict_data=words, write_content_size=False).compress(record)
    with open(f"{scratch}/a.warc.zst", "wb") as out:
        out.write(data + b"rubbish")
    with open(f"{scratch}/b.warc.zst", "wb") as out:
        out.write(data[:-3])
    rows = web_archives.read_archives(spark, f"{scratch}/*.zst").orderBy("archive", "position").collect()
    whole = [r for r in rows if r.archive.endswith("a.warc.zst")]
    assert [r.error for r in whole] == [
        None, None, "wrong payload digest", "wrong HTTP length", "wrong length", "missing warc-date", "no WARC header", "damaged archive: no Zstandard frame",
    ]
    assert bytes(whole[0].payload) == b"body" and bytes(whole[1].payload) == b"abc"
    assert len(rows) - len(whole) == 7 and rows[-1].error.startswith("damaged archive")
    assert len(glob.glob(f"{scratch}/*.zst")) == 2
