"""Writing and reading web archives, whole and damaged. Pages are made up, and damage is done on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from orderwell.llm import warc
from orderwell.llm.warc import page_of, read_archives, records_of_file, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest int"


def _pages() -> list[tuple]:
    texts = ["<p>one</p>", "<p>two</p>", "", None, "<p>one</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "é" * 200_000, "", "<p>two</p>", "<p>one</p>"]
    return [(i, None if i == 1 else f"http://a.test/é {i}?q=\r\nx", text, "own", i) for i, text in enumerate(texts)]


def test_pages_come_back_with_their_payloads(spark, tmp_path):
    given = _pages()
    assert write_archives(spark.createDataFrame(given, SCHEMA), str(tmp_path)) == len(given)
    found = read_archives(spark, str(tmp_path)).withColumn("page", page_of("record_id").cast("long")).withColumn("first", page_of("refers_to").cast("long"))
    rows = {r.page: r for r in found.collect()}
    assert sorted(rows) == [page[0] for page in given]
    for page_id, _, html, *_ in given:
        payload = (html or "").encode()
        first = min(i for i, _, other, *_ in given if (other or "") == (html or ""))
        row = rows[page_id]
        assert row.damage is None
        assert (row.record_type, row.first) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(rows[first].payload) == payload
        assert row.payload is None or first == page_id
    assert rows[1].target_uri is None
    assert rows[0].target_uri == "http://a.test/%C3%A9%200?q=%0D%0Ax"


def test_short_payloads_are_written_each_time(spark, tmp_path):
    write_archives(spark.createDataFrame(_pages(), SCHEMA), str(tmp_path), least_bytes=5)
    found = {page: kind for page, kind in read_archives(spark, str(tmp_path)).select(page_of("record_id"), "record_type").collect()}
    assert {found[i] for i in ("2", "3", "7")} == {"response"}
    assert found["9"] == "revisit"


def test_repeated_and_missing_identifiers(spark, tmp_path):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b")]
    write_archives(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' as url"), str(tmp_path))
    found = read_archives(spark, str(tmp_path)).select(page_of("record_id"), page_of("refers_to"), "record_type").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [("5", None, "response"), ("5", None, "response"), (None, "5", "revisit"), (None, None, "response")])
    )


def test_a_payload_of_many_pages_is_written_once(spark, tmp_path):
    pages = spark.range(900).selectExpr("id as page_id", "'u' as url", "if(id % 3 = 0, 'same', concat('own ', id)) as html")
    write_archives(pages, str(tmp_path))
    found = read_archives(spark, str(tmp_path)).groupBy("record_type", "refers_to").count().collect()
    assert {tuple(r) for r in found} == {("response", None, 601), ("revisit", "<urn:page:0>", 299)}


def test_no_pages(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def _record(number: int, text: str = "some text") -> bytes:
    return warc._packed({"payload": f"{text} {number}".encode(), "refers_to": None, "record_id": f"<urn:page:{number}>", "url": None}, "2026-01-01T00:00:00Z")


def _read(path) -> tuple[list[str], list[tuple[int, int]]]:
    rows = list(records_of_file(str(path)))
    return [r["record_id"][10:-1] for r in rows if not r.get("damage")], [(r["start"], r["end"]) for r in rows if r.get("damage")]


@pytest.mark.parametrize("chunk", [7, 1 << 20])
@pytest.mark.parametrize("packed", [True, False])
def test_records_around_damage_are_recovered(tmp_path, monkeypatch, packed, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    records = [_record(i) for i in range(6)]
    if not packed:
        records = [gzip.decompress(r) for r in records]
    places = [sum(map(len, records[:i])) for i in range(7)]
    path = tmp_path / ("a.warc.gz" if packed else "a.warc")

    def write(parts: list[bytes]) -> None:
        path.write_bytes(b"".join(parts))

    write(records)
    assert _read(path) == (list("012345"), [])
    spoilt = bytearray(records[2])
    spoilt[-12 if packed else len(spoilt) - 6] ^= 1
    write([*records[:2], bytes(spoilt), *records[3:]])
    assert _read(path) == (list("01345"), [(places[2], places[3])])
    write([*records[:2], records[2][:40], *records[3:]])
    assert _read(path) == (list("01345"), [(places[2], places[2] + 40)])
    write([b"junk", *records[:5], records[5][:-9]])
    assert _read(path) == (list("01234"), [(0, 4), (places[5] + 4, places[6] + 4 - 9)])
    write([os.urandom(3000)])
    assert _read(path) == ([], [(0, 3000)])


def test_a_damaged_record_in_a_sound_member(tmp_path):
    plain = [gzip.decompress(_record(i)) for i in range(3)]
    path = tmp_path / "one.warc.gz"
    path.write_bytes(gzip.compress(plain[0] + plain[1].replace(b"some", b"same") + plain[2]))
    rows = list(records_of_file(str(path)))
    assert [r.get("record_id") for r in rows] == ["<urn:page:0>", None, "<urn:page:2>"]
    assert rows[1]["damage"] == f"no valid record in unpacked bytes {len(plain[0])} to {len(plain[0] + plain[1])}"
