"""Web archives: exact round trips, and damaged ones; all pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import io
import random

import pytest
import zstandard

from cardpulse.llm import jobs
from cardpulse.llm.web_archives import frames, page_record, read_archives, read_record, write_archive, write_archives

SCHEMA = "page_id long, url string, html string, archive string"


def made_up_pages() -> list[tuple]:
    dice = random.Random(1)
    texts = [f"<p>{' '.join(dice.choices(['tea', 'é', 'shop', 'map'], k=dice.randint(0, 300)))}</p>" for _ in range(300)]
    pages = [(i, f"http://example.com/{i}", dice.choice(texts), "x") for i in range(900)]
    odd = [None, "", None, "", "\r\n\r\n", "x" * 3_000_000, "\x00"]
    return pages + [(1000 + i, None if i % 2 else "http://a.b/c d\r\nWARC-Type: y", t, "x") for i, t in enumerate(odd)]


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path):
    pages = made_up_pages()
    archives = write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path), archive_bytes=300_000)
    assert archives.count() > 3
    listed = spark.read.format("binaryFile").load(str(tmp_path)).select("path")
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in read_archives(listed).collect()}
    assert len(found) == len(pages)
    first = {}
    for i, _, html, _ in sorted(pages):
        first.setdefault(html or "", i)
    for i, url, html, _ in pages:
        data, holder, row = (html or "").encode(), first[html or ""], found[i]
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(data), digest(data))
        assert row.record_type == ("response" if holder == i else "revisit")
        assert row.refers_to == (None if holder == i else f"urn:page:{holder}")
        assert row.payload == (data if holder == i else None)
        assert row.target_uri == {None: f"urn:page:{i}"}.get(url, (url or "").replace(" ", "%20").replace("\r\n", "%0D%0A"))


def test_job_lists_what_was_stored(spark, tmp_path):
    rows = [(3, "u", "same", ""), (2, "u", "same", ""), (5, "u", None, ""), (4, "u", "", ""), (6, "u", "own", ""), (None, "u", "same", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = {tuple(r) for r in jobs.web_archives_job(spark, str(tmp_path)).collect()}
    same, none, own = (digest(x) for x in (b"same", b"", b"own"))
    assert got == {
        (2, 4, same, "response", None), (3, 4, same, "revisit", 2), (None, 4, same, "revisit", 2),
        (4, 0, none, "response", None), (5, 0, none, "revisit", 4), (6, 3, own, "response", None),
    }


def test_short_payloads_stay_responses(spark, tmp_path):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", ""), (4, "u", "abc", "")]
    found = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path), least_bytes=3)).collect()
    assert sorted((r.record_id[-1], r.record_type) for r in found) == [("1", "response"), ("2", "response"), ("3", "response"), ("4", "revisit"), ("4", "revisit")]


def test_empty_table(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))).collect() == []


def record(page: int, html: bytes) -> bytes:
    return page_record(page, "http://example.com/", html, hashlib.sha1(html).hexdigest(), "2020-01-01T00:00:00Z", None)


def test_dictionary_leads_the_archive():
    records = [record(i, f"<ul><li>menu</li><li>item {i}</li></ul>".encode() * 3) for i in range(2000)]
    file = io.BytesIO()
    write_archive(file, records)
    assert file.getvalue()[:4] == bytes.fromhex("5D2A4D18")
    assert list(frames(io.BytesIO(file.getvalue()))) == records
    plain = b"".join(map(zstandard.ZstdCompressor().compress, records))
    assert file.tell() < len(plain) / 2
    assert list(frames(io.BytesIO(plain))) == records


@pytest.mark.parametrize(
    "change",
    [
        lambda r: r.replace(b"WARC/1.1", b"WARC/9"),
        lambda r: r.replace(b"WARC-Date", b"Date"),
        lambda r: r.replace(b"hello", b"hallo"),
        lambda r: r.replace(b"hello", b"hell"),
        lambda r: r[:-1],
        lambda r: r + b"\r\n",
        lambda r: r.replace(b"WARC-Type: ", b"WARC-Type "),
    ],
)
def test_wrong_records_are_refused(change):
    whole = record(1, b"hello")
    assert read_record(whole)["payload"] == b"hello"
    with pytest.raises(ValueError):
        read_record(change(whole))


def test_damaged_archive_reports_its_rest(spark, tmp_path):
    packed = [zstandard.ZstdCompressor().compress(x) for x in (record(1, b"a"), b"no record", record(2, b"b"), record(3, b"c"))]
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(packed)[:-5])
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    listed = spark.createDataFrame([(f"{tmp_path}/{n}.warc.zst",) for n in ("cut", "empty")], "path string")
    assert [(r.payload, r.problem is None) for r in read_archives(listed).collect()] == [(b"a", True), (None, False), (b"b", True), (None, False)]
