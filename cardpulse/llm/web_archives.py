"""Writes web pages to compressed archives and reads such archives back, record by record.

Archives are WARC files in Zstandard form (``.warc.zst``): every record is a frame
of its own, and a skippable frame at the front holds the dictionary that all records
were compressed with. Short pages of one site have much in common, so the dictionary
saves most of their size, and single records can still be read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.components import stored

_DICTIONARY_FRAME, _FRAME = 0x184D2A5D, 0xFD2FB528
_END = b"\r\n"
#: Bytes of a dictionary, and of the records that it is trained on.
_DICTIONARY_BYTES, _TRAINING_BYTES = 32 << 10, 2 << 20
_READ_BYTES, _BATCH_BYTES = 64 << 10, 4 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema(
    [(n, pa.string()) for n in ("archive", "record_id", "record_type", "target_uri", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())]
)
_RECORD_SQL = "archive string, record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _lines(first: str, fields: dict[str, object]) -> bytes:
    """A header: control characters and blanks in a value are escaped, as they would end it."""
    clean = {k: re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", str(v)) for k, v in fields.items() if v is not None}
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in clean.items()), "\r\n"]).encode(errors="replace")


def _urn(page_id: int | None) -> str:
    return f"urn:page:{page_id}"


def page_record(page_id: int | None, url: str | None, html: bytes, sha1: str, date: str, first: tuple | None) -> bytes:
    """One record; ``first`` is (id, url) of the page that holds the same payload, if this one only refers to it."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html;charset=utf-8", "Content-Length": len(html)})
    block = http if first else http + html
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{_urn(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _urn(page_id) if url is None else url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if first:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_urn(first[0])}>", "WARC-Refers-To-Target-URI": first[1]}
    return _lines("WARC/1.1", fields) + block + _END * 2


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from evenly spread records; None if they are too few or too short to have one."""
    step = max(1, sum(map(len, records)) // _TRAINING_BYTES)
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, [r[:_READ_BYTES] for r in records[::step]], k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(file: BinaryIO, records: list[bytes]) -> None:
    trained = train_dictionary(records)
    if trained:
        packed = zstandard.ZstdCompressor(write_checksum=True).compress(trained.as_bytes())
        file.write(struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed)
    encoder = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    for record in records:
        file.write(encoder.compress(record))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 32 << 20, date: str | None = None) -> DataFrame:
    """Store every page as a record of an archive in ``folder``; returns one row per archive (``path``, ``records``).

    Of pages with equal ``html`` of ``least_bytes`` or more, that with the smallest
    ``page_id`` holds the payload (response), and the others refer to it (revisit).
    ``date`` is the time of capture, by default now.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. A NULL html
    is an empty payload; a page without url gets a name made of its id. A NULL id
    comes after all others. Rows with equal ids and payloads are all responses if the
    id is the smallest one. An archive appears under its name only once it is
    complete, and a repeated task writes the same records again.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    facts = stored(pages.select("page_id", "url", "sha1", F.octet_length("html").alias("bytes")), "payloads")
    count = math.ceil((facts.agg(F.sum("bytes")).first()[0] or 0) / archive_bytes) or 1
    archive = F.pmod(F.xxhash64("page_id", "sha1"), F.lit(count)).cast("int").alias("archive")

    # only ids and checksums meet by payload; the pages themselves move once, to their archive
    facts = facts.where(F.col("bytes") >= least_bytes)
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first")
    holders = facts.groupBy("sha1").agg(first, F.count("*").alias("n")).where("n > 1").drop("n")
    later = facts.join(holders, "sha1").where(~F.col("page_id").eqNullSafe(F.col("first.page_id")))
    later = later.select(archive, "page_id", "sha1", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")).distinct()

    def write(key: tuple, rows: pa.Table, later: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"path": pa.array([], pa.string()), "records": pa.array([], pa.int64())})
        held = {(r["page_id"], r["sha1"]): (r["first_id"], r["first_url"]) for r in later.to_pylist()}
        rows = rows.sort_by([("page_id", "ascending"), ("sha1", "ascending"), ("url", "ascending")])
        columns = (rows[c].to_pylist() for c in ("page_id", "url", "html", "sha1"))
        records = [page_record(*page, date, held.get((page[0], page[3]))) for page in zip(*columns)]
        path = f"{folder}/pages-{key[0].as_py():06d}.warc.zst"
        system, place = _located(path)
        system.create_dir(place.rpartition("/")[0])
        unfinished = f"{place.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as file:
            write_archive(file, records)
        system.move(unfinished, place)
        return pa.table({"path": [path], "records": pa.array([len(records)], pa.int64())})

    grouped = pages.select(archive, "*").groupBy("archive").cogroup(later.groupBy("archive"))
    return stored(grouped.applyInArrow(write, "path string, records long"), "archives")


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The content of every frame, decoded with the dictionary that the leading skippable frame holds, if there is one."""
    rest, trained = file.read(8), None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == _DICTIONARY_FRAME:
        data = file.read(struct.unpack("<I", rest[4:])[0])
        if data[:4] == struct.pack("<I", _FRAME):
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        rest, trained = b"", zstandard.ZstdCompressionDict(data)
    decoder = zstandard.ZstdDecompressor(dict_data=trained)
    while rest or (rest := file.read(_READ_BYTES)):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(_READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)


def _header(data: bytes) -> tuple[str, dict[str, str], int]:
    """The first line, the fields by lower-case name, and where the header ends."""
    end = data.find(_END * 2)
    if end < 0:
        raise ValueError("a header has no end")
    first, *lines = data[:end].decode(errors="replace").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon and name.strip() == name and name for name, colon, _ in pairs):
        raise ValueError("a header line is no field")
    return first, {name.lower(): value.strip() for name, _, value in pairs}, end + 4


def read_record(data: bytes) -> dict:
    """The record in one frame; raises ValueError if its header, its lengths or its checksum are wrong."""
    version, fields, start = _header(data)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a record: {version[:20]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing fields: {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdecimal() or len(data) != start + int(length) + 4 or data[-4:] != _END * 2:
        raise ValueError(f"the record does not have {length} bytes")
    kind, block = fields["warc-type"], data[start:-4]
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": bare("warc-record-id"), "record_type": kind, "target_uri": bare("warc-target-uri"), "refers_to": bare("warc-refers-to")}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    http = {}
    if fields.get("content-type", "").startswith("application/http") and block:
        _, http, body = _header(block)
        block = block[body:]
    if kind == "revisit":
        size = http.get("content-length", "")
        return out | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": digest}
    found = base64.b32encode(hashlib.sha1(block).digest()).decode()
    if "transfer-encoding" not in http:
        if digest and len(digest) == len(found) and digest != found:
            raise ValueError("the payload does not match its checksum")
        if http.get("content-length", str(len(block))) != str(len(block)):
            raise ValueError("the payload does not have the length that its header states")
    return out | {"payload_bytes": len(block), "payload_digest": found, "payload": block}


def _records(path: str) -> Iterator[dict]:
    system, place = _located(path)
    with system.open_input_file(place) as file:
        try:
            for frame in frames(file):
                if not frame:  # a skippable frame
                    continue
                try:
                    yield read_record(frame)
                except ValueError as error:
                    yield {"problem": str(error)}
        except (ValueError, zstandard.ZstdError) as error:
            # where a frame is damaged, the next one can't be found
            yield {"problem": f"rest not readable: {error}"}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives whose ``path`` is given, such as those of a folder listed by Spark's ``binaryFile``.

    Returns ``archive``, ``record_id``, ``record_type``, ``target_uri``, ``refers_to``
    (the record that holds a revisit's payload), ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base 32), ``payload`` (NULL for revisits and without
    ``payloads``) and ``problem``. A record with a wrong header, length or checksum
    gives a row with its ``problem``; so does the unreadable rest of a damaged
    archive. An archive is read piece by piece, whatever its size; an empty one has
    no records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                for record in _records(path):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record | {"archive": path})
                    size += 500 + len(record.get("payload") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    tasks = min(max(archives.count(), 1), 10_000)
    return archives.select("path").repartition(tasks).mapInArrow(read, _RECORD_SQL)
