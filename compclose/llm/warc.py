"""Web archives: writing pages as WARC records and a reader that salvages damaged files.

*Writing.*  Every page becomes one record in a gzip member of its own.  Of pages
with the same payload of at least ``min_revisit_bytes``, the one with the largest
id is stored and the others refer to it.  Spark's text writer puts the members
into files; its line separator is an empty gzip member, so the files are plain
multi-member archives that any WARC tool reads.

*Reading.*  A record counts when its version line, headers and length are sound and
its payload matches its digest.  After a failed check the reader searches for the
next gzip member or version line that begins a sound record, goes on there and logs
the bytes between as a gap.  It does the same in the unpacked bytes of a member, and
a damaged member counts as far as it unpacks.  If a member's checksum or code fails
but no record in it does, a header may be wrong: its records then have a ``problem``.

Null pages are empty payloads.  Pages without an id, and repeated rows of the id
that is stored, are stored themselves.  An empty table gives an empty archive and
result; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compclose.sources.sinks import new_output_dir

#: Records per archive file; bounds what one reading task holds at a time.
RECORDS_PER_FILE = 1_000

_GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK = 1 << 16
_RECORDS = ("file string, start bigint, length bigint, problem string, page_id bigint, url string, "
            "record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string")


def _packed(data: bytes) -> bytes:
    return zlib.compress(data, 6, 31)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One WARC record with the HTTP head; a revisit leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000,
                  records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` members under the new folder ``path``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = (
        rows.where((F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .select("page_id", "digest")
    )
    last = stored.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_first"))
    revisits = (
        stored.join(last.where("_first < refers_to").drop("_first"), "digest").where("page_id < refers_to")
        .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct()
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, payload, digest, refers_to in batch.astype({"page_id": object, "refers_to": object}
                                                                         ).itertuples(index=False):
                ids = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                page_id, refers_to = ids
                out.append(_packed(_record(page_id, url, payload, digest, refers_to, date)))
            yield pd.DataFrame({"member": out})

    whole = rows.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    (
        whole.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(members, "member binary")
        .select(F.col("member").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", records_per_file)
        .option("encoding", "ISO-8859-1").option("lineSep", _packed(b"").decode("latin-1"))
        .text(path)
    )


def _unpack(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` unpacks to, the place after it, and its damage: cut or broken.

    Of a damaged member, everything before the error and the error's place.
    """
    unpacker, out, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        chunk = data[end:end + _CHUNK]
        if not chunk:
            return b"".join(out), end, "cut"
        before = unpacker.copy()
        try:
            out.append(unpacker.decompress(chunk))
        except zlib.error:
            # Byte by byte, so that nothing before the error is lost with its chunk.
            try:
                while True:
                    out.append(before.decompress(data[end:end + 1]))
                    end += 1
            except zlib.error:
                return b"".join(out), end, "broken"
        end += len(chunk)
    return b"".join(out), end - len(unpacker.unused_data), None


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _parsed(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record at ``at`` and the place after it; None unless every check passes."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0 or not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]):
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    heads = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = heads.get("content-length", "")
    if not length.isdigit() or len(data) < end + 8 + int(length):
        return None
    block, after = data[end + 4:end + 4 + int(length)], end + 4 + int(length)
    if data[after:after + 4] != b"\r\n\r\n":
        return None
    kind = heads.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in heads.get("content-type", "") \
        else (b"", b"", block)
    digest = None
    if heads.get("warc-payload-digest", "").startswith("sha1:"):
        try:
            digest = base64.b32decode(heads["warc-payload-digest"][5:]).hex()
        except ValueError:
            return None
    size = len(payload)
    if kind == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(told[1]) if told else None
    else:
        actual = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual):
            return None
        digest = actual
    return {"page_id": _page(heads.get("warc-record-id")), "url": heads.get("warc-target-uri"), "record_type": kind,
            "refers_to": _page(heads.get("warc-refers-to")), "payload": payload, "payload_bytes": size,
            "payload_digest": digest}, after + 4


def _inside(member: bytes) -> tuple[list[dict], list[tuple[int, int]]]:
    """The sound records of an unpacked member and the (start, end) of the gaps between them."""
    found, gaps, place, gap = [], [], 0, None
    while place < len(member):
        record = _parsed(member, place)
        if record:
            if gap is not None:
                gaps.append((gap, place))
                gap = None
            found.append(record[0])
            place = record[1]
        else:
            gap = place if gap is None else gap
            start = _VERSION.search(member, place + 1)
            place = start.start() if start else len(member)
    return found, gaps if gap is None else [*gaps, (gap, len(member))]


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a row with a ``problem`` for every gap.

    ``start`` and ``length`` are places in the file; for a gap inside a gzip member
    they are the member's, and ``problem`` names the unpacked bytes.  A damaged
    member reaches up to the next sound start.
    """
    view, at, gap = memoryview(data), 0, None
    # Rows of a damaged member from ``gap`` on, and the place up to which it was unpacked.
    held, read = [{"problem": "no sound record"}], 0
    while at < len(data):
        rows, end, damage = [], None, None
        if data.startswith(_GZIP, at):
            member, after, damage = _unpack(view, at)
            rows, gaps = _inside(member)
            if rows or not (member or damage):
                end = after
                if damage == "broken" and not gaps:
                    rows = [r | {"problem": "damaged member, headers may be wrong"} for r in rows]
                elif damage and not gaps:
                    rows.append({"problem": "member without its end"})
                rows += [{"problem": f"no sound record in unpacked bytes {a} to {b}"} for a, b in gaps]
        elif at >= read:
            record = _parsed(data, at)
            if record:
                rows, end = [record[0]], record[1]
        if end is not None:
            if gap is not None:
                yield from (r | {"start": gap, "length": at - gap} for r in held)
                gap, held = None, [{"problem": "no sound record"}]
            if not damage:
                yield from (r | {"start": at, "length": end - at} for r in rows)
                at = end
                continue
            gap, held, read = at, rows, end
        elif gap is None:
            gap = at
        # A damaged member may seem to reach into the next one, so the search starts inside it.
        start = _START.search(data, at + 1)
        at = start.start() if start else len(data)
    if gap is not None:
        yield from (r | {"start": gap, "length": len(data) - gap} for r in held)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files under ``path``; gaps have a ``problem``.

    A file is read whole, so it must be smaller than 2 GB and fit a task's memory.
    """
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    whole = [c.split()[0] for c in _RECORDS.split(", ") if c.endswith("bigint")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                found = [row | {"file": file} for row in salvage(data)]
                rows = pd.DataFrame({c: pd.Series([r.get(c) for r in found], dtype=object) for c in names})
                yield rows.astype({c: "Int64" for c in whole})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, _RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive in the shared folder and list its records."""
    path = new_output_dir(pages.sparkSession, "llm-archive")
    write_archive(pages, path)
    return read_archive(pages.sparkSession, path).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
