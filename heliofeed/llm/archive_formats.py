"""Executor-side parsing of ARC v1/v2 and WARC 1.1 (ISO 28500) records, and WARC serialization."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

# The fields that follow the URL in a header line, by ARC version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: (
        *("ip", "date", "content_type", "status", "checksum"),
        *("location", "offset", "filename", "length"),
    ),
}
# The capture fields needed to build a WARC record.
RECORD_SOURCES = (
    *("record_id", "url", "ip", "date", "content_type"),
    *("payload_digest", "http_headers", "payload", "original"),
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_PARSE_ERRORS = (ValueError, EOFError, OSError, zlib.error)


def digest(content: bytes) -> str:
    """Return the ``sha1:``-prefixed Base32 digest conventionally used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def arc_captures(archive: str, content: bytes) -> Iterator[dict]:
    """Yield the captures of a plain or gzipped ARC file, and a ``problem`` per corrupt segment.

    After a malformed header line, parsing resumes at the next valid one.
    """
    stream, offset = _open_stream(content), 0
    try:
        version, in_corrupt_segment = _read_arc_version(stream), False
        while line := stream.readline():
            offset = stream.tell() - len(line)
            if not line.strip():
                continue
            header = _parse_arc_header(line, version)
            if header:
                yield _build_capture(
                    archive,
                    offset,
                    version,
                    header,
                    _read_exact(stream, header["length"]),
                )
            elif not in_corrupt_segment:
                yield {
                    "archive": archive,
                    "offset": offset,
                    "problem": "unreadable header line",
                }
            in_corrupt_segment = not header
    except _PARSE_ERRORS as error:
        yield {"archive": archive, "offset": offset, "problem": str(error)}


def serialize_warc_record(capture: Mapping) -> bytes:
    """Serialize a capture as a WARC record, or as a payload-free revisit if ``original`` is set."""
    original = capture["original"]
    is_http = bool(capture["http_headers"])
    block = capture["http_headers"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response" if is_http else "resource",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-IP-Address": capture["ip"],
        "WARC-Payload-Digest": capture["payload_digest"],
        "WARC-Block-Digest": digest(block),
        "Content-Type": (
            "application/http;msgtype=response" if is_http else capture["content_type"]
        ),
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def warc_records(archive: str, content: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped WARC file.

    A parse error yields a final ``problem`` record and skips the rest of the file.
    """
    stream = _open_stream(content)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no WARC version line")
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            block = _read_exact(stream, int(fields.get("content-length", "")))
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = _split_http(block) if is_http else (b"", block)
            declared_digest = fields.get("warc-block-digest", "")
            has_digest_mismatch = re.fullmatch(
                "sha1:.{32}", declared_digest
            ) and declared_digest != digest(block)
            yield {
                "archive": archive,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload_bytes": len(payload),
                "payload_sha1": hashlib.sha1(payload).hexdigest(),
                "http_headers": headers,
                "payload": payload,
                "problem": "block digest differs" if has_digest_mismatch else None,
            }
    except _PARSE_ERRORS as error:
        yield {"archive": archive, "problem": str(error)}


def _open_stream(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content.startswith(b"\x1f\x8b") else raw


def _read_exact(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length can't over-allocate."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("record is shorter than its declared length")
    return b"".join(chunks)


def _read_arc_version(stream: BinaryIO) -> int:
    """Read the version block at the start of an ARC file and return the version number."""
    line = stream.readline()
    if not line.startswith(b"filedesc://"):
        raise ValueError("no ARC version block")
    version = _read_exact(stream, int(line.split()[-1])).partition(b" ")[0]
    if int(version) not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {int(version)}")
    return int(version)


def _parse_arc_header(line: bytes, version: int) -> dict | None:
    """Parse an ARC header line, or return ``None`` if it is malformed.

    Fields are split from the right because old crawlers left unescaped spaces in URLs.
    """
    field_names = ARC_FIELDS[version]
    url, *values = line.decode(errors="replace").strip().rsplit(" ", len(field_names))
    header = dict(zip(field_names, values))
    if len(values) < len(field_names) or not re.fullmatch("[0-9]+", header["length"]):
        return None
    try:
        # Some early crawls omitted the seconds.
        date_match = re.fullmatch("([0-9]{8})([0-9]{4}|[0-9]{6})", header["date"])
        date = datetime.fromisoformat(f"{date_match[1]}T{date_match[2]}")
    except (TypeError, ValueError):
        return None
    url = re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url)
    return header | {
        "url": url,
        "date": f"{date.isoformat()}Z",
        "length": int(header["length"]),
    }


def _build_capture(
    archive: str, offset: int, version: int, header: dict, block: bytes
) -> dict:
    headers, payload = (
        _split_http(block) if block.startswith(b"HTTP/") else (b"", block)
    )
    payload_digest = digest(payload)
    filename = archive.rpartition("/")[2]
    record_key = (
        f"{filename} {offset} {header['url']} {header['date']} {payload_digest}"
    )
    return {
        "archive": archive,
        "offset": offset,
        "version": version,
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>",
        "url": header["url"],
        "ip": None if header["ip"] in ("-", "0", "0.0.0.0") else header["ip"],
        "date": header["date"],
        "content_type": (
            None if header["content_type"] == "no-type" else header["content_type"]
        ),
        "payload_digest": payload_digest,
        "payload_bytes": len(payload),
        "http_headers": headers,
        "payload": payload,
    }


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
