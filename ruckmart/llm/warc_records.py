"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is one gzip member, so it can be read by offset."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW, _GZIP_LEVEL = 31, 4
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from `key_parts`."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def target_uri(url: str) -> str:
    """Percent-encode characters that are invalid in a URI, such as spaces and line breaks."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank"


def build_http_header(content_length: int) -> bytes:
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    return header.encode() + _BLANK_LINE


def build_compressed_record(fields: dict[str, object], block: bytes) -> bytes:
    """Build a gzipped WARC record, adding the block's length and digest and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WINDOW
    )


@dataclass(frozen=True)
class Record:
    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]


def _parse_record(offset: int, data: bytes) -> Record:
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body[: int(fields["Content-Length"])]
    if not version.startswith("WARC/") or _digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"the record at byte {offset} is damaged")
    return Record(offset, fields, block)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records, holding one in memory at a time. Raises on a corrupt or truncated record."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decoder = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        consumed = 0
        while not decoder.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decoder.decompress(pending))
            consumed = consumed + len(pending) - len(decoder.unused_data)
            pending = decoder.unused_data
        yield _parse_record(offset, b"".join(chunks))
        offset += consumed
