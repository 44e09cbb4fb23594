"""Binary format of Zstandard-compressed WARC files: a skippable dictionary frame, then one frame per record."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Zstandard magic numbers, including the skippable frame type that WARC reserves for its dictionary.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0xEC30A437
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):([^\r\n]*)")
_DICTIONARY_BYTES = 2**15


class WarcFormatError(ValueError):
    """Raised when an archive or record is malformed."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        [_SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return the leading dictionary frame and the compressor for all records.

    The frame is optional, and is omitted if there are too few samples to train on.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )
    return frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header ``fields`` keyed by lowercase name, optional HTTP headers, and the ``payload``."""

    fields: dict[str, str]
    http_head: str | None
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse exactly one record. Raises ``WarcFormatError`` if its fields, length or SHA-1 digests are invalid."""
        header, _, body = data.partition(_BLANK_LINE)
        fields = _parse_fields(header.decode(errors="replace"))
        length = fields["content-length"]
        if (
            not re.fullmatch("[0-9]{1,18}", length)
            or body[int(length) :] != _BLANK_LINE
        ):
            raise WarcFormatError(
                f"Content-Length is {length}, but {len(body)} bytes hold the block and the closing lines."
            )
        block = payload = body[: int(length)]
        http_head = None
        if fields.get("content-type", "").lower().startswith("application/http"):
            http_bytes, _, payload = block.partition(_BLANK_LINE)
            http_head = http_bytes.decode("latin-1")
        _check_digest(fields, "warc-block-digest", block)
        if (
            fields["warc-type"] != "revisit"
            and not {"warc-truncated", "warc-segment-number"} & fields.keys()
        ):
            _check_digest(fields, "warc-payload-digest", payload)
        return cls(fields, http_head, payload)


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(" ", header).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise WarcFormatError(f"{version[:20]!r} is no WARC version.")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcFormatError(f"{line[:40]!r} is no field.")
        name, value = match[1].lower(), match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcFormatError(f"The record lacks {', '.join(missing)}.")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and expected != sha1_base32(data)
        and expected != hashlib.sha1(data).hexdigest().upper()
    ):
        raise WarcFormatError(f"The content does not match {field_name}.")


def _decode_uint_le(data: bytes) -> int:
    return int.from_bytes(data, "little")


class ArchiveReader:
    """Reads an archive of any size frame by frame from a buffered stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._position = stream, 0
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[tuple[int, int, Record | WarcFormatError]]:
        """Yield the offset and size of each record's frame, along with the parsed record or its error.

        Frame boundaries are found without decompressing, so a corrupt record does not affect the others. If the framing
        itself is corrupt, iteration stops after yielding that error.
        """
        while magic := self._stream.read(4):
            offset, self._position = self._position, self._position + len(magic)
            try:
                frame = self._rest_of_frame(magic, is_first=offset == 0)
            except (WarcFormatError, zstandard.ZstdError) as error:
                yield offset, self._position - offset, WarcFormatError(str(error))
                return
            if frame is not None:
                yield offset, len(frame), self._decode(frame)

    def _decode(self, frame: bytes) -> Record | WarcFormatError:
        try:
            return Record.parse(self._decompressor.decompressobj().decompress(frame))
        except (WarcFormatError, zstandard.ZstdError) as error:
            return WarcFormatError(str(error))

    def _rest_of_frame(self, magic: bytes, is_first: bool) -> bytes | None:
        """Read and return the complete frame starting with ``magic``, or ``None`` for a skippable frame."""
        if _decode_uint_le(magic) in SKIPPABLE_MAGICS:
            content = self._take(_decode_uint_le(self._take(4)))
            if _decode_uint_le(magic) == DICTIONARY_FRAME_MAGIC and is_first:
                self._load_dictionary(content)
            return None
        if _decode_uint_le(magic) != FRAME_MAGIC:
            raise WarcFormatError("No Zstandard frame starts here.")
        descriptor = self._take(1)
        parts = [
            magic,
            descriptor,
            self._take(zstandard.frame_header_size(magic + descriptor) - 5),
        ]
        is_last_block = False
        while not is_last_block:
            header = self._take(3)
            is_last_block = header[0] & 1
            is_rle_block = header[0] & 6 == 2
            parts += [
                header,
                self._take(1 if is_rle_block else _decode_uint_le(header) >> 3),
            ]
        has_checksum = descriptor[0] & 4
        return b"".join([*parts, self._take(4 if has_checksum else 0)])

    def _load_dictionary(self, content: bytes) -> None:
        if _decode_uint_le(content[:4]) == FRAME_MAGIC:
            content = self._decompressor.decompressobj().decompress(content)
        if _decode_uint_le(content[:4]) != DICTIONARY_MAGIC:
            raise WarcFormatError("The leading frame holds no dictionary.")
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        self._position += len(data)
        if len(data) < size:
            raise WarcFormatError("The archive ends inside a frame.")
        return data
