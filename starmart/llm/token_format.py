"""Reader and writer for token ID files in the Zstandard seekable format.

    data frames     independent Zstandard frames, each holding the token IDs of whole documents
    document list   a skippable frame: the bytes per ID, then one ``DOCUMENT_DTYPE`` per document
    seek table      a skippable frame: one ``FRAME_DTYPE`` per preceding frame, then the footer

Any Zstandard tool can decompress these files into a raw stream of little-endian token IDs.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers for the two skippable frames and the footer, plus the footer's checksum flag.
DOCUMENT_LIST_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

SKIPPABLE_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
FRAME_DTYPE = np.dtype(
    [("stored_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("frame", "<u4"), ("n_tokens", "<u4")]
)


class CorruptTokenFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _starts(sizes: np.ndarray) -> list[int]:
    return [0, *np.cumsum(sizes, dtype=np.int64).tolist()]


class TokenFileWriter:
    """Appends documents to ``sink``, flushing each frame once it reaches ``frame_bytes``."""

    def __init__(self, sink: BinaryIO, id_bytes: int, frame_bytes: int):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._frames: list[tuple] = []
        self._documents: list[tuple] = []

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        token_count = len(token_ids) // self._id_bytes
        self._documents.append(
            (doc_id or 0, doc_id is not None, len(self._frames), token_count)
        )
        self.doc_ids.append(doc_id)
        self.n_tokens += token_count
        self._pending += token_ids
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        document_list = (
            bytes([self._id_bytes])
            + np.array(self._documents, DOCUMENT_DTYPE).tobytes()
        )
        self._write(
            _pack_skippable_frame(
                DOCUMENT_LIST_MAGIC, self._compressor.compress(document_list)
            ),
            b"",
        )
        seek_table = np.array(self._frames, FRAME_DTYPE).tobytes()
        footer = FOOTER.pack(len(self._frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._sink.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))

    def _end_frame(self) -> None:
        self._write(self._compressor.compress(self._pending), self._pending)
        self._pending = bytearray()

    def _write(self, compressed: bytes, uncompressed: bytes) -> None:
        self._sink.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class TokenFileReader:
    """Reads the metadata at the end of ``source`` up front and loads data frames on demand."""

    def __init__(self, source: BinaryIO, size: int):
        self._source = source
        self._frames = self._seek_table(size)
        self._stored_starts = _starts(self._frames["stored_bytes"])
        self._plain_starts = _starts(self._frames["plain_bytes"])
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_frame = (None, b"")

        document_list = self._unpack(len(self._frames) - 1, skip=SKIPPABLE_HEADER.size)
        self._id_type = np.dtype(f"<u{document_list[0]}")
        documents = np.frombuffer(document_list, DOCUMENT_DTYPE, offset=1)
        self._frame_of = documents["frame"].tolist()
        self.doc_ids = [
            doc_id if has_id else None for doc_id, has_id, _, _ in documents.tolist()
        ]
        self.starts = _starts(documents["n_tokens"])

    def ids(self, doc_index: int) -> np.ndarray:
        """Return the token IDs of the document at ``doc_index`` in this file."""
        frame_index, (start, end) = (
            self._frame_of[doc_index],
            self.starts[doc_index : doc_index + 2],
        )
        offset = start * self._id_type.itemsize - self._plain_starts[frame_index]
        return np.frombuffer(
            self._plain(frame_index), self._id_type, end - start, offset
        )

    def _seek_table(self, size: int) -> np.ndarray:
        if size >= FOOTER.size:
            frame_count, flags, magic = FOOTER.unpack(
                self._read(size - FOOTER.size, size)
            )
            start = size - FOOTER.size - frame_count * FRAME_DTYPE.itemsize
            if (
                (magic, flags) == (SEEKABLE_MAGIC, HAS_CHECKSUMS)
                and frame_count
                and start > 0
            ):
                return np.frombuffer(self._read(start, size - FOOTER.size), FRAME_DTYPE)
        raise CorruptTokenFileError("the file does not end in a seek table")

    def _plain(self, frame_index: int) -> bytes:
        if self._open_frame[0] != frame_index:
            uncompressed = self._unpack(frame_index)
            if (len(uncompressed), _checksum(uncompressed)) != self._frames[
                frame_index
            ].item()[1:]:
                raise CorruptTokenFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            self._open_frame = (frame_index, uncompressed)
        return self._open_frame[1]

    def _unpack(self, frame_index: int, skip: int = 0) -> bytes:
        start, end = self._stored_starts[frame_index : frame_index + 2]
        try:
            return self._decompressor.decompress(self._read(start + skip, end))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_index} cannot be unpacked: {error}"
            ) from error

    def _read(self, start: int, end: int) -> bytes:
        self._source.seek(start)
        return self._source.read(end - start)
