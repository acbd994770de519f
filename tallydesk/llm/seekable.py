"""Reader and writer for the Zstandard seekable format, with one extra frame for an index.

    frame 0 | frame 1 | ... | index (skippable frame) | seek table (skippable frame)

Frames are compressed independently. The seek table lists each frame's compressed size, uncompressed size and
checksum (the low 32 bits of its XXH64). Any zstd tool can also decompress the file as a whole.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tallydesk.llm.batches import sizes_to_offsets

# Magic numbers and the descriptor bit of the format.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_FOOTER_FORMAT = "<IBI"
_ENTRY_DTYPE = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends frames to a stream. The file is readable once `finish` has been called."""

    def __init__(self, sink: pa.NativeFile, level: int = 3) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, index: bytes) -> None:
        self._append(
            _pack_skippable_frame(
                INDEX_MAGIC, struct.pack("<I", _checksum(index)) + index
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT,
            len(self._entries) // _ENTRY_DTYPE.itemsize,
            CHECKSUM_FLAG,
            FOOTER_MAGIC,
        )
        self._sink.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Loads the seek table and index eagerly, and reads data frames on demand.

    Attributes:
        index: The bytes passed to `SeekableWriter.finish`.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = _read_seek_table(source)
        self._offsets = sizes_to_offsets(self._entries["compressed"])
        frame = source.read_at(self._entries["compressed"][-1], self._offsets[-2])
        self.index = frame[12:]
        if frame[:12] != struct.pack(
            "<III", INDEX_MAGIC, len(self.index) + 4, _checksum(self.index)
        ):
            raise CorruptFileError("The index does not match its checksum.")

    def frames(self, start: int, end: int) -> list[bytes]:
        """Fetch frames ``[start, end)`` in a single read and return their decompressed, validated contents."""
        offsets = (self._offsets[start : end + 1] - self._offsets[start]).tolist()
        compressed = memoryview(self._source.read_at(offsets[-1], self._offsets[start]))
        contents = []
        for idx, (size, uncompressed_size, checksum) in enumerate(
            self._entries[start:end].tolist()
        ):
            try:
                content = self._decompressor.decompress(
                    compressed[offsets[idx] :][:size]
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {start + idx} cannot be decompressed."
                ) from error
            if (len(content), _checksum(content)) != (uncompressed_size, checksum):
                raise CorruptFileError(
                    f"Frame {start + idx} does not match its checksum."
                )
            contents.append(content)
        return contents


def _read_seek_table(source: pa.NativeFile) -> np.ndarray:
    end = source.size() - struct.calcsize(_FOOTER_FORMAT)
    if end >= 0:
        count, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, source.read_at(struct.calcsize(_FOOTER_FORMAT), end)
        )
        size = count * _ENTRY_DTYPE.itemsize
        if (descriptor, magic) == (CHECKSUM_FLAG, FOOTER_MAGIC) and 0 < size <= end:
            entries = np.frombuffer(source.read_at(size, end - size), _ENTRY_DTYPE)
            if int(entries["compressed"].sum()) + 8 + size == end:
                return entries
    raise CorruptFileError("The file does not end in a seek table that fits it.")


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack("<II", magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
