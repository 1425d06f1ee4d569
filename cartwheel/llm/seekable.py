"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the seek table's skippable frame and its footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
# Each entry holds a frame's compressed and uncompressed sizes, plus a checksum if the flag is set in the footer.
_ENTRY = struct.Struct("<II")
_CHECKED_ENTRY = struct.Struct("<III")
_CHECKSUM_FLAG = 0x80
# Fields: frame count, flags, magic number.
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _FOOTER_MAGIC
        )
        self._sink.write(_TABLE_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._frame:
            bytes_written = self._sink.write(self._compressor.compress(self._frame))
            self._entries.append(_ENTRY.pack(bytes_written, len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Reads frames from an open file by index."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file does not end with a seek table")
        entry_struct = _CHECKED_ENTRY if flags & _CHECKSUM_FLAG else _ENTRY
        seek_table = source.read_at(
            n_frames * entry_struct.size, footer_offset - n_frames * entry_struct.size
        )
        self._bounds = list(
            accumulate(
                (entry[0] for entry in entry_struct.iter_unpack(seek_table)), initial=0
            )
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress only the frame at `index`."""
        start, stop = self._bounds[index : index + 2]
        return self._decompressor.decompressobj().decompress(
            self._source.read_at(stop - start, start)
        )
