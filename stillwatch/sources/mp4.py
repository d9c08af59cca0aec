"""Parse MP4 sample tables into a frame index, giving tasks random access to any frame."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stillwatch.functions.times import MICROS_PER_SECOND


class Mp4Index:
    """A video track's sample tables, kept in compact form rather than expanded per frame."""

    def __init__(self, media_box: bytes, file_size: int):
        header = _find_box(media_box, b"mdhd")
        sample_tables = _find_box(_find_box(media_box, b"minf"), b"stbl")
        (self._timescale,) = struct.unpack_from(">I", header, 20 if header[0] else 12)
        self.width, self.height = struct.unpack_from(
            ">HH", _find_box(sample_tables, b"stsd"), 40
        )

        if co64_box := next(_iter_boxes(pa.BufferReader(sample_tables), b"co64"), None):
            self._chunk_offsets = _parse_table_entries(co64_box, ">u8")
        else:
            self._chunk_offsets = _parse_table_entries(
                _find_box(sample_tables, b"stco")
            )
        first_chunks, chunk_lengths, _ = (
            _parse_table_entries(_find_box(sample_tables, b"stsc")).reshape(-1, 3).T
        )
        frames_per_chunk = np.repeat(
            chunk_lengths, np.diff(first_chunks, append=len(self._chunk_offsets) + 1)
        )
        frames_per_run, self._run_steps = (
            _parse_table_entries(_find_box(sample_tables, b"stts")).reshape(-1, 2).T
        )
        self._chunk_starts = _exclusive_cumsum(frames_per_chunk)
        self._run_starts = _exclusive_cumsum(frames_per_run)
        self._run_ticks = _exclusive_cumsum(frames_per_run * self._run_steps)

        stsz_box = _find_box(sample_tables, b"stsz")
        self._common_size, self.frame_count = struct.unpack_from(">II", stsz_box, 4)
        self._listed_bytes = _exclusive_cumsum(_parse_table_entries(stsz_box)[1:])
        stsz_count = (
            self.frame_count if self._common_size else len(self._listed_bytes) - 1
        )
        if {stsz_count, self._chunk_starts[-1], self._run_starts[-1]} != {
            self.frame_count
        }:
            raise ValueError("the tables disagree on the number of frames")

        starts = self._chunk_starts[:-1]
        available_bytes = file_size - self._chunk_offsets
        if self._common_size:
            max_frames = available_bytes // self._common_size
        else:
            ends = self._listed_bytes.searchsorted(
                self._listed_bytes[starts] + available_bytes, "right"
            )
            max_frames = ends - 1 - starts
        self._present = _exclusive_cumsum(
            np.clip(max_frames, 0, frames_per_chunk) * (self._chunk_offsets >= 0)
        )
        self.frames_present = int(self._present[-1])
        total_ticks = int(self._run_ticks[-1])
        has_timing = total_ticks and self._timescale
        self.frame_rate = (
            self.frame_count * self._timescale / total_ticks if has_timing else None
        )

    def frames(self, start: int, count: int) -> dict[str, np.ndarray]:
        """Return ID, elapsed microseconds, byte offset and size for a range of available frames."""
        positions = np.arange(start, min(start + count, self.frames_present))
        chunk_idx = self._present.searchsorted(positions, "right") - 1
        chunk_starts = self._chunk_starts[chunk_idx]
        frame_ids = chunk_starts + positions - self._present[chunk_idx]
        run_idx = self._run_starts.searchsorted(frame_ids, "right") - 1
        ticks = (
            self._run_ticks[run_idx]
            + (frame_ids - self._run_starts[run_idx]) * self._run_steps[run_idx]
        )
        seconds, remainder = np.divmod(ticks, timescale := self._timescale or 1)
        preceding_bytes = self._bytes_before(frame_ids)
        return {
            "frame_id": frame_ids,
            "elapsed": seconds * MICROS_PER_SECOND
            + (2 * remainder * MICROS_PER_SECOND + timescale) // (2 * timescale),
            "offset": self._chunk_offsets[chunk_idx]
            + preceding_bytes
            - self._bytes_before(chunk_starts),
            "size": self._bytes_before(frame_ids + 1) - preceding_bytes,
        }

    def _bytes_before(self, frame_ids: np.ndarray) -> np.ndarray:
        return (
            frame_ids * self._common_size
            if self._common_size
            else self._listed_bytes[frame_ids]
        )


def read_index(file: pa.NativeFile) -> Mp4Index | None:
    """Return the index of the first video track, or None if it is missing or corrupt."""
    try:
        for track in _iter_boxes(
            pa.BufferReader(next(_iter_boxes(file, b"moov"))), b"trak"
        ):
            media_box = _find_box(track, b"mdia")
            if _find_box(media_box, b"hdlr")[8:12] == b"vide":
                return Mp4Index(media_box, file.size())
    except (StopIteration, ValueError, IndexError, struct.error):
        pass
    return None


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], values.cumsum()])


def _iter_boxes(file: pa.NativeFile, target_type: bytes) -> Iterator[bytes]:
    """Yield the payload of each box of the given type, skipping others such as the frame data."""
    offset, end = 0, file.size()
    while offset + 8 <= end:
        size, box_type, large_size = struct.unpack(
            ">I4sQ", file.read_at(16, offset).ljust(16)
        )
        header_size, size = (16, large_size) if size == 1 else (8, size or end - offset)
        if size < header_size or (box_type == target_type and offset + size > end):
            raise ValueError("a box is shorter than its own header, or cut off")
        if box_type == target_type:
            yield file.read_at(size - header_size, offset + header_size)
        offset += size


def _find_box(content: bytes, target_type: bytes) -> bytes:
    return next(_iter_boxes(pa.BufferReader(content), target_type))


def _parse_table_entries(table: bytes, dtype: str = ">u4") -> np.ndarray:
    """Parse the integers that follow a sample table's 8-byte version and length header."""
    return np.frombuffer(table, dtype, offset=8).astype(np.int64)
