"""Split texts into segments so that identical windows get the same anchor at any position.

A window is any run of ``length`` bytes. Its anchor is the hash of its minimizer, a shorter n-gram
selected solely by the window's content. Adjacent windows usually share a minimizer, and are grouped
into one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_GRAM_BYTES = 8
# N-grams are ordered by a 16-bit hash, then by their 16-bit offset within a block of windows.
MAX_WINDOW_BYTES = WINDOWS_PER_BLOCK = 2**15
# The anchor never changes in periodic text, so start a new segment after this many windows.
WINDOWS_PER_PERIODIC_SEGMENT = 256
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SEGMENT_SCHEMA = "skip int, size int, anchor long, n_grams int"


def cut_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, replacing ``data`` with the :data:`SEGMENT_SCHEMA` columns.

    ``skip`` and ``size`` are the segment's offset and length. ``n_grams`` counts its distinct
    minimizer positions: a segment can only contain duplicate windows if there are several.
    """
    for batch in batches:
        data = b"".join(batch["data"].to_pylist())
        sizes = pc.binary_length(batch["data"]).to_numpy()
        row_ends = np.cumsum(sizes)
        row_starts = row_ends - sizes
        window_limits = row_ends - length + 1

        minimizers = _find_minimizers(data, length, gram)
        is_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_start[row_starts] = True
        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(row_ends, starts, side="right")
        in_bounds = starts < window_limits[rows]
        starts, rows = starts[in_bounds], rows[in_bounds]
        anchors = _hash_ngrams(data, minimizers[starts], gram)

        is_new_run = np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
        )
        split_idx = (
            starts - np.maximum.accumulate(starts * is_new_run)
        ) // WINDOWS_PER_PERIODIC_SEGMENT
        boundaries = np.flatnonzero(is_new_run | (np.diff(split_idx, prepend=0) != 0))
        n_grams = np.diff(boundaries, append=len(starts))
        starts = starts[boundaries]
        rows = rows[boundaries]
        n_windows = (
            np.minimum(np.append(starts[1:], len(data)), window_limits[rows]) - starts
        )

        passthrough = batch.drop_columns(["data"]).take(rows)
        segments = {
            "skip": (starts - row_starts[rows]).astype(np.int32),
            "size": (n_windows + length - 1).astype(np.int32),
            "anchor": anchors[boundaries].view(np.int64),
            "n_grams": n_grams.astype(np.int32),
        }
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | segments
        )


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _find_minimizers(data: bytes, length: int, gram: int) -> np.ndarray:
    """Return the offset of each window's minimizer: the leftmost n-gram with the smallest hash."""
    n_candidates = length - gram + 1
    minimizers = np.empty(len(data) - length + 1, np.uint32)
    for start in range(0, len(minimizers), WINDOWS_PER_BLOCK):
        block = minimizers[start : start + WINDOWS_PER_BLOCK]
        prefixes = _sliding_uint64_view(data)[
            start : start + len(block) + n_candidates - 1
        ]
        hashes = (prefixes * ODD_MULTIPLIER >> 48).astype(np.uint32)
        min_keys = hashes << 16 | np.arange(len(prefixes), dtype=np.uint32)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        block[:] = start + (min_keys & 0xFFFF)
    return minimizers


def _hash_ngrams(data: bytes, starts: np.ndarray, gram: int) -> np.ndarray:
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, gram - 8, 8), gram - 8):
        hashes = (hashes ^ words[starts + offset]) * ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
