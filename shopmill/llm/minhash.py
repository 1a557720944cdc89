"""Shingle sets and their sketches, computed per text in tasks and compared in Spark.

A *signature* holds the low 14 bits of 64 MinHash values, packed four symbols per chunk. The
fraction of symbols that differ between two signatures estimates the Jaccard distance of their sets.

A *parity* has one bit per hash bucket, set if the bucket holds an odd number of shingles. The
Hamming distance of two parities is a lower bound on the size of their sets' symmetric difference.
This filters out most dissimilar pairs without reading the texts, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    greatest,
    least,
    lit,
    size,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh32_intdigest

N_CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 16, 4, 14
# Each symbol has a guard bit above it. Adding all ones carries into it unless the symbol is zero.
SYMBOL_SHIFTS = [(SYMBOL_BITS + 1) * i for i in range(CHUNK_SYMBOLS)]
SYMBOL_MASKS = [(2**SYMBOL_BITS - 1) << shift for shift in SYMBOL_SHIFTS]
GUARD_BITS = sum(2**SYMBOL_BITS << shift for shift in SYMBOL_SHIFTS)

PERMUTATIONS = np.array(
    [[xxh32_intdigest(b"", seed) | 1] for seed in range(N_CHUNKS * CHUNK_SYMBOLS)],
    np.uint32,
)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BATCH_SIZE = 2048

SKETCH_SCHEMA = (
    "n_shingles long, set_hash binary, signature array<long>, parity array<long>"
)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text under ``width`` words is one shingle."""
    words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(words) - width + 1, 1)
    hashes = words[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ (hashes >> 29)) * ODD_MULTIPLIER + words[
            offset : offset + n_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def sketch_texts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``text`` column with the :data:`SKETCH_SCHEMA` columns."""
    long_array_type = pa.list_(pa.int64())
    for batch in batches:
        shingle_sets = [
            hash_shingles(text, width) for text in batch["text"].to_pylist()
        ]
        sketches = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_hash": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                map(_compute_signature, shingle_sets), long_array_type
            ),
            "parity": pa.array(map(_compute_parity, shingle_sets), long_array_type),
        }
        passthrough = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(passthrough | sketches)


def similar_pairs(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Keep the (``low``, ``high``) pairs whose Jaccard similarity is at least ``percent``."""
    for batch in batches:
        lows, highs = batch["low_text"].to_pylist(), batch["high_text"].to_pylist()
        sets = {text: hash_shingles(text, width) for text in {*lows, *highs}}
        is_match = [
            _are_similar(sets[low], sets[high], percent)
            for low, high in zip(lows, highs)
        ]
        yield batch.select(["low", "high"]).filter(pa.array(is_match, pa.bool_()))


def error_masks(n_errors: int) -> list[int]:
    """Return a bitmask for each way to exclude ``n_errors`` symbols from a chunk comparison."""
    return [
        sum(masks) for masks in combinations(SYMBOL_MASKS, CHUNK_SYMBOLS - n_errors)
    ]


def chunk_errors(one: Column, other: Column) -> list[Column]:
    """Return the per-chunk Hamming distance, in symbols, between two sketches' signatures."""
    diffs = (one.signature[i].bitwiseXOR(other.signature[i]) for i in range(N_CHUNKS))
    return [
        bit_count((bits + sum(SYMBOL_MASKS)).bitwiseAND(GUARD_BITS)) for bits in diffs
    ]


def may_be_similar(
    one: Column, other: Column, max_distance: int, percent: int
) -> Column:
    """Check whether two sketches pass the set size, signature distance and parity filters."""
    sizes = one.n_shingles, other.n_shingles
    width = least(size(one.parity), size(other.parity))
    diffs = zip_with(
        _fold_parity(one.parity, width), _fold_parity(other.parity, width), _xor
    )
    parity_distance = aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: acc + bit_count(x)
    )
    return (
        when(100 * least(*sizes) < percent * greatest(*sizes), False)
        .when(reduce(add, chunk_errors(one, other)) > max_distance, False)
        .otherwise((100 + percent) * parity_distance <= (100 - percent) * add(*sizes))
    )


def _compute_signature(shingles: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32)
    minhashes = np.full(len(PERMUTATIONS), 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        permuted = PERMUTATIONS * values[start : start + SHINGLE_BATCH_SIZE]
        minhashes = np.minimum(minhashes, permuted.min(axis=1))
    symbols = (
        (minhashes % 2**SYMBOL_BITS).astype(np.int64).reshape(N_CHUNKS, CHUNK_SYMBOLS)
    )
    return (symbols << SYMBOL_SHIFTS).sum(axis=1)


def _compute_parity(shingles: np.ndarray) -> np.ndarray:
    n_bits = max(64, 2 << len(shingles).bit_length())
    counts = np.bincount(
        (shingles >> 32).view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _fold_parity(parity: Column, width: Column) -> Column:
    """XOR-fold a parity in half if it is too wide. Widths of similar sets differ by at most 2x."""
    halves = F.slice(parity, 1, width), F.slice(parity, width + 1, width)
    return when(size(parity) == width, parity).otherwise(zip_with(*halves, _xor))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _are_similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * intersection_size >= percent * (
        len(one) + len(other) - intersection_size
    )
