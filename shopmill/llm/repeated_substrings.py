"""Exact substring deduplication using one suffix array per shard.

A suffix array only finds duplicates within its own shard, so the corpus is not sharded by document.
Texts are split into content-defined segments (see :mod:`shopmill.llm.minimizers`) and partitioned
by anchor. Identical windows are therefore always co-located, making the result exact across the
corpus. Segments whose anchor occurs once cannot hold duplicates and are never sent to a shard.

Skewed anchors are salted across several shards. Each shard's first occurrences of their windows
are reprocessed in another pass with longer anchors, until every anchor fits in a single shard.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shopmill.llm import minimizers, spans
from shopmill.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    unpack_doc,
    utf8_bytes,
    join_doc_annotations,
)
from shopmill.llm.steps import (
    limit_arrow_batch_size,
    checkpoint,
    checkpoint_with_metrics,
)
from shopmill.llm.suffix_array import build_plcp_array, build_suffix_array
from shopmill.operators.skew import salted_join, get_shuffle_partitions
from shopmill.sources.scratch import discard

# A chunk is a slice of a text (`data`) that begins at byte offset `start`.
CHUNK_KEY = [*DOC_KEY, "start"]
WINDOWS_PER_STRETCH = 2**20


def remove_repeated_substrings(
    docs: DataFrame, *, length: int = 100, shard_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Add ``removed`` (UTF-8 byte ranges that repeat earlier text) and ``kept`` (remaining bytes).

    A byte is removed if it lies in a ``length``-byte substring that also occurs earlier: at a
    smaller ``doc_id``, or at a smaller offset in the same text. Substrings are matched against the
    original input and never span documents. A range may end mid-character, so ``kept`` is binary.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as
    one document and get the same result. Output columns overwrite any with the same name.
    """
    if not minimizers.MIN_GRAM_BYTES <= length <= minimizers.MAX_WINDOW_BYTES:
        raise ValueError(
            f"Strings of {length} bytes are too short or too long to search for."
        )
    limit_arrow_batch_size(docs.sparkSession)
    chunks = _split_into_chunks(docs, length)
    repeated_runs = None
    for gram in chain([length // 3, length * 5 // 6], repeat(length)):
        gram = max(gram, minimizers.MIN_GRAM_BYTES)
        runs, n_unresolved = _find_repeated_runs(chunks, length, gram, shard_bytes)
        resolved_runs = runs.filter("data IS NULL")
        repeated_runs = (
            resolved_runs
            if repeated_runs is None
            else repeated_runs.union(resolved_runs)
        )
        if not n_unresolved:
            break
        chunks = runs.filter("data IS NOT NULL").select(*CHUNK_KEY, "data")
    return unpack_doc(
        join_doc_annotations(
            docs, checkpoint(spans.merge_spans_by_document(repeated_runs))
        ),
        removed=spans.runs_or_empty("runs"),
        kept=spans.replace_runs("doc.text", "runs"),
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window is in exactly one chunk."""
    last_start = F.length("text") - length
    starts = when(
        last_start >= 0, sequence(lit(0), last_start, lit(WINDOWS_PER_STRETCH))
    )
    data = substring("text", col("start") + 1, WINDOWS_PER_STRETCH + length - 1)
    texts = select_with_doc_key(docs, utf8_bytes().alias("text"))
    return texts.withColumn("start", explode(starts)).select(
        *CHUNK_KEY, data.alias("data")
    )


def _find_repeated_runs(
    chunks: DataFrame, length: int, gram: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return repeated and unresolved runs, and a count of the latter (non-null ``data``)."""
    split_segments = partial(minimizers.cut_into_pieces, length=length, gram=gram)
    schema = f"{DOC_KEY_SCHEMA}, start int, {minimizers.SEGMENT_SCHEMA}"
    segments = checkpoint(chunks.mapInArrow(split_segments, schema))
    repeated_anchors, metrics = checkpoint_with_metrics(
        segments.groupBy("anchor")
        .agg(F.sum("n_grams").alias("n_grams"), F.sum("size").alias("n_bytes"))
        .filter("n_grams > 1")
        .drop("n_grams"),
        n_bytes=F.sum("n_bytes"),
    )
    n_shards = math.ceil((metrics["n_bytes"] or 0) / shard_bytes)
    n_shards = max(n_shards, get_shuffle_partitions(chunks.sparkSession))

    # A salt bucket fits several windows, so each pass leaves fewer unresolved copies of a window.
    n_salts = ceil(col("n_bytes") / max(shard_bytes // 4, 8 * length))
    salt = pmod(xxhash64(*CHUNK_KEY, "skip", "n_bytes"), n_salts)
    shard = pmod(F.hash("anchor", salt), lit(n_shards)).alias("shard")
    segment = struct(
        "skip", "size", "anchor", "n_grams", shard, (n_salts > 1).alias("is_spread")
    )
    candidates_by_chunk = checkpoint(
        salted_join(segments, repeated_anchors, ["anchor"], "inner")
        .repartition(*CHUNK_KEY)
        .groupBy(CHUNK_KEY)
        .agg(collect_set(segment).alias("pieces"))
    )
    discard(segments)
    discard(repeated_anchors)

    candidate_segments = (
        chunks.join(candidates_by_chunk, CHUNK_KEY)
        .dropDuplicates(CHUNK_KEY)
        .select(*CHUNK_KEY, "data", inline("pieces"))
        .withColumn("data", substring("data", col("skip") + 1, col("size")))
        .withColumn("start", col("start") + col("skip"))
        .drop("skip", "size")
    )
    runs, metrics = checkpoint_with_metrics(
        candidate_segments.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, length),
            f"{DOC_KEY_SCHEMA}, start int, end int, data binary",
        ),
        n_undecided=count("data"),
    )
    discard(candidates_by_chunk)
    return runs, metrics["n_undecided"]


def _search_shard(segments: pa.Table, length: int) -> pa.Table:
    """Check every window in a shard and return the runs that are repeated or unresolved."""
    segments = segments.sort_by([(name, "ascending") for name in CHUNK_KEY])
    data = segments["data"].combine_chunks()
    n_windows = pc.binary_length(data).to_numpy() - length + 1

    # Suffix-sort only the first copy of each segment, and only if its anchor still repeats.
    content_ids = data.dictionary_encode().indices.to_numpy()
    is_first_copy = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
    anchor_ids = (
        segments["anchor"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    n_grams = np.bincount(anchor_ids, segments["n_grams"].to_numpy() * is_first_copy)
    needs_sort = is_first_copy & (n_grams[anchor_ids] > 1)

    is_repeated = np.repeat(~is_first_copy, n_windows)
    if needs_sort.any():
        is_repeated[np.repeat(needs_sort, n_windows)] = _mark_repeated_windows(
            segments.filter(needs_sort), length
        )

    segment_starts = np.cumsum(n_windows) - n_windows
    is_run_start = np.concatenate([[True], is_repeated[1:] != is_repeated[:-1]])
    is_run_start[segment_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    sizes = np.diff(run_starts, append=len(is_repeated)) + length - 1
    rows = np.searchsorted(segment_starts, run_starts, side="right") - 1
    should_emit = is_repeated[run_starts] | segments["is_spread"].to_numpy()[rows]
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    rows = rows[should_emit]
    offsets = run_starts - segment_starts[rows]
    unresolved_data = [None] * len(run_starts)
    for run in np.flatnonzero(~is_repeated[run_starts]):
        unresolved_data[run] = data[rows[run]].as_py()[
            offsets[run] : offsets[run] + sizes[run]
        ]
    starts = segments["start"].to_numpy()[rows] + offsets
    bounds = [starts.astype(np.int32), (starts + sizes).astype(np.int32)]
    columns = [
        *segments.select(DOC_KEY).take(rows).columns,
        *bounds,
        pa.array(unresolved_data, pa.binary()),
    ]
    return pa.table(columns, [*CHUNK_KEY, "end", "data"])


def _mark_repeated_windows(segments: pa.Table, length: int) -> np.ndarray:
    """Return a mask of windows that duplicate an earlier one. Segments must be in corpus order."""
    sizes = pc.binary_length(segments["data"]).to_numpy()
    n_segments = len(segments)
    concatenated = b"\0".join([*segments["data"].to_pylist(), b""])
    text = np.frombuffer(concatenated, np.uint8).astype(np.int32) + n_segments
    # Terminate each segment with a unique sentinel so matches cannot cross segment boundaries.
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = np.arange(n_segments)[::-1]

    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        build_plcp_array(text, suffix_array)[suffix_array] < length
    )
    is_repeated = np.ones(len(text), bool)
    is_repeated[np.minimum.reduceat(suffix_array, group_starts)] = False
    return is_repeated[np.repeat(ends, sizes + 1) - np.arange(len(text)) >= length]
