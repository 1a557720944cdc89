"""Hash-based deduplication of lines and paragraphs.

Each unit of text is normalised and hashed. Digests are grouped across the corpus, the first
occurrence of each is kept, and the rest are removed using their offsets in the original text.

Duplicate passages often appear in the middle of a line or span several short lines, where
line-level hashing misses them. Sentence sequences, within and across lines, are therefore hashed too.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when
from xxhash import xxh3_128_digest

from shopmill.llm import spans
from shopmill.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    unpack_doc,
    utf8_bytes,
    join_doc_annotations,
)
from shopmill.llm.steps import limit_arrow_batch_size, checkpoint
from shopmill.operators.skew import salted_join
from shopmill.sources.scratch import discard

# A unit includes its trailing line breaks, so removing it leaves no blank line behind.
UNIT_PATTERNS = {
    "line": re.compile(rb"[^\n]+\n*"),
    "paragraph": re.compile(rb"(?:[^\n]++|\n(?![ \t\r]*\n))++\s*"),
}
SENTENCE_PATTERN = re.compile(rb"(?:[^.!?]++|[.!?]++(?!\s))*+[.!?]*+\s*+")
SENTENCE_ENDS = (b".", b"!", b"?")
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
PUNCTUATION = string.punctuation.encode()
DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_lines(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 8,
    inside_units: bool = True,
) -> DataFrame:
    """Remove duplicates from ``text``; add ``removed``, their UTF-8 byte ranges in the original.

    A ``unit`` is a line or a paragraph delimited by a blank line. Every non-blank unit is compared,
    as are whole texts and the shortest spans of at least ``min_words`` words that start or end with
    each unit. With ``inside_units``, spans also start and end at sentence boundaries.

    Shorter units can repeat by chance, so they are removed only within a duplicate span or text, or
    once their duplicates across the corpus total ``min_words`` words. By default, that requires
    three occurrences of a four-word unit, or nine of a one-word unit.

    Matching ignores case, whitespace, ASCII punctuation and digit values, but a punctuation-only
    unit counts as one word. The occurrence with the lowest ``doc_id`` and offset is kept; null ids
    sort last.

    Null texts stay null. Rows with the same id and text are treated as one document, and all get
    the same result. Other columns are preserved; ``removed`` is overwritten.
    """
    if unit not in UNIT_PATTERNS or min_words < 1:
        raise ValueError(
            f"The unit must be one of {list(UNIT_PATTERNS)} and have at least one word."
        )
    limit_arrow_batch_size(docs.sparkSession)
    hash_batches = partial(
        _hash_units, unit=unit, min_words=min_words, inside_units=inside_units
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, needed int, digest_high long, digest_low long"
    units = checkpoint(
        select_with_doc_key(docs, utf8_bytes().alias("text")).mapInArrow(
            hash_batches, schema
        )
    )

    position = struct(*DOC_KEY, "start")
    first_position = F.min(position).alias("earliest")
    long_units = (
        units.filter("needed = 2")
        .groupBy(DIGEST_COLUMNS)
        .agg(first_position, count("*").alias("n"))
    )
    # Count distinct positions so duplicate input rows do not inflate a short unit's frequency.
    short_units = units.filter("needed > 2").groupBy(*DIGEST_COLUMNS, "needed")
    short_units = short_units.agg(
        first_position, count_distinct(*DOC_KEY, "start").alias("n")
    )
    repeated_digests = long_units.filter("n > 1").union(
        short_units.filter("n >= needed").drop("needed")
    )
    first_occurrences = checkpoint(repeated_digests.drop("n"))
    occurrences = salted_join(
        units.drop("needed"), first_occurrences, DIGEST_COLUMNS, "inner"
    )
    duplicates = occurrences.filter(position != col("earliest"))
    removed_spans = checkpoint(spans.merge_spans_by_document(duplicates))
    discard(units)
    discard(first_occurrences)

    cleaned_text = spans.replace_runs("doc.text", "runs").cast("string")
    return unpack_doc(
        join_doc_annotations(docs, removed_spans),
        text=when(isnull("runs"), col("doc.text")).otherwise(cleaned_text),
        removed=spans.runs_or_empty("runs"),
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_metadata, digests = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for start, end, min_occurrences, content in _split_units(text, **options):
                unit_metadata += row_index, start, end, min_occurrences
                digests.append(xxh3_128_digest(content))
        row_indices, *columns = np.array(unit_metadata, np.int32).reshape(-1, 4).T
        digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        keys = batch.select(DOC_KEY).take(row_indices).columns
        names = [*DOC_KEY, "start", "end", "needed", *DIGEST_COLUMNS]
        yield pa.record_batch([*keys, *columns, *digest_halves], names)


def _split_units(
    text: bytes, unit: str, min_words: int, inside_units: bool
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield each unit's start, end, occurrence threshold for removal, and normalised content."""
    # Key spans by word range so that a passage is never counted as its own duplicate.
    words, spans_by_range = [], {}
    starts, ends, sentence_bounds = {}, {}, [0]
    for match in UNIT_PATTERNS[unit].finditer(text):
        pieces = SENTENCE_PATTERN.findall(match[0])[:-1] if inside_units else [match[0]]
        normalised = list(map(_tokenize, pieces))
        if not any(normalised):
            pieces = [match[0]]
            normalised = [b"".join(match[0].split()).split()]
        start_word, offset = len(words), match.start()
        for piece, tokens in zip(pieces, normalised):
            if tokens:
                starts[len(words)] = offset
                words += tokens
                ends[len(words)] = offset + len(piece)
                if piece.rstrip().endswith(SENTENCE_ENDS):
                    sentence_bounds.append(len(words))
            offset += len(piece)
        if start_word < len(words):
            spans_by_range[start_word, len(words)] = match.span()
    if not words:
        return

    # Spans based only on sentence boundaries are independent of line wrapping.
    for bounds in {(0, *ends), tuple(sentence_bounds)}:
        for start_word, end_word in _minimal_ranges(bounds, min_words):
            spans_by_range.setdefault(
                (start_word, end_word), (starts[start_word], ends[end_word])
            )
    for (start_word, end_word), span in spans_by_range.items():
        yield *span, 1 + math.ceil(min_words / (end_word - start_word)), b" ".join(
            words[start_word:end_word]
        )
    # The trailing newline distinguishes a whole text from a unit with the same words.
    yield 0, len(text), 2, b" ".join(words) + b"\n"


def _tokenize(piece: bytes) -> list[bytes]:
    lowered = piece.decode(errors="replace").lower().encode()
    return lowered.translate(DIGITS_TO_ZERO, PUNCTUATION).split()


def _minimal_ranges(
    bounds: tuple[int, ...], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest ranges of at least ``min_words`` words that start or end at each bound.

    Both ends of every range are aligned to ``bounds``.
    """
    for start, end in pairwise(bounds):
        if end - start >= min_words:
            yield start, end
            continue
        if start + min_words <= bounds[-1]:
            yield start, bounds[bisect_left(bounds, start + min_words)]
        if end >= min_words:
            yield bounds[bisect_right(bounds, end - min_words) - 1], end
