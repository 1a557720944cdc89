"""Detect benchmark contamination with SimHash, using only built-in Spark SQL functions.

Each document is split into sliding windows sized to the benchmark items, and each window gets a
64-bit SimHash of its shingles (word bigrams). Fingerprints are split into four blocks. If two are
within the Hamming radius, at least one block differs by at most a quarter of that radius. All such
bit flips are enumerated, so no pair is missed: in the benchmark index as far as its size limit
allows, and the rest at probe time. Each hit is then verified exactly against the weighted shingles
of the whole item.

Windows start every ``stride`` words, and items are indexed at every alignment, so a verbatim copy
always has a window at distance 0. Windows exist only within tasks; only hits are shuffled.

A few edits can push a window outside the radius even though the item still counts as a leak. Every
word 4-gram of an item is therefore also an *anchor*, matched exactly at every document position.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shopmill.llm.corpus import (
    DOC_KEY,
    select_with_doc_key,
    array_literal,
    unpack_doc,
    pack_doc,
    join_doc_annotations,
)
from shopmill.llm.steps import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from shopmill.operators.skew import enrich, fits_broadcast
from shopmill.operators.stacking import union_by_name

logger = logging.getLogger(__name__)

# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so tokenize them per letter.
UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
SPACED_SCRIPT_CHAR = r"[\p{L}\p{M}\p{N}&&[^" + UNSPACED_SCRIPT_RANGES + "]]"
# The first alternative is only an ASCII fast path that skips the second one's Unicode checks.
WORD_PATTERN = (
    rf"[a-z0-9]++{SPACED_SCRIPT_CHAR}*|{SPACED_SCRIPT_CHAR}+|[\p{{L}}\p{{N}}]\p{{M}}*"
)
# Shingles per window, odd to avoid ties in the per-bit majority. Longer items use several windows.
WINDOW_WIDTHS = (1, 3, 7, 11, 15, 23, 31)
MAX_STRIDE = 4
# Each edited word changes two shingles, so a 70% match must retain three consecutive shingles.
ANCHOR_WIDTH = 3
N_BLOCKS, BLOCK_BITS = 4, 16
# Extra shingles included on each side of a hit during verification, to allow for inserted words.
PASSAGE_MARGIN = 4

LEAKS_TYPE = "array<struct<item_id: long, similarity: double, first_word: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds and the size of the benchmark index per corpus pass.

    A hit is a window within Hamming distance ``radius`` of an item's window, or an exact match of
    four consecutive words of an item. A hit is a leak if it contains at least ``similarity`` of the
    item's shingles by weight; shingles shared by many items are down-weighted. Items shorter than
    ``min_words`` are ignored because they also occur in ordinary text. Each pass broadcasts about
    ``index_rows`` rows; an item needs roughly 30 for its windows and one per word for its anchors.
    ``index_rows`` never affects the result.
    """

    radius: int = 11
    similarity: float = 0.7
    min_words: int = 5
    index_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if self.min_words < 2 or not 0 <= self.radius < 16:
            raise ValueError(
                f"Items need two words, and the radius must be 0 to 15: {self}"
            )

    @property
    def stride(self) -> int:
        return min(MAX_STRIDE, self.min_words - 1)

    def block_errors(self, n_targets: int) -> tuple[list[int], list[int]]:
        """Return the index-side and probe-side bit-flip masks for ``n_targets`` fingerprints.

        The per-block radii, each plus one, sum to more than ``radius``, so a match cannot exceed
        them all (pigeonhole principle). Two blocks within their radius always produce a common key,
        however the flips are split between index and probe.
        """
        blocks = range(min(N_BLOCKS, self.radius + 1))
        block_radii = [(self.radius - block) // N_BLOCKS for block in blocks]
        for index_radius in range(max(block_radii), -1, -1):
            index_masks = _bit_flip_masks(
                [min(radius, index_radius) for radius in block_radii]
            )
            if n_targets * len(index_masks) <= self.index_rows:
                break
        return index_masks, _bit_flip_masks(
            [max(radius - index_radius, 0) for radius in block_radii]
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: a document's best match per benchmark item (``item_id``, ``text``) found.

    Matching ignores case, punctuation and whitespace. Items with the same words are reported under
    their lowest id. ``first_word`` is the approximate start of the item. In scripts without spaces,
    each letter counts as a word. A warning reports how many items were skipped as too short.

    Null and empty texts or items never match. Duplicate rows each get the same result. All other
    columns are preserved, except that an existing ``leaks`` column is replaced.
    """
    doc_leaks = _find_leaks_by_document(docs, benchmark, config)
    return unpack_doc(
        join_doc_annotations(docs, doc_leaks),
        leaks=coalesce("leaks", array().cast(LEAKS_TYPE)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving the input columns."""
    contaminated_keys = _find_leaks_by_document(docs, benchmark, config).select(DOC_KEY)
    contaminated_keys = (
        broadcast(contaminated_keys)
        if fits_broadcast(contaminated_keys)
        else contaminated_keys
    )
    return unpack_doc(
        select_with_doc_key(docs, pack_doc()).join(
            contaminated_keys, DOC_KEY, "left_anti"
        )
    )


def with_fingerprints(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per ``width`` that fits, with the SimHash of ``shingles`` from ``start``.

    The 64 counters are bit-sliced and updated in parallel: column ``plane<i>`` holds bit ``i`` of
    each. Shingles are added two at a time, taking the per-bit majority at each requested width.
    """

    def get_shingle(offset: int) -> Column:
        return coalesce(get("shingles", col("start") + offset), lit(0))

    input_columns, next_planes = windows.columns, [get_shingle(0)]
    for width in range(1, max(widths) + 1, 2):
        windows = windows.withColumns(
            {f"plane{i}": plane for i, plane in enumerate(next_planes)}
        )
        planes = [col(f"plane{i}") for i in range(len(next_planes))]
        if width in widths:
            windows = windows.withColumn(
                f"simhash{width}", _bits_at_least(planes, width // 2 + 1)
            )
        first = get_shingle(width)
        second = get_shingle(width + 1)
        pair_xor = first.bitwiseXOR(second)
        next_planes = [planes[0].bitwiseXOR(pair_xor)]
        carry = first.bitwiseAND(second).bitwiseOR(planes[0].bitwiseAND(pair_xor))
        for plane in planes[1:]:
            next_planes.append(plane.bitwiseXOR(carry))
            carry = plane.bitwiseAND(carry)
        next_planes = [*next_planes, carry][: (width + 2).bit_length()]

    exploded_hashes = posexplode(array(*(f"simhash{width}" for width in widths)))
    return (
        windows.select(*input_columns, exploded_hashes.alias("which", "fingerprint"))
        .select(
            *input_columns,
            get(lit(list(widths)), "which").alias("width"),
            "fingerprint",
        )
        .filter(col("start") + col("width") <= size("shingles"))
    )


def _bits_at_least(planes: Sequence[Column], threshold: int) -> Column:
    """Return a bitmask of the positions whose bit-sliced counter is at least ``threshold``."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask = planes[lowest_set_bit]
    for bit, plane in enumerate(planes[lowest_set_bit + 1 :], lowest_set_bit + 1):
        mask = plane.bitwiseAND(mask) if threshold >> bit & 1 else plane.bitwiseOR(mask)
    return mask


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, the hashes of its word bigrams in order."""
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0)
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigram_slices = F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams)
    shingles = zip_with(
        *bigram_slices, lambda word, next_word: xxhash64(word, next_word)
    )
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    all_items = _with_shingles(benchmark.select("item_id", "text"))
    is_long_enough = size("shingles") >= config.min_words - 1
    all_items, benchmark_metrics = checkpoint_with_metrics(
        all_items.withColumn("item", xxhash64("shingles")),
        n_short=count_if(~is_long_enough),
    )
    if benchmark_metrics["n_short"]:
        logger.warning(
            "Ignoring %d benchmark items of fewer than %d words.",
            benchmark_metrics["n_short"],
            config.min_words,
        )
    max_width = size("shingles") - config.stride + 1
    items, item_metrics = checkpoint_with_metrics(
        all_items.filter(is_long_enough)
        .select("item", "shingles")
        .dropDuplicates(["item"])
        .withColumn(
            "own_width",
            array_max(F.filter(lit(list(WINDOW_WIDTHS)), lambda w: w <= max_width)),
        ),
        n_items=count("*"),
        **{
            f"n_{width}": count_if(col("own_width") == width) for width in WINDOW_WIDTHS
        },
    )
    widths = [
        width for width in WINDOW_WIDTHS if item_metrics[f"n_{width}"]
    ] or WINDOW_WIDTHS[:1]
    targets, n_targets = checkpoint_with_count(_targets(items, widths, config.stride))

    index_masks, probe_masks = config.block_errors(n_targets)
    n_passes = max(1, math.ceil(n_targets * len(index_masks) / config.index_rows))
    pass_id = pmod(xxhash64("item", "offset"), lit(n_passes))
    probes = _with_block_keys(
        _fingerprint_windows(docs, widths, config.stride), "fingerprint", probe_masks
    )
    hits = [
        checkpoint(
            _find_simhash_hits(
                probes, targets.filter(pass_id == n), index_masks, config.radius
            )
        )
        for n in range(n_passes)
    ]
    hits += _find_anchor_hits(docs, items, config.index_rows)

    verified_hits = _verify_hits(
        union_by_name(*hits), items, item_metrics["n_items"], config.similarity
    )
    canonical_ids = all_items.groupBy("item").agg(F.min("item_id").alias("item_id"))
    leak = struct("item_id", "similarity", "first_word")
    leaks = sort_array(collect_list(leak)).cast(LEAKS_TYPE).alias("leaks")
    return checkpoint(
        enrich(checkpoint(verified_hits), canonical_ids, ["item"])
        .groupBy(DOC_KEY)
        .agg(leaks)
    )


def _targets(items: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Compute fingerprints for windows that fully cover each item, at every stride alignment."""
    start = col("start")
    last_start = size("shingles") - col("own_width")
    windows = items.withColumn("start", explode(sequence(lit(0), last_start))).filter(
        (start % col("own_width") < stride) | (start > last_start - stride)
    )
    return (
        with_fingerprints(windows, widths)
        .filter("width = own_width")
        .select(
            "item",
            "width",
            start.alias("offset"),
            size("shingles").alias("n_shingles"),
            col("fingerprint").alias("target"),
        )
    )


def _fingerprint_windows(
    docs: DataFrame, widths: Sequence[int], stride: int
) -> DataFrame:
    """Return one row per sliding window of each document, with its ``fingerprint``."""
    starts = sequence(lit(0), size("shingles"), lit(stride))
    windows = _with_shingles(select_with_doc_key(docs, "text")).withColumn(
        "start", explode(starts)
    )
    return with_fingerprints(windows, widths)


def _bit_flip_masks(block_radii: Sequence[int]) -> list[int]:
    """List all bit-flip masks within each block's radius, with the block index in the high bits."""
    return [
        block << BLOCK_BITS | sum(1 << bit for bit in bits)
        for block, radius in enumerate(block_radii)
        for n_flips in range(radius + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]


def _with_block_keys(
    windows: DataFrame, fingerprint_column: str, masks: list[int]
) -> DataFrame:
    """Explode to one row per mask, with a ``block_key`` of width, block index and XORed bits."""
    shift = shiftright("error", BLOCK_BITS) * BLOCK_BITS
    block_value = call_function(
        "shiftright", col(fingerprint_column), shift
    ).bitwiseAND(2**BLOCK_BITS - 1)
    width_prefix = shiftleft(col("width") * N_BLOCKS, BLOCK_BITS)
    exploded = windows.withColumn("error", explode(array_literal(masks, "array<int>")))
    return exploded.withColumn(
        "block_key", block_value.bitwiseXOR(col("error")).bitwiseOR(width_prefix)
    )


def _find_simhash_hits(
    probes: DataFrame, targets: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Return a candidate ``passage`` for each window within ``radius`` bits of an item's window."""
    distinct_targets = targets.select("width", "target").distinct()
    index = _with_block_keys(distinct_targets, "target", masks).select(
        "block_key", "target"
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("target")))
    return _extract_passages(
        probes.join(broadcast(index), "block_key")
        .filter(hamming_distance <= radius)
        .join(broadcast(targets), ["width", "target"])
    )


def _with_anchors(df: DataFrame) -> DataFrame:
    """Explode to one row per ``start``, with its ``anchor``: a hash of consecutive shingles."""
    last_start = size("shingles") - ANCHOR_WIDTH
    exploded = df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    shingles = (
        get("shingles", col("start") + offset) for offset in range(ANCHOR_WIDTH)
    )
    return exploded.withColumn("anchor", xxhash64(*shingles))


def _find_anchor_hits(
    docs: DataFrame, items: DataFrame, index_rows: int
) -> list[DataFrame]:
    """Return the passages that share an anchor with an item, as one DataFrame per corpus pass."""
    anchors, n_anchors = checkpoint_with_count(
        _with_anchors(items).select(
            "anchor",
            "item",
            col("start").alias("offset"),
            size("shingles").alias("n_shingles"),
        )
    )
    n_passes = math.ceil(n_anchors / index_rows)
    pass_id = pmod(xxhash64("item", "offset"), lit(n_passes))
    probes = _with_anchors(_with_shingles(select_with_doc_key(docs, "text")))
    return [
        checkpoint(
            _extract_passages(
                probes.join(broadcast(anchors.filter(pass_id == n)), "anchor")
            )
        )
        for n in range(n_passes)
    ]


def _extract_passages(matches: DataFrame) -> DataFrame:
    """Extract candidate passages by aligning an item's ``offset`` with a document's ``start``."""
    first_word = greatest(col("start") - col("offset"), lit(0))
    passage = F.slice(
        "shingles",
        greatest(first_word - PASSAGE_MARGIN, lit(0)) + 1,
        col("n_shingles") + 2 * PASSAGE_MARGIN,
    )
    passage_columns = first_word.alias("first_word"), passage.alias("passage")
    return matches.select(*DOC_KEY, "item", *passage_columns).distinct()


def _verify_hits(
    hits: DataFrame, items: DataFrame, n_items: int, threshold: float
) -> DataFrame:
    """Return the best hit per document and item whose IDF-weighted containment meets ``threshold``."""
    shingles = items.select(
        "item", explode(array_distinct("shingles")).alias("shingle")
    )
    shingle_idf = shingles.groupBy("shingle").agg(
        log1p(n_items / count("*")).alias("rarity")
    )
    # Use integer weights so that sums do not depend on aggregation order.
    weight = ceil(col("rarity") * 1000)
    total_weight = F.sum(weight).over(Window.partitionBy("item"))
    weights = checkpoint(
        enrich(shingles, shingle_idf, ["shingle"]).select(
            "item", "shingle", weight.alias("weight"), total_weight.alias("total")
        )
    )
    passage_key = [*DOC_KEY, "item", "first_word"]
    passage_shingles = hits.distinct().select(
        *passage_key, explode(array_distinct("passage")).alias("shingle")
    )
    best_match = F.max(
        struct("similarity", (-col("first_word")).alias("earliness"))
    ).alias("best")
    return (
        enrich(passage_shingles, weights, ["item", "shingle"], "inner")
        .groupBy(passage_key)
        .agg((F.sum("weight") / F.max("total")).alias("similarity"))
        .filter(col("similarity") >= threshold)
        .groupBy(*DOC_KEY, "item")
        .agg(best_match)
        .select(
            *DOC_KEY,
            "item",
            "best.similarity",
            (-col("best.earliness")).alias("first_word"),
        )
    )
