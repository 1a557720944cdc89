"""Mix sources to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. The intervals are shifted by one random offset, and a document is sampled once per integer
in its interval, so its copy count is its expectation rounded up or down. Documents are ordered by
size, which keeps each source's sampled total within one document's size of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shopmill.llm.corpus import unpack_doc, pack_doc, word_count
from shopmill.llm.prefix_sums import range_bucket, exclusive_prefix_sum, with_offsets
from shopmill.llm.steps import checkpoint, checkpoint_with_metrics
from shopmill.operators.skew import enrich
from shopmill.operators.timeline import Timeline

# Expected copy counts are fixed-point so that their sums do not depend on summation order.
FRACTION_BITS = 24
CELL_KEY = ["origin", "size", "slice"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in sort order, nulls last."""
    sources = checkpoint(
        docs.select(isnull("source").alias("is_null"), "source").distinct()
    )
    ranked = Timeline(sources, [], sources.columns).before(
        sources, "rank", F.sum, lit(1)
    )
    cycle_idx = (coalesce("rank", lit(0)) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the ``copies`` to sample.

    ``budget`` times the corpus size is allocated by ``weights`` (``source``, ``weight``). Each
    source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the
    others. ``size`` defaults to the word count. The ``identity`` columns and the seed break ties
    between documents of equal size, so results are deterministic regardless of partitioning.

    A null source is treated like any other. A source with no weight or size gets no copies. A null
    size counts as 0. Duplicate rows are separate documents. Added columns overwrite existing
    columns of the same name.
    """
    keyed_docs = docs.select(
        pack_doc(),
        _source_join_key(),
        coalesce(word_count() if size is None else size.cast("long"), lit(0)).alias(
            "size"
        ),
        xxhash64(lit(seed), *identity).alias("lot"),
    ).withColumn("slice", range_bucket(docs.sparkSession, "lot"))
    buckets = checkpoint(keyed_docs.groupBy(CELL_KEY).agg(count("*").alias("n_docs")))

    epochs = coalesce(try_divide("target", "source_size"), lit(0))
    sources = _compute_source_targets(buckets, weights, budget, max_epochs).withColumn(
        "expected", F.round(epochs * 2**FRACTION_BITS).cast("long")
    )
    lengths = enrich(buckets, sources, ["origin"]).withColumn(
        "length", expr("n_docs * expected")
    )
    intervals = keyed_docs.join(
        with_offsets(checkpoint(lengths), "origin", ["size", "slice"], "length"),
        CELL_KEY,
    )

    random_offset = pmod(xxhash64(lit(seed), "origin"), lit(2**FRACTION_BITS))
    prefix_sum = col("offset") + exclusive_prefix_sum("expected", CELL_KEY, "lot")
    intervals = intervals.withColumn("start", random_offset + prefix_sum)
    end = col("start") + col("expected")
    n_copies = shiftright(end, FRACTION_BITS) - shiftright("start", FRACTION_BITS)
    return unpack_doc(
        intervals,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=n_copies.cast("int"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row by its :func:`plan_mix` copy count, preserving the input columns.

    Options are passed to :func:`plan_mix` and may reference ``doc_id``, ``text`` and ``source``.
    """
    plan = plan_mix(
        docs.select("doc_id", "text", "source", pack_doc()), weights, **options
    )
    return unpack_doc(plan.select("doc", explode(array_repeat(lit(0), "copies"))))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing capped sources' excess (water-filling)."""
    sizes = buckets.groupBy("origin").agg(
        F.sum(expr("size * n_docs")).alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources, metrics = checkpoint_with_metrics(
        sizes.join(source_weights, "origin", "left").fillna({"weight": 0}),
        size=F.sum("source_size"),
    )
    total = budget * (metrics["size"] or 0)
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        share = col("weight").cast("double") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(cap <= share, cap)), F.sum(when(cap > share, col("weight")))
        ).first()
        next_scale = (
            (total - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "origin", "source_size", least(cap, share).alias("target")
            )
        scale = next_scale
