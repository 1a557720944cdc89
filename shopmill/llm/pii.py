"""PII detection with weak supervision, using only built-in Spark SQL functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them (see
:mod:`shopmill.llm.pii_labelers`). No manual labels are needed. Expectation-maximisation uses the
labelers' agreement to estimate the accuracy of each one for each kind of candidate. The resulting
soft labels train a logistic classifier, which also uses span shape features.

Votes and shape features are boolean, so both models are fitted on counts of feature combinations.
Spark aggregates these over all candidates, and the result size is independent of the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    get,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from shopmill.llm import spans
from shopmill.llm.corpus import (
    DOC_KEY,
    select_with_doc_key,
    array_literal,
    unpack_doc,
    join_doc_annotations,
)
from shopmill.llm.logistic import fit_logistic, sigmoid
from shopmill.llm.pii_labelers import KINDS, PROPOSERS, Labeler, build_labelers
from shopmill.llm.steps import checkpoint
from shopmill.sources.scratch import discard

CONTEXT_CHARS = 40
SHAPE_PATTERNS = {
    "long": ".{20}",
    "spaced": r"\s",
    "punctuated": r"[^\w\s]",
    "capitalised": r"\p{Lu}",
}
# Weight of the prior accuracy, as a pseudo-count of candidates.
PRIOR_STRENGTH = 20
EM_ITERATIONS = 50

SPANS_TYPE = """array<struct<
    kind: string, start: long, end: long, first_byte: int, end_byte: int,
    is_certain: boolean, probability: double>>"""


@dataclass(frozen=True)
class SpanModel:
    """Per-proposer labeler accuracies and feature weights, with the bias as the last weight."""

    accuracies: list[dict[str, float]]
    weights: list[list[float]]

    def probability(self) -> Column:
        weights = get(array_literal(self.weights, "array<array<double>>"), "proposer")
        terms = zip_with(
            weights, "flags", lambda w, flag: when(~flag, 0.0).otherwise(w)
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term))
        )


def find_personal_data(docs: DataFrame, *, threshold: float = 0.6) -> DataFrame:
    """Add a ``personal_data`` column of :data:`SPANS_TYPE`, with spans sorted by kind and start.

    ``start`` and ``end`` (exclusive) are code point offsets. Valid email addresses, IP addresses,
    card numbers and international phone numbers are marked certain and always reported. Any other
    candidate is reported if its probability meets the threshold and no other span contains it.

    Null and empty texts have no spans. Rows with the same id and text are deduplicated for fitting,
    and all get the same result. Other columns are preserved; ``personal_data`` is overwritten.
    """
    candidates = checkpoint(label_candidates(docs))
    scored = candidates.withColumn(
        "probability", fit_span_model(candidates).probability()
    )
    accepted = scored.filter(col("is_certain") | (col("probability") >= threshold))

    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", desc("end"), "proposer")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kind_index = get(
        lit([KINDS.index(proposer.kind) for proposer in PROPOSERS]), "proposer"
    )
    span_fields = [
        "start",
        "end",
        "first_byte",
        "end_byte",
        "is_certain",
        "probability",
    ]
    span = struct(get(lit(KINDS), kind_index).alias("kind"), *span_fields).alias("span")
    sorted_spans = sort_array(collect_list(struct(kind_index, span))).span.cast(
        SPANS_TYPE
    )
    spans_by_doc = checkpoint(
        accepted.withColumn("covered_to", coalesce(prev_max_end, lit(0)))
        .filter("is_certain OR `end` > covered_to")
        .groupBy(DOC_KEY)
        .agg(sorted_spans.alias("spans"))
    )
    discard(candidates)
    empty_spans = array().cast(SPANS_TYPE)
    return unpack_doc(
        join_doc_annotations(docs, spans_by_doc),
        personal_data=coalesce("spans", empty_spans),
    )


def redact_text(replacement: str = "[private]") -> Column:
    """Return ``text`` with the spans from :func:`find_personal_data` masked by ``replacement``."""
    starts, ends = (
        sort_array(col(f"personal_data.{side}_byte")) for side in ("first", "end")
    )
    bounds = struct(starts.alias("starts"), ends.alias("ends"))
    runs = spans.evaluate_once(
        bounds,
        lambda offsets: spans.merge_overlapping_spans(offsets.starts, offsets.ends),
    )
    return when(
        isnotnull("text"), spans.replace_runs("text", runs, replacement).cast("string")
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate span with its offsets and ``flags`` (votes, then shape features)."""
    value = col("value")
    votes = {labeler.name: labeler.fires for labeler in _default_labelers()}
    flags = [
        *votes.values(),
        *(value.rlike(pattern) for pattern in SHAPE_PATTERNS.values()),
    ]
    certain_proposers = [
        index for index, proposer in enumerate(PROPOSERS) if proposer.certain
    ]
    labelled = _extract_candidates(docs).select(
        *DOC_KEY,
        "proposer",
        "ordinal",
        array(*(coalesce(flag, lit(False)) for flag in flags)).alias("flags"),
        *(length(part).alias(f"{part}_chars") for part in ("gap", "value")),
        *(octet_length(part).alias(f"{part}_bytes") for part in ("gap", "value")),
    )

    # A match's end offset is the cumulative length of the gaps and matches for its pattern.
    match_window = Window.partitionBy(*DOC_KEY, "proposer").orderBy("ordinal")
    end, end_byte = (
        F.sum(expr(f"gap_{unit} + value_{unit}")).over(match_window)
        for unit in ("chars", "bytes")
    )
    is_valid = col("flags")[list(votes).index("valid")]
    return (
        labelled.repartition(*DOC_KEY)
        .distinct()
        .select(
            *DOC_KEY,
            "proposer",
            "flags",
            (col("proposer").isin(certain_proposers) & is_valid).alias("is_certain"),
            (end - col("value_chars")).alias("start"),
            end.alias("end"),
            (end_byte - col("value_bytes")).alias("first_byte"),
            end_byte.alias("end_byte"),
        )
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the labeler accuracies and the classifier on the output of :func:`label_candidates`."""
    labelers = _default_labelers()
    flag_counts = sorted(candidates.groupBy("proposer", "flags").count().collect())
    accuracies, weights = [], []
    for index in range(len(PROPOSERS)):
        proposer_rows = [
            (*flags, n) for proposer, flags, n in flag_counts if proposer == index
        ]
        matrix = np.array(proposer_rows, float).reshape(
            -1, len(labelers) + len(SHAPE_PATTERNS) + 1
        )
        flags, counts = matrix[:, :-1], matrix[:, -1]
        accuracy, pii_probs = _estimate_accuracies(
            flags[:, : len(labelers)], counts, labelers
        )
        accuracies.append(
            dict(zip((labeler.name for labeler in labelers), accuracy.tolist()))
        )
        weights.append(fit_logistic(flags, counts, pii_probs).tolist())
    return SpanModel(accuracies, weights)


def _default_labelers() -> list[Labeler]:
    return build_labelers(*map(col, ("proposer", "value", "before", "after")))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return each match as ``value``, with its context and the ``gap`` since the previous match."""
    triggers = list(dict.fromkeys(proposer.trigger for proposer in PROPOSERS))
    trigger_flags = [
        col("text").rlike(trigger).alias(f"holds{i}")
        for i, trigger in enumerate(triggers)
    ]
    matches, match_structs = {}, []
    for index, proposer in enumerate(PROPOSERS):
        all_matches = regexp_extract_all("text", lit(proposer.pattern), 0)
        name = f"matches{index}"
        matches[name] = when(
            col(f"holds{triggers.index(proposer.trigger)}"), all_matches
        )
        gaps = when(size(name) > 0, split("text", proposer.pattern))
        match_structs.append(struct(col(name).alias("matches"), gaps.alias("gaps")))
    gap, next_gap = (get("gaps", col("ordinal") + offset) for offset in (0, 1))
    return (
        select_with_doc_key(docs, "text", *trigger_flags)
        .withColumns(matches)
        .select(*DOC_KEY, posexplode(array(*match_structs)).alias("proposer", "found"))
        .select(*DOC_KEY, "proposer", "found.gaps", "found.matches")
        .select("*", posexplode("matches").alias("ordinal", "value"))
        .withColumns(
            {
                "gap": gap,
                "before": right(gap, lit(CONTEXT_CHARS)),
                "after": left(next_gap, lit(CONTEXT_CHARS)),
            }
        )
    )


def _estimate_accuracies(
    fired: np.ndarray, counts: np.ndarray, labelers: list[Labeler]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote combination's PII probability using EM."""
    signs = np.array([labeler.vote for labeler in labelers])
    accuracy = prior = np.array([labeler.accuracy for labeler in labelers])
    for _ in range(EM_ITERATIONS):
        pii_probs = sigmoid(fired @ (signs * np.log(accuracy / (1 - accuracy))))
        correct_probs = np.where(signs > 0, pii_probs[:, None], 1 - pii_probs[:, None])
        n_correct = counts @ (fired * correct_probs) + PRIOR_STRENGTH * prior
        accuracy = np.clip(n_correct / (counts @ fired + PRIOR_STRENGTH), 0.55, 0.99)
    return accuracy, pii_probs
