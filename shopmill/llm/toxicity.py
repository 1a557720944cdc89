"""Toxicity scoring for deobfuscated text.

The classifier learns *cues*: words and prefixes that are significantly overrepresented in toxic
examples. Each distinct word in a text contributes the log odds of its strongest cue. A logistic
regression maps that evidence and the text length to a probability. The model is therefore
interpretable as a word list, and learns from the labels how much weight an isolated match carries.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    log,
    size,
    udf,
    when,
    xxhash64,
)

from shopmill.llm.corpus import utf8_bytes
from shopmill.llm.deobfuscation import Deobfuscator, fit_character_model
from shopmill.llm.logistic import fit_logistic, sigmoid
from shopmill.llm.near_duplicates import near_duplicate_groups
from shopmill.llm.steps import (
    limit_arrow_batch_size,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from shopmill.sources.scratch import discarding_scratch

TOXICITY_THRESHOLD = 0.3
WORD_PATTERN = re.compile(r"[^\W\d_]+")
SHORTEST_STEM, LONGEST_STEM = 3, 10
MIN_TOXIC_EXAMPLES_PER_CUE = 2
# A cue is redundant if a stronger cue occurs in at least this fraction of its toxic examples.
REDUNDANCY_THRESHOLD = 0.9
CUE_BATCH_SIZE = 512
COUNT_COLUMNS = ("n_clean", "n_toxic", "n_examples")


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the log odds of each cue, and the regression's weights and bias."""

    character_costs: np.ndarray
    cues: dict[str, float]
    coefficients: np.ndarray


@discarding_scratch()
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on ``labels`` (doc_id, toxic).

    The classifier trains on at most ``max_examples`` labelled documents, sampled by id hash, and
    keeps every non-redundant cue. Null ids and labels are ignored. Exact duplicates count once, as
    toxic if any of them is, and each near-duplicate group counts once per label. If no toxic
    example contains a word, every text scores 0.
    """
    costs = fit_character_model(docs)
    examples, metrics = checkpoint_with_metrics(
        _prepare_examples(docs, labels, costs, max_examples),
        n_words=F.sum(size("words")),
        n_toxic=F.sum(when(col("toxic"), size("words"))),
    )
    if not metrics["n_toxic"]:
        return ToxicityModel(
            costs, {}, np.array([*_regression_features(0, 0), -math.inf])
        )
    base_rate = metrics["n_toxic"] / (metrics["n_words"] + 1)
    cue_names, counts = _find_candidate_cues(examples, base_rate)
    selected_indices = _prune_redundant_cues(examples, cue_names)
    cue_names, counts = [cue_names[cue] for cue in selected_indices], counts[
        :, selected_indices
    ]
    example_matches = _collect_cue_matches(examples, cue_names)

    def log_odds(counts: np.ndarray) -> np.ndarray:
        return np.log(
            (counts[1] / base_rate + 1) / (counts[0] / (1 - base_rate) + 1)
        ).clip(0)

    # Use leave-one-out counts so that each example is scored like unseen text.
    feature_rows = []
    for toxic, n_words, matches in example_matches:
        leave_one_out_counts = counts.copy()
        for cues, n in matches:
            leave_one_out_counts[int(toxic), cues] -= n
        weights = log_odds(leave_one_out_counts) if matches else None
        feature_rows.append(
            _regression_features(
                sum(n * weights[cues].max() for cues, n in matches), n_words
            )
        )
    is_toxic = np.array([example.toxic for example in example_matches], float)
    coefficients = fit_logistic(
        np.array(feature_rows), np.ones(len(example_matches)), is_toxic
    )
    cues = {
        name: weight
        for name, weight in zip(cue_names, log_odds(counts).tolist())
        if weight
    }
    return ToxicityModel(costs, cues, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text. Null and empty texts get the same score as any other
    text without a cue.
    """
    return docs.withColumn("toxicity", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving duplicates and the input schema."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(model.character_costs)
    cues = model.cues
    coefficients = model.coefficients

    def extract_features(text: str, candidate_words: set[str]) -> list[float]:
        weights = (
            max(cues.get(name, 0) for name in _word_features(word))
            for word in candidate_words
        )
        evidence = math.fsum(weights)
        return _regression_features(
            evidence, len(_distinct_words(text)) if evidence else 0
        )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = Deobfuscator(broadcast_costs.value)
        find_candidates = _make_word_finder(cues)
        for texts in batches:
            rows = [
                [*extract_features(text, find_candidates(text)), 1]
                for text in deobfuscate(texts.to_pylist())
            ]
            yield pa.array(sigmoid((np.array(rows) * coefficients).sum(axis=1)))

    return score(utf8_bytes())


def _regression_features(evidence: float, n_words: int) -> list[float]:
    """Build the regression feature vector. Without evidence it is all zeros, regardless of length."""
    return (
        [math.log1p(evidence), math.log1p(n_words) / 5, 1.0]
        if evidence
        else [0.0, 0.0, 0.0]
    )


def _distinct_words(text: str) -> list[str]:
    return list(set(WORD_PATTERN.findall(text)))


def _word_features(word: str) -> list[str]:
    """Return the word and its prefixes, marking each prefix with a trailing ``*``."""
    lengths = range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1))
    return [word, *[word[:length] + "*" for length in lengths]]


def _make_word_finder(cues: Collection[str]) -> Callable[[str], set[str]]:
    """Return a function that finds all words starting with a cue in a single pass over a text."""
    automaton = ahocorasick.Automaton()
    for prefix in {cue.rstrip("*") for cue in cues}:
        automaton.add_word(prefix, len(prefix))
    automaton.make_automaton()

    def find_candidates(text: str) -> set[str]:
        text = f" {text}"
        preceding_indices = (
            end - length for end, length in (automaton.iter(text) if cues else ())
        )
        return {
            WORD_PATTERN.match(text, i + 1)[0]
            for i in preceding_indices
            if not WORD_PATTERN.match(text[i])
        }

    return find_candidates


def _prepare_examples(
    docs: DataFrame, labels: DataFrame, costs: np.ndarray, limit: int
) -> DataFrame:
    """Return ``toxic`` and the distinct deobfuscated ``words`` for at most ``limit`` unique texts."""
    sampled_labels = checkpoint(
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = checkpoint(
        docs.select("doc_id", utf8_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(xxhash64("text"))
        .agg(*(F.max(name).alias(name) for name in ("doc_id", "toxic", "text")))
        .select("doc_id", "toxic", "text")
    )
    # Large near-duplicate groups would turn benign words into cues and dilute the real ones.
    representatives = checkpoint(
        near_duplicate_groups(texts)
        .join(texts.select("doc_id", "toxic"), "doc_id")
        .groupBy("component_id", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    texts = texts.join(broadcast(representatives), "doc_id", "left_semi")
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)

    @arrow_udf("array<string>")
    def extract_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = Deobfuscator(broadcast_costs.value)
        for batch in batches:
            yield pa.array(
                map(_distinct_words, deobfuscate(batch.to_pylist())),
                pa.list_(pa.string()),
            )

    return texts.select("toxic", extract_words("text").alias("words"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, count matching words per label and the toxic examples that contain it."""
    for batch in batches:
        clean_words, clean_counts, toxic_counts, toxic_example_counts = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist()):
            if toxic:
                features = list(chain.from_iterable(map(_word_features, words)))
                toxic_counts.update(features)
                toxic_example_counts.update(set(features))
            else:
                clean_words.update(words)
        clean_counts.update(
            chain.from_iterable(_word_features(w) * n for w, n in clean_words.items())
        )
        feature_names = list(clean_counts.keys() | toxic_counts.keys())
        columns = {"feature": pa.array(feature_names, pa.string())}
        for column, counts in zip(
            COUNT_COLUMNS, (clean_counts, toxic_counts, toxic_example_counts)
        ):
            columns[column] = pa.array(
                [counts.get(name, 0) for name in feature_names], pa.int64()
            )
        yield pa.record_batch(columns)


def _find_candidate_cues(
    examples: DataFrame, base_rate: float
) -> tuple[list[str], np.ndarray]:
    """Return all features that predict toxicity, strongest first, with clean and toxic counts.

    ``base_rate`` is the fraction of all words that occur in toxic examples. A feature's toxic rate
    must be significantly higher, after correcting for multiple comparisons.
    """
    partial_counts = examples.mapInArrow(
        _count_features, "feature string, n_clean long, n_toxic long, n_examples long"
    )
    features, n_features = checkpoint_with_count(
        partial_counts.groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .filter(col("n_examples") >= MIN_TOXIC_EXAMPLES_PER_CUE)
    )
    toxic_rate = expr("n_toxic / (n_clean + n_toxic)")
    log_likelihood_ratio = col("n_toxic") * log(toxic_rate / base_rate) + coalesce(
        col("n_clean") * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    candidates = (
        features.filter(
            (toxic_rate >= (1 + base_rate) / 2)
            & (log_likelihood_ratio > math.log1p(n_features))
        )
        .orderBy(
            log_likelihood_ratio.desc(),
            F.length(btrim("feature", lit("*"))).desc(),
            "feature",
        )
        .collect()
    )
    counts = [[row.n_clean for row in candidates], [row.n_toxic for row in candidates]]
    return [row.feature for row in candidates], np.array(counts, float)


def _collect_cue_matches(examples: DataFrame, cue_names: list[str]) -> list[Row]:
    """Return each example's label, word count, and number of words matching each set of cues."""
    cue_to_index = {name: index for index, name in enumerate(cue_names)}
    prefixes = {name[:SHORTEST_STEM] for name in cue_names}

    @udf("array<struct<cues: array<int>, n: int>>", useArrow=True)
    def match_cues(words):
        candidates = (
            _word_features(word) for word in words if word[:SHORTEST_STEM] in prefixes
        )
        counts = Counter(
            tuple(cue_to_index[f] for f in features if f in cue_to_index)
            for features in candidates
        )
        return sorted((list(cues), n) for cues, n in counts.items() if cues)

    return sorted(
        examples.select("toxic", size("words"), match_cues("words")).collect()
    )


def _build_cue_bitmaps(
    examples: DataFrame, cue_names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cue's bitmap of toxic examples and its document frequency across both labels."""
    cue_to_index = {name: index for index, name in enumerate(cue_names)}
    prefixes = {name[:SHORTEST_STEM] for name in cue_names}

    @udf("binary", useArrow=True)
    def encode_cues(words):
        candidates = (
            _word_features(word) for word in words if word[:SHORTEST_STEM] in prefixes
        )
        has_cue = np.zeros(len(cue_to_index), bool)
        has_cue[
            [
                cue_to_index[f]
                for f in chain.from_iterable(candidates)
                if f in cue_to_index
            ]
        ] = True
        return np.packbits(has_cue).tobytes().rstrip(b"\0")

    sorted_examples = sorted(
        examples.select("toxic", encode_cues("words")).collect(), reverse=True
    )
    n_toxic = sum(example.toxic for example in sorted_examples)
    toxic_bitmaps = np.zeros((len(cue_names), math.ceil(n_toxic / 64)), np.uint64)
    doc_frequencies = np.zeros(len(cue_names))
    for row_index, (toxic, bitmap) in enumerate(sorted_examples):
        cues = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        doc_frequencies[cues] += 1
        if toxic:
            toxic_bitmaps[cues, row_index // 64] |= np.uint64(1 << row_index % 64)
    return toxic_bitmaps, doc_frequencies


def _prune_redundant_cues(examples: DataFrame, cue_names: list[str]) -> list[int]:
    """Return the indices of cues not covered by a stronger cue of similar or better precision.

    This removes longer forms of a stem, and benign words from frequently quoted toxic texts.
    """
    toxic_bitmaps, doc_frequencies = _build_cue_bitmaps(examples, cue_names)
    n_toxic = np.bitwise_count(toxic_bitmaps).sum(axis=1)
    precision = n_toxic / doc_frequencies

    def is_redundant(cue: int) -> bool:
        columns = np.flatnonzero(toxic_bitmaps[cue])
        for start in range(0, cue, CUE_BATCH_SIZE):
            stronger_cues = slice(start, min(start + CUE_BATCH_SIZE, cue))
            overlap = np.bitwise_count(
                toxic_bitmaps[stronger_cues, columns] & toxic_bitmaps[cue, columns]
            )
            covers_cue = overlap.sum(axis=1) >= REDUNDANCY_THRESHOLD * n_toxic[cue]
            if (
                covers_cue
                & (precision[stronger_cues] >= REDUNDANCY_THRESHOLD * precision[cue])
            ).any():
                return True
        return False

    return [cue for cue in range(len(cue_names)) if not is_redundant(cue)]
