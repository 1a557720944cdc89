"""Deobfuscate words with a noisy-channel decoder.

Writers evade filters with leetspeak (``1d10t``), spacing (``i d i o t``) and repetition
(``idiiiot``). Each suspect character has several candidate replacements, each with a cost. The
Viterbi algorithm finds the lowest-cost path through this lattice under a character 4-gram model of
the corpus. Elsewhere the lattice has a single path, so only spans around suspects are decoded.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.corpus import utf8_bytes
from shopmill.llm.steps import limit_arrow_batch_size

# Model alphabet: a word gap, the letters a to z with accents stripped, and any other letter.
GAP, OTHER_LETTER, N_SYMBOLS = 0, 27, 28
CONTEXT_LENGTH = 3
N_CONTEXTS = N_SYMBOLS**CONTEXT_LENGTH
SMOOTHING = 4.0

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
    "*": "aeiou",
}
PUNCTUATION_AT_WORD_END = "!|*"
SPACERS = " .-_*\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Costs are negative log probabilities (natural log).
SUBSTITUTION_COST = 1.5
SIGN_IN_WORD_COST = 1.5
REPETITION_COST = 2.0
SPACER_COST = 1.0
# Doubled letters and single spacers are common, so flag them only near an n-gram above this cost.
SURPRISAL_THRESHOLD = 9.0
SYMBOL_BITS = 31
IS_LEET = 32
IS_CLOSING_MARK = 64
IS_SPACER = 128
SEPARATOR = b"\0" * CONTEXT_LENGTH
JOINED_BYTES = 2**15
CACHED_STRETCHES = 2**16
LONGEST_CACHED_STRETCH = 40


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model and return the cost of each symbol given each context."""
    limit_arrow_batch_size(docs.sparkSession)
    task_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    totals = task_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_CONTEXTS * N_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape((N_SYMBOLS,) * (CONTEXT_LENGTH + 1))

    probabilities = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for n_marginalized in reversed(range(CONTEXT_LENGTH + 1)):
        smoothed = (
            counts.sum(axis=tuple(range(n_marginalized))) + SMOOTHING * probabilities
        )
        probabilities = smoothed / smoothed.sum(axis=-1, keepdims=True)
    return -np.log(probabilities).astype(np.float32).ravel()


def _encode_character(character: str) -> int:
    if not character.isalpha():
        return GAP
    base = unicodedata.normalize("NFD", character)[0]
    return string.ascii_lowercase.find(base) + 1 or OTHER_LETTER


def _build_character_table() -> np.ndarray:
    """Map code points to symbols and flags. The last entry covers all higher code points."""
    table = np.fromiter(map(_encode_character, map(chr, range(2**16))), np.uint8)
    groups = {
        IS_LEET: LEETSPEAK,
        IS_CLOSING_MARK: PUNCTUATION_AT_WORD_END,
        IS_SPACER: SPACERS,
    }
    for flag, characters in groups.items():
        table[list(map(ord, characters))] |= flag
    return table


CHARACTER_TABLE = _build_character_table()


class Deobfuscator:
    """Lowercase and deobfuscate texts. Create one instance per task."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._is_surprise = costs > SURPRISAL_THRESHOLD
        self._remembered = lru_cache(CACHED_STRETCHES)(self._cheapest_reading)

    def __call__(self, texts: list[bytes]) -> list[str]:
        return [
            text
            for joined in _concat_short_texts(texts)
            for text in self._restored(joined)
        ]

    def _restored(self, joined: str) -> list[str]:
        positions, ngrams, is_suspect, is_ambiguous = _detect_obfuscation(joined)
        outliers = positions[self._is_surprise.take(ngrams)]
        for offset in range(CONTEXT_LENGTH):
            is_suspect[outliers - offset] |= is_ambiguous[outliers - offset]

        # Suspects further apart than the context length can be decoded independently.
        suspects = np.flatnonzero(is_suspect)
        parts = []
        cursor = 0
        starts = suspects[
            np.diff(suspects, prepend=-len(joined)) > CONTEXT_LENGTH
        ].tolist()
        ends = suspects[
            np.diff(suspects, append=2 * len(joined)) > CONTEXT_LENGTH
        ].tolist()
        suspect_mask = is_suspect.tobytes()
        for start, end in zip(starts, ends):
            window = slice(start - CONTEXT_LENGTH, end + CONTEXT_LENGTH + 1)
            is_cacheable = end - start < LONGEST_CACHED_STRETCH
            decode = self._remembered if is_cacheable else self._cheapest_reading
            parts += joined[cursor:start], decode(joined[window], suspect_mask[window])
            cursor = end + 1
        return "".join([*parts, joined[cursor:]]).split(SEPARATOR.decode())[1:-1]

    def _cheapest_reading(self, span: str, is_suspect: bytes) -> str:
        """Viterbi-decode a span and return it without the context on either side."""
        costs = memoryview(self._costs)
        char_table = memoryview(CHARACTER_TABLE)
        paths: dict[int, tuple[float, tuple | None]] = {GAP: (0.0, None)}
        spacer_cost = SPACER_COST / _narrowest_gap(span, is_suspect)
        for i, character in enumerate(span):
            candidates = [(character, 0.0)]
            if is_suspect[i]:
                candidates = _candidate_replacements(
                    character, span[i - 1], spacer_cost
                )
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbol = (
                    char_table[min(ord(candidate), 2**16 - 1)] & SYMBOL_BITS
                    if candidate
                    else None
                )
                for context, (cost, backpointer) in paths.items():
                    if symbol is not None and (
                        symbol != GAP or context % N_SYMBOLS != GAP
                    ):
                        ngram = context * N_SYMBOLS + symbol
                        context = ngram % N_CONTEXTS
                        cost = cost + costs[ngram]
                    if (
                        context not in next_paths
                        or cost + channel_cost < next_paths[context][0]
                    ):
                        next_paths[context] = cost + channel_cost, (
                            candidate,
                            backpointer,
                        )
            paths = next_paths
        backpointer = min(paths.values(), key=lambda path: path[0])[1]
        reversed_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars[CONTEXT_LENGTH:-CONTEXT_LENGTH]))


def _narrowest_gap(span: str, is_suspect: bytes) -> int:
    """Return the minimum gap width. Wider gaps may separate words, so they cost more to delete."""
    spacers = (
        c if flagged and c in SPACERS else "\0" for c, flagged in zip(span, is_suspect)
    )
    gaps = filter(None, "".join(spacers).split("\0"))
    # A run of only asterisks counts as width 1, since each may mask a letter.
    return min((len(gap) if gap.strip("*") else 1 for gap in gaps), default=1)


def _candidate_replacements(
    character: str, previous: str, spacer_cost: float
) -> list[tuple[str, float]]:
    """Return the (replacement, channel cost) candidates for a suspect character."""
    candidates = [(character, SIGN_IN_WORD_COST if character in LEETSPEAK else 0.0)]
    candidates += [
        (letter, SUBSTITUTION_COST) for letter in LEETSPEAK.get(character, "")
    ]
    if character in SPACERS:
        candidates.append(("", spacer_cost))
    elif previous in character + LEETSPEAK.get(character, ""):
        candidates.append(("", REPETITION_COST))
    return candidates


def _concat_short_texts(texts: list[bytes]) -> Iterator[str]:
    """Lowercase texts and concatenate short ones with separators for batch processing."""
    ends = accumulate(map(len, texts))
    for _, group in groupby(zip(ends, texts), lambda pair: pair[0] // JOINED_BYTES):
        sanitized = (text.replace(b"\0", b" ") for _, text in group)
        yield SEPARATOR.join([b"", *sanitized, b""]).decode(errors="replace").lower()


def _detect_obfuscation(text: str) -> tuple[np.ndarray, ...]:
    """Return :func:`_extract_ngrams` output plus masks of suspect and ambiguous characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    flags = CHARACTER_TABLE.take(codes, mode="clip")
    symbols = flags & SYMBOL_BITS
    is_letter, is_leet, is_spacer = (
        flags & bit != 0 for bit in (SYMBOL_BITS, IS_LEET, IS_SPACER)
    )
    word_continues = _shift(is_letter, -1) | (
        _shift(is_leet, -1) & _shift(is_letter, -2)
    )
    is_leet &= (flags & IS_CLOSING_MARK == 0) | word_continues

    is_leet_in_word = is_leet & (_shift(is_letter, 1) | _shift(is_letter, -1))
    for _ in range(CONTEXT_LENGTH):
        is_leet_in_word |= is_leet & (
            _shift(is_leet_in_word, 1) | _shift(is_leet_in_word, -1)
        )

    in_word = (is_letter | is_leet) & ~is_spacer
    is_isolated = in_word & ~_shift(in_word, 1) & ~_shift(in_word, -1)
    in_spacer_run = _mark_spacer_runs(is_isolated, is_spacer)
    is_spaced_leet = is_leet & (_shift(in_spacer_run, 1) | _shift(in_spacer_run, -1))

    is_doubled = is_letter & (codes == _shift(codes, 1))
    is_elongated = is_doubled & (_shift(is_doubled, 1) | _shift(is_doubled, -1))
    is_suspect = is_leet_in_word | in_spacer_run | is_spaced_leet | is_elongated

    # Surprisal is only meaningful for letters that the model can distinguish.
    is_known = is_letter & (symbols != OTHER_LETTER)
    splits_letters = is_spacer & _shift(is_known, 1) & _shift(is_known, -1)
    return (
        *_extract_ngrams(symbols, codes == 0),
        is_suspect,
        (is_doubled & is_known) | splits_letters,
    )


def _mark_spacer_runs(is_isolated: np.ndarray, is_spacer: np.ndarray) -> np.ndarray:
    """Mark spacer runs of any length that join three or more isolated characters."""
    positions = np.flatnonzero(is_isolated)
    is_gap = np.diff(np.cumsum(~is_spacer, dtype=np.int32)[positions]) == 1
    gaps = np.flatnonzero(is_gap & (_shift(is_gap, 1) | _shift(is_gap, -1)))
    in_spacer_run = np.zeros(len(is_spacer), bool)
    for left, right in zip(positions[gaps].tolist(), positions[gaps + 1].tolist()):
        in_spacer_run[left + 1 : right] = True
    return in_spacer_run


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a task's 4-grams, skipping obfuscated spans so that the model does not learn them."""
    counts = np.zeros(N_CONTEXTS * N_SYMBOLS, np.int64)
    for batch in batches:
        for joined in _concat_short_texts(batch["text"].to_pylist()):
            positions, ngrams, is_suspect, _ = _detect_obfuscation(joined)
            for _ in range(CONTEXT_LENGTH):
                is_suspect |= _shift(is_suspect, 1)
            np.add.at(counts, ngrams[~is_suspect.take(positions)], 1)
    # Skip n-gram 0 (all separators), since its count depends on how the texts were batched.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _extract_ngrams(
    symbols: np.ndarray, is_separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and integer ID of each 4-gram.

    Consecutive gaps collapse into one. Separators do not, so context never leaks between texts.
    """
    is_letter = symbols != GAP
    positions = np.flatnonzero(is_letter | _shift(is_letter, 1) | is_separator)
    unigrams = symbols.take(positions).astype(np.int32)
    bigrams = _shift(unigrams, 1) * N_SYMBOLS + unigrams
    return positions, _shift(bigrams, 2) * N_SYMBOLS**2 + bigrams


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift an array right by ``offset`` (left if negative), padding with zeros."""
    shifted = np.zeros(len(values), values.dtype)
    if offset > 0:
        shifted[offset:] = values[:-offset]
    else:
        shifted[:offset] = values[-offset:]
    return shifted
