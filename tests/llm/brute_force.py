"""Slow and plain versions of the operators, to hold the real ones against."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def compute_source_targets(sizes, cycle, budget, max_epochs):
    """Share the budget by weight, and reshare the excess of capped sources until there is none."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: cycle[i % len(cycle)] for i, name in enumerate(names)}
    left, targets = Fraction(budget) * sum(sizes.values()), {}
    while weights:
        shares = {
            name: left * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in weights if shares[name] > max_epochs * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = max_epochs * sizes[name]
            left -= targets[name]
            del weights[name]
    return targets


def quantized(vector, scale):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries.items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        for rank, (loss, vec_id) in enumerate(sorted(scored)[:k], 1):
            rows.append((query_id, rank, vec_id, -loss))
    return rows


def near_duplicate_groups(texts, width=5, percent=75):
    sets = {}
    for doc_id, text in texts.items():
        own = split_words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        starts = range(max(len(own) - width + 1, bool(own)))
        sets[doc_id] = {tuple(own[i : i + width]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for one, other in combinations(texts, 2):
        shared = len(sets[one] & sets[other])
        if shared and 100 * shared >= percent * (
            len(sets[one]) + len(sets[other]) - shared
        ):
            merged = groups[one] | groups[other]
            groups.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in texts]


def repeated_substrings(texts, length):
    """Return each document's removed runs and kept bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [match.span() for match in re.finditer(b"\1+", removed)]
        results[doc_id] = runs, bytes(
            byte for byte, gone in zip(data, removed) if not gone
        )
    return results


def _digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(value):
    digits = _digits(value)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def find_high_confidence_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def simhash(hashes):
    """The majority of each bit, as a signed 64-bit number."""
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def sum_by_key(rows, key, value):
    sums = defaultdict(int)
    for row in rows:
        sums[key(row)] += value(row)
    return dict(sums)


def has_contiguous_slots(rows):
    in_order = sorted((row.shard, row.slot) for row in rows)
    slots = (
        [slot for _, slot in shard]
        for _, shard in groupby(in_order, lambda row: row[0])
    )
    return all(own == list(range(len(own))) for own in slots)
