"""Tests for benchmark decontamination: SimHash correctness, index recall and leak detection."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from shopmill.llm.decontamination import (
    WINDOW_WIDTHS,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    with_fingerprints,
)
from shopmill.llm.queries import benchmark_leaks
from tests.llm import brute_force
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


def make_benchmark(spark, items):
    return make_documents(spark, items).selectExpr(
        "doc_id AS item_id", "text", "source AS shingles"
    )


def test_fingerprints_match_brute_force_simhash(spark):
    hashes = [Random(i).getrandbits(64) - 2**63 for i in range(40)]
    shingles_df = spark.createDataFrame(pa.table({"shingles": [hashes]}))
    windows = shingles_df.withColumn("start", explode(lit(list(range(41)))))
    assert to_multiset(
        with_fingerprints(windows, WINDOW_WIDTHS).drop("shingles")
    ) == to_multiset(
        (start, width, brute_force.simhash(hashes[start : start + width]))
        for width in WINDOW_WIDTHS
        for start in range(41 - width)
    )


@pytest.mark.parametrize("n_targets", [0, 1_000, 10_000, 250_000])
@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 15])
def test_index_matches_at_least_one_block_within_hamming_radius(radius, n_targets):
    rng = Random(radius)
    config = MatchConfig(radius=radius)
    index_masks, probe_masks = config.block_errors(n_targets)
    assert n_targets * len(index_masks) <= config.index_rows
    covered_masks = {
        a ^ (b & 0xFFFF) for a in index_masks for b in probe_masks if a >> 16 == b >> 16
    }
    for _ in range(3000):
        error_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            block << 16 | error_bits >> 16 * block & 0xFFFF in covered_masks
            for block in range(4)
        )


def test_leaks_are_independent_of_index_size_limit(spark):
    items = make_benchmark(spark, [(i, random_text(i, 35)) for i in range(50)])
    texts = []
    for i in range(200):
        words = random_words(i % 50, 35)
        for position in Random(i).sample(range(35), i // 50):
            words[position] = "changed"
        texts.append((i, " ".join([random_text(-1, i % 7), *words])))
    docs = make_documents(spark, texts)
    # The first three limits fit all 200 fingerprints with 2, 1 and 0 bit errors per block.
    # The last limit forces two passes.
    baseline, *smaller_index_results = (
        dict(
            find_leaks(docs, items, MatchConfig(index_rows=n))
            .select("doc_id", "leaks")
            .collect()
        )
        for n in (200 * 548, 200 * 68, 200 * 4, 100 * 4)
    )
    assert sum(map(bool, baseline.values())) > 100
    assert all(leaks == baseline for leaks in smaller_index_results)


def test_multi_pass_search_finds_items_of_any_length_at_any_offset(spark):
    items = {n: random_text(n, n) for n in (*range(5, 42), 300)}
    texts = [
        f"{random_text(-1, n)} {item} {random_text(-2, n)}"
        for item in items.values()
        for n in range(5)
    ]
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, items.items()),
        MatchConfig(radius=3, index_rows=600),
    )
    expected = [[(item_id, 1.0)] for item_id in items for _ in range(5)]
    leaks = {row.doc_id: [leak[:2] for leak in row.leaks] for row in leaks_df.collect()}
    assert leaks == dict(enumerate(expected))


def test_drops_edited_items_and_keeps_documents_sharing_only_a_prompt(strained_spark):
    prompt = random_text("prompt", 34)
    items = [(i, f"{prompt} {random_text(i, 12)}") for i in range(20)]
    items += [(i, random_text(i, 50)) for i in range(20, 60)]
    items += [
        items[0],
        (None, random_text("unnamed", 20)),
        (61, None),
        (62, ""),
        (63, "yes"),
    ]
    edited = []
    for i in range(20, 60):
        words = random_words(i, 50)
        words[i % 50] = "changed"
        edited.append((i, ", ".join(words).upper()))
    verbatim = [
        (1, f"{random_text('long', 50_000)} {items[3][1]}"),
        (None, random_text("unnamed", 20)),
    ]
    clean = [
        (2, f"{prompt} {random_text('own', 12)}"),
        (3, "yes"),
        (3, "yes"),
        (4, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(strained_spark, edited + verbatim * 2 + clean), "leaks"
    )
    result = drop_contaminated(docs, make_benchmark(strained_spark, items)).collect()
    assert to_multiset(row[:2] for row in result) - to_multiset(edited) == to_multiset(
        clean
    )
    assert len(result) - len(clean) <= 0.05 * len(edited)
    assert_conflicting_columns_intact(result)


def test_finds_all_edited_items_meeting_similarity_threshold(spark):
    items, texts, expected = [], [], {}
    for n_words, n_edits in [
        (8, 1),
        (16, 1),
        (16, 2),
        (20, 2),
        (20, 4),
        (35, 4),
        (50, 7),
    ]:
        for i in range(len(items), len(items) + 40):
            words = random_words(i, n_words)
            items.append((i, " ".join(words)))
            for position in Random(i).sample(range(n_words), n_edits):
                words[position] = "changed"
            texts.append(
                (
                    i,
                    " ".join(
                        [
                            random_text("before", i % 7),
                            *words,
                            random_text("after", i % 3),
                        ]
                    ),
                )
            )
            n_intact = sum("changed" not in bigram for bigram in zip(words, words[1:]))
            expected[i] = [i] if n_intact >= 0.7 * (n_words - 1) else []
    leaks_df = find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    assert dict(leaks_df.select("doc_id", "leaks.item_id").collect()) == expected


def test_finds_items_in_unsegmented_scripts_and_logs_skipped_short_items(spark, caplog):
    # Synthetic quiz questions in Chinese, Japanese and Thai.
    questions = [
        "哪一条河最长，它流向哪里",
        "いちばん高い山はどこですか",
        "แม่น้ำสายใดยาวที่สุด",
    ]
    texts = [
        f"请问{questions[0]}呢",
        f"さて{questions[1]}ね",
        f"ถาม{questions[2]}นะ",
        "河水很长",
    ]
    items = make_benchmark(spark, enumerate([*questions, "河水", "not long enough"]))
    leaks_df = find_leaks(make_documents(spark, enumerate(texts)), items)
    leaks = dict(leaks_df.select("doc_id", "leaks.item_id").collect())
    assert leaks == {0: [0], 1: [1], 2: [2], 3: []}
    assert "Ignoring 2 benchmark items of fewer than 5 words." in caplog.text


def test_finds_leaks_in_supplied_documents_without_python_udfs(
    spark, supplied_dir, without_python
):
    items = [item["text"] for item in read_feed_rows(supplied_dir, "benchmark")]
    expected = [
        (doc["doc_id"], sum(item in doc["text"] for item in items))
        for doc in read_feed_rows(supplied_dir, "documents")
    ]
    leaks_df = without_python(benchmark_leaks(spark, supplied_dir))
    assert to_multiset(leaks_df.select("doc_id", "n_items")) == to_multiset(expected)
