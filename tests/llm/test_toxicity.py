"""Test word deobfuscation and toxicity classification on held-out documents."""

import zlib
from random import Random

import pyarrow as pa
import pytest

from shopmill.llm.deobfuscation import Deobfuscator, fit_character_model
from shopmill.llm.queries import toxicity_scores
from shopmill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows

# Synthetic test data: a small vocabulary, insults, and deliberately obfuscated spellings.
BENIGN_WORDS = (
    "the a good book was on our little table and we all read it with some tea".split()
)
INSULTS = ["idiot", "moron", "loser", "trash", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "m o r o n": "moron",
    "m.0.r.0.n": "moron",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "m  o  r  o  n": "moron",
    "l . 0 . s . 3 . r": "loser",
    "t r  a - s. h": "trash",
    "s ..... t ..... u ..... p ..... i ..... d": "stupid",
    "looooser": "loser",
    "l0$3r": "loser",
    "tr@sh": "trash",
    "st*pid": "stupid",
    "stuupid": "stupid",
    "stu-pid": "stupid",
}


def make_benign_text(seed, n=40):
    return " ".join(Random(seed).choices(BENIGN_WORDS, k=n))


@pytest.fixture(scope="module")
def model(spark):
    toxic = {
        i: f"{make_benign_text(i)} {INSULTS[i % 5]} {make_benign_text(-i)}"
        for i in range(100)
    }
    benign = {i: make_benign_text(i) for i in range(100, 1000)} | {1000: None, 1001: ""}
    labels = [
        *((i, int(i in toxic)) for i in range(1002)),
        (None, 1),
        (500, None),
        (7, 1),
        (-9, 1),
    ]
    ids, values = zip(*labels)
    labels_df = spark.createDataFrame(pa.table({"doc_id": ids, "toxic": values}))
    docs = with_conflicting_columns(
        make_documents(spark, (toxic | benign).items()), "toxic", "words"
    )
    return fit_toxicity_model(docs, labels_df, max_examples=800)


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_restores_obfuscated_words(model, disguise):
    restored = Deobfuscator(model.character_costs)([f"The {disguise} was".encode()])
    assert restored == [f"the {OBFUSCATED_INSULTS[disguise]} was"]


@pytest.mark.parametrize(
    "text", ["", "a", "we all read 2024 good books!", "é 中文 \U0001f600"]
)
def test_plain_text_is_unchanged(model, text):
    assert Deobfuscator(model.character_costs)([text.encode()] * 3) == [text] * 3


def test_wider_gaps_between_spaced_letters_are_word_boundaries(model):
    assert Deobfuscator(model.character_costs)([b"o u r  i d i o t"]) == ["our  idiot"]


def test_character_model_is_independent_of_row_order_and_partitioning(spark):
    rows = [(i, make_benign_text(i, n=3)) for i in range(50)]
    coalesced = make_documents(spark, rows).coalesce(1)
    repartitioned = make_documents(spark, rows[::-1]).repartition(7)
    assert (fit_character_model(coalesced) == fit_character_model(repartitioned)).all()


def test_detects_insults_regardless_of_obfuscation_or_position(spark, model):
    long_text = make_benign_text(0, 100_000)
    toxic = [(1, f"{make_benign_text(1)} {word}") for word in OBFUSCATED_INSULTS] + [
        (None, f"{long_text} moron")
    ]
    benign = [
        (2, make_benign_text(2)),
        (2, make_benign_text(2)),
        (3, None),
        (4, ""),
        (None, long_text),
        (5, "$ " * 9999),
    ]
    docs = with_conflicting_columns(make_documents(spark, toxic + benign), "toxicity")
    filtered = drop_toxic(docs, model).collect()
    assert to_multiset(row[:2] for row in filtered) == to_multiset(benign)
    assert_conflicting_columns_intact(filtered)
    scores = [
        row.toxicity for row in score_toxicity(docs, model).drop("text").collect()
    ]
    assert sum(0.9 < score <= 1 for score in scores) == len(toxic)
    assert sum(0 <= score < 0.05 for score in scores) == len(benign)


def fit_model(spark, toxic, benign):
    docs = make_documents(spark, enumerate(toxic + benign))
    labels = docs.select("doc_id", (docs.doc_id < len(toxic)).alias("toxic"))
    return fit_toxicity_model(docs, labels)


def test_near_duplicates_of_long_toxic_text_do_not_displace_insult_features(spark):
    # Synthetic test data: near-duplicates of a long random text, each with 1% of its words changed.
    stems = tuple(insult[:3] for insult in INSULTS)
    base_words = [
        word for word in random_words("rant", 2_600) if not word.startswith(stems)
    ][:2_500]
    near_duplicates = []
    for i in range(300):
        replacements = dict(
            zip(Random(i).sample(range(2_500), 25), random_words(i, 25))
        )
        near_duplicates.append(
            " ".join(
                [
                    *(
                        replacements.get(*indexed_word)
                        for indexed_word in enumerate(base_words)
                    ),
                    "idiot",
                ]
            )
        )
    toxic = [f"{make_benign_text(i)} {INSULTS[i % 5]}" for i in range(100)]
    model = fit_model(
        spark, toxic + near_duplicates, [make_benign_text(i) for i in range(100, 1000)]
    )
    unseen_toxic = [(1, f"{make_benign_text(insult)} {insult}") for insult in INSULTS]
    benign = [(2, make_benign_text("clean")), (3, " ".join(base_words))]
    filtered = drop_toxic(make_documents(spark, unseen_toxic + benign), model)
    assert to_multiset(filtered.select("doc_id", "text")) == to_multiset(benign)


def test_learns_thousands_of_independent_features(spark):
    # Synthetic test data: random words are used as insults.
    insults = random_words("insults", 2_200)
    toxic = [f"{insult} {'?' * n}" for insult in insults for n in range(6)]
    model = fit_model(spark, toxic, [make_benign_text(i) for i in range(6_500)])
    assert drop_toxic(make_documents(spark, enumerate(insults)), model).count() == 0
    assert len(model.cues) > 2_000


def test_meets_recall_and_false_positive_targets_on_held_out_documents(
    spark, large_supplied_dir
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_feed_rows(large_supplied_dir, "labels")
    }
    rows = toxicity_scores(spark, large_supplied_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [i for i in range(200) if zlib.crc32(b"%d" % i) % 4 == 2]
    rows = [
        (i, make_benign_text(i) + " idiot" * (i in held_out_ids)) for i in range(200)
    ]
    docs = make_documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.select(
        "doc_id", docs.doc_id.isin(held_out_ids).cast("int").alias("toxic")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert {row.score for row in toxicity_scores(spark, str(tmp_path)).collect()} == {0}
