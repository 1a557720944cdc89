"""Tests for deduplicating lines, paragraphs and passages within them."""

import re
from random import Random

from shopmill.llm.queries import repeated_lines
from shopmill.llm.repeated_lines import remove_repeated_lines
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


def summarize_results(rows):
    return to_multiset((row.doc_id, row.text, *map(tuple, row.removed)) for row in rows)


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(strained_spark):
    line = "Café number 12 is open on every day of the week"
    variant = "  CAFÉ number 98, is open on every  day of the week!"
    passage = f"{random_text(1, 9)}. {random_text(2, 3)}? {random_text(3, 6)}. "
    long_text = random_text("long", 200_000)
    rows = [
        (None, line),
        (5, f"né\n{variant}\nToo short."),
        (5, f"né\n{variant}\nToo short."),
        (2, f"Too short.\n{line}\n{line}\n"),
        (6, f"Before. {passage}After."),
        (7, f"Other. {passage}Else."),
        (8, None),
        (9, ""),
        (10, long_text),
        (11, long_text),
    ]
    docs = with_conflicting_columns(make_documents(strained_spark, rows), "removed")
    cleaned_rows = remove_repeated_lines(docs).collect()
    assert summarize_results(cleaned_rows) == to_multiset(
        [
            (None, "", (0, 48)),
            (5, "né\nToo short.", (4, 58)),
            (5, "né\nToo short.", (4, 58)),
            (2, f"Too short.\n{line}\n", (60, 109)),
            rows[4],
            (7, "Other. Else.", (7, 7 + len(passage))),
            *rows[6:9],
            (11, "", (0, len(long_text))),
        ]
    )
    assert_conflicting_columns_intact(cleaned_rows)


def cleaned_texts(spark, texts):
    cleaned_df = remove_repeated_lines(make_documents(spark, enumerate(texts)))
    return [row.text for row in cleaned_df.orderBy("doc_id").collect()]


def test_deduplicates_short_lines_only_when_frequent_in_corpus(strained_spark):
    common_lines = {
        "Released under the MIT License.": 3,
        "Read more": 5,
        "Share": 9,
        "* * *": 9,
    }
    rare_lines = {"See you all next week.": 2, "Thank you": 4, "Yes": 8, "---": 8}
    texts, expected = [], []
    for line, n_occurrences in (common_lines | rare_lines).items():
        for i in range(n_occurrences):
            before = random_text(f"before {line} {i}", 9)
            after = random_text(f"after {line} {i}", 9)
            texts.append(f"{before}\n{line}\n{after}")
            expected.append(
                f"{before}\n{after}" if i and line in common_lines else texts[-1]
            )
    assert cleaned_texts(strained_spark, texts) == expected


def test_duplicate_rows_do_not_inflate_short_line_frequency(spark):
    rows = [(1, f"{random_text(1, 9)}\nThank you")] * 9 + [
        (2, f"{random_text(2, 9)}\nThank you")
    ]
    assert summarize_results(
        remove_repeated_lines(make_documents(spark, rows)).collect()
    ) == to_multiset(rows)


def test_removes_duplicate_passages_and_documents_including_short_lines(spark):
    verse = "".join(f"{random_text(i, 3)}\n" for i in range(5))
    letter = f"Dear all\n{random_text('letter', 12)}\nKind regards\n"
    a, b, c = (random_text(seed, 5) for seed in "abc")
    originals = [
        f"One\n{verse}Two",
        f"Three\n{letter}Four",
        f"Five. {a} {b}\n{c}. Six",
        "Hi\nall",
    ]
    duplicates = [
        f"Uno\n{verse}Dos",
        f"Tres\n{letter}Fin",
        f"Eins. {a}\n{b} {c}. Zwei",
        "Hi\nall",
    ]
    deduplicated = ["Uno\nDos", "Tres\nFin", "Eins. Zwei", ""]
    assert cleaned_texts(spark, originals + duplicates) == originals + deduplicated


def test_paragraph_deduplication_matches_set_based_reference(spark):
    rng = Random(0)
    paragraph_pool = [
        f"{random_text(i % 6, 2)}\n{random_text(i, 2)}\n\n" for i in range(40)
    ]
    texts = [rng.choices(paragraph_pool, k=rng.randrange(4)) for _ in range(40)]
    seen, expected = set(), []
    for doc_id, paragraphs in enumerate(texts):
        expected.append(
            (doc_id, "".join(p for p in dict.fromkeys(paragraphs) if p not in seen))
        )
        seen.update(paragraphs)
    docs = make_documents(spark, enumerate(map("".join, texts)))
    cleaned_df = remove_repeated_lines(
        docs, unit="paragraph", min_words=1, inside_units=False
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_removes_all_duplicate_long_lines_from_supplied_documents(spark, supplied_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_feed_rows(supplied_dir, "documents")
    }
    rows = repeated_lines(spark, supplied_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = bytearray(texts[row.doc_id].encode())
        for start, end in reversed(re.findall(r"(\d+):(\d+)", row.removed)):
            del text_bytes[int(start) : int(end)]
        assert text_bytes.decode() == row.text
        assert row.n_removed == len(texts[row.doc_id].encode()) - len(text_bytes)
    long_lines = [
        line for row in rows for line in row.text.split("\n") if line.count(" ") > 30
    ]
    assert len(long_lines) == len(set(long_lines)) > 1000
