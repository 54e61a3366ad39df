from __future__ import annotations

import random

from tallybook.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_passed_through,
    distinct_sorted_by_id,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)


def deduplicate_texts(spark, rows: list[tuple], **options) -> list[str]:
    return [
        row.text
        for row in remove_repeated_passages(table(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_line_deduplication_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(4)
    line_pool = [
        "",
        "Straße  eins",
        "STRASSE eins\r",
        "caf\u00e9",
        "cafe\u0301",
        *[random_text(rng, 5) for _ in range(40)],
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(25)
    ] + edge_case_documents()
    canonical = {"STRASSE eins\r": "Straße  eins", "cafe\u0301": "caf\u00e9"}
    seen = set()
    expected = {}
    for doc in distinct_sorted_by_id(rows):
        expected[doc] = []
        for line in (doc[1] or "").split("\n"):
            expected[doc] += (
                line.split() if canonical.get(line, line) not in seen else []
            )
            seen.add(canonical.get(line, line))

    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "text AS original"
    )
    actual = collect_records(
        remove_repeated_passages(docs, wrap_words=None, min_words=1)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["text"] or "").split() == expected[row["doc_id"], row["original"]]
        remaining_text = row["original"]
        for span in reversed(row["removed_spans"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["stop"] :]
            )
        assert row["text"] == remaining_text
    assert_passed_through(actual)


def test_detects_all_fifty_word_duplicates_embedded_in_lines(spark):
    rng = random.Random(5)
    passages = [random_text(rng, 50, "de") for _ in range(150)]
    texts = [
        f"{random_text(rng, rng.randint(0, 60))} {passage} {random_text(rng, rng.randint(0, 60))}"
        for passage in passages * 2
    ]
    for row in collect_records(
        remove_repeated_passages(table(spark, enumerate(texts)))
    ):
        if row["doc_id"] < len(passages):
            assert (row["text"], row["removed_spans"]) == (texts[row["doc_id"]], [])
        else:
            assert row["n_removed_words"] >= 20
            assert len(row["text"].split()) + row["n_removed_words"] == len(
                texts[row["doc_id"]].split()
            )


def test_keeps_short_duplicates_unless_adjacent(spark):
    rows = [(1, "a b\nc d\ne f"), (2, "a b\nnew\ne f"), (3, "own\nc d\na b\nend")]
    assert deduplicate_texts(spark, rows, min_words=4) == [
        "a b\nc d\ne f",
        "a b\nnew\ne f",
        "own\nend",
    ]


def test_paragraph_deduplication_ignores_line_breaks_and_keeps_top_ranked_copy(spark):
    rows = [
        (1, "x\n\na b\nc\n\ny", None, None),
        (2, "a\nb c\n \nz", None, "crawl"),
        (3, "a b c\n\nc", None, "book"),
    ]
    assert deduplicate_texts(
        spark, rows, unit="paragraph", min_words=1, rank="source"
    ) == ["x\n\ny", "z", "a b c\n\nc"]


def test_empty_table(spark):
    assert deduplicate_texts(spark, []) == []
