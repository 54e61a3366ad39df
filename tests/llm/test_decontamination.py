from __future__ import annotations

import random
import re

import pytest

from tallybook.llm import decontamination, documents, sql
from tallybook.llm.decontamination import (
    build_benchmark_windows,
    build_index,
    drop_contaminated,
    search_phrases,
    with_contamination,
)
from tallybook.llm.queries import benchmark_contamination
from tallybook.session import ScratchSpace
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    assert_matches_sql,
    assert_passed_through,
    apply_random_edits,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_path


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[set[int], list[int]]:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), 13)
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return hit_positions, sorted(item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [0, documents.MAX_BROADCAST_BYTES])
def test_hits_match_brute_force_on_edge_cases(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    long_item = random_text(rng, 40)
    short_item = random_text(rng, 13)
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, short_item),
        (4, "Solo"),
        (5, "É b"),
        (6, "ha " * 15),
        (None, "no id"),
    ]
    items += [(7, None), (8, "..."), (9, "never seen anywhere")]
    texts = [
        f"{random_text(rng, rng.randint(0, 400))} {apply_random_edits(rng, long_item, rng.randint(0, 3))}"
        for _ in range(20)
    ]
    texts += [
        short_item.upper().replace(" ", ",\n"),
        short_item.rpartition(" ")[0],
        f"{long_item} {short_item} x {short_item}",
        "é b; É-B",
    ]
    texts += ["ha " * 12, "ha " * 30, "no id", "solo " + "z " * 19, "solo " + "z " * 20]
    rows = [*enumerate(texts), (0, texts[0]), (None, long_item), *edge_case_documents()]
    actual = collect_records(
        with_contamination(
            with_conflicting_columns(table(spark, rows)),
            table(spark, items, BENCHMARK_SCHEMA),
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        hit_positions, item_ids = brute_force_contamination(row["text"], items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(tokenize_words(row["text"])),
            len(hit_positions),
            item_ids,
        )
        assert [
            pos
            for span in row["hit_spans"]
            for pos in range(span["first"], span["last"] + 1)
        ] == sorted(hit_positions)
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= row["n_words"]
        )
    assert_passed_through(actual, "n_words")


def test_proximity_search_in_a_full_index_allows_inserted_and_swapped_words(spark):
    texts = [
        "so what is the zebra doing",
        "what is the big zebra doing",
        "is what the zebra doing",
    ]
    texts += [
        "what is the very big zebra doing",
        "what is the doing",
        "what is the doing",
    ]
    phrases = build_benchmark_windows(
        table(spark, [(1, "What is the zebra doing?")], BENCHMARK_SCHEMA), 13
    )
    with ScratchSpace(spark) as scratch:
        matches = search_phrases(
            scratch.store(build_index(table(spark, enumerate(texts)))),
            phrases,
            scratch,
            slack=1,
        )
        expected = [(0, 1, 5, True), (1, 0, 5, False), (2, 0, 4, False)]
        assert_same_rows(matches.select("doc.id", "first", "last", "exact"), expected)


def test_filter_returns_clean_rows_unchanged(spark):
    docs = table(
        spark,
        [
            (1, "the answer is 42"),
            (2, "the answer is 43"),
            (2, "the answer is 43"),
            (3, None),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, table(spark, [(1, "is 42")], BENCHMARK_SCHEMA)),
        docs.filter("doc_id > 1"),
    )


def test_shared_instruction_is_resolved_to_benchmark_items_once(spark, monkeypatch):
    row_counts = []
    original_items = decontamination._items

    def spy_items(hits, windows):
        row_counts.append(original_items(hits, windows).count())
        return original_items(hits, windows)

    monkeypatch.setattr(decontamination, "_items", spy_items)
    instruction = random_text(random.Random(8), 20)
    benchmark = table(
        spark,
        [(item_id, f"{instruction} question{item_id}") for item_id in range(300)],
        BENCHMARK_SCHEMA,
    )
    rows = [(doc_id, f"{instruction} page{doc_id}") for doc_id in range(1, 500)] + [
        (0, f"{instruction} question7")
    ]
    actual = (
        with_contamination(table(spark, rows), benchmark)
        .groupBy("n_hit", "item_ids")
        .count()
    )
    assert_same_rows(actual, [(20, list(range(300)), 499), (21, list(range(300)), 1)])
    assert row_counts == [2]


def test_empty_tables(spark):
    assert (
        with_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    row = with_contamination(
        table(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_reference_sql(spark):
    source = sample_data_path("sf0.01")
    assert_matches_sql(
        benchmark_contamination(spark, source), source, sql.BENCHMARK_CONTAMINATION
    )
