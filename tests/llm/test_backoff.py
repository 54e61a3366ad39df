from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallybook.llm import tally
from tallybook.llm.backoff import with_backoff_scores
from tests.llm.corpus import (
    assert_passed_through,
    apply_random_edits,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def count_ngrams(texts: set[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            words[end - n : end]
            for end in range(1, len(words) + 1)
            for n in range(min(order, end) + 1)
        )
    return counts


def log_score(
    text: str | None, counts: Counter, held_out: Counter, order: int
) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - held_out[()], 1)
        count = counts[ngram] - held_out[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force_on_edge_cases(
    spark, monkeypatch, order
):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 50_000)
    rng = random.Random(order)
    texts = [random_text(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [
        texts[0],
        texts[1].upper() + "!",
        apply_random_edits(rng, texts[2], 1),
        "la " * 900,
        "la " * 300,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    counts = count_ngrams({row[1] for row in rows}, order)
    actual = collect_records(
        with_backoff_scores(with_conflicting_columns(table(spark, rows)), order=order)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["n_words"] == len(words_of(row["text"]))
        doc_counts = count_ngrams({row["text"]}, order)
        assert row["log_score"] == pytest.approx(
            log_score(row["text"], counts, doc_counts, order)
        )
        assert (row["perplexity"] is None) == (row["n_words"] == 0)
    assert_passed_through(actual, "n_words")


def test_reference_corpus_scores_match_hand_computed_values(spark):
    corpus = table(spark, [(1, "the cat sat"), (2, "the cat ran"), (3, "a dog sat")])
    (row,) = collect_records(
        with_backoff_scores(table(spark, [(7, "The cat sat, dog sat: zebra")]), corpus)
    )
    scores = [2 / 9, 2 / 2, 1 / 2, 0.4**2 / 9, 0.4 * 1 / 1, 0.4**3 / 9]
    assert (row["n_words"], row["n_unknown"]) == (6, 1)
    assert row["log_score"] == pytest.approx(math.log10(math.prod(scores)))
    assert row["perplexity"] == pytest.approx(math.prod(scores) ** (-1 / 6))


def test_empty_tables(spark):
    assert with_backoff_scores(table(spark, [])).collect() == []
    assert (
        with_backoff_scores(table(spark, [(1, "two words")]), table(spark, []))
        .first()
        .n_unknown
        == 2
    )
