from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tallybook.llm.language_id import (
    CODE_POINTS,
    PIECE_CHARS,
    START_TOKEN,
    train_language_identifier,
)
from tallybook.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    assert_passed_through,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import sample_data_path


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = START_TOKEN * (order - 1) + text
        return [padded[i : i + order] for i in range(len(text))]

    counts = {
        order: Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def kneser_ney_prob(ngram: str) -> float:
        if not ngram:
            return 1 / CODE_POINTS
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return kneser_ney_prob(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * kneser_ney_prob(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(kneser_ney_prob(ngram)) for ngram in extract_ngrams(text)
    ) / len(text)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(10)
    languages = ["en"] * 3000 + ["de"] * 700
    rows = [
        (doc_id, random_text(rng, rng.randint(5, 60), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    docs = with_conflicting_columns(table(spark, rows + edge_case_documents()))
    return train_language_identifier(docs, max_examples=1200, false_rejections=0.02)


@pytest.mark.parametrize(
    "order, piece_chars", [(1, PIECE_CHARS), (4, PIECE_CHARS), (4, 2), (4, 7)]
)
def test_cross_entropy_matches_reference_implementation(
    spark, monkeypatch, order, piece_chars
):
    monkeypatch.setattr("tallybook.llm.language_id.PIECE_CHARS", piece_chars)
    rng = random.Random(order)
    train_texts = [random_text(rng, 12, "de").casefold() for _ in range(15)]
    identifier = train_language_identifier(
        table(spark, [(doc_id, text, "de") for doc_id, text in enumerate(train_texts)]),
        order,
    )
    texts = [
        train_texts[0],
        random_text(rng, 8, "de").casefold(),
        random_text(rng, 4, "ru"),
        "e",
    ]
    expected = [reference_cross_entropy(train_texts, text, order) for text in texts]
    np.testing.assert_allclose(identifier.cross_entropies(texts)[:, 0], expected)


def test_scores_entire_long_text_in_bounded_memory(identifier):
    rng = random.Random(12)
    text = (
        f"{random_text(rng, 500, 'en')} " * 500
        + f"{random_text(rng, 500, 'de').casefold()} " * 1000
    )
    tracemalloc.start()
    try:
        entropies = dict(zip(identifier.models, identifier.cross_entropies([text])[0]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(text) > 4_000_000 and peak < 100 << 20
    assert entropies["de"] < entropies["en"]


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(11)
    languages = ["en", "de", "ru"] * 200
    rows = [
        (doc_id, random_text(rng, rng.randint(5, 60), lang).title(), lang)
        for doc_id, lang in enumerate(languages)
    ]
    actual = collect_records(identifier.predict(table(spark, rows)))
    known_lang_rows = [row for row in actual if row["lang"] != "ru"]
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1
        for row in known_lang_rows
    )
    assert np.mean([row["rejected"] for row in known_lang_rows]) < 0.06
    assert all(
        row["rejected"] and row["lang_pred"] in ("en", "de")
        for row in actual
        if row["lang"] == "ru"
    )


def test_only_texts_without_a_letter_are_undetermined(spark, identifier):
    rows = [*edge_case_documents(), (1, "12 + 34 = ½ ☺"), (2, "ж")]
    actual = collect_records(
        identifier.predict(with_conflicting_columns(table(spark, rows)))
    )
    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if row["lang_pred"] == "und"} == {
        9000,
        9001,
        9002,
        None,
        1,
    }
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in actual)
    assert_passed_through(actual, "score")


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    docs = table(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    tied = train_language_identifier(docs).predict(docs).first()
    assert (tied.lang_pred, tied.score) == ("xx", pytest.approx(0.5))
    untrained = train_language_identifier(table(spark, []))
    assert {row.lang_pred for row in untrained.predict(docs).collect()} == {"und"}
    assert untrained.predict(table(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    source = sample_data_path("sf0.01")
    held_out_df = (
        predicted_languages(spark, source)
        .filter("held_out")
        .join(read_table(spark, source, "documents"), "doc_id")
    )
    accuracy, confidence = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.97 and abs(accuracy - confidence) < 0.03
