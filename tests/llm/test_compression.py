from __future__ import annotations

import random

import numpy as np
import pytest

from tallybook.llm.calibration import Sigmoid
from tallybook.llm.compression import train_compression_classifier
from tallybook.llm.queries import compression_quality, read_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_passed_through,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import sample_data_path


def test_sigmoid_recovers_true_parameters_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.05, 20_000)
    fitted = Sigmoid.fit(margins, rng.random(20_000) < Sigmoid(40, 1)(margins))
    assert (fitted.slope, fitted.intercept) == pytest.approx((40, 1), rel=0.06)
    endpoints = np.array([-1.0, 1.0])
    assert Sigmoid.fit(np.repeat(endpoints, 8), np.repeat([False, True], 8))(
        endpoints
    ) == pytest.approx([0.1, 0.9])


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    rng = random.Random(12)

    # The low-quality texts are deliberately corrupted for the test.
    def make_text(doc_id: int) -> str:
        return random_text(rng, rng.randint(30, 600)).replace(
            " ", " " if doc_id % 4 else "$$$ "
        )

    docs = with_conflicting_columns(
        table(
            spark,
            [(doc_id, make_text(doc_id)) for doc_id in range(300)]
            + edge_case_documents(),
        )
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (9000, 0),
        (9005, 1),
        (9005, 1),
        (None, 1),
    ]
    classifier = train_compression_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    assert classifier == train_compression_classifier(
        docs.repartition(3), table(spark, labels[::-1], LABELS_SCHEMA)
    )
    actual = collect_records(classifier.score(docs))
    assert all(
        (row["score"] >= 0.7) == (row["doc_id"] % 4 > 0)
        for row in actual
        if row["doc_id"] in range(200, 300)
    )
    assert all(0 <= row["score"] <= 1 for row in actual) and len(actual) == docs.count()
    assert {row["score"] for row in actual if not row["text"]} == {0}
    assert_passed_through(actual, "score")


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1), (3, 1)]], ids=["no labels", "one class"]
)
def test_margins_are_zero_when_a_class_is_missing(spark, labels):
    docs = table(spark, [(1, "some words"), (2, "other words"), (3, "x")])
    classifier = train_compression_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    assert all(
        row.margin == 0 and row.score >= 0.5 for row in classifier.score(docs).collect()
    )
    assert classifier.score(table(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_labels(spark):
    source = sample_data_path("sf0.1")
    held_out_df = (
        compression_quality(spark, source)
        .filter("held_out")
        .join(read_table(spark, source, "labels"), "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1
