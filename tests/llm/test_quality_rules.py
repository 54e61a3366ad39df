from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tallybook.llm import sql
from tallybook.llm.quality_rules import (
    Condition,
    DecisionList,
    learn_covering_rules,
    learn_decision_list,
)
from tallybook.llm.queries import IS_HELD_OUT, quality_verdicts, read_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_matches_sql,
    assert_passed_through,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_path


def brute_force_quality_metrics(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_quality_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "A",
        "é",
        "#<",
        "abcdefgh",
        "abcdefghi",
        "\x00",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 400))))
        for doc_id in range(60)
    ] + edge_case_documents()
    actual = collect_records(
        DecisionList(()).judge(with_conflicting_columns(table(spark, rows)))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.items() >= brute_force_quality_metrics(row["text"]).items()
        assert row["kept"] == (not row["base_failed"])
    assert_passed_through(actual, "n_words", "kept")


def test_sequential_covering_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
    y_true = (features["x"] > 0.9) | (features["y"] > 0.7) & (features["z"] <= 0.3)
    train_mask = np.arange(6000) < 4000
    rules = learn_covering_rules(
        features,
        y_true ^ (rng.random(6000) < 0.03),
        train_mask,
        np.arange(6000) % 3 == 0,
        4,
        0.75,
    )
    y_pred = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (y_pred == y_true)[~train_mask].mean() > 0.99
    assert len(rules) <= 6


def test_reports_first_matching_rule_and_filters_rejected_documents(spark):
    rng = random.Random(9)
    clean_text = random_text(rng, 80)
    docs = table(
        spark,
        enumerate(
            [
                clean_text,
                clean_text.upper(),
                clean_text.upper().replace(" ", "## "),
                "too short",
            ]
        ),
    )
    uppercase_rule = (
        Condition("capital_share", True, 0.5),
        Condition("words", False, 1e5),
    )
    rules = DecisionList(((Condition("symbol_share", True, 0.1),), uppercase_rule))
    expected = [
        None,
        "capital_share > 0.5 and words <= 100000.0",
        "symbol_share > 0.1",
        "base",
    ]
    assert_same_rows(
        rules.judge(docs).select("doc_id", "rejected_by"), enumerate(expected)
    )
    assert_same_rows(rules.keep(docs), docs.filter("doc_id = 0"))


def test_learned_rules_generalize_to_held_out_documents(spark):
    docs, labels = (
        read_table(spark, sample_data_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    verdicts_df = learn_decision_list(docs, labels.filter(f"NOT {IS_HELD_OUT}")).judge(
        docs.filter(IS_HELD_OUT)
    )
    held_out_df = verdicts_df.filter("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_learns_no_rules_from_unusable_labels_or_empty_tables(spark):
    labels = table(
        spark,
        [(9005, 0), (9005, 1), (9006, None), (None, 0), (9004, 1), (9004, 1)],
        LABELS_SCHEMA,
    )
    assert learn_decision_list(table(spark, edge_case_documents()), labels).rules == ()
    assert (
        learn_decision_list(table(spark, []), table(spark, [], LABELS_SCHEMA))
        .judge(table(spark, []))
        .collect()
        == []
    )


def test_query_base_columns_match_reference_sql(spark):
    source = sample_data_path("sf0.01")
    assert_matches_sql(quality_verdicts(spark, source), source, sql.BASE_STATISTICS)
