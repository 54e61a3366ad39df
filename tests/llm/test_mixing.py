from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallybook.llm.mixing import MixtureConfig, allocate_budgets, build_mixture
from tests.llm.corpus import (
    assert_passed_through,
    edge_case_documents,
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)

SUPPLY = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 10,
    ("web", "de", "a"): 1000,
    ("books", "en", "c"): 200,
}


@pytest.mark.parametrize(
    "settings, expected",
    [
        ({"total_tokens": 80}, [10, 10, 20, 40]),
        ({"total_tokens": 400}, [90, 10, 100, 200]),
        ({"total_tokens": 1000}, [390, 10, 400, 200]),
        ({"total_tokens": 1001, "max_epochs": 3}, [221, 30, 250, 500]),
        ({"total_tokens": 10**15}, [1000, 10, 1000, 200]),
        (
            {"total_tokens": 100, "domains": {"web": 3}, "languages": {"de": 0}},
            [65, 10, 0, 25],
        ),
    ],
    ids=[
        "by weight",
        "sibling makes up",
        "other domain makes up",
        "epochs",
        "all short",
        "excluded",
    ],
)
def test_budgets_match_hand_computed_values(spark, settings, expected):
    rows = [(list(path), tokens) for path, tokens in SUPPLY.items()]
    leaves = spark.createDataFrame(rows, "path array<string>, available long")
    actual = {
        tuple(row.path): row.budget
        for row in allocate_budgets(
            leaves, MixtureConfig(**{"max_epochs": 1} | settings)
        ).collect()
    }
    assert [actual[path] for path in SUPPLY] == expected


def test_each_leaf_samples_a_prefix_of_its_seeded_shuffle_on_edge_cases(spark):
    rng = random.Random(7)
    sources = rng.choices(["hot", "small", "tiny", "banned"], [60, 10, 1, 5], k=600)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), rng.choice(["en", "de"]), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(table(spark, rows + edge_case_documents()))
    settings = {
        "domain_of": {"small": "books"},
        "sources": {"banned": 0},
        "max_epochs": 3,
        "seed": 5,
    }
    actual = collect_records(
        build_mixture(docs.repartition(5), MixtureConfig(total_tokens=7001, **settings))
    )
    assert sum(row["n_taken"] for row in actual) == 7001
    assert sum(row["n_taken"] for row in actual if row["domain"] == "books") in (
        3500,
        3501,
    )
    assert_passed_through(actual)

    def group_by_leaf(samples: list[dict]) -> dict[tuple, list[tuple]]:
        by_leaf = defaultdict(list)
        for sample in sorted(
            samples, key=lambda sample: (sample["epoch"], sample["draw"])
        ):
            by_leaf[sample["lang"], sample["source"]].append(
                (sample["doc_id"], sample["text"], sample["epoch"], sample["n_taken"])
            )
        return by_leaf

    full_mixture = group_by_leaf(
        collect_records(
            build_mixture(docs, MixtureConfig(total_tokens=10**9, **settings))
        )
    )
    eligible_rows = {
        row
        for row in rows + edge_case_documents()
        if (row[1] or "").strip() and row[3] != "banned"
    }
    assert Counter(
        sample[:2] for samples in full_mixture.values() for sample in samples
    ) == {row[:2]: 3 for row in eligible_rows}
    for leaf, (*prefix, last) in group_by_leaf(actual).items():
        assert prefix == full_mixture[leaf][: len(prefix)]
        assert (
            last[:3] == full_mixture[leaf][len(prefix)][:3]
            and 0 < last[3] <= full_mixture[leaf][len(prefix)][3]
        )
    first_epoch, second_epoch = (
        [sample[0] for sample in full_mixture["en", "hot"] if sample[2] == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch


def test_empty_table_and_negative_weight(spark):
    assert build_mixture(table(spark, []), MixtureConfig()).count() == 0
    with pytest.raises(ValueError):
        MixtureConfig(languages={"en": -1})
