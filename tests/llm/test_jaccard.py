from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallybook.llm import jaccard, sql
from tallybook.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    with_components,
)
from tallybook.llm.queries import near_duplicate_components
from tests.llm.corpus import (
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


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)}
        if words
        else set()
    )


def brute_force_links(
    rows: list[tuple], size: int = 5, min_percent: int = 75
) -> list[tuple]:
    shingle_sets = {row[:2]: shingles(row[1], size) for row in rows}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n
        and 100 * n >= min_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def brute_force_components(
    rows: list[tuple], size: int = 5, min_percent: int = 75
) -> list[tuple]:
    groups = {row[:2]: {row[:2]} for row in rows}
    for a, b, _ in brute_force_links(rows, size, min_percent):
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    component_ids = {
        doc: min({member[0] for member in group} - {None}, default=None)
        for doc, group in groups.items()
    }
    return [
        (row[0], len(shingles(row[1], size)), component_ids[row[:2]]) for row in rows
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    texts = ["a b", "A  b\n", "a b c", "É b", "é b"]
    for base in (random_text(rng, 100), random_text(rng, 160), random_text(rng, 30)):
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(25)]
        texts += [" ".join(base.split()[: rng.randint(10, 150)]) for _ in range(6)]
    words = random_text(rng, 400).split()
    texts += [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


def test_components_match_brute_force_on_edge_cases(spark, rows):
    actual = collect_records(
        with_components(with_conflicting_columns(table(spark, rows)))
    )
    assert_same_rows(
        [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in actual],
        brute_force_components(rows),
    )
    assert_passed_through(actual)


@pytest.mark.parametrize("tile_side", [5, jaccard.TILE_SIDE])
def test_dense_small_vocabulary_over_many_passes(spark, monkeypatch, tile_side):
    monkeypatch.setattr(jaccard, "TILE_SIDE", tile_side)
    monkeypatch.setattr(jaccard, "HUB_GROWTH", 4)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(3, 9))))
        for doc_id in range(150)
    ]
    actual = with_components(table(spark, rows), shingle_words=1, min_percent=66)
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id"),
        brute_force_components(rows, 1, 66),
    )


@pytest.mark.parametrize("tile_side", [5, jaccard.TILE_SIDE])
def test_pairs_and_link_counts_match_brute_force(spark, rows, monkeypatch, tile_side):
    monkeypatch.setattr(jaccard, "TILE_SIDE", tile_side)
    rows = [row for row in rows if row[0] is not None and row[0] < 9004]
    links = brute_force_links(rows)
    min_id_by_text = {text: doc_id for doc_id, text, *_ in reversed(rows)}
    pairs, members = find_similar_pairs(table(spark, rows))
    expected = {
        (*sorted((min_id_by_text[a[1]], min_id_by_text[b[1]])), overlap)
        for a, b, overlap in links
        if a[1] != b[1]
    }
    assert_same_rows(pairs.select("left_id", "right_id", "overlap"), expected)
    assert pairs.selectExpr("min(similarity)").first()[0] == 0.75
    degrees = [
        (row[0], min_id_by_text[row[1]], sum(row[:2] in link[:2] for link in links))
        for row in rows
    ]
    assert_same_rows(members.select("doc_id", "representative_id", "n_links"), degrees)


@pytest.fixture
def tried(monkeypatch) -> list[int]:
    """Record the number of candidate pairs that each pass sends to overlap verification."""
    pair_counts = []
    original_links = jaccard._JaccardSelfJoin._links

    def spy_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard._JaccardSelfJoin, "_links", spy_links)
    return pair_counts


def test_separates_documents_just_below_threshold_without_verifying_all_pairs(
    spark, tried
):
    rng = random.Random(3)
    base = random_text(rng, 150)
    rows = [(doc_id, apply_random_edits(rng, base, 3)) for doc_id in range(700)]
    actual = with_components(table(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id"),
        brute_force_components(rows),
    )
    assert sum(tried) < 20 * len(rows)


def test_deduplicates_large_cluster_without_verifying_all_pairs(spark, tried):
    rng = random.Random(2)
    base = random_text(rng, 150)
    rows = [
        (doc_id, apply_random_edits(rng, base, rng.randint(1, 2)))
        for doc_id in range(3000)
    ]
    docs = table(spark, [*rows, rows[0], (5000, None), (5001, None), (5002, "other")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 5000, 5001, 5002]
    assert sum(tried) < 10 * len(rows)


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_candidates = jaccard._JaccardSelfJoin._candidates

    def spy_candidates(join, postings, condition):
        pairs_per_shingle = postings.groupBy("shingle").agg(
            F.expr("count_if(is_hub) * count(*) AS pairs")
        )
        pair_counts.append(pairs_per_shingle.agg(F.sum("pairs")).first()[0] or 0)
        return original_candidates(join, postings, condition)

    monkeypatch.setattr(jaccard._JaccardSelfJoin, "_candidates", spy_candidates)
    rng = random.Random(4)
    template = random_text(rng, 304)
    unique_word_counts = [40 + page % 60 for page in range(3000)]
    texts = [
        " ".join([template, *(f"p{page}w{i}" for i in range(n))])
        for page, n in enumerate(unique_word_counts)
    ]
    actual = with_components(table(spark, enumerate(texts)))

    # With 300 shared shingles, two pages are linked if they have at most 100 unique words combined.
    expected = [
        (page, 300 + n, 0 if n <= 60 else page)
        for page, n in enumerate(unique_word_counts)
    ]
    assert_same_rows(actual.select("doc_id", "n_shingles", "component_id"), expected)
    assert sum(pair_counts) < 2 * len(texts)


def test_empty_table(spark):
    assert with_components(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    source = sample_data_path("sf0.01")
    assert_matches_sql(
        near_duplicate_components(spark, source), source, sql.NEAR_DUPLICATE_COMPONENTS
    )
