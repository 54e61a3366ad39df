"""Detect benchmark passages in training documents using a positional inverted index built with DataFrame functions."""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.documents import (
    DOC,
    TEXT,
    broadcast_if_small,
    join_lookup,
    lower_ascii,
    unpack_row,
    with_lookup_columns,
)
from tallybook.operators.joins import prefilter_by_keys
from tallybook.session import ScratchSpace, store_result

# Java regexes use a lookup table for explicitly listed characters, which is three times as fast as range checks.
WORDS = rf"regexp_extract_all({lower_ascii(TEXT)}, r'[{ascii_lowercase}{digits}\P{{ASCII}}]+', 0)"

# End-of-document sentinel that cannot match a real word. Its position equals the document's word count.
END = "''"


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build an inverted index of ``(term, doc, position)`` postings, to be materialized before searching.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Pass ``terms`` to index only the
    vocabulary of a single benchmark; positions are still relative to the full document.
    """
    postings = docs.selectExpr(f"{DOC} AS doc", "text").selectExpr(
        "doc", f"posexplode(array_append({WORDS}, {END})) AS (position, term)"
    )
    if terms is None:
        return postings.select("term", "doc", "position")
    vocabulary = (
        terms.select("term").union(docs.sparkSession.sql(f"SELECT {END}")).distinct()
    )
    return postings.join(broadcast_if_small(vocabulary), "term", "left_semi")


def build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's sliding windows of ``size`` words as ``item_id``, ``words`` and ``phrase`` (their digest).

    Items shorter than ``size`` produce a single window; items with no words produce none.
    """
    items = benchmark.selectExpr("item_id", f"{WORDS} AS words").filter(
        "size(words) > 0"
    )
    windows_expr = f"transform(sequence(1, greatest(size(words) - {size} + 1, 1)), at -> slice(words, at, {size}))"
    item_windows = items.selectExpr(
        "item_id", f"explode({windows_expr}) AS words"
    ).distinct()
    return item_windows.selectExpr("*", "unhex(md5(array_join(words, ' '))) AS phrase")


def search_phrases(
    index: DataFrame, phrases: DataFrame, scratch: ScratchSpace, slack: int = 0
) -> DataFrame:
    """Find all occurrences of ``phrases`` (``phrase``, ``words``) in a materialized index.

    Returns ``doc``, ``phrase``, the positions of the ``first`` and ``last`` word, and whether the match is ``exact``.
    Each word may be up to ``slack`` positions from its expected position relative to the phrase's rarest word, which
    allows for insertions and transpositions. The nearest posting is used, and it may match two identical words in the
    phrase.

    Candidate start positions come from the posting list of the rarest term. The second rarest term removes nearly all
    false positives, so only documents with remaining candidates are joined to the long posting lists of common terms.
    """
    terms = scratch.store(
        _rank_terms_by_rarity(phrases, scratch.store(index.groupBy("term").count()))
    )
    shifts_expr = f"explode(sequence({-slack}, {slack})) AS shift"

    def find_starts(rarity: int) -> DataFrame:
        postings = index.join(
            broadcast_if_small(terms.filter(f"rarity = least({rarity}, length)")),
            "term",
        )
        return postings.selectExpr("doc", "phrase", "position - offset AS start")

    second_term_starts = (
        find_starts(2)
        .selectExpr("*", shifts_expr)
        .selectExpr("doc", "phrase", "start - shift AS start")
    )
    candidates = scratch.store(find_starts(1).intersect(second_term_starts))

    expected_terms = candidates.join(broadcast_if_small(terms), "phrase").selectExpr(
        "*", shifts_expr
    )
    expected_terms = expected_terms.withColumn(
        "position", F.expr("start + offset + shift")
    )
    matched_terms = expected_terms.join(
        prefilter_by_keys(index, candidates, "doc"),
        ["doc", "position", "term"],
        "left_semi",
    )
    match_keys = ["doc", "phrase", "start", "length"]
    if slack:
        nearest_shift = F.expr("min_by(shift, 4 * abs(shift) + sign(shift)) AS shift")
        matched_terms = matched_terms.groupBy(*match_keys, "offset").agg(nearest_shift)
    matches = matched_terms.groupBy(*match_keys).agg(
        F.expr("count(*) AS n_found"),
        F.expr("start + min(offset + shift) AS first"),
        F.expr("start + max(offset + shift) AS last"),
        F.expr("bool_and(shift = 0) AS exact"),
    )
    return matches.filter("n_found = length").select(
        "doc", "phrase", "first", "last", "exact"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slack: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Add columns describing each document's overlap with the items in ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it falls within a match of a window from ``build_benchmark_windows``. Adds ``n_words``,
    ``n_hit``, ``hit_spans`` (zero-based first and last position of each contiguous run of hits), ``item_ids`` (sorted
    ids of the matched items) and ``contaminated`` (true if hits exist and cover at least ``min_percent`` of the words).

    A null text has no words, and an empty benchmark produces no hits. Duplicate items count once. Items with a null id
    produce hits but are omitted from ``item_ids``.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.store(build_benchmark_windows(benchmark, window_size))
        hits = store_result(
            _compute_contamination(docs, windows, slack, min_percent, scratch)
        )
        items = store_result(_items(hits, windows))
    # Skip the join for documents with no hits to avoid skew: their null keys would all land in one partition.
    hits_with_items = hits.filter("n_hit > 0").join(items, "combination")
    doc_stats = hits_with_items.unionByName(
        hits.filter("n_hit = 0"), allowMissingColumns=True
    )
    output_cols = {
        name: name
        for name in ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    }
    return with_lookup_columns(
        docs,
        DOC,
        doc_stats.select("doc", *output_cols),
        output_cols | {"item_ids": "coalesce(item_ids, array())"},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slack: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    with ScratchSpace(docs.sparkSession) as scratch:
        hits = _compute_contamination(
            docs,
            scratch.store(build_benchmark_windows(benchmark, window_size)),
            slack,
            min_percent,
            scratch,
        )
        contaminated_docs = store_result(
            hits.filter("contaminated").select("doc", "contaminated")
        )
    return unpack_row(
        join_lookup(docs, DOC, contaminated_docs).filter("contaminated IS NULL"), {}
    )


def _compute_contamination(
    docs: DataFrame,
    windows: DataFrame,
    slack: int,
    min_percent: int,
    scratch: ScratchSpace,
) -> DataFrame:
    index = scratch.store(
        build_index(docs, windows.selectExpr("explode(words) AS term"))
    )
    doc_lengths = (
        index.filter(f"term = {END}")
        .groupBy("doc")
        .agg(F.expr("bigint(max(position)) AS n_words"))
    )
    return doc_lengths.join(
        _merge_match_spans(search_phrases(index, windows, scratch, slack)),
        "doc",
        "left",
    ).selectExpr(
        "doc",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(hit_spans, array()) AS hit_spans",
        f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
        "phrases",
        "unhex(md5(to_json(phrases))) AS combination",
    )


def _items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the benchmark ``item_ids`` for each distinct ``combination`` of matched phrases.

    Deduplicating first means that an instruction prefix shared by many items and documents is joined only once.
    """
    combinations = hits.selectExpr(
        "combination", "explode(phrases) AS phrase"
    ).distinct()
    matched_items = combinations.join(windows.select("phrase", "item_id"), "phrase")
    return matched_items.groupBy("combination").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )


def _rank_terms_by_rarity(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rarity`` rank, where 1 is the shortest posting list."""
    distinct_phrases = phrases.select("phrase", "words").distinct()
    terms = distinct_phrases.selectExpr(
        "phrase", "size(words) AS length", "posexplode(words) AS (offset, term)"
    )
    terms_with_counts = terms.join(term_counts, "term", "left")
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return terms_with_counts.select(
        "phrase",
        "length",
        "offset",
        "term",
        F.row_number().over(rarity_window).alias("rarity"),
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into spans, and collect each span's ``phrases``."""
    doc_window = Window.partitionBy("doc").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = matches.withColumn(
        "after_gap", (F.col("first") > prev_max_end + 1).cast("int")
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", F.coalesce(F.sum("after_gap").over(doc_window), F.lit(0))
    )
    spans = with_span_ids.groupBy("doc", "span").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.collect_set("phrase").alias("phrases"),
    )
    return spans.groupBy("doc").agg(
        F.expr("sum(last - first + 1) AS n_hit"),
        F.expr("array_sort(collect_list(struct(first, last))) AS hit_spans"),
        F.expr("sort_array(flatten(collect_list(phrases))) AS phrases"),
    )
