"""Deduplicate runs of consecutive lines using a suffix array over the documents' line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.documents import (
    DOC,
    WORD,
    join_lookup,
    unpack_row,
    with_lookup_columns,
)
from tallybook.llm.suffix_array import SuffixArray, add_global_index
from tallybook.session import ScratchSpace, store_result

REMOVED_LINE_INDICES = (
    "array_distinct(flatten(transform(runs, run -> sequence(run.first, run.last))))"
)
REMAINING_LINES = f"transform(array_except(sequence(0, size(lines) - 1), {REMOVED_LINE_INDICES}), number -> lines[number])"

# The outer transform only binds the split text to a variable, so that it is split once rather than once per line.
REJOINED_TEXT = rf"transform(array(split(row.text, '\n')), lines -> array_join({REMAINING_LINES}, '\n'))[0]"
DEDUPLICATED_TEXT = f"if(runs IS NULL, row.text, {REJOINED_TEXT})"


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_lines: int = 1
) -> DataFrame:
    """Remove every maximal run of consecutive lines that also starts earlier, in the same or an earlier document.

    Lines are compared after trimming whitespace. A run is removed if it has at least ``min_lines`` lines and
    ``min_chars`` characters in total, so a short line such as a closing brace is only removed as part of a larger
    duplicate block. Blank lines extend runs but do not count towards ``min_chars``.

    ``text`` is replaced by the remaining lines. ``removed_runs`` holds each run's zero-based first and last line; runs
    may overlap. ``n_removed_lines`` counts each removed line once. A later duplicate of an entire document becomes
    empty; null text stays null.
    """
    output_columns = {
        "text": DEDUPLICATED_TEXT,
        "removed_runs": "coalesce(runs, array())",
        "n_removed_lines": f"coalesce(array_size({REMOVED_LINE_INDICES}), 0)",
    }
    return with_lookup_columns(
        docs, DOC, _collect_runs_by_document(docs, min_chars, min_lines), output_columns
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_lines: int = 1
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but keep only the input columns and drop documents that become blank.

    If an ``n_chars`` column exists, it is recomputed for each modified text.
    """
    joined = join_lookup(
        docs, DOC, _collect_runs_by_document(docs, min_chars, min_lines)
    )
    deduplicated = joined.selectExpr("*", f"{DEDUPLICATED_TEXT} AS text").filter(
        f"runs IS NULL OR text RLIKE {WORD}"
    )
    length_update = (
        {"n_chars": "if(runs IS NULL, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_row(deduplicated, {"text": "text"} | length_update)


def _collect_runs_by_document(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1.")
    with ScratchSpace(docs.sparkSession) as scratch:
        runs = _find_repeated_runs(
            docs, f"n_chars >= {min_chars} AND n_lines >= {min_lines}", scratch
        )
        return store_result(
            runs.groupBy("doc").agg(
                F.expr("sort_array(collect_list(struct(first, last))) AS runs")
            )
        )


def _find_repeated_runs(
    docs: DataFrame, length_filter: str, scratch: ScratchSpace
) -> DataFrame:
    """Find repeated runs, indexing only each sequence's earliest copy in the suffix array. Later copies match in full."""
    all_sequences = scratch.store(
        _build_line_sequences(docs, scratch).filter(length_filter)
    )
    first_occurrences = all_sequences.groupBy("symbols", "chars").agg(
        F.expr("min(struct(doc, line)) AS origin")
    )
    unique_sequences, _ = add_global_index(
        first_occurrences, "origin", "sequence", scratch
    )
    full_duplicates = all_sequences.join(
        unique_sequences.select("origin.*"), ["doc", "line"], "left_anti"
    )

    repeats = (
        SuffixArray.build(unique_sequences, scratch)
        .earlier_repeats(scratch)
        .filter("length > 0")
    )
    maximal_repeats = repeats.groupBy(
        "sequence", F.expr("offset + length AS stop")
    ).agg(F.min("offset").alias("start"))
    partial_duplicates = maximal_repeats.join(unique_sequences, "sequence").selectExpr(
        "origin.doc",
        "origin.line + start AS line",
        "stop - start AS n_lines",
        "aggregate(slice(chars, start + 1, stop - start), 0L, (sum, each) -> sum + each) AS n_chars",
    )
    bounds = "doc", "line AS first", "line + n_lines - 1 AS last"
    return full_duplicates.selectExpr(*bounds).union(
        partial_duplicates.filter(length_filter).selectExpr(*bounds)
    )


def _build_line_sequences(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Encode documents as sequences of line ids, splitting at lines that occur once since no repeat can span them."""
    exploded = docs.selectExpr(f"{DOC} AS doc", "text").selectExpr(
        "doc", r"posexplode(split(text, '\n'))"
    )
    trimmed = exploded.selectExpr(
        "doc", "pos AS line", r"btrim(col, ' \t\r\u000B\u000C') AS content"
    )
    lines = trimmed.selectExpr(
        "doc", "line", "unhex(md5(content)) AS digest", "length(content) AS chars"
    )
    lines = scratch.store(lines)
    repeated_digests = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("digest")
    )
    line_ids = scratch.store(
        repeated_digests.select(
            "digest", F.monotonically_increasing_id().alias("symbol")
        )
    )

    sorted_lines_agg = F.expr(
        "sort_array(collect_set(struct(line, symbol, chars))) AS lines"
    )
    ordered_lines = (
        lines.join(line_ids, "digest")
        .groupBy("doc")
        .agg(sorted_lines_agg)
        .selectExpr("doc", "posexplode(lines)")
    )
    contiguous_runs = ordered_lines.groupBy("doc", F.expr("col.line - pos")).agg(
        F.expr("sort_array(collect_list(col)) AS lines")
    )
    return contiguous_runs.selectExpr(
        "doc",
        "lines[0].line AS line",
        "lines.symbol AS symbols",
        "lines.chars AS chars",
        "size(lines) AS n_lines",
        "aggregate(lines.chars, 0L, (sum, each) -> sum + each) AS n_chars",
    )
