from __future__ import annotations

import random
from os.path import commonprefix

import pyarrow as pa
import pytest

from tallybook.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tallybook.llm.suffix_array import SuffixArray, sweep_block
from tallybook.session import ScratchSpace
from tests.llm.corpus import (
    assert_passed_through,
    distinct_sorted_by_id,
    edge_case_documents,
    collect_records,
    table,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    rows: list[tuple], min_chars: int, min_lines: int
) -> dict[tuple, str | None]:
    seen_suffixes, results = [], {}
    for doc_id, text in distinct_sorted_by_id(rows):
        lines = (text or "").split("\n")
        trimmed, removed = [line.strip(" \t\r\x0b\x0c") for line in lines], set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([trimmed[start:], other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed.update(range(start, start + len(run)))
            seen_suffixes.append(trimmed[start:])
        results[doc_id, text] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return results


@pytest.mark.parametrize("doublings_per_pass", [1, 2])
def test_suffix_array_lcp_and_earlier_repeats_match_brute_force(
    spark, doublings_per_pass
):
    rng = random.Random(doublings_per_pass)
    sequences = [
        rng.choices([0, 7, 2**40], k=rng.randint(1, 14)) for _ in range(30)
    ] + [[7] * 13, [7] * 13]
    suffixes = {
        (seq_id, i): tuple(seq[i:])
        for seq_id, seq in enumerate(sequences)
        for i in range(len(seq))
    }
    sorted_suffixes = sorted(set(suffixes.values()))
    with ScratchSpace(spark) as scratch:
        sequences_df = spark.createDataFrame(
            list(enumerate(sequences)), "sequence bigint, symbols array<bigint>"
        )
        suffix_array = SuffixArray.build(sequences_df, scratch, doublings_per_pass)
        ranks = {
            (row.sequence, row.offset): row.rank
            for row in suffix_array.suffixes.collect()
        }
        lcp = dict(suffix_array.lcp().collect())
        repeats = {
            row[:2]: row.length
            for row in suffix_array.earlier_repeats(scratch, block_size=6).collect()
        }
    assert ranks == {
        pos: sorted_suffixes.index(suffix) for pos, suffix in suffixes.items()
    }
    assert lcp == {
        rank: len(commonprefix(pair))
        for rank, pair in enumerate(zip([(), *sorted_suffixes], sorted_suffixes))
    }
    for pos, suffix in suffixes.items():
        prefix_lengths = [
            len(commonprefix([suffix, other]))
            for other_pos, other in suffixes.items()
            if other_pos < pos
        ]
        assert repeats[pos] == max(prefix_lengths, default=0)


@pytest.mark.parametrize(
    "symbols",
    ["a" * 300, "a" * 300 + "b", "ab" * 150],
    ids=["one line", "closed", "two lines"],
)
def test_sweep_block_leaves_few_unresolved_suffixes_for_periodic_text(symbols):
    offsets = sorted(range(len(symbols)), key=lambda offset: symbols[offset:])
    lcp = [
        len(commonprefix([symbols[prev:], symbols[curr:]]))
        for prev, curr in zip([len(symbols), *offsets], offsets)
    ]
    zeros = [0] * len(symbols)
    block = pa.table(
        {
            "rank": range(len(symbols)),
            "sequence": zeros,
            "offset": offsets,
            "lcp": lcp,
            "length": zeros,
        }
    )
    assert sum(sweep_block(block)["is_open"].to_pylist()) <= 4


@pytest.mark.parametrize("min_chars, min_lines", [(12, 1), (1, 3)])
def test_line_dedup_matches_brute_force_on_edge_cases(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    pool = [
        "",
        "}",
        "ok",
        " ok\r",
        "a middling",
        "a line that is long enough alone",
        "Ünïcode",
    ]

    def make_line() -> str:
        return rng.choice(pool) if rng.random() < 0.85 else f"unique {rng.random()}"

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 25))))
        for doc_id in range(30)
    ]
    rows += [(40, rows[3][1]), (41, "again\n" * 70), *edge_case_documents()]
    actual = collect_records(
        remove_repeated_lines(
            with_conflicting_columns(table(spark, rows)), min_chars, min_lines
        )
    )
    expected = brute_force_line_dedup(rows, min_chars, min_lines)
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr((row[0], expected[row[:2]])) for row in rows
    )
    assert_passed_through(actual)


def test_short_line_is_removed_only_within_a_long_repeated_run(spark):
    long_line = "Subscribe to our newsletter for more stories like this"
    texts = [
        f"one\n{long_line}\nEnd",
        f"two\n{long_line}\nEnd\nown",
        "three\nEnd",
        f"one\n{long_line}\nEnd",
        "",
    ]
    docs = table(spark, enumerate(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text", "n_chars").collect())
    ) == [
        (0, texts[0], 62),
        (1, "two\nown", 7),
        (2, "three\nEnd", 9),
        (4, "", 0),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0
