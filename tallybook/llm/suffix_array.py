"""Generalized suffix array over integer sequences, built by distributed prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.session import ScratchSpace

# Padding past the end of a sequence. Sorts before every symbol and rank.
END_SENTINEL = -1

# monotonically_increasing_id() stores the row number in this many low bits, with the partition ID above them.
ROW_BITS = 33

SUFFIX_SCAN_SCHEMA = (
    "rank bigint, sequence bigint, offset int, lcp int, length int, is_open boolean"
)


@dataclass(frozen=True)
class SuffixArray:
    """``suffixes`` maps each ``(sequence, offset)`` to its ``rank`` among the ``size`` distinct suffixes and its length,
    ``rest``. ``passes`` holds a (span, rank table) pair per pass, where each ``key`` is an array of span-length ranks.
    """

    suffixes: DataFrame
    size: int
    passes: tuple[tuple[int, DataFrame], ...]

    @staticmethod
    def build(
        sequences: DataFrame, scratch: ScratchSpace, doublings_per_pass: int = 2
    ) -> SuffixArray:
        """Build a suffix array from rows with a ``sequence`` ID and an array of non-negative ``symbols``.

        Given ranks for the first h symbols, pairing each rank with the one h positions ahead ranks the first 2h
        symbols. Each pass performs ``doublings_per_pass`` doublings in one sort. Only distinct keys are sorted, so a
        prefix shared by many suffixes takes a single row. Iteration stops when no more suffixes can be distinguished.
        """
        max_length = sequences.selectExpr("max(size(symbols))").first()[0] or 0
        suffixes = sequences.selectExpr(
            "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, rank)"
        )
        sequence_window = Window.partitionBy("sequence").orderBy("offset")
        passes, span, prev_n_ranks = [], 1, None
        while True:
            lead_ranks = [
                F.lead("rank", span * step, END_SENTINEL).over(sequence_window)
                for step in range(2**doublings_per_pass)
            ]
            keyed_df = scratch.store(
                suffixes.select(
                    "sequence", "size", "offset", F.array(*lead_ranks).alias("key")
                )
            )
            ranks, n_ranks = add_global_index(
                keyed_df.select("key").distinct(), "key", "rank", scratch
            )
            passes.append((span, ranks))
            suffixes, span = keyed_df.join(ranks, "key"), span * 2**doublings_per_pass
            if span >= max_length or n_ranks == prev_n_ranks:
                ranked_df = suffixes.selectExpr(
                    "sequence", "offset", "size - offset AS rest", "rank"
                )
                return SuffixArray(scratch.store(ranked_df), n_ranks, tuple(passes))
            prev_n_ranks = n_ranks

    def lcp(self) -> DataFrame:
        """Return the longest common prefix length (``lcp``) between the suffix at each ``rank`` and its predecessor.

        Each matching leading rank in the keys of two adjacent suffixes contributes a full span. The first mismatched
        ranks are then compared using the previous pass, down to individual symbols.
        """
        pairs = self.passes[-1][1].selectExpr(
            "rank", "rank - 1 AS low", "rank AS high", "0 AS lcp"
        )
        match_count_expr = "int(array_position(zip_with(low_key, high_key, (x, y) -> x = y), false) - 1) AS agreeing"
        for span, ranks in reversed(self.passes):
            low_df, high_df = (
                ranks.select("rank", "key").toDF(side, f"{side}_key")
                for side in ("low", "high")
            )
            compared_df = (
                pairs.join(low_df, "low", "left")
                .join(high_df, "high", "left")
                .selectExpr("*", match_count_expr)
            )
            pairs = compared_df.selectExpr(
                "rank",
                "low_key[agreeing] AS low",
                "high_key[agreeing] AS high",
                f"int(lcp + coalesce(agreeing, 0) * {span}L) AS lcp",
            )
        return pairs.select("rank", "lcp")

    def earlier_repeats(
        self, scratch: ScratchSpace, block_size: int = 1 << 14
    ) -> DataFrame:
        """Return the ``length`` of the longest substring at each ``(sequence, offset)`` that also starts earlier.

        This longest previous factor is the depth of the smallest LCP interval containing the suffix and an earlier one.
        A suffix identical to an earlier one matches in full. For the rest, blocks of the array are scanned in parallel.
        Only the earliest suffix of each interval touching a block boundary stays open (unresolved) and is rescanned in
        larger blocks, because its LCP with any suffix outside the block is at least as long as that of the later ones.
        """
        first_occurrences = self.suffixes.groupBy("rank").agg(
            F.expr("min(struct(sequence, offset)) AS first")
        )
        pending_df = first_occurrences.join(self.lcp(), "rank").selectExpr(
            "rank", "first.*", "lcp", "0 AS length"
        )
        resolved_dfs, block_width = [], block_size
        while True:
            blocks = pending_df.withColumn(
                "block", F.expr(f"rank div {block_width}")
            ).groupBy("block")
            scanned_df = scratch.store(
                blocks.applyInArrow(sweep_block, SUFFIX_SCAN_SCHEMA)
            )
            if block_width >= self.size:
                break
            resolved_dfs.append(scanned_df.filter("NOT is_open"))
            pending_df = scanned_df.filter("is_open").drop("is_open")
            block_width = block_width * block_size
        lengths = reduce(DataFrame.union, resolved_dfs, scanned_df).select(
            "sequence", "offset", "length"
        )
        joined_df = self.suffixes.join(lengths, ["sequence", "offset"], "left")
        return joined_df.selectExpr(
            "sequence", "offset", "coalesce(length, rest) AS length"
        )


def add_global_index(
    df: DataFrame, sort_key: str, index_column: str, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Add a zero-based index via a parallel sort on a unique key, and count the rows. Collects one count per partition."""
    sorted_df = scratch.store(
        df.orderBy(sort_key).withColumn(index_column, F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({index_column}, {ROW_BITS}))"
    counts = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = [
        0,
        *accumulate(
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ),
    ]
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return (
        sorted_df.withColumn(
            index_column,
            F.expr(f"{offset_expr} + ({index_column} & {(1 << ROW_BITS) - 1})"),
        ),
        offsets[-1],
    )


def sweep_block(block: pa.Table) -> pa.Table:
    """Increase each suffix's ``length`` to its longest LCP with an earlier suffix in the block, and flag open suffixes."""
    block = block.sort_by("rank")
    positions = list(zip(block["sequence"].to_pylist(), block["offset"].to_pylist()))
    lcp = block["lcp"].to_pylist()
    left_lcp = np.array(_lcp_with_nearest_earlier(positions, lcp))
    right_lcp = np.array(_lcp_with_nearest_earlier(positions[::-1], [0, *lcp[:0:-1]]))[
        ::-1
    ]
    lcp_with_first = np.minimum.accumulate([np.inf, *lcp[1:]])
    lcp_with_last = np.minimum.accumulate([np.inf, *lcp[:0:-1]])[::-1]
    is_open = np.maximum(left_lcp, right_lcp) < np.maximum(
        lcp_with_first, lcp_with_last
    )

    # Recompute each open suffix's LCP against the previous open one. A block's first and last suffixes are always open.
    updated_lcp = np.array(lcp, np.int32)
    updated_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    length = np.maximum.reduce(
        [block["length"].to_numpy(), left_lcp, right_lcp]
    ).astype(np.int32)
    key_columns = {name: block[name] for name in ("rank", "sequence", "offset")}
    return pa.table(
        {**key_columns, "lcp": updated_lcp, "length": length, "is_open": is_open}
    )


def _lcp_with_nearest_earlier(
    positions: list[tuple[int, int]], lcp: list[int]
) -> list[int]:
    """Return each suffix's LCP with the nearest preceding entry that starts earlier, or -1 if there is none."""
    prefix_lengths, stack = [], []
    for position, depth in zip(positions, lcp):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        prefix_lengths.append(depth if stack else -1)
        stack.append((position, depth))
    return prefix_lengths
