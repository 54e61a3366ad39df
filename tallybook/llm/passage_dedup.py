"""Deduplicate passages by hashing lines or paragraphs and keeping the first occurrence of each."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import Sql
from tallybook.llm.documents import DOC, join_lookup, unpack_row
from tallybook.llm.words import (
    TokenizedTexts,
    combine_hashes,
    batch_by_bytes,
    positions_within_groups,
    find_run_starts,
    mix64,
    to_utf8_bytes,
)

LINE_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}

DIGESTS_SCHEMA = "array<struct<unit: int, high: bigint, low: bigint>>"
DEDUPLICATED_SCHEMA = (
    "text string, spans array<struct<start: int, stop: int>>, n_words bigint"
)
SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    wrap_words: int | None = 15,
    min_words: int = 20,
    rank: Sql = "0",
) -> DataFrame:
    """Remove lines or paragraphs that occur earlier in the corpus.

    Units are compared by a 128-bit digest after case folding, NFC normalisation and collapsing whitespace. Among
    duplicates, the unit whose document has the lowest ``rank`` (an expression over the input columns, nulls last) is
    kept. Ties are broken by document order, then by position in the document. The other copies are removed only where
    consecutive duplicates total at least ``min_words`` words, which preserves headings and common phrases.

    Hashing whole lines would miss a passage embedded in the middle of a line, so units longer than ``wrap_words`` are
    split at content-defined boundaries (winnowing; Schleimer et al., 2003), which are the same in every copy. At most
    ``wrap_words`` words then remain at each end of a duplicate passage; with the defaults, every duplicate of 50 words
    or more is detected. Pass ``None`` to compare whole units only.

    ``text`` is replaced by the deduplicated text. ``removed_spans`` holds the ``[start, stop)`` code point offsets of
    each removed span in the original text, including trailing whitespace, and ``n_removed_words`` counts their words.
    Null text stays null.
    """
    remover = _PassageRemover(LINE_BREAKS_BETWEEN[unit], wrap_words, min_words)

    @F.arrow_udf(DIGESTS_SCHEMA)
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [remover.digests(batch) for batch in batch_by_bytes(to_utf8_bytes(texts))]
        )

    @F.arrow_udf(DEDUPLICATED_SCHEMA)
    def remove_duplicates(texts: pa.Array, retained_units: pa.Array) -> pa.Array:
        retained_iter = iter(retained_units.to_pylist())
        return pa.concat_arrays(
            [
                remover.shorten(batch, [*islice(retained_iter, len(batch))])
                for batch in batch_by_bytes(to_utf8_bytes(texts))
            ]
        )

    ranked = docs.selectExpr(f"{rank} AS rank", f"{DOC} AS doc", "text")
    units = ranked.select(
        "rank", "doc", F.inline_outer(compute_digests("text"))
    ).filter("unit IS NOT NULL")
    first_occurrences = units.groupBy("high", "low").agg(
        F.expr("min(struct(rank IS NULL, rank, doc, unit)) AS first")
    )
    retained_units = first_occurrences.groupBy("first.doc").agg(
        F.collect_list("first.unit").alias("kept")
    )
    deduplicated = join_lookup(docs, DOC, retained_units).select(
        "row", remove_duplicates("row.text", "kept").alias("cut")
    )
    output_columns = {
        "text": "coalesce(cut.text, row.text)",
        "removed_spans": "cut.spans",
        "n_removed_words": "cut.n_words",
    }
    return unpack_row(deduplicated, output_columns)


@dataclass(frozen=True)
class _PassageRemover:
    line_breaks: int
    wrap_words: int | None
    min_words: int

    def digests(self, texts: list[bytes]) -> pa.Array:
        """Return the digests of each text's distinct units, with the word offset of each unit's first occurrence."""
        words, starts = self._units(texts)
        positional_hashes = combine_hashes(
            words.hashes,
            positions_within_groups(np.diff(starts, append=len(words.hashes))),
        )
        high = np.add.reduceat(positional_hashes, starts)
        low = np.add.reduceat(mix64(positional_hashes), starts)
        first_indices = np.sort(
            np.unique(combine_hashes(high, words.text[starts]), return_index=True)[1]
        )
        fields = [
            words.place[starts[first_indices]].astype(np.int32),
            high[first_indices].view(np.int64),
            low[first_indices].view(np.int64),
        ]
        offsets = np.searchsorted(
            words.text[starts[first_indices]], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["unit", "high", "low"])
        )

    def shorten(
        self, texts: list[bytes], retained_units: list[list[int] | None]
    ) -> pa.Array:
        """Return each deduplicated text (null if unchanged), its removed spans and the number of words removed."""
        words, starts = self._units(texts)
        keep_mask = np.zeros(len(words.hashes), np.bool_)
        text_offsets = np.cumsum(words.counts) - words.counts
        for text_offset, unit_offsets in zip(text_offsets, retained_units):
            keep_mask[text_offset + np.array(unit_offsets or [], np.int64)] = True
        keep_mask = np.repeat(keep_mask[starts], np.diff(starts, append=len(keep_mask)))
        run_starts = find_run_starts(2 * words.text + keep_mask)
        run_lengths = np.diff(run_starts, append=len(keep_mask))
        remove_mask = ~keep_mask[run_starts] & (run_lengths >= self.min_words)
        ranges_to_remove = [[] for _ in texts]
        for start, length in zip(run_starts[remove_mask], run_lengths[remove_mask]):
            ranges_to_remove[words.text[start]].append(
                (int(words.place[start]), int(words.place[start] + length))
            )
        fields = {
            "text": pa.string(),
            "spans": pa.list_(SPAN_TYPE),
            "n_words": pa.int64(),
        }
        return pa.array(
            map(_remove_word_ranges, texts, ranges_to_remove), pa.struct(fields)
        )

    def _units(self, texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the normalised words and the index of each unit's first word. Normalisation preserves word counts."""
        normalised = [
            unicodedata.normalize(
                "NFC", text.decode(errors="replace").casefold()
            ).encode()
            for text in texts
        ]
        words = TokenizedTexts.of(normalised)
        line_numbers = np.searchsorted(
            np.flatnonzero(np.frombuffer(b" ".join(normalised), np.uint8) == ord("\n")),
            words.start,
        )
        is_unit_start = (words.place == 0) | (
            np.diff(line_numbers, prepend=0) >= self.line_breaks
        )
        if self.wrap_words and len(is_unit_start) > self.wrap_words:
            # In each sliding window of wrap_words word boundaries within a unit, split at the lowest bigram hash.
            unit_ids, (_, bigram_hashes) = np.cumsum(is_unit_start), words.ngrams(2)
            window_starts = (
                np.flatnonzero(
                    unit_ids[: -self.wrap_words] == unit_ids[self.wrap_words :]
                )
                + 1
            )
            min_hash_offsets = np.lib.stride_tricks.sliding_window_view(
                bigram_hashes, self.wrap_words
            ).argmin(axis=1)
            is_unit_start[window_starts + min_hash_offsets[window_starts]] = True
        return words, np.flatnonzero(is_unit_start)


def _remove_word_ranges(
    text: bytes, cuts: list[tuple[int, int]]
) -> tuple[str | None, list[tuple[int, int]], int]:
    if not cuts:
        return None, [], 0
    word_starts = np.append(TokenizedTexts.of([text]).start, len(text))
    boundaries = [0, *word_starts[np.ravel(cuts)], len(text)]
    parts = [
        text[start:stop].decode(errors="replace")
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    offsets = np.cumsum(list(map(len, parts))).tolist()
    return (
        "".join(parts[::2]),
        list(zip(offsets[::2], offsets[1::2])),
        sum(stop - start for start, stop in cuts),
    )
