"""Text statistics used as features by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.documents import with_computed_columns
from tallybook.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    combine_hashes,
    batch_by_bytes,
    count_occurrences,
    to_utf8_bytes,
)

CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
)

UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, without a shuffle. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols`` etc.: characters in each of the ``CHARACTER_CLASSES``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that repeats within the text, including its first occurrence.
    - ``n_short_words``: words of up to three bytes, a proxy for function words in most alphabetic languages.

    All counts are 0 for null or empty text.
    """
    return with_computed_columns(
        docs, statistics("text"), {name: f"found.{name}" for name in COUNT_COLUMNS}
    )


def statistics(text_column: str) -> Column:
    """Return the statistics for a text column as a struct."""
    return F.arrow_udf(
        _compute_batch_statistics, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text_column)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_statistics(batch) for batch in batch_by_bytes(to_utf8_bytes(texts))]
    )


def _compute_statistics(texts: list[bytes]) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        for text in texts
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + UTF8_CONTINUATIONS))
            for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.per_text(_repeated_window_mask(words)),
        "n_short_words": words.per_text(words.length <= SHORT_WORD_BYTES),
    }
    for name, chars in CHARACTER_CLASSES.items():
        counts[name] = [len(text) - len(text.translate(None, chars)) for text in texts]
    return pa.StructArray.from_arrays(
        [np.asarray(counts[name], np.int64) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    *_, window_hashes = words.ngrams(REPEAT_WINDOW)
    ends = np.flatnonzero(words.place >= REPEAT_WINDOW - 1)
    ends = ends[
        count_occurrences(combine_hashes(window_hashes[ends], words.text[ends])) > 1
    ]
    mask = np.zeros(len(window_hashes), np.bool_)
    for offset in range(REPEAT_WINDOW):
        mask[ends - offset] = True
    return mask
