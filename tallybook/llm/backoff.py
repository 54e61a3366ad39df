"""Perplexity scoring with a stupid-backoff n-gram language model (Brants et al., 2007)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallybook.llm.documents import DIGEST, with_lookup_columns
from tallybook.llm.tally import TextBlock, map_with_counts
from tallybook.llm.words import (
    GOLDEN,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    combine_hashes,
    batch_by_bytes,
    count_occurrences,
)

# The empty n-gram is emitted once per word, so its count is the total number of words in the corpus.
EMPTY_NGRAM_HASH = GOLDEN


def with_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Add ``n_words``, ``n_unknown``, ``log_score`` (the sum of per-word log10 scores) and ``perplexity``.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context
    and multiplied by ``penalty`` for each backoff step. An out-of-vocabulary word gets a count of 1 and one extra
    penalty. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    All n-grams in the distinct texts of ``corpus`` are counted, with no frequency cutoff. If ``corpus`` is omitted,
    scoring is leave-one-out over the distinct texts of ``docs``; otherwise every n-gram would match the document
    itself or a duplicate. Counts are hash-partitioned and stay on the cluster. About two n-grams per million have a
    fingerprint collision and pick up another n-gram's count.

    Null texts and texts with no words get a ``log_score`` of 0 and a null perplexity.
    """
    extract_fn = partial(_extract_ngram_hashes, order=order)
    score_fn = partial(
        _score_block, order=order, penalty=penalty, leave_out=corpus is None
    )
    scores = map_with_counts(
        docs,
        extract_fn,
        score_fn,
        "n_words bigint, n_unknown bigint, log_score double",
        corpus,
    )
    output_cols = {name: name for name in ("n_words", "n_unknown", "log_score")}
    return with_lookup_columns(
        docs,
        DIGEST,
        scores,
        output_cols | {"perplexity": "pow(10, try_divide(-log_score, n_words))"},
    )


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of([text.lower() for text in texts], NOT_ALPHANUMERIC)


def _extract_ngram_hashes(texts: list[bytes], order: int) -> np.ndarray:
    tokens = _tokenize(texts)
    complete_ngrams = [
        ngrams[tokens.place >= context_len]
        for context_len, ngrams in enumerate(tokens.ngrams(order))
    ]
    return np.concatenate(
        [np.full(len(tokens.hashes), EMPTY_NGRAM_HASH), *complete_ngrams]
    )


def _score_block(
    block: TextBlock, order: int, penalty: float, leave_out: bool
) -> dict[str, np.ndarray]:
    results = [
        _score_texts(_tokenize(texts), block, order, penalty, leave_out)
        for texts in batch_by_bytes(block.texts)
    ]
    return dict(
        zip(("n_words", "n_unknown", "log_score"), map(np.concatenate, zip(*results)))
    )


def _score_texts(
    tokens: TokenizedTexts,
    block: TextBlock,
    order: int,
    penalty: float,
    leave_out: bool,
) -> tuple[np.ndarray, ...]:
    corpus_size = block.counts(
        np.full(min(len(tokens.hashes), 1), EMPTY_NGRAM_HASH)
    ).sum()
    context_counts = corpus_size - tokens.counts[tokens.text] * leave_out
    scores = 1 / np.maximum(context_counts, 1)
    for context_len, ngrams in enumerate(tokens.ngrams(order)):
        is_complete = tokens.place >= context_len
        counts = np.zeros(len(ngrams), np.int64)
        counts[is_complete] = block.counts(ngrams[is_complete])
        if leave_out:
            counts[is_complete] -= count_occurrences(
                combine_hashes(ngrams[is_complete], tokens.text[is_complete])
            )
        if context_len == 0:
            n_unknown = tokens.per_text(counts == 0).astype(np.int64)
        backoff_scores = np.where(is_complete, penalty * scores, scores)
        scores = np.divide(
            counts,
            np.maximum(context_counts, counts),
            out=backoff_scores,
            where=counts > 0,
        )
        context_counts = np.roll(counts, 1)
    return (
        tokens.counts,
        n_unknown,
        tokens.per_text(np.log10(scores)).astype(np.float64),
    )
