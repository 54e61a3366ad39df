"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.documents import DOC, broadcast_if_small, with_computed_columns
from tallybook.llm.words import (
    WHITE_SPACE,
    combine_hashes,
    batch_by_bytes,
    to_utf8_bytes,
)
from tallybook.session import ScratchSpace

UNDETERMINED = "und"

# Start-of-text padding. Decoding UTF-8 never produces a surrogate, so this cannot collide with real input.
START_TOKEN = "\ud800"
CODE_POINTS = 0x110000
WHITESPACE_TRANSLATION = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))

# Intermediate arrays use about 70 bytes per character, so longer texts are processed in chunks of this size.
PIECE_CHARS = 1 << 18

PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}
INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 100, 41)
SMOOTHING_GRID = np.geomspace(1e-4, 0.5, 16)

# Full texts are rarely misclassified, so calibration also uses short excerpts to find the length at which errors begin.
EXCERPT_LENGTHS = (2, 4, 8, 16, 32)


@dataclass(frozen=True)
class SortedHashLookup:
    """Numeric lookup table that uses binary search over sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    orders: tuple[tuple[SortedHashLookup, SortedHashLookup], ...]

    @staticmethod
    def estimate(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from the distinct highest-order n-grams, given as rows of code points.

        Lower orders use continuation counts (distinct preceding characters). Each order's discount is Ney's estimate.
        """
        orders, rows = [], np.arange(len(ngrams))
        hashes = _hash_ngrams(ngrams)
        while hashes:
            ngram_hashes, context_hashes = (values[rows] for values in hashes.pop())
            n1 = (counts == 1).sum() + 1
            n2 = (counts == 2).sum() + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_ids, n_successors = np.unique(
                context_hashes, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            sort_order = np.argsort(ngram_hashes)
            discounted_probs = SortedHashLookup(
                ngram_hashes[sort_order],
                ((counts - discount) / totals[context_ids])[sort_order],
            )
            orders.insert(
                0,
                (
                    discounted_probs,
                    SortedHashLookup(contexts, discount * n_successors / totals),
                ),
            )
            if hashes:
                _, first_indices, counts = np.unique(
                    hashes[-1][0][rows], return_index=True, return_counts=True
                )
                rows = rows[first_indices]
        return CharacterModel(tuple(orders))

    def probabilities(self, hashes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return P(last character | context) for each n-gram, given the output of ``_hash_ngrams``."""
        probs = 1 / CODE_POINTS
        for (discounted_probs, backoff_weights), (ngram_hashes, context_hashes) in zip(
            self.orders, hashes
        ):
            probs = (
                discounted_probs.get(ngram_hashes, 0.0)
                + backoff_weights.get(context_hashes, 1.0) * probs
            )
        return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a model and a maximum cross-entropy per language, plus two score calibration parameters."""

    order: int
    models: Mapping[str, CharacterModel]
    sharpness: float = 1.0
    doubt: float = 0.0
    ceilings: Mapping[str, float] = field(default_factory=dict)

    def predict(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``lang_pred``, the language with the lowest per-character ``cross_entropy`` over the full text.

        ``score`` is that language's calibrated probability among the trained languages. A prediction is ``rejected``
        if its score is below ``min_score`` or its cross-entropy exceeds the language's calibrated threshold.
        Ties are broken by language name. Null texts and texts without letters are labelled ``und``, scored 0 and
        rejected, as are all texts if no language was trained. Does not trigger a shuffle.
        """

        @F.arrow_udf(
            ", ".join(
                f"{name} {data_type}" for name, data_type in PREDICTION_FIELDS.items()
            )
        )
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(batch, min_score)
                    for batch in batch_by_bytes(to_utf8_bytes(texts))
                ]
            )

        return with_computed_columns(
            docs,
            identify_language("text"),
            {name: f"found.{name}" for name in PREDICTION_FIELDS},
        )

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Return cross-entropies in bits per character, with a row per normalised text and a column per language."""
        lengths = np.array([len(text) for text in texts], np.int64)
        chunk_bits = np.concatenate(
            [
                self._bits(chunks)
                for chunks in batch_by_bytes(_split_into_chunks(texts, self.order))
            ]
        )
        bits = np.zeros((len(texts), len(self.models)))
        np.add.at(
            bits,
            np.repeat(np.arange(len(texts)), -(-lengths // PIECE_CHARS)),
            chunk_bits,
        )
        return bits / np.maximum(lengths, 1)[:, None]

    def _bits(self, chunks: list[str]) -> np.ndarray:
        ngrams, inverse_indices, chunk_offsets = _extract_distinct_ngrams(
            chunks, self.order
        )
        hashes = _hash_ngrams(ngrams)
        bits = np.empty((len(chunks), len(self.models)))
        for lang_index, model in enumerate(self.models.values()):
            bits[:, lang_index] = np.add.reduceat(
                -np.log2(model.probabilities(hashes))[inverse_indices], chunk_offsets
            )
        return bits

    def _identify(self, raw_texts: list[bytes], min_score: float) -> pa.StructArray:
        texts = list(map(normalise, raw_texts))
        languages = list(self.models) or [UNDETERMINED]
        entropies = (
            self.cross_entropies(texts) if self.models else np.zeros((len(texts), 1))
        )
        is_classifiable = np.array(
            [bool(self.models) and any(map(str.isalpha, text)) for text in texts],
            np.bool_,
        )
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        scores = (
            _compute_probabilities(
                entropies, np.array(list(map(len, texts))), self.sharpness, self.doubt
            ).max(axis=1)
            * is_classifiable
        )
        thresholds = np.array(
            [self.ceilings.get(language, np.inf) for language in languages]
        )
        columns = [
            pa.array(
                [
                    languages[i] if is_valid else UNDETERMINED
                    for i, is_valid in zip(best_indices, is_classifiable)
                ],
                pa.string(),
            ),
            pa.array(scores),
            pa.array(min_entropies, mask=~is_classifiable),
            pa.array(
                ~is_classifiable
                | (scores < min_score)
                | (min_entropies > thresholds[best_indices])
            ),
        ]
        return pa.StructArray.from_arrays(columns, list(PREDICTION_FIELDS))


def train_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_examples: int = 20_000,
    max_ngrams: int = 1_000_000,
    false_rejections: float = 0.01,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, sampled evenly across languages.

    Rows with a null language or no letters are ignored. N-grams are counted in Spark, and only the ``max_ngrams``
    most frequent are kept to bound model size. Models fitted on 80% of the examples are evaluated on the held-out 20%
    to calibrate the scores and set cross-entropy thresholds with a per-language false rejection rate of about
    ``false_rejections``. The final models are refitted on all examples.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(_sample_examples(docs, max_examples, seed))
        partial_counts = examples.mapInArrow(
            lambda batches: _count_ngrams(batches, order), _NGRAM_COUNTS_SCHEMA
        )
        totals = partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("n_shown").alias("n_shown")
        )
        counts = totals.orderBy(F.desc("n"), "lang", "gram").limit(max_ngrams).toArrow()
        uncalibrated = LanguageIdentifier(
            order, _fit_character_models(counts, "n_shown", order)
        )
        calibrated = _calibrate(
            uncalibrated, examples.filter("for_calibration"), false_rejections
        )
    return replace(calibrated, models=_fit_character_models(counts, "n", order))


def normalise(text: bytes) -> str:
    """Collapse and trim whitespace, then decode and case-fold the text."""
    return (
        re.sub(b"  +", b" ", text.translate(WHITESPACE_TRANSLATION))
        .strip()
        .decode(errors="replace")
        .casefold()
    )


_NGRAM_COUNTS_SCHEMA = "lang string, gram binary, n bigint, n_shown bigint"


def _sample_examples(docs: DataFrame, max_examples: int, seed: int) -> DataFrame:
    valid_docs = docs.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'").selectExpr(
        f"{DOC} AS doc", "lang", "text"
    )
    lang_counts = docs.filter("lang IS NOT NULL").select("lang").groupBy("lang").count()
    # Assign a random rank below the language's document count, so taking the lowest ranks gives a balanced sample.
    random_rank = F.expr(f"pmod(xxhash64(doc, {seed}), count)")
    sample_keys = valid_docs.join(broadcast_if_small(lang_counts), "lang").select(
        "doc", "lang", random_rank.alias("place")
    )
    sample_keys = sample_keys.orderBy("place", "doc", "lang").limit(max_examples)
    examples = (
        valid_docs.join(F.broadcast(sample_keys), ["doc", "lang"], "left_semi")
        .select("lang", "text")
        .distinct()
    )
    return examples.selectExpr(
        "*", f"pmod(xxhash64({seed}, text), 5) = 0 AS for_calibration"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = {}
        for *key, text in zip(
            batch["lang"].to_pylist(),
            batch["for_calibration"].to_pylist(),
            to_utf8_bytes(batch["text"]),
        ):
            groups.setdefault(tuple(key), []).append(text)
        for (language, for_calibration), group in groups.items():
            for chunks in batch_by_bytes(
                _split_into_chunks(map(normalise, group), order)
            ):
                ngrams, inverse_indices, _ = _extract_distinct_ngrams(chunks, order)
                counts = np.bincount(inverse_indices)
                packed_ngrams = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * order),
                    len(ngrams),
                    [None, pa.py_buffer(ngrams.tobytes())],
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    packed_ngrams.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(
                    [*columns, counts * (not for_calibration)],
                    ["lang", "gram", "n", "n_shown"],
                )


def _fit_character_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_column) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_pylist()), "<u4"
        ).reshape(-1, order)
        models[language] = CharacterModel.estimate(
            ngrams, lang_counts[count_column].to_numpy()
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_docs: DataFrame, false_rejections: float
) -> LanguageIdentifier:
    languages = list(identifier.models)

    @F.arrow_udf("array<double>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        """Return the length and cross-entropies of each full text, followed by those of its excerpt."""
        rows = []
        for batch in batch_by_bytes(to_utf8_bytes(texts)):
            samples = [
                sample
                for text in map(normalise, batch)
                for sample in (text, _extract_excerpt(text))
            ]
            metrics = np.column_stack(
                [list(map(len, samples)), identifier.cross_entropies(samples)]
            )
            rows.extend(metrics.reshape(len(batch), 2 * (1 + len(languages))))
        return pa.array(rows, pa.list_(pa.float64()))

    rows = sorted(
        holdout_docs.filter(F.col("lang").isin(languages))
        .select("lang", compute_metrics("text"))
        .collect()
    )
    if not rows:
        return identifier
    labels = np.repeat([languages.index(row[0]) for row in rows], 2)
    metrics = np.reshape([row[1] for row in rows], (len(labels), -1))
    lengths, entropies = metrics[:, 0], metrics[:, 1:]

    def log_likelihood(parameters: tuple[float, float]) -> float:
        return np.log(
            _compute_probabilities(entropies, lengths, *parameters)[
                np.arange(len(labels)), labels
            ]
        ).sum()

    inverse_temperature, smoothing = map(
        float,
        max(product(INVERSE_TEMPERATURE_GRID, SMOOTHING_GRID), key=log_likelihood),
    )
    thresholds = {}
    for lang_index, language in enumerate(languages):
        lang_entropies = np.append(
            entropies[::2][labels[::2] == lang_index, lang_index], np.inf
        )
        thresholds[language] = float(
            np.quantile(lang_entropies, 1 - false_rejections, method="inverted_cdf")
        )
    return replace(
        identifier, sharpness=inverse_temperature, doubt=smoothing, ceilings=thresholds
    )


def _extract_excerpt(text: str) -> str:
    return text[len(text) // 2 :][: EXCERPT_LENGTHS[len(text) % len(EXCERPT_LENGTHS)]]


def _compute_probabilities(
    entropies: np.ndarray,
    lengths: np.ndarray,
    inverse_temperature: float,
    smoothing: float,
) -> np.ndarray:
    """Compute a softmax over languages, with uniform ``smoothing`` to allow for mislabelled or mixed-language texts.

    Cross-entropy differences are scaled by sqrt(length), since the standard error of a mean falls as 1 / sqrt(length).
    """
    weights = np.exp(
        -inverse_temperature
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return (1 - smoothing) * weights / weights.sum(
        axis=1, keepdims=True
    ) + smoothing / entropies.shape[1]


def _split_into_chunks(texts: Iterable[str], order: int) -> Iterator[str]:
    """Yield consecutive chunks of each text, prefixed with ``order - 1`` characters of context."""
    for text in texts:
        padded = START_TOKEN * (order - 1) + text
        yield from (
            padded[start : start + order - 1 + PIECE_CHARS]
            for start in range(0, len(text), PIECE_CHARS)
        )


def _extract_distinct_ngrams(
    chunks: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows of code points, each occurrence's row index, and each chunk's start offset."""
    code_points = np.frombuffer(
        "".join([*chunks, START_TOKEN * order]).encode("utf-32-le", "surrogatepass"),
        "<u4",
    )
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = combine_hashes(hashes, column)
    sizes = np.array([len(chunk) - order + 1 for chunk in chunks], np.int64)
    valid_indices = np.arange(sizes.sum()) + np.repeat(
        np.arange(len(chunks)) * (order - 1), sizes
    )
    unique_hashes, inverse_indices = np.unique(
        hashes[valid_indices], return_inverse=True
    )
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[inverse_indices] = valid_indices
    return windows[unique_indices], inverse_indices, np.cumsum(sizes) - sizes


def _hash_ngrams(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order n from 1, hash each row's last n characters and their context (all but the final character)."""
    contexts = [np.ones(len(ngrams), np.uint64)]
    for column in ngrams.T[-2::-1]:
        contexts.append(combine_hashes(contexts[-1], column))
    return [
        (combine_hashes(context, ngrams[:, -1]), context)
        for context in contexts[: ngrams.shape[1]]
    ]
