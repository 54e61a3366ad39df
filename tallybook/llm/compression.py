"""Compression-based quality classifier: scores raw text by which class's dictionary compresses it better."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.calibration import Sigmoid
from tallybook.llm.documents import sample_labelled_docs, with_computed_columns
from tallybook.llm.words import to_utf8_bytes
from tallybook.session import ScratchSpace

# A long text would act as its own dictionary, so texts are compressed in chunks of at most this size.
CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3

# Segment size (k) and d-mer size (d) that the zstandard trainer uses to select dictionary content.
SEGMENT_BYTES, SUBSTRING_BYTES = 256, 8


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Sigmoid = Sigmoid(0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score`` columns without a shuffle.

        The margin is the number of bytes saved by the good dictionary relative to the bad one, per input byte. The
        score is the calibrated probability that the text is good. Null and empty texts get a margin and score of 0.
        """
        good_dict = self.good_dictionary
        bad_dict = self.bad_dictionary
        calibration = self.calibration

        @F.arrow_udf("margin double, score double")
        def score_batch(texts: pa.Array) -> pa.Array:
            encoded = to_utf8_bytes(texts)
            lengths = np.array([len(text) for text in encoded])
            margins = (
                _compressed_sizes(encoded, bad_dict)
                - _compressed_sizes(encoded, good_dict)
            ) / np.maximum(lengths, 1)
            return pa.StructArray.from_arrays(
                [margins, calibration(margins) * (lengths > 0)], ["margin", "score"]
            )

        return with_computed_columns(
            docs,
            score_batch("text"),
            {"margin": "found.margin", "score": "found.score"},
        )


def train_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_chunks: int = 8_000,
    dictionary_bytes: int = 110 << 10,
    seed: int = 0,
) -> CompressionClassifier:
    """Fit the classifier on at most ``max_examples`` labelled documents.

    The dictionaries are trained on two thirds of the sample, using up to ``max_chunks`` chunks per class. The other
    third is held out for calibration. Both dictionaries use the same size to avoid bias towards the larger class. If
    either class has no text, all margins are 0 and the score falls back to the proportion of good examples, or 0.5.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(sample_labelled_docs(docs, labels, max_examples, seed))
        is_holdout = F.expr(f"pmod(xxhash64({seed}, text), 3) = 0")
        train_df = examples.filter(~is_holdout)
        good_chunks, bad_chunks = (
            _sample_chunks(train_df.filter(condition), max_chunks, seed)
            for condition in ("good", "NOT good")
        )
        dict_size = min(
            dictionary_bytes, sum(map(len, good_chunks)), sum(map(len, bad_chunks))
        )
        classifier = CompressionClassifier(
            _train_dictionary(good_chunks, dict_size),
            _train_dictionary(bad_chunks, dict_size),
        )
        holdout = (
            classifier.score(examples.filter(is_holdout))
            .select("margin", "good")
            .toArrow()
        )
    holdout = holdout.sort_by([("margin", "ascending"), ("good", "ascending")])
    calibration = Sigmoid.fit(
        holdout["margin"].to_numpy(), holdout["good"].to_numpy().astype(np.bool_)
    )
    return replace(classifier, calibration=calibration)


def _sample_chunks(examples: DataFrame, max_chunks: int, seed: int) -> list[bytes]:
    starts_expr = f"sequence(1, length(data), {CHUNK_BYTES})"
    chunks_expr = f"explode(transform({starts_expr}, at -> substring(data, at, {CHUNK_BYTES}))) AS piece"
    chunks = (
        examples.filter("text <> ''")
        .selectExpr("binary(text) AS data")
        .selectExpr(chunks_expr)
    )
    return (
        chunks.orderBy(F.expr(f"xxhash64(piece, {seed})"))
        .limit(max_chunks)
        .toArrow()["piece"]
        .to_pylist()
    )


def _train_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated chunks if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            dict_size,
            chunks,
            k=SEGMENT_BYTES,
            d=SUBSTRING_BYTES,
            level=COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:dict_size]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ],
        np.float64,
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]
