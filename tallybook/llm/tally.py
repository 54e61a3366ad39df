"""Join each text's n-grams to their corpus-wide counts.

This is a partitioned hash join between exploded n-grams and a count table, packed so that each n-gram costs about six
shuffled bytes instead of a Spark row in each direction:

1. Distinct texts are hash-partitioned by digest into blocks of bounded size.
2. Each block extracts its n-grams, pre-aggregates their counts, and emits one packed row per hash partition.
3. Each partition sums those rows into its shard of the count table and returns each row's totals in the same order.
4. The totals are cogrouped with the block's texts, whose n-grams are re-extracted in the same order to align with them.

Pre-aggregation avoids skew: even a frequent n-gram reaches its partition only once per block. The partition count scales
with the corpus, so per-task memory and the probability of a fingerprint collision within a partition stay constant.
Every step depends only on the texts, so failed tasks can be retried safely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.documents import DIGEST, TEXT
from tallybook.llm.words import batch_by_bytes, find_run_starts, to_utf8_bytes

BLOCK_BYTES = 8 << 20
PARTITIONS_PER_BLOCK = 2

# The high bits of a hash determine its partition. The fingerprint is taken from the remaining five bytes.
PARTITION_BITS = 24

# Size of the per-task digest cache used to skip duplicate texts. Remaining duplicates are dropped after the shuffle.
REMEMBERED_TEXTS = 1 << 18
TEXTS_AT_ONCE = 1000

# Counts are encoded as one byte each. This value means the actual count is the next entry in an overflow list.
ESCAPE = 255

COUNT_ROWS = "partition int, block int, small binary, large array<bigint>"

NgramExtractor = Callable[[list[bytes]], np.ndarray]


@dataclass(frozen=True)
class TextBlock:
    """A block of distinct texts with their sorted n-gram ``hashes`` and the corresponding corpus-wide ``totals``."""

    number: int
    texts: list[bytes]
    hashes: np.ndarray
    totals: np.ndarray

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        sort_order = np.argsort(ngrams)
        ngram_counts = np.empty(len(ngrams), np.int64)
        ngram_counts[sort_order] = self.totals[
            np.searchsorted(self.hashes, ngrams[sort_order])
        ]
        return ngram_counts


def map_with_counts(
    docs: DataFrame,
    extract_ngrams: NgramExtractor,
    map_block: Callable[[TextBlock], dict[str, pa.Array | np.ndarray]],
    schema: str,
    corpus: DataFrame | None = None,
    fingerprint_bytes: int = 5,
) -> DataFrame:
    """Return one row per distinct text in ``docs``, with its ``digest`` and the columns computed by ``map_block``.

    ``extract_ngrams`` returns the 64-bit n-gram hashes for a batch of texts, one per occurrence to be counted. Counts
    are computed over the distinct texts in ``corpus``, which defaults to ``docs``.
    """
    blocks, n_blocks = _assign_blocks(docs)
    corpus_blocks, n_corpus_blocks = (
        (None, 0) if corpus is None else _assign_blocks(corpus)
    )
    n_partitions = min(
        PARTITIONS_PER_BLOCK * (n_blocks + n_corpus_blocks), 1 << PARTITION_BITS
    )

    def build_partial_counts(
        df: DataFrame, contributes_counts: bool, needs_totals: bool
    ) -> DataFrame:
        def count_block(block: pa.Table) -> pa.Table:
            hashes, counts = _count_ngrams(_decompress_texts(block), extract_ngrams)
            block_id = block["block"][0].as_py() if needs_totals else None
            return _partition_counts(
                hashes,
                counts * contributes_counts,
                block_id,
                n_partitions,
                fingerprint_bytes,
            )

        return df.groupBy("block").applyInArrow(
            count_block, f"{COUNT_ROWS}, fingerprints binary"
        )

    def apply_totals(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        texts = _decompress_texts(block)
        hashes = _count_ngrams(texts, extract_ngrams)[0]
        totals = _unpack_counts(packed_totals.sort_by("partition"))
        return pa.table(
            {
                "digest": block["digest"],
                **map_block(
                    TextBlock(block["block"][0].as_py(), texts, hashes, totals)
                ),
            }
        )

    partial_counts = build_partial_counts(blocks, corpus is None, True)
    if corpus is not None:
        partial_counts = partial_counts.union(
            build_partial_counts(corpus_blocks, True, False)
        )
    totals_df = partial_counts.groupBy("partition").applyInArrow(
        lambda rows: _aggregate_and_join_counts(rows, fingerprint_bytes), COUNT_ROWS
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(apply_totals, f"digest binary, {schema}")
    )


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    texts = docs.selectExpr(f"{DIGEST} AS digest", f"{TEXT} AS text")
    total_bytes = texts.selectExpr("sum(octet_length(text) + 64)").first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    compressed_df = texts.mapInArrow(
        _compress_new_texts, "digest binary, packed binary"
    )
    partitioned_df = compressed_df.withColumn(
        "block", F.expr(f"pmod(hash(digest), {n_blocks})")
    ).repartition("block")
    return partitioned_df.dropDuplicates(["block", "digest"]), n_blocks


def _compress_new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(1).compress
    seen = set()
    for chunk in (
        batch.slice(offset, TEXTS_AT_ONCE)
        for batch in batches
        for offset in range(0, len(batch), TEXTS_AT_ONCE)
    ):
        if len(seen) > REMEMBERED_TEXTS:
            seen.clear()
        new_texts = {
            digest: text
            for digest, text in zip(
                to_utf8_bytes(chunk["digest"]), to_utf8_bytes(chunk["text"])
            )
            if digest not in seen
        }
        seen.update(new_texts)
        columns = [
            pa.array(list(new_texts), pa.binary()),
            pa.array(map(compress, new_texts.values()), pa.binary()),
        ]
        yield pa.record_batch(columns, ["digest", "packed"])


def _decompress_texts(block: pa.Table) -> list[bytes]:
    return list(
        map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    )


def _count_ngrams(
    texts: list[bytes], extract_ngrams: NgramExtractor
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.concatenate([extract_ngrams(batch) for batch in batch_by_bytes(texts)])
    ngrams.sort()
    starts = find_run_starts(ngrams)
    return ngrams[starts], np.diff(starts, append=len(ngrams))


def _partition_counts(
    hashes: np.ndarray,
    counts: np.ndarray,
    block: int | None,
    n_partitions: int,
    fingerprint_bytes: int,
) -> pa.Table:
    partitions = (
        ((hashes >> (64 - PARTITION_BITS)) * n_partitions) >> PARTITION_BITS
    ).astype(np.int32)
    starts = find_run_starts(partitions)
    offsets = np.append(starts, len(hashes))
    fingerprints = (
        hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :fingerprint_bytes]
    )
    key_columns = {
        "partition": partitions[starts],
        "block": pa.repeat(pa.scalar(block, pa.int32()), len(starts)),
    }
    return pa.table(
        {
            **key_columns,
            **_pack_counts(counts, offsets),
            "fingerprints": _split_to_binary_array(
                fingerprints, offsets * fingerprint_bytes
            ),
        }
    )


def _aggregate_and_join_counts(rows: pa.Table, fingerprint_bytes: int) -> pa.Table:
    """Sum one partition's counts by fingerprint and join the totals back to rows with a non-null ``block``."""
    counts = _unpack_counts(rows)
    fingerprints = np.zeros(len(counts), "<u8")
    fingerprints.view(np.uint8).reshape(-1, 8)[:, :fingerprint_bytes] = (
        _concat_binary_column(rows["fingerprints"]).reshape(-1, fingerprint_bytes)
    )
    sort_order = np.argsort(fingerprints)
    starts = find_run_starts(fingerprints[sort_order])
    count_table = np.add.reduceat(counts[sort_order], starts)
    counts[sort_order] = np.repeat(count_table, np.diff(starts, append=len(counts)))
    offsets = np.append(0, np.cumsum(pc.binary_length(rows["small"]).to_numpy()))
    packed_totals = pa.table(
        {
            "partition": rows["partition"],
            "block": rows["block"],
            **_pack_counts(counts, offsets),
        }
    )
    return packed_totals.filter(rows["block"].is_valid())


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= ESCAPE)
    large_counts = pa.ListArray.from_arrays(
        np.searchsorted(overflow_indices, offsets).astype(np.int32),
        counts[overflow_indices],
    )
    return {
        "small": _split_to_binary_array(
            np.minimum(counts, ESCAPE).astype(np.uint8), offsets
        ),
        "large": large_counts,
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _concat_binary_column(rows["small"]).astype(np.int64)
    counts[counts == ESCAPE] = pc.list_flatten(rows["large"]).to_numpy()
    return counts


def _split_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_binary_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)
