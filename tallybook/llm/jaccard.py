"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and that ordering is partitioned into fragments. Each text's shingle set
is split into one segment per fragment. A pair's overlap is computed per fragment and then summed, so no task has to
compare two full sets.

A pair is only considered in the posting list of its first common shingle, and only if that shingle appears early enough
in both sets to reach the required overlap (prefix and positional filtering, Xiao et al., 2008). Frequent shingles sort
last and are rarely indexed. Posting lists that could produce many pairs are also pruned with a bitmap filter that
bounds the set difference (Sandes et al., 2020), and are split into tiles to spread the work across tasks. These filters
produce no false negatives.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import Sql, to_select_exprs, to_aliased_columns
from tallybook.llm.documents import (
    DIGEST,
    DOC,
    deduplicate_with_lookup,
    with_lookup_columns,
)
from tallybook.llm.tally import TextBlock, map_with_counts
from tallybook.llm.words import TokenizedTexts, batch_by_bytes, find_run_starts
from tallybook.operators.graph import connected_components
from tallybook.session import ScratchSpace, store_result

# A shingle's global sort key is its log frequency followed by this many bits of its hash.
HASH_BITS = 56

# Each frequency bucket is partitioned into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 1

# Frequencies only determine the sort order. Fingerprint collisions inflate them but do not affect the results.
FINGERPRINT_BYTES = 4

# Factor by which the number of hubs grows with each pass over the posting lists.
HUB_GROWTH = 64

# Approximate maximum number of hubs, and of members, in each tile of a posting list.
TILE_SIDE = 2048

# Bitmap signature length in 64-bit words. Each shared shingle flips one bit, so the Hamming distance between two
# signatures is a lower bound on the size of the sets' symmetric difference.
SIGNATURE_WORDS = 16

# The smaller set in a matching pair must pass the positional filter against a set of its own size.
CAN_LEAD = "size <= room"

SETS = "id bigint, size bigint, commonness double, shared array<bigint>, signature array<bigint>"


def with_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_earliest`` (true for one document per connected component).

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased. Shorter texts form a single shingle. Null or blank texts have no shingles and never match. Two
    documents are linked if their Jaccard similarity is at least ``min_percent`` percent. The component id is the
    smallest non-null ``doc_id`` in the component.

    Exact duplicates are processed once, and texts already known to be connected are not compared again, so the cost
    of a large cluster of exact or near-duplicates is linear in its size.
    """
    components = _compute_components(docs, shingle_words, min_percent)
    return with_lookup_columns(
        docs, DOC, components, {name: name for name in components.columns[1:]}
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one row for the earliest document in each component; see ``with_components``."""
    return deduplicate_with_lookup(
        docs,
        DOC,
        _compute_components(docs, shingle_words, min_percent)
        .filter("is_earliest")
        .select("doc"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the documents mapped to those texts; see ``with_components``.

    The first DataFrame has ``left_id <= right_id``, ``overlap`` and ``similarity``. Each text is identified by the
    smallest id among its exact duplicates. The second is ``docs`` with that ``representative_id`` and ``n_links``, the
    number of other documents each one matches, including exact duplicates. Unlike ``with_components``, this is
    quadratic in the size of a near-duplicate cluster.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        self_join = _JaccardSelfJoin(docs, shingle_words, min_percent, scratch)
        links = scratch.store(self_join.all_links())
        agg_exprs = F.expr("min(doc.id) AS doc_id"), F.expr("count(*) AS copies")
        texts = scratch.store(
            self_join.documents().groupBy("digest", "id", "size").agg(*agg_exprs)
        )
        vertices = texts.select("id", "doc_id", "copies")
        doc_links = links.join(vertices.toDF("a", "id_a", "copies_a"), "a").join(
            vertices.toDF("b", "id_b", "copies_b"), "b"
        )
        pairs = doc_links.selectExpr(
            "sort_array(array(id_a, id_b)) AS ids", "overlap", "sizes"
        ).selectExpr(
            "ids[0] AS left_id",
            "ids[1] AS right_id",
            "overlap",
            "overlap / (sizes - overlap) AS similarity",
        )
        neighbours_by_id = doc_links.selectExpr(
            "stack(2, a, copies_b, b, copies_a) AS (id, copies)"
        ).groupBy("id")
        degrees = texts.join(
            neighbours_by_id.agg(F.sum("copies").alias("others")), "id", "left"
        )
        pairs, degrees = store_result(pairs), store_result(
            degrees.select("digest", *degrees.drop("digest").columns)
        )
    output_cols = {
        "representative_id": "if(size = 0, row.doc_id, doc_id)",
        "n_links": "if(size = 0, 0, copies - 1 + coalesce(others, 0))",
    }
    return pairs, with_lookup_columns(docs, DIGEST, degrees, output_cols)


def _compute_components(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        self_join = _JaccardSelfJoin(docs, shingle_words, min_percent, scratch)
        labels = connected_components(self_join.spanning_links()).toDF(
            "id", "component"
        )
        labelled_docs = self_join.documents().join(labels, "id", "left")
        members = scratch.store(
            labelled_docs.selectExpr(
                "doc", "size", "coalesce(component, id) AS component"
            )
        )
        representatives = members.groupBy("component").agg(
            F.expr("min(doc) AS earliest"), F.expr("min(doc.id) AS least_id")
        )
        components = members.join(
            scratch.store(representatives), "component"
        ).selectExpr(
            "doc",
            "size AS n_shingles",
            "if(size = 0, doc.id, least_id) AS component_id",
            "size = 0 OR doc = earliest AS is_earliest",
        )
        return store_result(components)


class _JaccardSelfJoin:
    """Builds a shingle set for each distinct text and finds links ``(a, b)`` between the ids of similar sets."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        min_percent: int,
        scratch: ScratchSpace,
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100.")
        self._docs = docs
        self._percent = min_percent
        self._scratch = scratch
        extract_fn = partial(_extract_shingles, shingle_words=shingle_words)
        build_sets_fn = partial(
            _build_ordered_sets, shingle_words=shingle_words, min_percent=min_percent
        )
        self._sets = scratch.store(
            map_with_counts(
                docs,
                extract_fn,
                build_sets_fn,
                SETS,
                fingerprint_bytes=FINGERPRINT_BYTES,
            )
        )

    def documents(self) -> DataFrame:
        doc_keys = self._docs.selectExpr(
            f"{DOC} AS doc", f"{DIGEST} AS digest"
        ).distinct()
        return doc_keys.join(self._sets.select("digest", "id", "size"), "digest")

    def all_links(self) -> DataFrame:
        postings = self._postings()
        candidate_postings = self._signed(
            _filter_candidate_postings(
                postings,
                self._scratch.store(_find_active_posting_lists(postings)),
                CAN_LEAD,
            )
        )
        hub_is_smaller = (
            "(hub.size < member.size OR hub.size = member.size AND hub.id < member.id)"
        )
        return self._links(
            self._candidates(self._scratch.store(candidate_postings), hub_is_smaller)
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of links that yields the same connected components as ``all_links``.

        Each set's ``group`` is the id of a set it is known to be connected to. Each pass selects some members of a
        posting list as hubs, compares them with all members from other groups, and then removes them from the list. A
        list is finished once its remaining members share one group. The first hub is the set with the highest
        ``commonness``, which connects most near-duplicates in one pass. Later passes sample increasing numbers of hubs
        from outside the list's largest group.
        """
        postings, link_dfs = self._postings(), []
        for iteration in count():
            active_lists = self._scratch.store(_find_active_posting_lists(postings))
            if link_dfs and active_lists.isEmpty():
                return reduce(DataFrame.union, link_dfs).select("a", "b")
            uniform_hash = f"(xxhash64(id, {iteration}) >>> 11) / pow(2, 53)"
            is_hub = (
                f"group <> largest AND {uniform_hash} * outsiders < {HUB_GROWTH**iteration}"
                if iteration
                else "id = typical"
            )
            candidate_postings = _filter_candidate_postings(
                postings,
                active_lists,
                is_hub,
                f"least(outsiders, {HUB_GROWTH**iteration})",
            )
            candidate_postings = self._scratch.store(
                self._signed(candidate_postings) if iteration else candidate_postings
            )
            pair_condition = "hub.group <> member.group AND (NOT member.is_hub OR hub.id < member.id)"
            link_dfs.append(
                self._scratch.store(
                    self._links(self._candidates(candidate_postings, pair_condition))
                )
            )
            group_updates = (
                link_dfs[-1]
                .groupBy("group")
                .agg(F.expr("max(struct(commonness, hub_group)).hub_group AS joined"))
            )
            remaining_postings = candidate_postings.filter("NOT is_hub").join(
                self._scratch.store(group_updates), "group", "left"
            )
            postings = remaining_postings.withColumn(
                "group", F.coalesce("joined", "group")
            ).select(*postings.columns)

    def _postings(self) -> DataFrame:
        """Return a posting for each prefix shingle, with the ``previous`` shingle or a sentinel unique to the set.

        Two sets can only overlap from their first common shingle onwards. ``room`` is the size of the largest set that
        could still meet the similarity threshold using those remaining shingles.
        """
        percent = self._percent
        prefix_length = f"int(size(shared) - ({percent} * size + 99) div 100 + 1)"
        prefixes = self._sets.filter("size(shared) > 0").selectExpr(
            "id",
            "size",
            "commonness",
            "size(shared) AS n_shared",
            f"slice(shared, 1, {prefix_length}) AS shingle",
            f"concat(array(~id), slice(shared, 1, {prefix_length} - 1)) AS previous",
        )
        exploded = prefixes.selectExpr(
            "* EXCEPT (shingle, previous)", "posexplode(arrays_zip(shingle, previous))"
        )
        max_size_expr = (
            f"({100 + percent}L * (n_shared - pos)) div {percent} - size AS room"
        )
        return exploded.selectExpr(
            "col.*", "id", "id AS group", "size", "commonness", max_size_expr
        )

    def _signed(self, postings: DataFrame) -> DataFrame:
        return postings.join(
            self._sets.selectExpr("id", "size(shared) AS n_shared", "signature"), "id"
        )

    def _candidates(self, postings: DataFrame, condition: Sql) -> DataFrame:
        hubs = _assign_tiles(postings.filter("is_hub"), "hub", "member")
        members = _assign_tiles(postings, "member", "hub")
        predicates = [
            "hub.previous <> member.previous",
            "hub.size <= member.room",
            "member.size <= hub.room",
            condition,
        ]
        if "signature" in postings.columns:
            hamming_terms = (
                f"bit_count(hub.signature[{i}] ^ member.signature[{i}])"
                for i in range(SIGNATURE_WORDS)
            )
            max_overlap = f"((hub.n_shared + member.n_shared - {' - '.join(hamming_terms)}) div 2)"
            predicates.append(self._is_enough(max_overlap, "(hub.size + member.size)"))
        joined_df = members.join(hubs, ["shingle", "hub_tile", "member_tile"]).filter(
            " AND ".join(predicates)
        )
        pairs = joined_df.selectExpr(
            "member.id AS a",
            "hub.id AS b",
            "hub.size + member.size AS sizes",
            "member.group",
            "hub.group AS hub_group",
            "hub.commonness",
        )
        return self._scratch.store(pairs.distinct())

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the similarity threshold."""
        left, right = (
            self._segments(pairs.select(side)).toDF(side, "fragment", f"of_{side}")
            for side in "ab"
        )
        segment_pairs = pairs.join(left, "a").join(right, ["b", "fragment"])
        overlaps = segment_pairs.groupBy(*pairs.columns).agg(
            F.expr("sum(size(array_intersect(of_a, of_b))) AS overlap")
        )
        return overlaps.filter(self._is_enough("overlap", "sizes"))

    def _segments(self, ids: DataFrame) -> DataFrame:
        fragment_id = f"shiftright(shingle, {HASH_BITS - FRAGMENT_BITS})"
        fragment_ids = f"array_distinct(transform(shared, shingle -> {fragment_id}))"
        segments_expr = f"transform({fragment_ids}, number -> struct(number, filter(shared, shingle -> {fragment_id} = number)))"
        return self._sets.join(ids.toDF("id").distinct(), "id", "left_semi").selectExpr(
            "id", f"inline({segments_expr})"
        )

    def _is_enough(self, overlap: Sql, total_size: Sql) -> Sql:
        return f"{100 + self._percent} * {overlap} >= {self._percent} * {total_size}"


def _find_active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return statistics for posting lists that could still hold the first common shingle of a cross-group link."""
    agg_specs = {
        "best": ("max", "struct(commonness, id)"),
        "leads": ("any", CAN_LEAD),
        "least_size": ("min", "size"),
        "most_room": ("max", "room"),
        "low_previous": ("min", "previous"),
        "high_previous": ("max", "previous"),
    }
    group_aggs = {
        name: f"{agg_fn}({expr})" for name, (agg_fn, expr) in agg_specs.items()
    }
    list_aggs = {name: f"{agg_fn}({name})" for name, (agg_fn, _) in agg_specs.items()}
    size_aggs = {
        "members": "sum(in_group)",
        "outsiders": "sum(in_group) - max(in_group)",
        "largest": "max(struct(in_group, group)).group",
    }
    group_stats = postings.groupBy("shingle", "group").agg(
        *to_aliased_columns(group_aggs | {"in_group": "count(*)"})
    )
    list_stats = group_stats.groupBy("shingle").agg(
        *to_aliased_columns(list_aggs | size_aggs)
    )
    active_lists = list_stats.filter(
        "outsiders > 0 AND leads AND low_previous < high_previous"
    )
    return active_lists.selectExpr(
        "shingle", *size_aggs, "best.id AS typical", "least_size", "most_room"
    )


def _filter_candidate_postings(
    postings: DataFrame, active_lists: DataFrame, is_hub: Sql, n_hubs: Sql = "members"
) -> DataFrame:
    """Keep the postings in ``active_lists`` that pass their list's size bounds, and add ``is_hub`` and tile counts.

    This prunes pages that share a template but have too much unique text to match, before any pairs are generated.
    """
    candidate_postings = postings.join(active_lists, "shingle").filter(
        "least_size <= room AND size <= most_room"
    )
    tile_counts = {
        f"{side}_tiles": f"int(ceil({n} / {TILE_SIDE}))"
        for side, n in (("hub", n_hubs), ("member", "members"))
    }
    return candidate_postings.selectExpr(
        *postings.columns, *to_select_exprs({"is_hub": is_hub} | tile_counts)
    )


def _assign_tiles(postings: DataFrame, side: str, other_side: str) -> DataFrame:
    """Replicate each posting across one row of its list's tile grid, so each hub-member pair joins in exactly one tile."""
    salt_expr = f"pmod(xxhash64(id, shingle), {side}_tiles) AS {side}_tile"
    replicate_expr = (
        f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile"
    )
    return postings.selectExpr("*", salt_expr, replicate_expr).alias(side)


def _build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    tokens = TokenizedTexts.of([text.lower() for text in texts])
    ngrams_by_length = list(tokens.ngrams(shingle_words))
    shingle_sets = []
    for end, n_words in zip(np.cumsum(tokens.counts).tolist(), tokens.counts.tolist()):
        length = max(min(n_words, shingle_words), 1)
        shingles = np.sort(
            ngrams_by_length[length - 1][end - n_words + length - 1 : end]
        )
        shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def _extract_shingles(texts: list[bytes], shingle_words: int) -> np.ndarray:
    return np.concatenate(_build_shingle_sets(texts, shingle_words))


def _build_ordered_sets(
    block: TextBlock, shingle_words: int, min_percent: int
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's set size and the shingles it shares with other texts, in global sort order.

    Texts with too few shared shingles to meet the similarity threshold get an empty ``shared`` array.
    """
    sizes, mean_log_freqs, shared_sets = [], [], []
    for texts in batch_by_bytes(block.texts):
        shingle_sets = _build_shingle_sets(texts, shingle_words)
        batch_log_freqs = np.log2(block.counts(np.concatenate(shingle_sets)))
        for shingles, log_freqs in zip(
            shingle_sets,
            np.split(batch_log_freqs, np.cumsum(list(map(len, shingle_sets)))),
        ):
            is_shared = (log_freqs > 0) & (
                100 * np.count_nonzero(log_freqs) >= min_percent * len(shingles)
            )
            sort_keys = (log_freqs[is_shared].astype(np.uint64) << HASH_BITS) | (
                shingles[is_shared] >> (64 - HASH_BITS)
            )
            sizes.append(len(shingles))
            mean_log_freqs.append(log_freqs.sum() / max(len(shingles), 1))
            shared_sets.append(np.sort(sort_keys).astype(np.int64))
    return {
        "id": (block.number << 32) + np.arange(len(sizes)),
        "size": pa.array(sizes, pa.int64()),
        "commonness": pa.array(mean_log_freqs, pa.float64()),
        "shared": pa.array(shared_sets, pa.list_(pa.int64())),
        "signature": pa.array(
            [
                _compute_bitmap_signature(shared) if len(shared) else None
                for shared in shared_sets
            ],
            pa.list_(pa.int64()),
        ),
    }


def _compute_bitmap_signature(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )
