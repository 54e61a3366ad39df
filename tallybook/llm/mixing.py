"""Weighted data mixing: allocate token budgets over a domain-language-source tree and sample from seeded epochs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.expressions import Sql, Value, literal
from tallybook.llm.documents import (
    DOC,
    N_WORDS,
    broadcast_if_small,
    deduplicate_with_lookup,
)
from tallybook.session import ScratchSpace, store_result

LEVELS = ("domains", "languages", "sources")

# Weights are rounded to integer millionths so that token budgets sum exactly to the total.
WEIGHT_UNITS = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domain_of`` maps sources to domains; unmapped sources use ``default_domain``. Weights are relative to a node's
    siblings. Unlisted and null names have weight 1, and a weight of 0 excludes the node and its subtree.
    ``total_tokens`` defaults to the size of the corpus. No token is used more than ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in getattr(self, level).values()
        ]
        if min([*weights, self.total_tokens or 0, self.max_epochs]) < 0:
            raise ValueError("Weights, total_tokens and max_epochs can't be negative.")

    def leaf(self) -> Sql:
        """Return a SQL expression for a document's [domain, language, source] path."""
        return f"array({_case_lookup('source', self.domain_of, self.default_domain)}, lang, source)"

    def weight(self, level: int) -> Sql:
        """Return a SQL expression for the weight of the node at ``level`` of the ``path`` column."""
        scaled_weights = {
            name: round(weight * WEIGHT_UNITS)
            for name, weight in getattr(self, LEVELS[level]).items()
        }
        return f"CAST({_case_lookup(f'path[{level}]', scaled_weights, WEIGHT_UNITS)} AS decimal(19))"


def build_mixture(
    docs: DataFrame, config: MixtureConfig, token_count_expr: Sql = N_WORDS
) -> DataFrame:
    """Build the mixture, returning a row of ``docs`` for each time a document is sampled.

    Each leaf of the tree reads its documents over successive epochs, each in its own seeded order, until its token
    budget is met exactly. ``token_count_expr`` gives a row's token count and defaults to its word count.

    Adds ``domain``, ``epoch`` (zero-based), ``draw`` (a random sort key), ``n_tokens`` and ``n_taken``. The last two
    differ only for a leaf's final document, whose text is not truncated. Documents with a zero or null token count
    are excluded. Duplicate rows count as one document unless they differ in language or source.
    """
    key = f"named_struct('doc', {DOC}, 'path', {config.leaf()})"
    with ScratchSpace(docs.sparkSession) as scratch:
        token_counts = docs.selectExpr(
            f"{key} AS key", f"bigint({token_count_expr}) AS n_tokens"
        )
        doc_sizes = scratch.store(
            token_counts.groupBy("key")
            .agg(F.max("n_tokens").alias("n_tokens"))
            .filter("n_tokens > 0")
        )
        leaf_totals = doc_sizes.groupBy("key.path").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("available")
        )
        leaf_budgets = scratch.store(
            allocate_budgets(scratch.store(leaf_totals), config)
        )
        samples = store_result(
            _fill(
                doc_sizes.selectExpr("*", "key.path"),
                leaf_budgets,
                config.seed,
                scratch,
            )
        )
    output_columns = {"domain": "key.path[0]"} | {
        name: name for name in ("epoch", "draw", "n_tokens", "n_taken")
    }
    return deduplicate_with_lookup(docs, key, samples, output_columns)


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's token ``budget``, given its ``path`` and the tokens ``available`` in one epoch.

    A node's budget is split among its children by weight. A child's shortfall is redistributed to its siblings and,
    only once they are all at capacity, to the parent's siblings. If the total budget exceeds the tree's capacity,
    every leaf is allocated its full capacity.
    """
    is_included = " AND ".join(
        f"{config.weight(level)} > 0" for level in range(len(LEVELS))
    )
    capacity = F.expr(
        f"sum(if({is_included}, available * {config.max_epochs}, 0)) AS capacity"
    )
    total_budget = (
        "sum(available)"
        if config.total_tokens is None
        else f"max({config.total_tokens}L)"
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        F.expr(f"{total_budget} AS budget")
    )
    for level in range(len(LEVELS)):
        nodes = (
            leaves.groupBy(F.slice("path", 1, level + 1).alias("path"))
            .agg(capacity)
            .filter("capacity > 0")
        )
        children = nodes.selectExpr(
            "*",
            f"slice(path, 1, {level}) AS parent",
            f"{config.weight(level)} AS weight",
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "to_share"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate each parent's budget to its children by water-filling.

    In order of capacity / weight, siblings get their full capacity until one can cover its share of the remaining
    budget. The rest split the remainder by weight, rounding on running totals so that no tokens are lost.
    """
    parent_window = "PARTITION BY parent"
    ordered_window = f"{parent_window} ORDER BY capacity / weight, path"
    remaining_budget = f"(to_share + capacity - sum(capacity) OVER ({ordered_window}))"
    remaining_weight = f"(sum(weight) OVER ({parent_window}) + weight - sum(weight) OVER ({ordered_window}))"
    flagged = children.selectExpr(
        "*",
        f"capacity * {remaining_weight} <= {remaining_budget} * weight AS is_exhausted",
    )
    running_totals = flagged.selectExpr(
        "*",
        f"to_share - sum(if(is_exhausted, capacity, 0)) OVER ({parent_window}) AS remainder",
        f"sum(if(is_exhausted, 0, weight)) OVER ({ordered_window}) AS so_far",
        f"sum(if(is_exhausted, 0, weight)) OVER ({parent_window}) AS in_all",
    )
    weighted_share = (
        "(remainder * so_far) div in_all - (remainder * (so_far - weight)) div in_all"
    )
    return running_totals.selectExpr(
        "path", f"if(is_exhausted, capacity, {weighted_share}) AS budget"
    )


def _fill(
    doc_sizes: DataFrame, leaf_budgets: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample documents to fill each leaf's token budget.

    Full epochs include every document. The final partial epoch needs running totals in its sort order. To spread a
    large leaf over many tasks, these are computed in two stages: its n documents are split into sqrt(n) range buckets
    of about sqrt(n) documents each.
    """
    epoch_plan = leaf_budgets.filter("budget > 0").selectExpr(
        "path",
        "int(budget div available) AS whole",
        "budget % available AS remainder",
        "ceil(sqrt(n_docs)) AS slices",
    )
    with_sort_key = doc_sizes.join(broadcast_if_small(epoch_plan), "path").selectExpr(
        "*", f"{_shuffle_key(seed, 'whole')} AS last_draw"
    )
    bucketed = with_sort_key.selectExpr(
        "*", "((last_draw >> 31) * slices) >> 32 AS slice"
    )
    bucket_totals = bucketed.groupBy("path", "slice").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket_offsets = bucket_totals.select(
        "path", "slice", _tokens_before(["path"], ["slice"]).alias("offset")
    )
    token_offset = F.col("offset") + _tokens_before(
        ["path", "slice"], ["last_draw", "key"]
    )
    with_offsets = bucketed.join(
        scratch.store(bucket_offsets), ["path", "slice"]
    ).withColumn("before", token_offset)
    samples = with_offsets.selectExpr(
        "*", "explode(sequence(0, whole)) AS epoch"
    ).selectExpr(
        "key",
        "epoch",
        f"{_shuffle_key(seed, 'epoch')} AS draw",
        "n_tokens",
        "if(epoch < whole, n_tokens, least(n_tokens, remainder - before)) AS n_taken",
    )
    return samples.filter("n_taken > 0")


def _shuffle_key(seed: int, epoch: Sql) -> Sql:
    return f"xxhash64({seed}L, {epoch}, key.doc) >>> 1"


def _tokens_before(partition_columns: list[str], order: list[str]) -> Column:
    return F.sum("n_tokens").over(
        Window.partitionBy(*partition_columns).orderBy(*order)
    ) - F.col("n_tokens")


def _case_lookup(key_expr: Sql, mapping: Mapping[str, Value], default: Value) -> Sql:
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {key_expr} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )
