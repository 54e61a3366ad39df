"""Quality rules learned as a decision list: readable threshold tests that Spark evaluates as one CASE expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import Sql, to_select_exprs, literal
from tallybook.llm.documents import (
    sample_labelled_docs,
    unpack_row,
    with_computed_columns,
)
from tallybook.llm.text_statistics import statistics, with_statistics

FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
}

# Texts that are too short to evaluate or highly repetitive are rejected before any learned rule is applied.
FAILS_BASE_RULE = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
BASE_RULE = "base"

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def sql(self) -> Sql:
        return f"{FEATURES[self.feature]} {self._sign} {self.threshold!r}D"

    def __str__(self) -> str:
        return f"{self.feature} {self._sign} {self.threshold!r}"

    @property
    def _sign(self) -> str:
        return ">" if self.above else "<="


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A text is rejected if it meets all conditions of any rule."""

    rules: tuple[Rule, ...]

    def sql(self) -> Sql:
        """Build a CASE expression over text statistics that returns the first matching rule's description, or null."""
        branches = [f"WHEN {FAILS_BASE_RULE} THEN {literal(BASE_RULE)}"]
        for rule in self.rules:
            description = " and ".join(map(str, rule))
            branches.append(
                f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {literal(description)}"
            )
        return f"CASE {' '.join(branches)} END"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add text statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

        Null and empty texts fail the base rule. Does not trigger a shuffle.
        """
        rule_result = F.expr(
            f"named_struct('base_failed', {FAILS_BASE_RULE}, 'rule', {self.sql()})"
        )
        output_columns = {
            "base_failed": "found.base_failed",
            "kept": "found.rule IS NULL",
            "rejected_by": "found.rule",
        }
        return with_computed_columns(with_statistics(docs), rule_result, output_columns)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rows rejected by any rule and return the rest unchanged."""
        docs_with_stats = docs.select(
            F.expr("struct(*) AS row"), statistics("text").alias("counts")
        ).select("row", "counts.*")
        return unpack_row(docs_with_stats.filter(f"{self.sql()} IS NULL"), {})


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    seed: int = 0,
) -> DecisionList:
    """Learn rejection rules from the text statistics of at most ``max_examples`` labelled documents.

    Only texts that pass the base rule are used for training. Unless they include both good and bad examples, the
    decision list is empty and only the base rule applies.
    """
    examples = with_statistics(
        sample_labelled_docs(docs, labels, max_examples, seed)
    ).selectExpr(
        *to_select_exprs(FEATURES),
        "NOT good AS bad",
        f"NOT {FAILS_BASE_RULE} AS open",
        f"pmod(xxhash64({seed}, doc_id), 3) = 0 AS for_pruning",
    )
    table = examples.toArrow()
    features = {name: table[name].to_numpy().astype(np.float64) for name in FEATURES}
    is_bad, is_uncovered, for_pruning = (
        table[name].to_numpy().astype(np.bool_)
        for name in ("bad", "open", "for_pruning")
    )
    return DecisionList(
        learn_covering_rules(
            features, is_bad, is_uncovered, for_pruning, max_conditions, min_precision
        )
    )


def learn_covering_rules(
    features: Features,
    is_bad: np.ndarray,
    is_uncovered: np.ndarray,
    for_pruning: np.ndarray,
    max_conditions: int,
    min_precision: float,
) -> tuple[Rule, ...]:
    """Learn rules by sequential covering with reduced-error pruning (Fuernkranz and Widmer, 1994; Cohen, 1995).

    Each rule is grown on one split of the uncovered examples and pruned on the other. The examples it covers are
    removed before the next rule is learned. Learning stops when a rule's precision is too low.
    """
    rules = []
    while unpruned_rule := _grow_rule(
        features, is_bad, is_uncovered & ~for_pruning, max_conditions
    ):
        rule = _prune_rule(unpruned_rule, features, is_bad, is_uncovered & for_pruning)
        is_covered = _coverage_mask(rule, features, is_uncovered)
        if (
            _laplace_precision(is_bad[is_covered]) < min_precision
            or _laplace_precision(is_bad[is_covered & for_pruning]) < 0.5
        ):
            break
        rules.append(rule)
        is_uncovered = is_uncovered & ~is_covered
    return tuple(rules)


def _coverage_mask(
    rule: Sequence[Condition], features: Features, candidate_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [candidate_mask, *(condition.holds(features) for condition in rule)]
    )


def _laplace_precision(is_bad: np.ndarray) -> float:
    """Return Laplace-smoothed precision, so that a rule must cover several examples to score highly."""
    return (is_bad.sum() + 1) / (len(is_bad) + 2)


def _grow_rule(
    features: Features, is_bad: np.ndarray, is_covered: np.ndarray, max_conditions: int
) -> Rule:
    rule = []
    while (
        len(rule) < max_conditions and 0 < is_bad[is_covered].sum() < is_covered.sum()
    ):
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[is_covered], is_bad[is_covered])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        is_covered = is_covered & condition.holds(features)
    return tuple(rule)


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best lower and upper bounds as (FOIL information gain, margin, condition) tuples.

    The margin is the relative gap between the values on either side of the threshold and is used to break ties.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    n_bad_below = np.cumsum(np.bincount(value_indices, is_bad))[:-1]
    splits = []
    for above, true_positives, n_covered in (
        (True, is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        (False, n_bad_below, n_below),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / is_bad.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(unique_values),
                Condition(feature, above, _round_between(low, high)),
            )
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a threshold with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    rule: Rule, features: Features, is_bad: np.ndarray, holdout_mask: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest precision on held-out examples, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _laplace_precision(
            is_bad[_coverage_mask(prefix, features, holdout_mask)]
        ),
    )
