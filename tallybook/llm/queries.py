"""Queries that run each operator with its production settings on the full tables in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm.backoff import with_backoff_scores
from tallybook.llm.compression import train_compression_classifier
from tallybook.llm.decontamination import with_contamination
from tallybook.llm.jaccard import with_components
from tallybook.llm.language_id import train_language_identifier
from tallybook.llm.line_dedup import remove_repeated_lines
from tallybook.llm.mixing import MixtureConfig, build_mixture
from tallybook.llm.passage_dedup import remove_repeated_passages
from tallybook.llm.quality_rules import learn_decision_list
from tallybook.llm.url_rules import UrlRule, apply_url_rules, build_rule_table

# Hold out a quarter of the documents from training to evaluate the classifiers.
IS_HELD_OUT = "(crc32(string(doc_id)) % 4 <=> 2)"
MIN_QUALITY_SCORE = 0.7

MIXTURE_CONFIG = MixtureConfig(
    domain_of={
        "src1": "books",
        "src2": "books",
        "src3": "books",
        "src4": "news",
        "src5": "news",
        "src6": "science",
    },
    domains={"web": 0.55, "books": 0.2, "news": 0.15, "science": 0.1},
    languages={"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
    max_epochs=2,
)

# Reviewed site rules take priority over the pattern rules, which match gambling, pharmacy, adult and advertising hosts.
SITE_PRIORITY = 1
SITE_RULES = (
    UrlRule("allow", "com", "/", SITE_PRIORITY),
    UrlRule("block", "example.com", "/en/", SITE_PRIORITY),
    UrlRule("allow", "www.example.com", "/en/", SITE_PRIORITY),
    UrlRule("block", "net", "/es/", SITE_PRIORITY),
    UrlRule("block", "net", "/fr/", SITE_PRIORITY),
)
BLOCKED_HOST_KEYWORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
PATTERN_RULES = (
    *(
        UrlRule("block", template.format(keyword))
        for keyword in BLOCKED_HOST_KEYWORDS
        for template in ("{}.*", "{}-*", "*-{}.*")
    ),
    UrlRule("block", "*", "*/wp-admin/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def repeated_lines_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def backoff_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other texts."""
    return with_backoff_scores(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).drop("text")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    contamination_df = with_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report their positions."""
    return remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Resample the corpus to match the weights in ``MIXTURE_CONFIG``."""
    return build_mixture(read_table(spark, source, "documents"), MIXTURE_CONFIG)


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates."""
    components_df = with_components(read_table(spark, source, "documents"))
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules learned from the labels."""
    docs = read_table(spark, source, "documents")
    verdicts_df = learn_decision_list(docs, read_table(spark, source, "labels")).judge(
        docs
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, source, "documents")
    predictions_df = train_language_identifier(
        docs.filter(f"NOT {IS_HELD_OUT}")
    ).predict(docs)
    return predictions_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's allow/block verdict with the deciding site ``rule`` or fallback ``pattern``."""
    verdicts_df = apply_url_rules(
        read_table(spark, source, "pages"),
        build_rule_table(spark, SITE_RULES + PATTERN_RULES),
    )
    return verdicts_df.selectExpr(
        "page_id",
        "host",
        "path",
        f"if(priority = {SITE_PRIORITY}, rule, NULL) AS rule",
        "verdict",
        f"if(priority < {SITE_PRIORITY}, rule, NULL) AS pattern",
    )


def compression_quality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each document's probability of being labelled good, excluding held-out labels from training."""
    docs = read_table(spark, source, "documents")
    labels = read_table(spark, source, "labels")
    scored_df = train_compression_classifier(
        docs, labels.filter(f"NOT {IS_HELD_OUT}")
    ).score(docs)
    prediction_expr = f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr, "margin"
    )


QUERIES = (
    repeated_lines_removed,
    backoff_scores,
    benchmark_contamination,
    repeated_passages_removed,
    source_mixture,
    near_duplicate_components,
    quality_verdicts,
    predicted_languages,
    url_verdicts,
    compression_quality,
)
