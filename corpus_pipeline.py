"""Build a training mixture from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
All stages except the last preserve the input columns, whatever their names. Texts are never truncated, and empty input
produces empty output. Among duplicate texts, the earliest is the one with the lowest ``doc_id``, nulls first. Only the
last stage reads ``lang`` and ``source``, and it treats null as a regular value in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm.decontamination import drop_contaminated
from tallybook.llm.jaccard import drop_near_duplicates
from tallybook.llm.line_dedup import drop_repeated_lines
from tallybook.llm.mixing import build_mixture
from tallybook.llm.quality_rules import learn_decision_list
from tallybook.llm.queries import MIXTURE_CONFIG, read_table
from tallybook.session import ScratchSpace, store_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules learned from the labels, and drop null, short and repetitive texts.

    Duplicate rows are kept or dropped together.
    """
    return learn_decision_list(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, update ``n_chars``, and drop documents that become blank.

    Texts that were already blank or null are kept. Duplicate rows count as one document, so they are kept or dropped
    together.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: its earliest document. Blank and null texts are never duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark. Blank and null texts are kept.

    Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the configured mixture weights, returning one row per sampled copy.

    Documents with no words are excluded. Duplicate input rows count once.
    """
    return build_mixture(docs, MIXTURE_CONFIG)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store_result(final_stage(spark, docs, sf_dir))
