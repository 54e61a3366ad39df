from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybook.session import ScratchSpace
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    apply_random_edits,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def write_tables(data_dir, **rows: list[tuple]) -> str:
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def count_words(row: tuple) -> int:
    return len((row[1] or "").encode().split())


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    texts, question, footer = (
        {doc_id: random_text(rng, 120) for doc_id in range(60)},
        random_text(rng, 20),
        random_text(rng, 15),
    )
    # Deliberately corrupted documents; the last five are unlabeled.
    texts |= {
        doc_id: random_text(rng, 120).replace(" ", "### ") for doc_id in range(100, 125)
    }
    texts |= {
        200: texts[0],
        201: f"{random_text(rng, 99)}\n{footer}",
        202: f"{random_text(rng, 99)}\n{footer}",
    }
    texts |= {
        300: apply_random_edits(rng, texts[1], 2),
        400: f"{random_text(rng, 99)} {question}",
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 8}") for doc_id, text in texts.items()
    ] + edge_case_documents()
    labels = [(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id < 120]
    data_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])

    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    dropped_ids_by_stage = [
        {*range(100, 125), 9000, 9001, 9002, 9003},
        {200},
        {300},
        {400},
    ]
    with ScratchSpace(spark) as scratch:
        for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
            result_df = scratch.store(stage(spark, docs, data_dir))
            assert result_df.dtypes == docs.dtypes
            assert {
                row.doc_id
                for row in docs.select("doc_id")
                .subtract(result_df.select("doc_id"))
                .collect()
            } == expected
            docs = result_df
        assert [
            row.doc_id for row in docs.filter(docs.text.contains(footer)).collect()
        ] == [201]
        assert docs.filter("n_chars <> length(text) OR doc_id = 9005").count() == 1
        mixture_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        assert (
            mixture_df.filter("epoch = 1").count() > 0
            and mixture_df.join(docs, "text", "left_anti").isEmpty()
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_unfiltered_edge_cases(spark, tmp_path, name):
    rows = edge_case_documents()
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    data_dir = write_tables(
        tmp_path,
        labels=[(None, 1), (9005, None)],
        benchmark=[(None, "unseen"), (1, None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "source_mixing":
        assert result_df.selectExpr("sum(n_taken)").first()[0] == sum(
            map(count_words, set(rows))
        )
        assert (
            result_df.groupBy("doc_id", "text", "epoch")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
    else:
        expected = {
            "quality_rules": [row for row in rows if count_words(row) >= 50],
            "jaccard_join": set(rows),
        }
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(
            result_df.select(DOCUMENTS_SCHEMA.names), expected.get(name, rows)
        )


def test_full_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
