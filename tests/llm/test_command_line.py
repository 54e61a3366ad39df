from __future__ import annotations

import pytest

from tallybook.llm.__main__ import main
from tallybook.llm.queries import read_table
from tests.support import assert_same_rows, sample_data_path


@pytest.mark.parametrize(
    "job", ["backoff_scores", "repeated_lines_removed", "repeated_passages_removed"]
)
def test_job_writes_one_row_per_document(spark, tmp_path, job):
    source = sample_data_path("sf0.001")
    output = str(tmp_path / "result")
    main([job, "--source", source, "--output", output], spark)
    assert_same_rows(
        spark.read.parquet(output).select("doc_id"),
        read_table(spark, source, "documents")[["doc_id"]],
    )
