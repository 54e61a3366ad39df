"""Tests for input schema validation and CSV export and load."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook.session import shared_folder, run_concurrently
from tallybook.sources.delimited import CORRUPT_RECORD_COLUMN, export_csv, load_csv
from tallybook.sources.inputs import Inputs
from tallybook.sources.schemas import INPUT_SCHEMAS, SchemaMismatchError
from tests.builders import make_arrow_table, make_df
from tests.support import assert_same_rows


def test_schema_mismatch_reports_wrong_types_and_missing_columns(spark, tmp_path):
    pq.write_table(
        make_arrow_table({"user_id": "string", "extra": "int"}, []),
        tmp_path / "verified_users.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="user_id should be bigint but is string; state_code .* missing",
    ):
        Inputs(spark, str(tmp_path)).checked("verified_users")


def test_reads_inputs_from_catalog_tables(spark, warehouse):
    warehouse.save(
        "verified_users",
        make_df(
            spark, {"extra": "int", **INPUT_SCHEMAS["verified_users"]}, [(0, 1, "NJ")]
        ),
    )
    inputs = Inputs(spark, f"catalog:{warehouse.database}").checked("verified_users")
    assert_same_rows(inputs.table("verified_users"), [(1, "NJ")])


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_csv_round_trip_preserves_values_and_types(spark, warehouse, tmp_path):
    # Synthetic edge-case strings designed to break a CSV writer or reader.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "null",
        "é",
        "’",
        "🎲",
        "a",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "x" * 5000,
        *tokens,
        *["".join(rng.choices(tokens, k=4)) for _ in range(500)],
    ]
    schema = {
        "first": "string",
        "at": "timestamp_ntz",
        "price": "decimal(18,6)",
        "flag": "boolean",
        "last": "string",
    }
    typed_values = [
        ("2025-03-09 02:30:00.000001", "-0.000001", True),
        ("1999-12-31", "999999999999.5", False),
        (None, None, None),
    ]
    source_df = make_df(
        spark,
        schema,
        [(text, *values, text) for text in texts for values in typed_values] * 2,
    )

    export_csv(source_df, str(tmp_path / "export"))
    loaded_df = load_csv(
        str(tmp_path / "export"),
        schema,
        warehouse.table("loaded"),
        str(tmp_path / "quarantine"),
    )
    assert loaded_df.dtypes == source_df.dtypes
    assert_same_rows(loaded_df, source_df)


def test_load_csv_quarantines_malformed_records(spark, warehouse, tmp_path):
    # Synthetic, deliberately malformed records.
    malformed_records = ["two,b", "3", "4,d,extra"]
    Path(tmp_path, "export.csv").write_text(
        "\n".join(["id,name", "1,a", *malformed_records, "5,e", ""])
    )
    schema = {"id": "int", "name": "string"}
    quarantine_path = str(tmp_path / "quarantine")
    loaded_df = load_csv(
        str(tmp_path / "export.csv"), schema, warehouse.table("loaded"), quarantine_path
    )
    assert_same_rows(loaded_df, [(1, "a"), (5, "e")])
    assert_same_rows(
        spark.read.json(quarantine_path).select(CORRUPT_RECORD_COLUMN),
        [(record,) for record in malformed_records],
    )
