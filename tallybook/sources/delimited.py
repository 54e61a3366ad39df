"""Lossless CSV export and import.

Files are standard CSV with a header row. Quotes inside quoted fields are doubled, null is written as an empty field
and an empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.schemas import Schema, to_ddl
from tallybook.sources.warehouse import Table

CORRUPT_RECORD_COLUMN = "unreadable_record"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so file size determines read parallelism.
RECORDS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to the directory ``path``, which must not already exist."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files using ``schema``, keeping the raw text of corrupt records in the ``unreadable_record`` column."""
    # Spark converts empty fields to nullValue and then to null. A sentinel absent from the data preserves "".
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(
        to_ddl({**schema, CORRUPT_RECORD_COLUMN: "string"})
    ).options(**CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )


def load_csv(
    path: str, schema: Schema, table: Table, quarantine_path: str
) -> DataFrame:
    """Overwrite ``table`` with the valid records and append corrupt records to ``quarantine_path`` as JSON Lines.

    The files are parsed a second time only if there are corrupt records.
    """
    parsed_df = read_csv(table.spark, path, schema)
    observation = Observation()
    observed_df = parsed_df.observe(
        observation, F.count(CORRUPT_RECORD_COLUMN).alias("unreadable")
    )
    loaded_df = table.replace(
        observed_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(
            CORRUPT_RECORD_COLUMN
        )
    )
    corrupt_df = parsed_df.filter(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        & F.lit(observation.get["unreadable"] > 0)
    )
    corrupt_df.write.mode("append").json(quarantine_path)
    return loaded_df
