"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

SYLLABLES = {
    "en": "th he in er an re on at ing tion ly sh wh".split(),
    "de": "en er ch sch ung ein ie ä ü ß keit ver zu".split(),
    "ru": "ст но ен то на ов ни ра во ко ы ж щ".split(),
}

# Names that collide with operators' output or internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "found",
    "doc",
    "digest",
    "key",
    "N_Words",
    "score",
    "kept",
    "runs",
    "path",
    "odd.`name",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS]
    )


def assert_passed_through(rows: list[dict], *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except those overwritten by ``output_columns``."""
    for name in CONFLICTING_COLUMNS:
        if name.lower() in output_columns:
            assert all(row[name.lower()] != "mine" for row in rows)
        else:
            assert all(row[name] == "mine" for row in rows)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with null, blank, tiny and very long texts, a duplicate row, an id with two texts, and null ids."""
    rng = random.Random(99)
    duplicate_row = (9005, random_text(rng, 70), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c\n", "en", None),
        (9003, "İ ǅ\u00a0x\u2028y 😀 \x00", None, "web"),
        (9004, "x" * 200_000 + "\n" + random_text(rng, 70_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (9006, random_text(rng, 60), "en", "web"),
        (9006, random_text(rng, 61), "en", "web"),
        (None, random_text(rng, 62), "en", "web"),
        (None, None, None, None),
    ]


def distinct_sorted_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct ``(doc_id, text)`` pairs sorted by id. Test documents that share an id never share content."""
    return sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is not None, doc[0] or 0)
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(df.select(expected.columns), expected.fetchall())
