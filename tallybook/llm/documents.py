"""Helpers for building document keys, joining results back to input rows, and sampling labelled documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.expressions import Columns, Sql, to_select_exprs, quoted

# Struct fields are compared null-safely, so this key works for joins, grouping and sorting even if the id is null.
DOC = "named_struct('id', doc_id, 'hash', xxhash64(text))"
TEXT = "coalesce(text, '')"
DIGEST = f"unhex(md5({TEXT}))"

# Java regexes treat only the space and the characters from tab to carriage return as whitespace.
WORD = r"r'\S+'"
N_WORDS = f"bigint(regexp_count({TEXT}, {WORD}))"

MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_HASHED_ROW = 64


def lower_ascii(text: Sql) -> Sql:
    """Return a SQL expression that lowercases only A-Z, using the much faster ``lower`` for pure ASCII text."""
    translate_expr = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text}) = octet_length({text}), lower({text}), {translate_expr})"


def with_computed_columns(
    rows: DataFrame, computed_col: Column, output_cols: Columns
) -> DataFrame:
    """Add ``output_cols``, expressions over the structs ``row`` (the input row) and ``found`` (``computed_col``)."""
    return unpack_row(
        rows.select(F.expr("struct(*) AS row"), computed_col.alias("found")),
        output_cols,
    )


def with_lookup_columns(
    rows: DataFrame, key: Sql, lookup_df: DataFrame, output_cols: Columns
) -> DataFrame:
    """Left-join ``lookup_df`` and add ``output_cols``, expressions over the ``row`` struct and the lookup columns."""
    return unpack_row(join_lookup(rows, key, lookup_df), output_cols)


def deduplicate_with_lookup(
    rows: DataFrame, key: Sql, lookup_df: DataFrame, output_cols: Columns | None = None
) -> DataFrame:
    """Like ``with_lookup_columns``, but deduplicate ``rows`` by ``key`` and keep only keys present in ``lookup_df``."""
    # Match the lookup key's exact type so that the join needs no cast and can reuse the deduplication shuffle.
    key_name = lookup_df.schema[0].name
    key_type = lookup_df.schema[0].dataType
    deduped_df = rows.select(
        F.expr("struct(*) AS row"), F.expr(key).cast(key_type).alias(key_name)
    ).dropDuplicates([key_name])
    return unpack_row(deduped_df.join(lookup_df, key_name), output_cols or {})


def join_lookup(rows: DataFrame, key: Sql, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, matching the ``key`` expression to the first lookup column.

    The input columns are packed into a ``row`` struct to avoid name collisions.
    """
    key_name = lookup_df.columns[0]
    return rows.selectExpr("struct(*) AS row", f"{key} AS {key_name}").join(
        lookup_df, key_name, "left"
    )


def unpack_row(packed_df: DataFrame, output_cols: Columns) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, replacing fields of the same name (case-insensitive)."""
    names = [
        name.lower() if name.lower() in output_cols else name
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.selectExpr(
        *to_select_exprs(
            {name: f"row.{quoted(name)}" for name in names} | dict(output_cols)
        )
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Scan ``table`` to estimate its size and add a broadcast hint if it is small. Otherwise return it unchanged."""
    size_bytes = table.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {BYTES_PER_HASHED_ROW})"
    ).first()[0]
    return F.broadcast(table) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else table


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_examples`` training documents, returning ``doc_id``, ``text`` and ``good``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, null ids and ids with conflicting
    labels are ignored. The ids with the lowest hashes are selected, so the sample is independent of row order.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")
    ).filter("low = high")
    shuffled_labels = consistent_labels.selectExpr("doc_id", "low = 1 AS good").orderBy(
        F.expr(f"xxhash64(doc_id, {seed})"), "doc_id"
    )
    sampled_docs = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        F.broadcast(shuffled_labels.limit(max_examples)), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "good").agg(F.min("text").alias("text"))
