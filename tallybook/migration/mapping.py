"""Flatten the nested source-to-target identifier mapping into tables.

Each mapping row holds one source schema as JSON: ``{table: {column: {target field: string}}}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.expressions import (
    Sql,
    to_select_exprs,
    literal,
    to_aliased_columns,
)
from tallybook.operators.skew import salted_join
from tallybook.session import run_concurrently
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

TABLE_FIELDS = ["delta_catalog", "delta_schema", "delta_table"]
TARGET_FIELDS = [*TABLE_FIELDS, "delta_column"]
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# For string fields, Spark's parser returns non-string JSON values as raw text, so "false" and false are
# indistinguishable. To tell them apart, prefix every JSON string with a letter that no other JSON value starts with.
STRING_PREFIX = "s"
JSON_STRING_PATTERN = literal(r'"((?:[^"\\]++|\\.)*+)"')
RAW_OBJECT_SCHEMA = "map<string, string>"
PREFIXED_TARGET_SCHEMA = (
    f"struct<{', '.join(f'{STRING_PREFIX}{name}: string' for name in TARGET_FIELDS)}>"
)


def qualified_name(target: Sql, fields: Sequence[str]) -> Sql:
    """Join the target's ``fields`` with dots, returning null if any field is null or empty."""
    return (
        "("
        + " || '.' || ".join(f"nullif({target}.{name}, '')" for name in fields)
        + ")"
    )


def _deduplicated_entries(json_object: Sql) -> Sql:
    """Return a parsed JSON object's entries as key-value structs, keeping the last entry for each duplicate key."""
    later_keys = "slice(map_keys(it), at + 2, size(it))"
    last_entries = f"filter(map_entries(it), (entry, at) -> NOT array_contains({later_keys}, entry.key))"
    deduplicated = f"if(size(array_distinct(map_keys(it))) = size(it), map_entries(it), {last_entries})"
    return f"transform(array({json_object}), it -> {deduplicated})[0]"


def _parse_json_object(value: Sql, schema: str = RAW_OBJECT_SCHEMA) -> Sql:
    """Parse a raw JSON value one level deep, returning null if it is not an object."""
    return f"if(startswith({value}, '{{'), from_json({value}, {literal(schema)}), NULL)"


def _transform_entries(entries: Sql, lambda_var: str, key: Sql, value: Sql) -> Sql:
    """Map ``entries`` to new key-value structs. ``key`` and ``value`` refer to each entry as ``lambda_var``."""
    return f"transform({entries}, {lambda_var} -> named_struct('key', {key}, 'value', {value}))"


def parse_schema_mappings(identifier_map: DataFrame) -> DataFrame:
    """Return one row per source schema with its ``tables`` as key-value structs, or null if the JSON is invalid.

    The structure is validated after duplicate keys are resolved. Each target field must be a string or null.
    """
    prefixed_json = (
        f"regexp_replace(mapping_json, {JSON_STRING_PATTERN}, '\"{STRING_PREFIX}$1\"')"
    )
    # The parser stops after the first value, so wrap the document in an array to reject trailing content.
    parsed_json = f"from_json('[' || {prefixed_json} || ']', {literal(f'array<{RAW_OBJECT_SCHEMA}>')}, {STRICT_JSON_OPTIONS}) AS found"
    table_entries = _deduplicated_entries("if(size(found) = 1, get(found, 0), NULL)")
    column_entries = _deduplicated_entries(_parse_json_object("t.value"))
    columns = _transform_entries(
        column_entries,
        "c",
        "substr(c.key, 2)",
        _parse_json_object("c.value", PREFIXED_TARGET_SCHEMA),
    )
    tables = _transform_entries(table_entries, "t", "substr(t.key, 2)", columns)

    has_valid_types = " AND ".join(
        f"startswith(c.value.{STRING_PREFIX}{name}, '{STRING_PREFIX}') IS NOT FALSE"
        for name in TARGET_FIELDS
    )
    has_valid_structure = f"forall(tables, t -> forall(t.value, c -> c.value IS NOT NULL AND {has_valid_types}))"
    target = f"struct({', '.join(f'substr(c.value.{STRING_PREFIX}{name}, 2) AS {name}' for name in TARGET_FIELDS)})"
    unprefixed_tables = _transform_entries(
        "tables", "t", "t.key", _transform_entries("t.value", "c", "c.key", target)
    )
    # Explode a single-element array so Spark doesn't re-parse the document for each downstream reference.
    return (
        identifier_map.selectExpr("src_schema", parsed_json)
        .selectExpr("src_schema", f"explode(array({tables})) AS tables")
        .selectExpr(
            "src_schema",
            f"if({has_valid_structure}, {unprefixed_tables}, NULL) AS tables",
        )
    )


def parse_table_mappings(identifier_map: DataFrame) -> DataFrame:
    """Return one row per source table with its ``columns`` and their sorted, distinct target tables."""
    target_tables = (
        f"transform(columns, it -> {qualified_name('it.value', TABLE_FIELDS)})"
    )
    return (
        parse_schema_mappings(identifier_map)
        .selectExpr("src_schema", "inline(tables) AS (src_table, columns)")
        .selectExpr(
            "*",
            f"sort_array(array_compact(array_distinct({target_tables}))) AS target_tables",
        )
    )


def parse_column_mappings(identifier_map: DataFrame) -> DataFrame:
    """Return one row per source column with its target fields (null if missing) and an ``is_complete`` flag."""
    fields = {name: f"nullif(target.{name}, '')" for name in TARGET_FIELDS}
    fields["is_complete"] = f"{qualified_name('target', TARGET_FIELDS)} IS NOT NULL"
    return (
        parse_table_mappings(identifier_map)
        .selectExpr(
            "src_schema", "src_table", "inline(columns) AS (src_column, target)"
        )
        .selectExpr("* EXCEPT (target)", *to_select_exprs(fields))
    )


def flatten_identifier_map(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the mapping as a flat table with one row per source column, and report schemas that fail to parse."""
    warehouse = warehouse or Warehouse.trial(spark)
    identifier_map = (
        Inputs(spark, source).checked("identifier_map").table("identifier_map")
    )
    invalid_schemas = (
        parse_schema_mappings(identifier_map)
        .filter("tables IS NULL")
        .select("src_schema")
    )
    column_map, _ = run_concurrently(
        spark,
        lambda: warehouse.save("column_map", parse_column_mappings(identifier_map)),
        lambda: warehouse.save("unreadable_schemas", invalid_schemas),
    )
    return column_map


def mapping_target_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Return source columns that map to the same target. Matching is case-insensitive, as in the target catalog."""
    target = f"lower(concat_ws('.', {', '.join(TARGET_FIELDS)})) AS target"
    source_keys = ["src_schema", "src_table", "src_column"]
    complete_mappings = parse_column_mappings(
        Inputs(spark, source).table("identifier_map")
    ).filter("is_complete")
    column_targets = complete_mappings.selectExpr(target, *source_keys)
    duplicate_targets = (
        column_targets.groupBy("target")
        .agg(*to_aliased_columns({"claimants": "count(*)"}))
        .filter("claimants > 1")
    )
    return salted_join(
        column_targets, duplicate_targets, ["target"], spread_by=source_keys
    )
