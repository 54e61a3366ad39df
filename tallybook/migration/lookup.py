"""Bulk resolution of the legacy identifiers referenced in analysts' files."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.classify import rules
from tallybook.functions.expressions import to_select_exprs, to_aliased_columns
from tallybook.migration.mapping import (
    TARGET_FIELDS,
    qualified_name,
    parse_column_mappings,
    parse_table_mappings,
)
from tallybook.sources.inputs import Inputs
from tallybook.sources.warehouse import Warehouse

SOURCES = ("identifier_requests", "identifier_map")
TABLE_KEY = ["src_schema", "src_table"]
COLUMN_KEY = [*TABLE_KEY, "src_column"]


class LookupStatus(Enum):
    """The outcome of a lookup. If several failures apply, the first takes precedence."""

    RESOLVED = 0
    MALFORMED = 1
    UNKNOWN_SCHEMA = 2
    UNKNOWN_TABLE = 3
    UNKNOWN_COLUMN = 4
    INCOMPLETE_COLUMN = 5
    UNMAPPED_TABLE = 6


IS_RESOLVED = f"status_code = {LookupStatus.RESOLVED.value}"
IS_MALFORMED = f"status_code = {LookupStatus.MALFORMED.value}"
IS_MISSING = f"NOT ({IS_RESOLVED} OR {IS_MALFORMED})"
STATUS_REASON = rules(
    {f"status_code = {status.value}": status.name.lower() for status in LookupStatus}
)

# Substituted in converted files for identifiers that have no mapping yet.
PLACEHOLDER = "'[' || upper(replace(dotted_name, '.', '_')) || '_PLACEHOLDER]'"


def parse_names(identifiers: DataFrame) -> DataFrame:
    """Split ``dotted_name`` into ``src_schema``, ``src_table`` and ``src_column`` (null for table identifiers).

    All three are null unless the identifier has two or three parts.
    """
    schema, table, column = [
        f"if(size(pieces) IN (2, 3), get(pieces, {position}), NULL)"
        for position in range(3)
    ]
    parts = {
        "src_schema": schema,
        "src_table": table,
        "src_column": f"nullif({column}, '')",
    }
    split_df = identifiers.selectExpr("*", r"split(dotted_name, r'\.') AS pieces")
    return split_df.selectExpr("* EXCEPT (pieces)", *to_select_exprs(parts))


def resolve_identifiers(identifiers: DataFrame, identifier_map: DataFrame) -> DataFrame:
    """Look up each ``dotted_name`` and add its ``status_code`` and ``targets``, an array of target identifiers.

    A column has one target; a table has one per target table its columns map to. ``targets`` is null on failure.
    """
    schemas = identifier_map.selectExpr("src_schema", "true AS has_schema")
    tables = parse_table_mappings(identifier_map).selectExpr(
        *TABLE_KEY, "target_tables"
    )
    target_column_expr = f"concat_ws('.', {', '.join(TARGET_FIELDS)}) AS target_column"
    columns = parse_column_mappings(identifier_map).selectExpr(
        *COLUMN_KEY, "is_complete", target_column_expr
    )
    failure_rules = {
        "src_schema IS NULL": LookupStatus.MALFORMED,
        "has_schema IS NULL": LookupStatus.UNKNOWN_SCHEMA,
        "target_tables IS NULL": LookupStatus.UNKNOWN_TABLE,
        "src_column IS NOT NULL AND is_complete IS NULL": LookupStatus.UNKNOWN_COLUMN,
        "NOT is_complete": LookupStatus.INCOMPLETE_COLUMN,
        "size(target_tables) = 0": LookupStatus.UNMAPPED_TABLE,
    }
    status_expr = rules(
        {condition: status.value for condition, status in failure_rules.items()},
        LookupStatus.RESOLVED.value,
    )
    targets_expr = "if(src_column IS NULL, target_tables, array(target_column))"
    return (
        parse_names(identifiers)
        .join(schemas, "src_schema", "left")
        .join(tables, TABLE_KEY, "left")
        .join(columns, COLUMN_KEY, "left")
        .selectExpr("*", f"{status_expr} AS status_code")
        .selectExpr(
            *identifiers.columns,
            "status_code",
            f"if({IS_RESOLVED}, {targets_expr}, NULL) AS targets",
        )
    )


def identifier_lookup(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return one row per request and target. Failed requests are included and also saved to a report."""
    warehouse = warehouse or Warehouse.trial(spark)
    results_df = resolve_identifiers(
        *map(Inputs(spark, source).checked(*SOURCES).table, SOURCES)
    )
    exploded_df = results_df.selectExpr(
        "* EXCEPT (targets)", "explode_outer(targets) AS target"
    )
    saved_df = warehouse.save("resolved_names", exploded_df)
    failures = saved_df.filter(f"NOT {IS_RESOLVED}").selectExpr(
        "* EXCEPT (target)", f"{STATUS_REASON} AS reason"
    )
    warehouse.save("failed_requests", failures)
    return saved_df.selectExpr("request_id", "target", "dotted_name", "status_code")


def table_mapping_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the target tables, column mapping coverage and request count for each legacy table."""
    requests, identifier_map = map(Inputs(spark, source).table, SOURCES)
    request_counts = parse_names(requests).groupBy(*TABLE_KEY).count()
    metrics = {
        "column_count": "bigint(size(columns))",
        "complete_columns": f"bigint(size(filter(columns, it -> {qualified_name('it.value', TARGET_FIELDS)} IS NOT NULL)))",
        "target_tables": "nullif(array_join(target_tables, ','), '')",
        "requests": "coalesce(count, 0)",
    }
    return (
        parse_table_mappings(identifier_map)
        .join(request_counts, TABLE_KEY, "left")
        .selectExpr(*TABLE_KEY, *to_select_exprs(metrics))
    )


def _count_requests_by_file_and_name(requests: DataFrame) -> DataFrame:
    return requests.groupBy("file_name", "dotted_name").agg(
        *to_aliased_columns({"requests": "count(*)"})
    )


def missing_mapping_placeholders(spark: SparkSession, source: str) -> DataFrame:
    """Return each unmapped identifier with its placeholder, request count and file count."""
    requests, identifier_map = map(Inputs(spark, source).table, SOURCES)
    agg_exprs = {"requests": "sum(requests)", "files": "count(*)"}
    results_df = resolve_identifiers(
        _count_requests_by_file_and_name(requests)
        .groupBy("dotted_name")
        .agg(*to_aliased_columns(agg_exprs)),
        identifier_map,
    )
    return results_df.filter(IS_MISSING).selectExpr(
        "dotted_name", f"{PLACEHOLDER} AS placeholder", *agg_exprs
    )


def mapping_log_by_file(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each file's identifiers with their targets or placeholders, and return migration readiness per file."""
    requests, identifier_map = map(
        Inputs(spark, source).checked(*SOURCES).table, SOURCES
    )
    log_columns = {
        "reason": STATUS_REASON,
        "placeholder": f"if({IS_MISSING}, {PLACEHOLDER}, NULL)",
    }
    log_df = resolve_identifiers(
        _count_requests_by_file_and_name(requests), identifier_map
    ).selectExpr("*", *to_select_exprs(log_columns))
    agg_exprs = {
        "requests": "sum(requests)",
        "confirmed_names": f"count_if({IS_RESOLVED})",
        "missing_names": f"count_if({IS_MISSING})",
        "malformed_requests": f"sum(if({IS_MALFORMED}, requests, 0))",
        "is_ready": f"every({IS_RESOLVED})",
    }
    return (
        (warehouse or Warehouse.trial(spark))
        .save("mapping_log", log_df)
        .groupBy("file_name")
        .agg(*to_aliased_columns(agg_exprs))
    )
