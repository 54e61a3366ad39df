"""Match URLs against large sets of wildcard allow/block rules using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.expressions import Sql, literal
from tallybook.llm.documents import broadcast_if_small, lower_ascii, with_lookup_columns
from tallybook.session import ScratchSpace, store_result

URL_PARTS_PATTERN = "r'://([^/?#]*)([^?#]*)'"
TOKEN_PATTERN = "r'[0-9A-Za-z]+'"

# A token adjacent to a wildcard may match only part of a URL token, so it can't be used as a join key.
WHOLE_TOKEN_PATTERN = "r'(?<![0-9A-Za-z*])[0-9A-Za-z]+(?![0-9A-Za-z*])'"

# Added to every URL's tokens. Rules with no complete token are indexed under it.
WILDCARD_TOKEN = "''"


class UrlRule(NamedTuple):
    """A rule matching ``host`` and its subdomains when the path starts with ``path``. Both support ``*`` wildcards."""

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list. Prefer reading long lists from files."""
    rule_structs = ", ".join(
        f"struct({', '.join(map(literal, rule))})" for rule in rules
    )
    array_type = (
        "array<struct<verdict: string, host: string, path: string, priority: int>>"
    )
    return spark.sql(f"SELECT inline(CAST(array({rule_structs}) AS {array_type}))")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` with its ``priority``, and the ``verdict``.

    ``rules`` has the columns of ``UrlRule``. Matches are ranked by highest priority, then longest rule, then the
    verdict that sorts last (block over allow). If no rule matches, the rule is null and the verdict is ``default``.
    Rules with a null verdict or host are ignored; a null path is treated as empty and a null priority as 0.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved.

    Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined to this inverted
    index by token and only the candidate regexes are evaluated, so cost is largely independent of the number of rules.
    """
    address_expr = f"concat({_extract_host('url')}, {_path('url')})"
    with ScratchSpace(pages.sparkSession) as scratch:
        addresses = scratch.store(
            pages.selectExpr(f"{address_expr} AS address").distinct()
        )
        tokens_expr = f"array_append(array_distinct(regexp_extract_all(address, {TOKEN_PATTERN}, 0)), {WILDCARD_TOKEN})"
        tokens = addresses.selectExpr("address", f"explode({tokens_expr}) AS token")
        rule_index = scratch.store(index_rules(rules, tokens))
        # Unlike RLIKE, regexp_instr caches its compiled pattern between consecutive rows.
        matches = tokens.join(broadcast_if_small(rule_index), "token").filter(
            "regexp_instr(address, regex) > 0"
        )
        best_match_expr = F.expr(
            "max(struct(priority, length(rule), verdict, rule)) AS best"
        )
        best_matches = store_result(matches.groupBy("address").agg(best_match_expr))
    output_columns = {
        "host": _extract_host("row.url"),
        "path": _path("row.url"),
        "rule": "best.rule",
        "verdict": f"coalesce(best.verdict, {literal(default)})",
        "priority": "best.priority",
    }
    return with_lookup_columns(pages, address_expr, best_matches, output_columns)


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its host and path ``regex`` and its least frequent ``token`` in ``tokens``."""
    valid_rules = rules.filter("verdict IS NOT NULL AND host IS NOT NULL").selectExpr(
        "verdict",
        f"{lower_ascii('host')} AS host",
        "coalesce(path, '') AS path",
        "coalesce(priority, 0) AS priority",
    )
    host_regex = _wildcard_to_regex("host", "[^/]*")
    path_regex = _wildcard_to_regex("path", ".*")
    tokens_expr = (
        f"regexp_extract_all(concat(host, '/', path, '*'), {WHOLE_TOKEN_PATTERN}, 0)"
    )
    rule_tokens = valid_rules.selectExpr(
        "concat(host, path) AS rule",
        "verdict",
        "priority",
        rf"concat(r'(?s)\A(?:[^/]*\.)?', {host_regex}, r'(?![^/])', {path_regex}) AS regex",
        f"explode_outer({tokens_expr}) AS token",
    )
    rule_tokens = rule_tokens.withColumn(
        "token", F.expr(f"coalesce(token, {WILDCARD_TOKEN})")
    )
    rule_token_counts = rule_tokens.join(
        tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token_expr = F.expr(
        "min(struct(coalesce(count, 0), -length(token), token)).token AS token"
    )
    return rule_token_counts.groupBy("rule", "verdict", "priority", "regex").agg(
        rarest_token_expr
    )


def _extract_host(url: Sql) -> Sql:
    return lower_ascii(f"regexp_extract(coalesce({url}, ''), {URL_PARTS_PATTERN}, 1)")


def _path(url: Sql) -> Sql:
    return f"regexp_extract(coalesce({url}, ''), {URL_PARTS_PATTERN}, 2)"


def _wildcard_to_regex(pattern: Sql, wildcard_regex: str) -> Sql:
    return rf"replace(regexp_replace({pattern}, r'[\p{{Punct}}&&[^*]]', r'\\$0'), '*', {literal(wildcard_regex)})"
