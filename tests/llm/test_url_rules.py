"""Tests for URL rule matching. All hostnames are synthetic."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from tallybook.llm import sql
from tallybook.llm.queries import SITE_RULES, url_verdicts
from tallybook.llm.url_rules import (
    UrlRule,
    index_rules,
    apply_url_rules,
    build_rule_table,
)
from tests.llm.corpus import (
    assert_matches_sql,
    assert_passed_through,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_data_path


def pages(spark, urls: list[str | None]):
    return table(spark, [(None, url) for url in urls]).selectExpr("text AS url")


def test_site_rules_return_expected_verdicts_on_edge_cases(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?x",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#/es/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/#/es/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        ("a://É\n.NET/es/b://c", "É\n.net", "/es/b://c", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(pages(spark, [row[0] for row in expected]))
    invalid_rules = [UrlRule(None, "org"), UrlRule("block", None)]
    verdicts_df = apply_url_rules(
        urls_df, build_rule_table(spark, [*SITE_RULES, *SITE_RULES, *invalid_rules])
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_passed_through(collect_records(verdicts_df), "path")


def test_wildcard_rules_match_brute_force(spark):
    rng = random.Random(13)

    def random_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "ad", "ads", ".", ".", "-"]
    path_parts = ["a", "B", "/", "+", "(", "\\", "$", "."]
    urls = {
        (random_string(host_parts, 6), "/" + random_string(path_parts, 4))
        for _ in range(1500)
    }
    rules = {
        UrlRule(
            rng.choice(["allow", "block"]),
            random_string([*host_parts, "*"], 3),
            "/" + random_string([*path_parts, "*"], 2),
            i % 2,
        )
        for i in range(300)
    }

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            r
            for r in rules
            if fnmatchcase(f".{host}", f"*.{r.host}")
            and fnmatchcase(path, f"{r.path}*")
        ]
        ranked = [
            (r.priority, len(r.host + r.path), r.verdict, r.host + r.path)
            for r in matches
        ]
        return max(ranked)[2:] if ranked else ("unknown", None)

    verdicts_df = apply_url_rules(
        pages(spark, [f"x://{h}{p}" for h, p in urls]),
        build_rule_table(spark, rules),
        "unknown",
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "verdict", "rule"),
        [(*url, *find_best_match(*url)) for url in urls],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("com",)] * 5 + [("en",)] * 3 + [("shop",)] + [("",)] * 9, "token string"
    )
    rules = [
        UrlRule("block", "shop.com", "/en/"),
        UrlRule("block", "*shop.com", "/en/cart"),
        UrlRule("block", "*ad*"),
    ]
    expected = [("shop.com/en/", "shop"), ("*shop.com/en/cart", "en"), ("*ad*", "")]
    assert_same_rows(
        index_rules(build_rule_table(spark, rules), tokens_df).select("rule", "token"),
        expected,
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, []), build_rule_table(spark, SITE_RULES)).count()
        == 0
    )
    assert (
        apply_url_rules(pages(spark, ["http://a.com/"]), build_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_query_matches_reference_sql(spark):
    source = sample_data_path("sf0.1")
    assert_matches_sql(url_verdicts(spark, source), source, sql.URL_VERDICTS)
