"""Tests for URL filter rules. All URLs are synthetic."""

import random
import re

from jobtide.llm import url_filter
from jobtide.llm.url_filter import filter_urls
from jobtide.sources.tables import create_literal_df
from tests.compare import physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_nested_rule_verdicts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MIN_ROWS_PER_SLICE", 5)
    rng = random.Random(4)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(
                ["/", "/a", "/ab", "/\U0010ffff"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (random_host(3), random_path(2), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    addresses = [(random_host(4), random_path(3)) for _ in range(1500)]
    addresses += [("b.a", f"{random_path(2)}/{n}") for n in range(700)]

    def match_rule(host, path):
        matches = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[3:] if matches else (None, "review")

    urls_df = pages(spark, [f"https://{host}{path}" for host, path in addresses])
    verdicts_df = filter_urls(
        urls_df, create_literal_df(spark, rules, RULES_SCHEMA), default="review"
    )
    assert to_multiset(verdicts_df.drop("url")) == to_multiset(
        (*address, *match_rule(*address)) for address in addresses
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("Example.com", "/en/", "block"), ("example.com", "/en/", "allow")] * 2
    rules += [
        ("org", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    blocked = ("example.com/en/", "block")
    long_path = "/en/" + "x" * 500_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        *[
            (
                "HTTP://WWW.EXAMPLE.COM/en/A?u=x://y/#z",
                "www.example.com",
                "/en/A",
                *blocked,
            )
        ]
        * 2,
        ("http://example.com/EN/", "example.com", "/EN/", None, "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://É.org#/en/", "É.org", "", "org", "block"),
        (f"://example.com{long_path}", "example.com", long_path, *blocked),
    ]
    input_df = corpus.with_colliding_columns(
        pages(spark, [c[0] for c in cases]), "host", "rule", "verdict"
    )
    actual = filter_urls(
        input_df,
        corpus.with_colliding_columns(create_literal_df(spark, rules, RULES_SCHEMA)),
    ).collect()
    assert to_multiset(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in actual
    ) == to_multiset(cases)
    corpus.assert_colliding_columns_preserved(actual)


def test_empty_rules_allow_all_and_plans_are_jvm_only(spark, monkeypatch):
    captured_dfs = []
    original_materialize = url_filter.materialize
    monkeypatch.setattr(
        url_filter,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    page_df = pages(spark, ["http://a.b/c"])
    assert (
        filter_urls(page_df, create_literal_df(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )

    captured_dfs.append(
        filter_urls(
            page_df, create_literal_df(spark, [("b", "/", "block")], RULES_SCHEMA)
        )
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", "".join(map(physical_plan, captured_dfs))
    )
