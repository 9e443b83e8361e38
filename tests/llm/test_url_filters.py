"""Test URL filtering against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re
import time

import pytest

from salesrefine.llm.queries import SITE_RULES, url_verdicts
from salesrefine.llm.url_filters import (
    filter_allowed_pages,
    index_rules,
    evaluate_urls,
    build_rule_table,
)
from tests.llm.support import ascii_lowercase
from tests.support import values

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http:///en/",
    "http://com/",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a",
    "http://www.example.com/EN/",
    "http://notexample.com/en/",
    "http://awww.example.com/en/",
    "http://example.com:80/en/",
    "http://a.net/es/#x://b.com/",
    "http://a.org/?u=http://b.net/es/",
    "http://a.org/b.net/es/",
    "http://É.a\n.net/fr/\nb",
    "http://a.net/fr",
    "http://a.net/es/" + "long/" * 20_000,
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def plain_site_rule(url):
    _, separator, remainder = (url or "").partition("://")
    host = re.split("[/?#]", remainder)[0]
    host, path = ascii_lowercase(host), re.split("[?#]", remainder[len(host) :])[0]
    rule_parts = {
        rule: re.fullmatch("([^/]*)(.*)", rule).groups()
        for rule in SITE_RULES
        if separator
    }
    matches = [
        rule
        for rule, (site, prefix) in rule_parts.items()
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return host, path, max(matches, key=len, default=None)


def test_longest_matching_site_rule_takes_precedence(shuffling_spark, small, tmp_path):
    urls = EDGE_CASE_URLS + values(
        shuffling_spark.read.parquet(f"{small}/pages.parquet"), "url"
    )
    pages(shuffling_spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    rows = url_verdicts(shuffling_spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in rows] == list(
        map(plain_site_rule, urls)
    )
    assert all(
        row.verdict == SITE_RULES.get(row.rule, "allow" if row.host else "block")
        for row in rows
    )


def test_patterns_support_anchors_separators_and_wildcards(spark):
    patterns = {
        "^casino^": "block",
        "||ads.": "block",
        "/a*z/": "block",
        ".exe|": "block",
        "spam": "block",
    }
    patterns |= {"^casino-royale^": "allow", "?q=(1+1)": "block"}
    expected = {
        "http://casino.org/": ("^casino^", "block"),
        "http://a.org/best-CASINO": ("^casino^", "block"),
        "http://a.org/casinos": (None, "allow"),
        "http://a.org/casino-royale/": ("^casino-royale^", "allow"),
        "http://x.ads.a.org/": ("||ads.", "block"),
        "http://roads.a.org/x.ads.": (None, "allow"),
        "http://a.org/abc/xyz/": ("/a*z/", "block"),
        "http://a.org/setup.exe#top": (".exe|", "block"),
        "http://a.org/setup.exe.html": (None, "allow"),
        "http://antispammer.org": ("spam", "block"),
        "http://a.org/?q=(1+1)": ("?q=(1+1)", "block"),
        "http://casino.trusted.org/": ("^casino^", "allow"),
    }
    rules_df = build_rule_table(spark, {"Trusted.org": "allow"}, patterns)
    rows = evaluate_urls(pages(spark, expected), rules_df).orderBy("page_id").collect()
    assert dict(zip(expected, ((row.pattern, row.verdict) for row in rows))) == expected


def reference_url_match(pattern, address):
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(
        wildcard_regexes.get(char) or re.escape(char) for char in pattern.strip("|")
    )
    return re.search(
        r"\A(?:[^/?]*\.)?" * pattern.startswith("||")
        + body
        + r"\Z" * pattern.endswith("|"),
        address,
    )


def test_indexed_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(2, max_length)))

    patterns = {
        rng.choice(["", "||"]) + random_string("aabb./*^", 7) + rng.choice(["", "|"])
        for _ in range(150)
    }
    addresses = [random_string("aabb./", 12) for _ in range(400)]
    rules_df = build_rule_table(spark, patterns=dict.fromkeys(patterns, "block"))
    result_df = evaluate_urls(
        pages(spark, [f"http://{address}" for address in addresses]), rules_df
    ).orderBy("page_id")
    for row, address in zip(result_df.collect(), addresses, strict=True):
        matches = [
            (len(pattern), pattern)
            for pattern in patterns
            if reference_url_match(pattern, address)
        ]
        assert row.pattern == max(matches, default=(0, None))[1]


def test_wildcards_do_not_backtrack_on_a_long_url(spark):
    pages_df = pages(
        spark, ["http://a.org" + "/x" * 50_000 + suffix for suffix in ("", "/z")]
    )
    start_time = time.monotonic()
    result_df = evaluate_urls(
        pages_df, build_rule_table(spark, patterns={"/x/*/x/*/x/*z": "block"})
    )
    assert values(result_df, "page_id", "verdict") == [(0, "allow"), (1, "block")]
    assert time.monotonic() - start_time < 60


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = [
        *(f"http://www.shop.com/cart/{i}" for i in range(5)),
        "http://rare.shop.com/",
    ]
    rules_df = build_rule_table(
        spark,
        {"rare.shop.com/unfinish": "block"},
        {"/cart/*unseen/4^": "block", "loose": "block"},
    )
    index = dict(values(index_rules(rules_df, pages(spark, urls)), "rule", "token"))
    assert index == {
        "rare.shop.com/unfinish": "rare",
        "/cart/*unseen/4^": "4",
        "loose": "",
    }


def test_large_rule_set_avoids_common_tokens_and_blocks_on_ties(shuffling_spark):
    rows = [("site", f"host{i}.org/", "block") for i in range(3_000)]
    rows += [
        ("site", "host7.org/", "allow"),
        ("site", None, "block"),
        ("pattern", "", "block"),
        ("pattern", "o", None),
    ]
    rules_df = shuffling_spark.createDataFrame(
        rows, "kind string, rule string, action string"
    )
    pages_df = pages(
        shuffling_spark,
        ["http://host7.org/", "http://www.host2999.org/a", "http://host3000.org/"],
    )
    assert values(evaluate_urls(pages_df, rules_df), "page_id", "verdict") == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]
    assert "org" not in values(index_rules(rules_df, pages_df), "token")


@pytest.mark.parametrize("patterns", [{}, {"^bad^": "block"}])
def test_filtering_preserves_duplicates_and_extra_columns(spark, patterns):
    rows = [(1, "http://a.org/", "x", "y")] * 2 + [
        (None, "http://bad.org/", None, None),
        (2, None, "x", "y"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, verdict string, row string"
    )
    rules_df = build_rule_table(spark, patterns=patterns)
    assert (
        values(filter_allowed_pages(pages_df, rules_df), *pages_df.columns)
        == rows[: 2 if patterns else 3]
    )
    assert evaluate_urls(pages_df.limit(0), rules_df).isEmpty()
