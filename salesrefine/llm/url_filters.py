"""Filter URLs against an arbitrarily large set of allow and block rules, using only built-in Spark functions.

Each rule is indexed by its literal token that occurs in the fewest URLs. URL tokens are joined to this index to
find candidate rules, and regular expressions are evaluated only for those candidates.

Rules are a DataFrame of ``(kind, rule, action)``, where the action is ``allow`` or ``block``:

- A ``site`` rule is a host and a path prefix, such as ``example.com/en/``. It matches URLs on that host or its
  subdomains whose path starts with the prefix. Only the host is case-insensitive.
- A ``pattern`` rule uses Adblock-style syntax and is matched case-insensitively against the host, path and query.
  ``*`` matches any text and ``^`` matches a token boundary. A leading ``||`` anchors to the start of the host or
  one of its labels, and a trailing ``|`` anchors to the end.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.operators.joins import join_dimension
from salesrefine.session import materialize

SITE, PATTERN = "site", "pattern"
ALLOW, BLOCK = "allow", "block"
# Gambling, pharma spam, adult content, advertising, pages that require a session, and non-text files.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^betting^ ^free-bets^
    ^cheap-pills^ ^viagra^ ^cialis^
    ^porn^ ^xxx^ ^escorts^
    ||ads^ ||adserver^ ||tracker^ /ads/ /banners/ /click?*url=
    /login^ /logout^ /signin^ /cart^ /checkout^ /wp-admin/ ^sessionid= ^replytocom=
    .exe| .zip| .jpg| .png| .gif| .mp4| .css| .js|
""".split()
DEFAULT_PATTERNS = dict.fromkeys(BLOCKED_PATTERNS, BLOCK)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAIN_PREFIX_PATTERN = r"(?:[^/?]*?\.)??"
# Added to every URL's tokens. Rules with no complete literal token are indexed by it and checked against all URLs.
_WILDCARD_TOKEN = ""


def build_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str] | None = None,
    patterns: Mapping[str, str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Build a small rules DataFrame from rule-to-action mappings. Read large rule sets from a table instead."""
    rows = [
        (kind, *entry)
        for kind, rules in ((SITE, sites or {}), (PATTERN, patterns))
        for entry in rules.items()
    ]
    rules_array = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    entries = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("entry")
    )
    return entries.select(
        *(
            F.col("entry")[i].alias(name)
            for i, name in enumerate(("kind", "rule", "action"))
        )
    )


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its ASCII-lowercased host, path and query (including ``?``). All are empty without ``://``."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _lowercase_ascii(host), path, query


def _escape_regex(text: Column, but: str = "") -> Column:
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{but}]]", r"\\$0")


def _pattern_to_regex(rule: Column) -> Column:
    """Convert a pattern rule to a regex, using atomic groups between wildcards to limit backtracking on long URLs."""
    body = _escape_regex(F.regexp_replace(rule, r"\A\|\||\|\z", ""), but="*^")
    body = F.regexp_replace(body, r"\^", r"(?:\\A|[^a-z0-9]|\\z)")
    prefix = F.when(rule.startswith("||"), _SUBDOMAIN_PREFIX_PATTERN).otherwise(".*?")
    suffix = F.when(rule.endswith("|"), r"\z")
    return F.concat_ws(
        "",
        F.lit(r"(?is)\A(?>"),
        prefix,
        F.regexp_replace(body, r"\*+", ")(?>.*?"),
        suffix,
        F.lit(")"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and the ``tokens`` that any matching URL must contain."""
    rule = F.col("rule")
    is_site = F.col("kind") == SITE
    host = _lowercase_ascii(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    site_regex = F.concat(
        F.lit(rf"\A{_SUBDOMAIN_PREFIX_PATTERN}"),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )

    # Skip tokens next to a wildcard or an unanchored end of the pattern: they may be part of a longer URL token.
    rule_text = F.when(is_site, F.concat(F.lit("."), host, F.lit("/"), path)).otherwise(
        rule
    )
    tokens = F.regexp_extract_all(
        _lowercase_ascii(rule_text), F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    )
    valid_rules = rules.filter(
        F.col("kind").isin(SITE, PATTERN)
        & F.col("action").isin(ALLOW, BLOCK)
        & (rule != "")
    )
    regex = (
        F.when(is_site, site_regex).otherwise(_pattern_to_regex(rule)).alias("regex")
    )
    return valid_rules.select(
        "kind",
        "rule",
        "action",
        regex,
        F.array_append(tokens, _WILDCARD_TOKEN).alias("tokens"),
    )


def _tokenize_urls(pages: DataFrame) -> DataFrame:
    """Return ``(url, address, token)`` for each distinct token of each URL. Rules are matched against ``address``."""
    url = F.col("url").cast("string")
    addresses = pages.filter(url.contains("://")).select(
        url.alias("url"), F.concat(*split_url(url)).alias("address")
    )
    tokens = F.array_append(
        F.split(_lowercase_ascii(F.col("address")), "[^a-z0-9]+"), _WILDCARD_TOKEN
    )
    return addresses.withColumn("token", F.explode(F.array_distinct(tokens)))


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each rule by its rarest token among the URLs in ``pages``, as ``(kind, rule, action, regex, token)``."""
    rule_tokens = _compile_rules(rules).withColumn("token", F.explode("tokens"))
    frequencies = (
        _tokenize_urls(pages)
        .join(rule_tokens.select("token").distinct(), "token")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    rule_token_counts = rule_tokens.join(frequencies, "token", "left")
    return rule_token_counts.groupBy("kind", "rule", "action", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _evaluate_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    candidates = join_dimension(
        _tokenize_urls(pages),
        materialize(index_rules(rules, pages)),
        "token",
        spread_by=["url"],
    )
    priority = F.struct(F.length("rule").alias("length"), "action", "rule")
    best_rule_aggs = (
        F.max(F.when(F.col("kind") == kind, priority)).alias(kind)
        for kind in (SITE, PATTERN)
    )
    matches = materialize(
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("url")
        .agg(*best_rule_aggs)
    )

    rows = pages.select(
        F.struct("*").alias("row"), F.col("url").cast("string").alias("url")
    )
    host, path, _ = split_url(F.col("url"))
    return join_dimension(rows, matches, "url", spread_by=["row.page_id"]).select(
        "row",
        host.alias("host"),
        path.alias("path"),
        F.col("site.rule").alias("rule"),
        F.coalesce(
            "site.action", "pattern.action", F.when(host == "", BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        F.col("pattern.rule").alias("pattern"),
    )


def evaluate_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, pattern)`` per row. ``pages`` must have ``page_id`` and ``url``.

    ``rule`` and ``pattern`` are the longest matching site and pattern rules, or null; block rules win ties.
    The site rule's action takes precedence over the pattern's. If neither matches, the URL is allowed unless
    it is null or has no host. Duplicate rows get the same verdict. Extra columns are ignored, as are rules
    that are empty or have an unknown kind or action.
    """
    verdicts = _evaluate_url_rules(pages.select("page_id", "url"), rules)
    return verdicts.select("row.page_id", *verdicts.columns[1:])


def filter_allowed_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, preserving all input columns."""
    return (
        _evaluate_url_rules(pages, rules)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )
