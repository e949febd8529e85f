"""URL filtering with pattern rules that are indexed by their rarest literal token.

Each rule names literal tokens that every URL it fits must contain. The rule is
filed under the one that fewest URLs have. A URL's own tokens then fetch the few
rules worth trying, and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import lower_ascii, read_corpus


class UrlRule(NamedTuple):
    """A verdict for URLs whose host and path match ``pattern``; ``tokens`` are words of every match, whole or up to a digit."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(site: str, verdict: str) -> UrlRule:
    """Rule for a host with its subdomains and a path prefix, written like ``example.com/en/``."""
    host, slash, path = site.partition("/")
    words = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?![A-Za-z0-9]|$)", path.lower())
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?\Q{host}{slash}{path}\E", tuple(words))


#: Sites with a fixed verdict; the longest one that fits decides.
SITES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
]
#: Host and path words of link farms, gambling, adult and piracy sites, for URLs that no site rule covers.
PATTERNS = [
    UrlRule(f"{word} site", "block", rf"(?i)(?:^|[./_-]){word}(?:$|[./_0-9-])", (word,))
    for word in ("spam", "casino", "poker", "betting", "porn", "xxx", "viagra", "warez", "torrent")
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, parts, group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def url_tokens(target: Column) -> Column:
    """Distinct runs of ASCII letters and digits in lower case, and the letters that such a run begins with."""
    lower = F.lower(target)
    letters = F.regexp_extract_all(lower, F.lit("(?<![a-z0-9])[a-z]+(?=[0-9])"), F.lit(0))
    return F.array_distinct(F.concat(F.split(lower, "[^a-z0-9]+"), letters))


def index_rules(targets: DataFrame, rules: list[UrlRule]) -> dict[str, list[int]]:
    """Rule numbers by the rule's token that fewest of all ``target`` values contain."""
    known = sorted({token for rule in rules for token in rule.tokens})
    seen = targets.select(F.explode(F.array_intersect(url_tokens(F.col("target")), F.lit(known))).alias("token"))
    counts = {r.token: r["count"] for r in seen.groupBy("token").count().collect()}
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), []).append(number)
    return index


def filter_urls(pages: DataFrame, sites: list[UrlRule] = SITES, patterns: list[UrlRule] = PATTERNS) -> DataFrame:
    """Each page's host, path, deciding site rule, deciding pattern and verdict.

    The longest fitting site decides; without one, the first fitting pattern;
    without either the page is allowed. Takes ``page_id`` and ``url``, returns a
    row for every row, null and malformed URLs with empty host and path.
    """
    rules = sorted(sites, key=lambda r: -len(r.name)) + patterns
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    targets = parts.withColumn("target", F.concat("host", "path"))
    index = index_rules(targets, rules)

    filed = F.create_map(*[x for token, numbers in index.items() for x in (F.lit(token), F.lit(numbers))])
    worth = F.flatten(F.transform(F.filter(url_tokens(F.col("target")), lambda t: t.isin(*index)), lambda t: filed[t]))
    texts = F.lit([r.pattern for r in rules])
    fits = F.filter(worth, lambda n: F.regexp_like(F.col("target"), F.get(texts, n)))
    judged = targets.withColumn("first", F.array_min(fits))
    of = lambda values: F.get(F.lit(values), F.col("first"))
    is_site = F.col("first") < len(sites)
    return judged.select(
        "page_id", "host", "path",
        F.when(is_site, of([r.name for r in rules])).alias("rule"),
        F.coalesce(of([r.verdict for r in rules]), F.lit("allow")).alias("verdict"),
        F.when(~is_site, of([r.name for r in rules])).alias("pattern"),
    )


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every crawled page's URL."""
    return filter_urls(read_corpus(spark, tables_dir, "pages"))
