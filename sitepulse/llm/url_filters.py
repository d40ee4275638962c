"""URL filters: which pages may be fetched or kept, decided by pattern rules.

Every rule is a regular expression with literal words that each matching URL must
hold.  Rules are filed under the one of those words that is rarest among the URLs.
A URL looks up its own words and tries only the rules found there, so the cost of
a URL hardly grows with the length of the rule list.

Site rules name a host and a path prefix (``example.com/en/``) and fit the host with
all its subdomains; the longest fitting one decides.  Where none fits, pattern rules
decide, and a URL that no rule fits is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sitepulse.llm.tables import read_table

WORD = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path; ``words`` are whole lower-case words of every match."""

    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and a path prefix, written ``host/path``.

    The prefix may end within a word of the URL, so only words closed on both sides are required.
    """
    host, slash, path = site.partition("/")
    closed = re.sub(r"[A-Za-z0-9]+$", "", slash + path)
    return Rule(verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", _words(host + closed), site)


def pattern_rule(verdict: str, pattern: str, *words: str) -> Rule:
    """A rule for any URL that ``pattern`` is found in; each match must hold all ``words``."""
    return Rule(verdict, pattern, tuple(w.lower() for w in words))


def _words(text: str) -> tuple[str, ...]:
    return tuple(WORD.findall(text.lower()))


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Hosts of gambling, drug and advertising pages, and addresses that hold no prose.
PATTERN_RULES = (
    pattern_rule("block", r"^[^/]*\bcasino\b", "casino"),
    pattern_rule("block", r"^[^/]*\bbets\b", "bets"),
    pattern_rule("block", r"^[^/]*\bpills\b", "pills"),
    pattern_rule("block", r"^[^/]*\bads-track\b", "ads", "track"),
    pattern_rule("block", r"/wp-login\.php$", "wp", "login", "php"),
    pattern_rule("block", r"/cgi-bin/", "cgi", "bin"),
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def count_words(urls: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """How many of the URLs hold each word of the rules; at most one entry per rule word."""
    wanted = sorted({w for rule in rules for w in rule.words})
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)"), 1))
    held = F.array_intersect(words, F.array(*map(F.lit, wanted)).cast("array<string>"))
    counts = urls.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in wanted} | {row["word"]: row["count"] for row in counts}


class RuleIndex:
    """Rules by their rarest word; rules without words are tried on every URL."""

    def __init__(self, rules: tuple[Rule, ...], frequency: dict[str, int]) -> None:
        self.by_word: dict[str, list[tuple[re.Pattern, Rule]]] = {}
        for rule in rules:
            word = min(rule.words, key=lambda w: (frequency.get(w, 0), w), default="")
            self.by_word.setdefault(word, []).append((re.compile(rule.pattern), rule))

    def decide(self, host: str, path: str) -> tuple[str | None, str]:
        """The longest fitting site rule and its verdict; else the verdict of the pattern rules.

        Among pattern rules ``allow`` beats ``block``.
        """
        address, site, patterns = host + path, None, set()
        for word in {"", *WORD.findall(address.lower())}:
            for pattern, rule in self.by_word.get(word, ()):
                if (rule.site is None or site is None or len(rule.site) > len(site.site)) and pattern.search(address):
                    if rule.site is None:
                        patterns.add(rule.verdict)
                    else:
                        site = rule
        if site:
            return site.site, site.verdict
        return None, "block" if patterns == {"block"} else "allow"


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """Host, path, deciding site rule and verdict for every page.

    A null URL, or one without ``://``, has an empty host and path, fits no site rule
    and is allowed.  Repeated rows are judged each; other columns are ignored; an empty
    table gives an empty result.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    frequency = count_words(urls, rules)

    @pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(rules, frequency)
        for hosts, paths in batches:
            yield pd.DataFrame(map(index.decide, hosts, paths), columns=["rule", "verdict"])

    return urls.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.*")


def judge_pages(spark: SparkSession, path: str) -> DataFrame:
    """``judge_urls`` of the table ``pages``."""
    return judge_urls(read_table(spark, path, "pages"))


#: Host, path, rule and verdict where only site rules and the default apply.
SITE_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
fits AS (
  SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
         arg_max(verdict, length(rule_host || rule_path)) AS verdict
  FROM parts JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""
