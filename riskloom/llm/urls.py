"""Allow and block decisions for URLs from rules that are indexed by a literal token.

Every rule names the literal tokens that any URL it fits must hold. It is filed under the one
that is rarest among the URLs at hand. A URL looks up its own tokens, and only the rules
found there run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import ship_package

TOKEN = re.compile("[a-z0-9]+")
PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
JUDGED = "host string, path string, rule string, pattern string, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path run together; ``tokens`` are in all its matches.

    A rule with ``name`` is a listed site: the longest one that fits decides. Rules without a
    name judge what no listed site covers; of them, a blocking one prevails.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Rule for a host with all its subdomains, where the URL's path starts with ``path``."""
    whole = path if not path[-1].isalnum() else re.sub("[A-Za-z0-9]+$", "", path)  # the last token may go on
    return UrlRule(verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(TOKEN.findall(f"{host}{whole}".translate(LOWER))), host + path)


def word_rule(verdict: str, word: str) -> UrlRule:
    """Rule for URLs that hold ``word`` as a whole word of their host or path."""
    return UrlRule(verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, its A-Z lower-cased, and path; both empty without a ``://``."""
    found = PARTS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class RuleIndex:
    """Rules by their rarest token; ``frequency`` has the tokens' counts among the URLs."""

    def __init__(self, rules: Sequence[UrlRule], frequency: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always = []
        for rule in rules:
            entry = (rule, re.compile(rule.pattern))
            if rule.tokens:
                self.by_token[min(rule.tokens, key=lambda t: (frequency.get(t, 0), t))].append(entry)
            else:
                self.always.append(entry)

    def judge(self, url: str | None, default: str) -> tuple:
        host, path = split_url(url)
        target = host + path
        rules = [e for t in set(TOKEN.findall(target.translate(LOWER))) for e in self.by_token.get(t, ())]
        fits = [rule for rule, pattern in [*rules, *self.always] if pattern.search(target)]
        site = max((r for r in fits if r.name), key=lambda r: (len(r.name), r.name), default=None)
        if site:
            return host, path, site.name, None, site.verdict
        other = min((r for r in fits if not r.name), key=lambda r: (r.verdict != "block", r.pattern), default=None)
        return host, path, None, other and other.pattern, other.verdict if other else default


def token_frequency(pages: DataFrame, tokens: Sequence[str], url: str = "url") -> dict[str, int]:
    """How many URLs hold each of the rules' ``tokens``; the result is as long as that list."""
    @F.pandas_udf("array<string>")
    def held(urls: pd.Series) -> pd.Series:
        return urls.map(lambda u: sorted(wanted.intersection(TOKEN.findall("".join(split_url(u)).translate(LOWER)))))

    wanted = frozenset(tokens)
    counts = pages.select(F.explode(held(F.col(url))).alias("token")).groupBy("token").count()
    return Counter({r["token"]: r["count"] for r in counts.collect()})


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``judged`` (host, path, rule, pattern, verdict) to every row of ``pages``.

    ``rule`` is the deciding listed site, ``pattern`` the deciding rule without a name; both
    are null where ``default`` holds. A null URL, or one without ``://``, has an empty host and
    path. Rows are judged one by one, so repeated rows and an empty input need no special care;
    an input column named ``judged`` is replaced.
    """
    ship_package(pages.sparkSession)
    index = RuleIndex(rules, token_frequency(pages, sorted({t for r in rules for t in r.tokens}), url))

    @F.pandas_udf(JUDGED)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([index.judge(u, default) for u in urls],
                               columns=["host", "path", "rule", "pattern", "verdict"], dtype=object)

    return pages.withColumn("judged", judged(F.col(url)))
