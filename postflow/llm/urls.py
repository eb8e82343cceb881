"""URL filter: host and path rules first, then a weighted vocabulary of URL terms.

An Aho-Corasick automaton finds all terms of a URL in one pass. A term counts
only where it stands between characters that are neither letters nor digits.
One strict term, or several different soft terms, reject the URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import table

STRICT_TERMS = ("adult", "casino", "escort", "malware", "phishing", "porn", "warez", "xxx")
SOFT_TERMS = ("bet", "bets", "bonus", "cheap", "deals", "farm", "free", "jackpot", "loan", "pills", "prize", "spam", "win")
LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    """A verdict for ``host`` with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


DEFAULT_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
                 Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host, rest = (rest[:min(ends)], rest[min(ends):]) if ends else (rest, "")
    return host.translate(LOWER), rest.partition("#")[0].partition("?")[0]


def longest_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits; ``rules`` are keyed by their host."""
    fits, suffix = [], host
    while suffix:
        fits += [r for r in rules.get(suffix, ()) if path.startswith(r.path)]
        suffix = suffix.partition(".")[2]
    return max(fits, key=lambda r: len(r.host) + len(r.path), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES, strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, soft_needed: int = 2) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_hits, soft_hits`` of every page.

    A null URL, or one without ``://``, has an empty host and path and no
    rule; its text is still searched for terms. Repeated pages give repeated rows.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    weights = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, soft_needed)}

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        terms.make_automaton()

        def one(url: str | None) -> tuple:
            host, path = split_url(url)
            low, found = (url or "").translate(LOWER), set()
            for end, term in terms.iter(low):
                start = end + 1 - len(term)
                if not low[max(start - 1, 0):start].isalnum() and not low[end + 1:end + 2].isalnum():
                    found.add(term)
            rule = longest_rule(host, path, by_host)
            worst = "block" if sum(weights[t] for t in found) >= soft_needed else "allow"
            hard = sum(weights[t] == soft_needed for t in found)
            return (host, path, rule and rule.host + rule.path, rule.verdict if rule else worst, hard, len(found) - hard)

        for urls in batches:
            yield pd.DataFrame([one(u) for u in urls], columns=["host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    kind = "host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    judged = F.pandas_udf(judge, kind)
    return pages.select("page_id", judged(F.col("url")).alias("j")).select("page_id", "j.*")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return judge_urls(table(spark, tables_dir, "pages"))
