"""URL rules that run only where one of their words occurs.

Each rule is filed under the rarest word that every URL it fits must contain.
The words of a URL fetch the few rules filed under them, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import with_computed

TOKEN = re.compile(r"[A-Za-z0-9]+")
# Rules travel to every executor, so their number has a limit.
MAX_RULES = 200_000


class UrlRule(NamedTuple):
    """A verdict for URLs whose host and path fit ``pattern``; ``words`` must all occur in them."""

    verdict: str
    name: str
    pattern: str
    words: tuple[str, ...]


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths that start as ``site`` does.

    ``site`` is like ``example.net/en/``. The last word of the path counts as a
    required word only if something ends it.
    """
    host, slash, path = site.partition("/")
    words = TOKEN.findall(host) + TOKEN.findall(re.sub(r"[A-Za-z0-9]+$", "", slash + path))
    return UrlRule(verdict, site, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words))


def host_word_rule(word: str) -> UrlRule:
    """Block hosts that have ``word`` as a word of its own, as in ``cheap-pills.example.com``."""
    return UrlRule("block", f"*{word}*", rf"(?:[^/]*[^A-Za-z0-9/])?{re.escape(word)}(?![A-Za-z0-9])", (word,))


# Words in host names of advertising, gambling, adult and spam sites.
UNWANTED_HOST_WORDS = (
    "ads", "adult", "bets", "casino", "doubleclick", "escort", "gambling", "jackpot", "lottery", "malware",
    "phishing", "pills", "poker", "porn", "sex", "spam", "tracker", "viagra", "warez", "xxx",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty for NULL and URLs without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)


def word_counts(urls: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many rows each of the rules' words occurs; at most one entry a word."""
    found = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN.pattern})"), 1))
    counts = (urls.select(F.explode(found).alias("word")).where(F.col("word").isin(sorted(words)))
              .groupBy("word").count().collect())
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], fallback: Sequence[UrlRule] = (),
               default: str = "allow") -> DataFrame:
    """``pages`` without other columns than ``page_id``, with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the ``rules`` that fit, the one with the longest name wins, and the first of
    equals. Where none fits, ``rule`` is NULL, and a ``fallback`` rule or else ``default``
    decides. A NULL or malformed URL has empty host and path. Rows are judged one
    by one, so repeated rows stay.
    """
    every = [*rules, *fallback]
    if len(every) > MAX_RULES:
        raise ValueError(f"{len(every)} rules; at most {MAX_RULES} fit every executor")
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    counts = word_counts(urls, {w for r in every for w in r.words})
    filed = defaultdict(list)
    for place, rule in enumerate(every):
        filed[min(rule.words, key=lambda w: (counts[w], w), default="")].append((place >= len(rules), -len(rule.name), place))
    filed = dict(filed)

    def prepare():
        patterns = [re.compile(r.pattern, re.DOTALL) for r in every]

        def judge(hosts: list[str], paths: list[str]) -> tuple[list, list]:
            names, verdicts = [], []
            for address in map("".join, zip(hosts, paths, strict=True)):
                nearby = sorted(c for w in {"", *TOKEN.findall(address)} for c in filed.get(w, ()))
                hit = next((n for _, _, n in nearby if patterns[n].match(address)), None)
                names.append(every[hit].name if hit is not None and hit < len(rules) else None)
                verdicts.append(default if hit is None else every[hit].verdict)
            return names, verdicts

        return judge

    return with_computed(urls, ["host", "path"], "rule string, verdict string", prepare)
