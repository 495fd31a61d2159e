"""URL filtering with allow and block rules, each indexed by its rarest literal token.

A URL is only checked against the rules indexed under its own tokens, so the cost per URL barely grows with rule count.
Rules are matched against the URL's *target*: its host, path and query, without the scheme and fragment.
"""

import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from courtledger.llm.batches import map_slices, text_of
from courtledger.llm.corpus import read_table

ALLOW, BLOCK = "allow", "block"
# Limit on the combined length of all rule regexes, since every worker holds the full rule list.
MAX_RULE_CHARACTERS = 100_000_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A ``regex`` to match against targets, with the whole ``tokens`` that every matching target must contain.

    When several rules match, site rules take precedence over patterns, then longer names, then block over allow.
    """

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site(verdict: str, place: str) -> UrlRule:
    """Build a rule that matches a path prefix on a host and its subdomains, e.g. ``example.org/en/``."""
    host, slash, path = place.partition("/")
    host = host.translate(_ASCII_LOWER)
    path = slash + path
    regex = rf"\A(?:[^/?]*\.)?{re.escape(host)}(?![^/?])(?=[^?]{{{len(path)}}}){re.escape(path)}"
    return UrlRule(
        host + path,
        verdict,
        regex,
        _extract_whole_tokens(f"{host}{path or '/'}*"),
        is_site=True,
    )


def host_word(verdict: str, word: str) -> UrlRule:
    """Build a rule that matches hosts containing a word delimited by dots or hyphens."""
    word = word.translate(_ASCII_LOWER)
    return UrlRule(
        word,
        verdict,
        rf"\A(?:[^/?]*[.-])?{re.escape(word)}(?![^./?:-])",
        _extract_whole_tokens(word),
    )


def wildcard(verdict: str, pattern: str) -> UrlRule:
    """Build a rule that matches the whole target, e.g. ``*/wp-login.php*``, where ``*`` matches any characters."""
    prefix, *parts = map(re.escape, pattern.split("*"))
    # Atomic groups commit to the first occurrence of each middle part, which prevents exponential backtracking.
    suffix = "".join(f"(?>.*?{part})" for part in parts[:-1]) + "".join(
        f".*{part}" for part in parts[-1:]
    )
    return UrlRule(
        pattern, verdict, rf"(?s)\A{prefix}{suffix}\Z", _extract_whole_tokens(pattern)
    )


def _extract_whole_tokens(pattern: str) -> tuple[str, ...]:
    """Return the pattern's tokens that are not adjacent to a wildcard."""
    return tuple(
        token for token in re.findall(r"[A-Za-z0-9*]+", pattern) if "*" not in token
    )


SITE_RULES = (
    site(ALLOW, "org/"),
    site(BLOCK, "example.org/es/"),
    site(BLOCK, "example.org/en/1"),
    site(ALLOW, "com/fr/"),
    site(BLOCK, "com/de/"),
)
# Hostname keywords for adult, gambling, pharmacy-spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "adult porn xxx casino poker bets pills viagra spam ads adserver".split()
)
# Admin and utility pages, which contain no prose.
BLOCKED_PAGES = (
    "*/wp-login.php*",
    "*/wp-admin/*",
    "*/xmlrpc.php*",
    "*/cgi-bin/*",
    "*?replytocom=*",
)
RULES = (
    *SITE_RULES,
    *(host_word(BLOCK, word) for word in BLOCKED_HOST_WORDS),
    *(wildcard(BLOCK, pattern) for pattern in BLOCKED_PAGES),
)


class RuleIndex:
    """Inverted index from token to rules, in precedence order. Rules with no whole token are candidates for all URLs."""

    def __init__(self, rules: Sequence[UrlRule], frequencies: Mapping[str, int]):
        self.rules = sorted(
            rules,
            key=lambda rule: (
                not rule.is_site,
                -len(rule.name),
                rule.verdict != BLOCK,
                rule,
            ),
        )
        self._filed: dict[str, list[int]] = {}
        for index, rule in enumerate(self.rules):
            rarest_token = min(
                rule.tokens,
                key=lambda token: (frequencies.get(token, 0), -len(token)),
                default="",
            )
            self._filed.setdefault(rarest_token, []).append(index)
        self._compiled: dict[int, re.Pattern] = {}

    def candidates(self, target: str) -> list[int]:
        """Return the indices of the candidate rules for the target's tokens, in precedence order."""
        return sorted(
            index
            for token in {"", *re.findall(_TOKEN_PATTERN, target)}
            for index in self._filed.get(token, ())
        )

    def deciding_rule(self, target: str) -> UrlRule | None:
        for index in self.candidates(target):
            if index not in self._compiled:
                self._compiled[index] = re.compile(self.rules[index].regex)
            if self._compiled[index].search(target):
                return self.rules[index]
        return None


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path`` and ``verdict``, plus the site ``rule`` or ``pattern`` that matched.

    A null URL, or one without ``://``, has an empty host and path. Unmatched URLs get the default verdict. Rows are
    evaluated independently and only token counts are shuffled. Existing columns with these five names are replaced.
    """
    if sum(len(rule.regex) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError("The rule list is too large to broadcast")
    host, path, query = (
        regexp_extract(text_of("url"), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    target_col = concat(host, path, query)
    broadcast_index = pages.sparkSession.sparkContext.broadcast(
        RuleIndex(rules, _count_token_frequencies(pages, target_col, rules))
    )
    decision_type = pa.struct(
        {"rule": pa.string(), "verdict": pa.string(), "pattern": pa.string()}
    )

    def evaluate_rules(target: str) -> tuple[str | None, str, str | None]:
        rule = broadcast_index.value.deciding_rule(target)
        if rule is None:
            return None, default, None
        return (
            (rule.name, rule.verdict, None)
            if rule.is_site
            else (None, rule.verdict, rule.name)
        )

    decision = map_slices(
        lambda targets: pa.array(
            map(evaluate_rules, targets.to_pylist()), decision_type
        ),
        target_col,
        "rule string, verdict string, pattern string",
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            **{name: decision[name] for name in decision_type.names},
        }
    )


def _count_token_frequencies(
    pages: DataFrame, target_col: Column, rules: Sequence[UrlRule]
) -> dict[str, int]:
    """Count the URLs containing each rule token. The size of the rule list bounds both the broadcast and the result."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    rule_tokens = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    url_tokens = pages.select(
        explode(
            array_distinct(regexp_extract_all(target_col, lit(_TOKEN_PATTERN), 0))
        ).alias("token")
    )
    return dict(
        url_tokens.join(broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
        .collect()
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked by its URL, and report the matching rule."""
    return apply_url_rules(read_table(spark, data_dir, "pages")).drop("url", "html")
