"""URL filtering with built-in DataFrame functions only: explicit allow/block rules, with a path template fallback."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from skyledger.llm.path_templates import TreeConfig, with_templates

ALLOW, BLOCK = "allow", "block"

# URL keywords that suggest gambling, adult or pharmacy spam.
_SPAM_WORDS = "adult bet bets betting casino cialis escort gambling jackpot pills poker porn slots viagra xxx".split()
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
_NOISE_PATTERN = r"[*$%|]|(?<!&)#|&amp;|!!"
_MAX_NOISE_RATIO = 0.05


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def _extract_url_part(pattern: str) -> Column:
    return coalesce(regexp_extract(col("url").cast("string"), pattern, 1), lit(""))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def looks_like_spam(url_col: str = "url", html_col: str = "html") -> Column:
    """Return a noisy spam label: true if the URL contains a spam keyword or the page has a high symbol ratio.

    The label is null if the URL has no spam keyword and the HTML is null.
    """
    text = regexp_replace(col(html_col).cast("string"), _MARKUP_PATTERN, "")
    is_noisy = regexp_count(text, lit(_NOISE_PATTERN)) > _MAX_NOISE_RATIO * length(text)
    return (
        col(url_col)
        .cast("string")
        .rlike(f"(?i)(?<![a-z])(?:{'|'.join(_SPAM_WORDS)})(?![a-z])")
        | is_noisy
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    min_purity: float = 0.8,
    tree: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row.

    The longest matching rule applies, and block rules take precedence in a tie. An unmatched URL is blocked if its
    template's smoothed fraction of bad labels is at least ``min_purity``. A page's label is its rule's verdict,
    falling back to ``is_bad``, which may be null: an unfetched page is classified by its template alone.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated. Duplicate rows are
    counted and classified individually, other columns are ignored, and empty input returns no rows.
    """
    host = translate(
        _extract_url_part("://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = _extract_url_part("://[^/?#]*([^?#]*)")
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("label")
    )
    with_rules = parsed.withColumn("rule", _match_longest_rule(rules))
    scored = with_templates(
        with_rules, coalesce(col("rule.verdict") == BLOCK, "label"), tree
    )
    verdict = coalesce(
        "rule.verdict", when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    )
    rule = col("rule.name").alias("rule")
    return scored.select(
        "page_id", "host", "path", rule, verdict.alias("verdict"), "template", "purity"
    )
