"""Block and allow decisions for web pages, carried over to their aliases.

Rules decide pages by host and path. Pages that redirect to each other, or name
each other as their canonical address, are one document under several addresses:
a block on one of them reaches those that no rule decides, unless one of them is
explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.carry import bring_back, set_aside
from isotherm.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """Decides a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address_of(host: Column, path: Column) -> Column:
    """One name for the variants of an address that servers redirect to each other.

    Scheme, query, fragment, a leading ``www.`` and a closing slash make no difference.
    """
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/$", ""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits, NULL where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A page that a rule fits gets that rule's verdict; of several, the longest rule
    decides. Any other page is blocked if one of its aliases is blocked and none is
    allowed by a rule. Aliases come from redirects (address variants and refresh
    tags) and canonical links. A NULL url, or one without ``://``, has an empty host
    and path, no alias, and is allowed. Existing columns with these names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    used = [url_col, html_col]
    rows, pages = pages, set_aside(pages, used)
    url, host, path = F.col(url_col), F.col("host"), F.col("path")
    rule, verdict = rule_for(host, path, rules)
    judged = (
        pages.withColumns({"host": host_of(url), "path": path_of(url)})
        .withColumns({"rule": rule, "own": verdict})
        .withColumn("address", F.when(host != "", address_of(host, path)))
    )
    named = [
        F.regexp_extract(F.regexp_extract(html_col, CANONICAL_TAG, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract(html_col, REFRESH_TAG, 0), REFRESH_URL, 1),
    ]
    link = F.col("link")
    absolute = F.when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link)).when(
        F.startswith(link, F.lit("/")), F.concat(F.lit("http://"), host, link)
    )
    links = (
        judged.where("address is not null")
        .select("address", "host", F.explode(F.array(*named)).alias("link"))
        .where("link != ''")
        .select("address", F.coalesce(absolute, link).alias("link"))
        .select("address", host_of(link).alias("host"), path_of(link).alias("path"))
        .where("host != ''")
        .select("address", address_of(host, path).alias("target"), verdict.alias("own"))
    )
    components = connected_components(links, "address", "target").withColumnRenamed("node", "address")
    known = judged.select("address", "own").union(links.select("target", "own")).where("own is not null and address is not null")
    place = F.coalesce("component", "address")
    decided = (
        known.distinct()
        .join(components, "address", "left")
        .groupBy(place.alias("place"))
        .agg(F.min("own").alias("shared"))  # "allow" sorts before "block", so an explicit allow wins
    )
    undecided = judged.where("own is null and address is not null").select("address").distinct()
    inherited = undecided.join(components, "address", "left").withColumn("place", place).join(decided, "place")
    joined = judged.join(inherited.select("address", "shared"), "address", "left")
    return bring_back(joined.withColumn("verdict", F.coalesce("own", "shared", F.lit("allow"))), rows, used, added)
