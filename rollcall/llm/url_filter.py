"""URL filters: fixed rules for hosts and paths, and path templates learnt from labelled pages.

Each host has a tree of path segments.  Segments with digits, and all children of a node
whose pages mostly have a child of their own, become wildcards.  Pages that a rule covers form
a tree of their own, as the rule says nothing about their siblings.  Branches of a node that lead to the same
templates and are blocked about equally often are merged.  A template is
rejected if enough of its labelled pages are blocked; the share is smoothed, so
that few labels prove little and templates without labels pass.

Without given labels, words in the urls that name unwanted content serve as labels.  One such word proves
little, but where most pages of a template have one, the others are rejected with them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.shared import Scratch

# Levels of the tree; what lies deeper shares one wildcard.
DEPTH = 5
# Different children of a node for each page below it, from which on they are variable.
VARIABLE_SHARE = 0.5
# Smoothing: so many labelled pages are added, this share of them blocked.
PRIOR_PAGES = 5.0
PRIOR_SHARE = 0.2
# Smoothed share of blocked pages from which a template is rejected.
LEAST_PURITY = 0.7
# Standard errors within which two branches count as alike.
ALIKE = 2.0
# Words that mark a url as unwanted: gambling, adult pages, medicines, adverts and spam, pirated copies.
UNWANTED = tuple(
    "bet bets betting bingo casino casinos gambling jackpot poker roulette slots "
    "adult escort escorts erotic hentai milf nude nudes porn porno sex sexy xxx "
    "cialis pills steroids viagra "
    "ads adserver advert adverts clickbait popunder spam "
    "crack cracked keygen warez".split()
)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, as far as the path starts with the rule's."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host, A-Z lower-cased, and path, without query and fragment; both are empty for a null url or one without ``://``."""
    rest = F.coalesce(_after_scheme(F.col("url")), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.regexp_replace(rest, "^[^/?#]+", ""), "^[^?#]*", 0)
    return pages.withColumn("host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)).withColumn("path", path)


def _fitting(rules: tuple[UrlRule, ...], value: str) -> Column:
    """``value`` of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit(f".{rule.host}"))) & F.startswith(F.col("path"), F.lit(rule.path))
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The path's segments with a wildcard for those that hold a digit, and one for all that lie too deep."""
    plain = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.when(F.size(plain) > DEPTH, F.concat(F.slice(plain, 1, DEPTH), F.array(F.lit("**")))).otherwise(plain)


def _with_wildcards(tree: DataFrame, level: int) -> DataFrame:
    """Make the children on one level variable wherever they differ from page to page."""
    parent, child = F.slice("template", 1, level), F.get("template", F.lit(level))
    children = tree.where(F.size("template") > level).groupBy("host", parent.alias("parent"), child.alias("child")).agg(F.sum("pages").alias("pages"))
    nodes = children.groupBy("host", "parent").agg(F.count("*").alias("children"), F.sum("pages").alias("pages"))
    crowded = nodes.where(F.col("children") >= VARIABLE_SHARE * F.col("pages")).select("host", "parent")
    joined = tree.withColumn("parent", parent).join(crowded.withColumn("crowded", F.lit(True)), ["host", "parent"], "left")
    general = F.transform("template", lambda s, k: F.when(k == level, "*").otherwise(s))
    return joined.withColumn("template", F.when(F.col("crowded"), general).otherwise(F.col("template"))).drop("parent", "crowded")


def _names_unwanted(host: Column, path: Column, unwanted: tuple[str, ...]) -> Column:
    """Whether one of the words stands in host or path, between other characters than letters."""
    found = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}]+")
    return F.arrays_overlap(found, F.array(*[F.lit(word) for word in unwanted]).cast("array<string>"))


def rejected_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """(host, segments) of the paths whose template is rejected.

    ``pages`` has host, segments and blocked, which is null for pages without a label.
    """
    tree = pages.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.sum(F.col("blocked").cast("int")).alias("blocked"))
    tree = scratch.write(tree.select("host", "segments", F.col("segments").alias("template"), "pages", "labelled", F.coalesce("blocked", F.lit(0)).alias("blocked")))
    for level in range(DEPTH):
        tree = _with_wildcards(tree, level)
    tree = scratch.write(tree)

    templates = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    # Branches of one node that differ in their first segment only.
    rest = F.slice("template", 2, DEPTH + 1)
    pooled = templates.where("labelled > 0").groupBy("host", rest.alias("rest")).agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    compared = templates.withColumn("rest", rest).join(pooled, ["host", "rest"], "left")
    share, expected = F.col("blocked") / F.col("labelled"), F.col("all_blocked") / F.col("all_labelled")
    error = F.sqrt(expected * (1 - expected) / F.col("labelled"))
    alike = F.when(F.col("labelled") > 0, F.abs(share - expected) <= ALIKE * error).otherwise(False)
    held = lambda own, merged: F.when(alike, F.col(merged)).otherwise(F.col(own))
    purity = (held("blocked", "all_blocked") + PRIOR_PAGES * PRIOR_SHARE) / (held("labelled", "all_labelled") + PRIOR_PAGES)
    rejected = compared.where(purity >= LEAST_PURITY).select("host", "template")
    return scratch.write(tree.join(rejected, ["host", "template"], "left_semi").select("host", "segments"))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, label: str | None = None, unwanted: tuple[str, ...] = UNWANTED
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    The longest fitting rule decides; its text stands in ``rule``.  Other pages are
    allowed unless their path's template is rejected.  Templates learn from the
    column ``label`` (true: blocked; null: not labelled).  Without it, a page counts as blocked if its
    host or path has one of the ``unwanted`` words (in lower case), and as allowed if not.
    Urls without a host form a tree of their own.  Rows that repeat a page count each.
    """
    scratch = Scratch(pages.sparkSession)
    known = F.col(label) if label else F.lit(None).cast("boolean")
    named = with_host_and_path(pages.select("page_id", "url", known.alias("given")))
    judged = named.select("page_id", "host", "path", "given", _fitting(rules, "text").alias("rule"), _fitting(rules, "verdict").alias("ruled"))
    blocked = F.col("given") if label else _names_unwanted(F.col("host"), F.col("path"), unwanted)
    judged = judged.withColumn("segments", _segments(F.col("path"))).withColumn("tree", F.concat_ws(" ", "host", "rule"))
    rejected = rejected_templates(judged.select(F.col("tree").alias("host"), "segments", blocked.alias("blocked")), scratch)
    rejected = rejected.select(F.col("host").alias("tree"), "segments", F.lit("block").alias("rejected"))
    return judged.join(rejected, ["tree", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "rejected", F.lit("allow")).alias("verdict")
    )
