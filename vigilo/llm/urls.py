"""URL filters: host and path rules, extended to the aliases of a page.

Redirects and canonical links say that two URLs are the same page. Such URLs
form components, and a rule's decision on one of them holds for all that have
no rule of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.components import connected_components
from vigilo.llm.text import lower_ascii, staged

#: ``(verdict, host, path)``: a rule fits its host and all subdomains, where the path starts with the rule's.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path), rule))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for pages (``url``, ``html``) that name a canonical URL or refresh to another."""
    html = pages["html"]
    tag = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"' >]+)", 1)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*http-equiv=[\"']?refresh\b[^>]*url=[\"']?([^\"' >]+)", 1)
    targets = F.explode(F.array(canonical, refresh)).alias("target")
    return pages.select(pages["url"].alias("url"), targets).where("target <> '' AND url IS NOT NULL")


def shared_articles(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for pages (``url``, ``html``) with the same ``<article>``: each leads to the first URL that has it.

    Pages without an article, or with a blank one, have nothing in common.
    """
    text = F.regexp_extract(pages["html"], r"(?s)<article\b[^>]*>(.*?)</article>", 1)
    article = F.xxhash64(text, F.when(~text.rlike(r"\S"), pages["url"]))  # its own URL keeps a page without text apart
    keyed = pages.where(pages["html"].isNotNull() & pages["url"].isNotNull()).select(pages["url"].alias("url"), article.alias("article"))
    first = keyed.groupBy("article").agg(F.min("url").alias("target"))
    return keyed.join(first, "article").where("url <> target").select("url", "target")


def judge(pages: DataFrame, aliases: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``aliases`` has two columns of URLs, each row a redirect or canonical link.
    A URL that a rule fits gets the longest rule's verdict. Any other is
    allowed if a rule allows one of its aliases, blocked if a rule only blocks
    some, and allowed if none says anything. URLs match as written. A null URL,
    or one without ``://``, has an empty host and path and fits no rule.
    """
    groups = staged(connected_components(aliases), "url_groups")
    decided = groups.withColumn("fit", _matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules))
    # "allow" sorts before "block", so the least verdict of a component gives allow precedence.
    verdicts = decided.groupBy("component").agg(F.min("fit.verdict").alias("alias_verdict")).where("alias_verdict = 'block'")
    blocked = groups.join(verdicts, "component").select(F.col("node").alias("alias_url"), "alias_verdict")
    parts = pages.select(pages["page_id"], pages["url"].alias("url"), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    return (
        parts.withColumn("fit", _matching_rule(F.col("host"), F.col("path"), rules))
        .join(blocked, F.col("url") == F.col("alias_url"), "left")
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    )
