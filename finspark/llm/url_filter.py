"""URL allow and block rules that also reach redirected and canonical aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address that variants of a page share.

    Drops the scheme, a leading ``www.`` or ``m.``, the fragment, tracking
    parameters, and a closing ``/`` or ``.html`` of the path.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref)="))
    return F.concat(F.lit("http://"), host, path,
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links that make two addresses the same page: ``url, target``.

    Canonical link tags and refresh redirects found in the HTML, and the
    canonical form of each address.
    """
    url, html = F.col(url_col), F.col(html_col)
    canonical = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    targets = F.array(F.regexp_extract(html, canonical, 1), F.regexp_extract(html, refresh, 1),
                      F.when(url.contains("://"), canonical_url(url)))
    return (pages.select(url.alias("url"), F.explode(targets).alias("target"))
            .where("url is not null and target like '%://%' and target != url"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Longest fitting rule of each distinct ``url``: ``url, rule, verdict``.

    A rule (``host, path, action``) fits its host and all subdomains where the
    address's path starts with the rule's.  Addresses and rules meet in an
    equality join on the host's suffixes, as many as the deepest rule needs.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fits = (urls.select("url", url_path(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host"))
            .join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
            .withColumn("rule", F.concat("host", "path")))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "action"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", F.col("best.action").alias("verdict"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: DataFrame,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every page by its longest fitting rule, else by its aliases.

    Addresses joined by ``links`` (``url, target``) form one component.  A page
    that no rule fits is blocked if a rule blocks any address of its
    component, unless a rule explicitly allows one of them.  Everything else is
    allowed, as are null and malformed addresses.

    Returns one row per page: ``page_id, host, path, rule, verdict``.
    Addresses are judged once each, so repeated pages cost nothing more.
    """
    urls = (pages.select(F.col(url_col).alias("url"))
            .unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url")))
            .where("url is not null").distinct())
    ruled = match_rules(urls, rules).checkpoint()
    groups = connected_components(links, "url", "target").checkpoint()
    decided = (groups.join(ruled, groups["node"] == ruled["url"])
               .groupBy("component").agg(F.min("verdict").alias("spread")))
    spread = groups.join(decided, "component").select(F.col("node").alias("url"), "spread")
    page = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return (page.join(ruled, "url", "left").join(spread, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict")))
