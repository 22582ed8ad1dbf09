"""URL block lists that also catch aliases of blocked pages.

Redirects and canonical links say that two URLs are one page.  Their connected
components share a verdict: a URL that no rule fits is blocked if an alias is
blocked by a rule and no alias is allowed by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components

_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """Fits `host` and its subdomains where the path starts with `path`; `verdict` is block or allow."""

    host: str
    path: str
    verdict: str


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first :// up to the path, query or fragment, in lower case; empty if there is none."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.  Of two rules spelled alike the first counts."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def page_key(url: Column) -> Column:
    """Names the page a URL asks for: host, path and query, whatever the scheme and fragment.  No path is the path /."""
    path = path_of(url)
    return F.when(url.contains("://"), F.concat(F.lit("//"), host_of(url), F.when(path == "", "/").otherwise(path), _query(url)))


def _query(url: Column) -> Column:
    """The query with its question mark; empty if there is none."""
    return F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)


def _without_dots(path: Column) -> Column:
    """An absolute path with its . and .. steps taken."""
    steps = F.split(path, "/", -1)
    step = lambda done, x: F.when(x == ".", done).when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(x)))
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), step)
    ends_in_folder = F.element_at(steps, -1).isin(".", "..")
    return F.concat(F.lit("/"), F.array_join(F.when(ends_in_folder, F.concat(taken, F.array(F.lit("")))).otherwise(taken), "/"))


def resolved(link: Column, url: Column) -> Column:
    """The absolute URL, as browsers resolve it, of a link found on the page at `url`; null if it leads to no web page."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    target = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    folder = F.regexp_replace(F.when(path_of(url) == "", "/").otherwise(path_of(url)), r"[^/]*$", "")
    path = F.when(target.startswith("/"), _without_dots(target)).otherwise(_without_dots(F.concat(folder, target)))
    site = F.concat(F.lit("http://"), host_of(url))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(target != "", F.concat(site, path, _query(link)))
        .otherwise(F.concat(site, path_of(url), F.when(link.startswith("?"), _query(link)).otherwise(_query(url))))
    )


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(a, b): page keys joined by a canonical link or a refresh redirect in the page."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1), F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _REFRESH_URL, 1))
    links = pages.select(url.alias("url"), F.explode(F.filter(targets, lambda x: x != "")).alias("link"))
    return links.select(page_key(F.col("url")).alias("a"), page_key(resolved(F.col("link"), F.col("url"))).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict, alias_verdict): one row per row of `pages`.

    `rule` is the one that decides, null if none fits; then the verdict is that
    of the page's aliases, and allow without any.  `redirects` may add pairs of
    URLs (from_url, to_url), as a crawler logs them.  A null URL, or one without
    ://, has no host, fits no rule and has no aliases.  The rules become part of
    the query's expressions, which suits up to a few thousand.
    """
    links = alias_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select(page_key(F.col("from_url")).alias("a"), page_key(F.col("to_url")).alias("b")))
    groups = connected_components(links)
    key = F.concat(F.lit("http:"), F.col("node"))
    ruled = groups.withColumn("own", fitting_rule(host_of(key), path_of(key), rules)["verdict"])
    verdicts = ruled.groupBy("root").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
    blocked = verdicts.where("blocked AND NOT coalesce(allowed, false)")
    aliases = groups.join(blocked, "root", "left_semi").select(F.col("node").alias("key"), F.lit("block").alias("alias_verdict"))
    url = F.col(url_col).cast("string")
    read = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("key"))
    read = read.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return read.join(aliases, "key", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "alias_verdict", F.lit("allow")).alias("verdict"), "alias_verdict"
    )
