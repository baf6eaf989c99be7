"""Block and allow rules for URLs, carried over to their redirect and canonical aliases.

A rule names a host and a path prefix and fits all subdomains. Pages that no rule fits take
the decision of their aliases: addresses linked by a redirect or a canonical link are
equivalent, and a blocked address blocks its whole component, but for pages that a rule
itself allows. Only addresses that a page has or links to count, not those that are made up to
compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import connected_components

REFRESH = r'(?is)<meta[^>]*http-equiv=["\']?refresh["\']?[^>]*url=\s*["\']?([^"\'>\s]+)'
CANONICAL = r'(?is)<link[^>]*rel=["\']?canonical["\']?[^>]*href=["\']?([^"\'>\s]+)'
CANONICAL_HREF_FIRST = r'(?is)<link[^>]*href=["\']?([^"\'>\s]+)["\']?[^>]*rel=["\']?canonical'


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Longest rule that fits, as (rule, verdict); NULL if none does.

    ``rules`` is a short configured list of (verdict, host, path). The rule with the
    longest host and path together wins.
    """
    ordered = sorted(rules, key=lambda rule: (len(rule[1]) + len(rule[2]), len(rule[1])), reverse=True)
    fits = lambda rule: ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
    return F.coalesce(
        *[
            F.when(fits(rule), F.struct(F.lit(rule[1] + rule[2]).alias("rule"), F.lit(rule[0]).alias("verdict")))
            for rule in ordered
        ]
    )


def address(url: Column) -> Column:
    """Host and path of ``url``, which name the same page under any scheme, query or fragment."""
    return F.concat(host_of(url), path_of(url))


def landing_address(address: Column) -> Column:
    """Where a server redirects ``address``: without ``www.`` or ``m.``, ``.html`` or a last ``/``."""
    return F.regexp_replace(F.regexp_replace(address, r"^(www|m)\.", ""), r"(/|\.html?|/index\.html?)$", "")


def alias_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links of ``pages`` (url, html), as (left, right, named) addresses.

    Every address redirects to its landing address, which ``named`` tells apart: no page has or
    links to it as far as this row shows. Refresh redirects and canonical links are read from the
    page; relative targets belong to the page's own host. Pages without a url give no rows.
    """
    targets = F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), pattern, 1) for pattern in (REFRESH, CANONICAL, CANONICAL_HREF_FIRST)])
    base = F.concat(F.lit("http://"), host_of(F.col("url")))
    absolute = lambda target: (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(base, target))
        .otherwise(F.concat(base, F.lit("/"), target))
    )
    linked = F.transform(F.filter(targets, lambda target: target != ""), lambda target: address(absolute(target)))
    own = address(F.col("url"))
    link = lambda left, right, named: F.struct(left.alias("left"), right.alias("right"), F.lit(named).alias("named"))
    landing = F.transform(F.array_append(linked, own), lambda found: link(found, landing_address(found), False))
    links = F.concat(F.transform(linked, lambda target: link(own, target, True)), landing)
    return pages.where("url is not null").select(F.explode(links).alias("link")).select("link.*").where("left != right and left != '' and right != ''")


def judge_pages(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Block or allow every page.

    ``pages`` has page_id and url, ``links`` equivalent addresses (left, right) and whether the
    right one is ``named`` by a page or link. Returns page_id, host, path, rule, verdict and
    component (NULL for a page without aliases). A page that a rule fits takes the rule's
    verdict. Any other page is blocked when rules block a named address of its component, even
    if they allow another one, and allowed otherwise. A NULL or malformed url has an empty host and path, fits
    no rule and is allowed. Repeated rows of a page are judged alike, one by one.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules)
    )
    aliases = connected_components(links.select("left", "right"))
    named = judged.select(F.concat("host", "path").alias("node")).union(links.select("left")).union(links.where("named").select("right")).distinct()
    host = F.substring_index("node", "/", 1)
    path = F.expr("substring(node, length(substring_index(node, '/', 1)) + 1)")
    ruled = named.select("node", matching_rule(host, path, rules)["verdict"].alias("ruled")).where("ruled is not null")
    # "block" comes after "allow".
    shared = aliases.join(ruled, "node").groupBy("component").agg(F.max("ruled").alias("shared"))
    decided = aliases.join(shared, "component", "left")
    return judged.join(decided, F.concat("host", "path") == F.col("node"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "shared", F.lit("allow")).alias("verdict"),
        "component",
    )
