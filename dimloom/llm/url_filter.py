"""Allow and block rules for URLs that also hold for the aliases of a page.

A page is often reachable by several URLs: an old one that redirects, a mobile
one, one that names another as canonical. Such links join URLs to groups. A page
that no rule fits takes the decision of its group, where one allowed URL
outweighs any number of blocked ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import stored
from dimloom.llm.groups import components

#: The target of a page's canonical link or its immediate redirect.
_DECLARED = (
    r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""",
    r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["'][^"'>]*\burl=([^"'\s>]+)""",
)


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def usual_address(host: str, path: str) -> Column:
    """Where sites customarily redirect: no ``www.`` or ``m.``, no index page, ``.html`` or closing slash."""
    page = F.regexp_replace(path, r"(/index)?(\.html?|\.php)?/*$", "")
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.lit("/"), F.ltrim(page, F.lit("/")))


def matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``decision`` for the ``places`` that a rule fits; the longest rule wins.

    Every place looks its own host and the domains above it up among the rules,
    so the work doesn't grow with their number. Of equally long rules the one
    with the longer host wins, then an allowing one.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    )
    named = rules.select(
        F.col("host").alias("domain"), F.col("path").alias("start"), F.col("verdict").alias("decision")
    ).where("domain is not null and start is not null")
    rank = F.struct(
        (F.length("domain") + F.length("start")).alias("size"),
        F.length("domain").alias("domain_size"),
        (F.col("decision") == "allow").alias("allows"),
        F.concat("domain", "start").alias("rule"),
        "decision",
    )
    return (
        places.select("host", "path", F.explode(domains).alias("domain"))
        .join(named, "domain")
        .where(F.startswith("path", "start"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.decision")
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every page by the rule for its URL, else by those for its aliases.

    ``rules`` has ``host``, ``path`` (from its first ``/`` on) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains if the
    URL's path starts with the rule's. ``pages`` has ``url`` and may have
    ``html``, whose canonical link or immediate redirect ties the URL to another;
    every URL is also tied to the address to which sites customarily redirect
    it. A page without a rule is allowed if any URL tied to it, directly or
    through others, is allowed by a rule; else blocked if one is blocked; else
    allowed.

    Returns the columns of ``pages`` but ``html`` and those replaced: ``host``,
    ``path``, ``rule`` (host and path of the rule, NULL if none fits) and
    ``verdict``. NULL URLs and those without ``://`` have an empty host and path
    and are allowed. Repeated rows each stay. An empty table gives an empty result.
    """
    declared = F.lit("")
    if "html" in pages.columns:
        declared = F.coalesce(*[F.nullif(F.regexp_extract("html", p, 1), F.lit("")) for p in _DECLARED], F.lit(""))
    linked = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), declared.alias("to"))
    # a link may name a whole URL, or a path on the same host
    whole = F.col("to").contains("://")
    to_host = F.when(whole, host_of(F.col("to"))).otherwise(F.col("host"))
    to_path = F.when(whole, path_of(F.col("to"))).otherwise(F.regexp_extract("to", r"^[^?#]*", 0))
    links = stored(
        linked.select("host", "path", to_host.alias("to_host"), to_path.alias("to_path"), (F.col("to") != "").alias("linked"))
        .where("host <> ''")
        .distinct(),
        "links",
    )
    places = links.select("host", "path").union(links.where("linked").select("to_host", "to_path")).distinct()
    ruled = places.join(matching_rules(places, rules), ["host", "path"], "left")
    ruled = stored(ruled.withColumn("node", F.concat("host", "path")), "places")

    usual = ruled.select("node", usual_address("host", "path").alias("other"))
    given = links.where("linked").select(F.concat("host", "path"), F.concat("to_host", "to_path"))
    grouped = components(stored(usual.union(given).where("node <> other").distinct(), "aliases"))
    members = ruled.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    decisions = (
        members.where("decision is not null")
        .groupBy("component")
        .agg(F.when(F.bool_or(F.col("decision") == "allow"), "allow").otherwise("block").alias("shared"))
    )
    judged = members.join(decisions, "component", "left").select(
        F.col("host").alias("__host"),
        F.col("path").alias("__path"),
        F.col("rule").alias("__rule"),
        F.coalesce("decision", "shared", F.lit("allow")).alias("__verdict"),
    )
    kept = [c for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict")]
    found = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return found.join(judged, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left").select(
        *kept, "host", "path", F.col("__rule").alias("rule"), F.coalesce("__verdict", F.lit("allow")).alias("verdict")
    )
