"""URL verdicts from host and path rules, spread over redirects and canonical links.

A rule names a host and the start of a path, and allows or blocks. It fits
that host and its subdomains; the longest fitting rule decides. URLs without a
rule take the verdict of their aliases: pages that redirect to one another, name
the same canonical address, or differ only in what servers redirect away
(scheme, ``www.`` or ``m.``, a closing slash or ``.html``, tracking parameters,
fragment) form one class, found as connected components. A class with an
explicitly allowed address is allowed; otherwise one blocked address blocks it.

Everything is DataFrame operations. A URL meets the rules by exact keys (each
parent domain with each path start of a length that some rule has), so a host
with many rules and many URLs never pairs them all up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.tables import written

_PARTS = r"\A[\s\S]*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*(?:&|\z)"


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as written, without query and fragment; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address that the usual redirects of a site lead to."""
    host = F.regexp_replace(url_host(url), r"\A(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?|/)?\z", "")
    query = F.regexp_replace(F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    return F.when(url_host(url) != "", F.concat(F.lit("https://"), host, path, F.regexp_replace(query, r"[?&]\z", "")))


def resolved(link: Column, url: Column) -> Column:
    """The whole address that ``link`` names on the page at ``url``; null for other schemes than ``name://``."""
    site = F.regexp_extract(url, r"\A([\s\S]*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"\A[\s\S]*?://[^/?#]*([^?#]*/)", 1)
    path = F.when(link.startswith("/"), link).otherwise(F.concat(F.when(folder != "", folder).otherwise("/"), link))
    steps = F.split(F.regexp_extract(path, r"\A([^?#]*)", 1), "/")
    last = F.when(F.element_at(steps, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda way, step: F.when(
        step == "..", F.slice(way, F.lit(1), F.greatest(F.lit(1), F.size(way) - 1))).when(step == ".", way).otherwise(
        F.concat(way, F.array(step))))
    whole = F.concat(site, F.array_join(F.concat(walked, last), "/"), F.regexp_extract(path, r"\A[^?#]*([\s\S]*)", 1))
    return (F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when((link == "") | link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"\A([\s\S]*?:)//", 1), link))
            .when(link.startswith("?") | link.startswith("#"), F.concat(F.regexp_extract(url, r"\A([^?#]*)", 1), link))
            .otherwise(whole))


def _targets(url: Column, html: Column) -> Column:
    """Addresses that the page's URL, canonical link and refresh tag lead to."""
    link = F.regexp_extract(html, r"""(?i)(<link\b[^>]*\brel=["']?canonical\b[^>]*>)""", 1)
    tag = F.regexp_extract(html, r"""(?i)(<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>)""", 1)
    named = [F.regexp_extract(link, r"""(?i)\bhref=["']?([^"'\s>]+)""", 1),
             F.regexp_extract(tag, r"""(?i)\burl=["']?([^"'\s>]+)""", 1)]
    return F.array_distinct(F.array_compact(F.array(canonical_url(url), *[canonical_url(resolved(t, url)) for t in named])))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, action) for the URLs that a rule fits; ``rules`` has host, path, action."""
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action",
                         F.concat("host", "path").alias("rule"))
    lengths = [n for (n,) in known.select(F.length("rule_path")).distinct().collect()]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    starts = F.array_distinct(F.array(*[F.substring("_path", 1, n) for n in lengths]))
    parts = urls.select("url", host.alias("_host"), path.alias("_path"))
    keys = (parts.select("url", "_path", F.explode(F.expr(
        "transform(sequence(1, size(split(_host, '[.]'))), n -> substring_index(_host, '.', -n))")).alias("rule_host"))
        .select("url", "rule_host", F.explode(starts).alias("rule_path")))
    best = F.struct(F.length("rule"), F.col("action") == "allow")
    return keys.join(known, ["rule_host", "rule_path"]).groupBy("url").agg(
        F.max_by(F.struct("rule", "action"), best).alias("best")).select("url", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rule`` is the text of the deciding rule or null; ``verdict`` is allow or
    block. A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is allowed. Repeated rows are returned as often as they occur;
    other columns are ignored.
    """
    address, body = F.coalesce(F.col(url), F.lit("")), F.coalesce(F.col(html), F.lit(""))
    links = written(pages.select(address.alias("url"), F.explode_outer(_targets(address, body)).alias("target"))
                    .distinct(), "url_links")
    nodes = links.select("url").union(links.select("target").where("target is not null")).distinct()
    judged = written(nodes.join(match_rules(nodes, rules), "url", "left"), "url_rules")
    classes = connected_components(links, "url", "target").withColumnRenamed("node", "url")
    named = judged.join(classes, "url", "left").withColumn("component", F.coalesce("component", "url"))
    shared = named.where("action is not null").groupBy("component").agg(
        F.min("action").alias("class_action"))  # "allow" sorts before "block"
    verdicts = named.join(shared, "component", "left").select(
        F.col("url").alias("_url"), "rule", F.coalesce("action", "class_action", F.lit("allow")).alias("verdict"))
    rows = pages.select(F.col(page_id).alias("page_id"), address.alias("_url"))
    return rows.join(verdicts, "_url").select("page_id", url_host(F.col("_url")).alias("host"),
                                              url_path(F.col("_url")).alias("path"), "rule", "verdict")
