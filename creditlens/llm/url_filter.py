"""Allow and block decisions for URLs, carried over to their aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.line_dedup import lower_ascii

_AUTHORITY, _PATH = r"(?s)^.*?://([^/?#]*)", r"(?s)^.*?://[^/?#]*([^?#]*)"
#: A canonical link, with its attributes in either order, and a page that only sends the reader on.
_CANONICAL = (
    r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<link\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)[^>]*\brel\s*=\s*["']?canonical\b""",
)
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _AUTHORITY, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """Name that the plain variants of an address share: without scheme, ``www.`` or ``m.``, query, fragment and last ``/``."""
    host, path = F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), "/+$", "")
    return F.when(host != "", F.concat(host, path))


def resolved(source: Column, target: Column) -> Column:
    """Full address of a link ``target`` on the page ``source``: with its scheme, host and folder where the link has none."""
    path, query = F.regexp_extract(target, "(?s)^[^?#]*", 0), F.regexp_extract(target, "(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(source), "(?s)^/(.*/)?", 1))
    path = F.when(path == "", url_path(source)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    up = lambda held: F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(1)))
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"),
                        lambda held, x: F.when(x == "..", up(held)).when(x == ".", held).otherwise(F.concat(held, F.array(x))))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(source, "(?s)^(.*?:)//", 1), target))
            .otherwise(F.concat(F.regexp_extract(source, "(?s)^.*?://[^/?#]*", 0), F.array_join(steps, "/"), query)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links (``source``, ``target``) that the ``html`` of ``pages`` declares."""
    declared = F.array(*[F.regexp_extract("html", x, 1) for x in (*_CANONICAL, _REFRESH)])
    links = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select(
        F.col("url").alias("source"), F.explode(declared).alias("target")
    )
    return links.where("target <> ''").select("source", resolved(F.col("source"), F.col("target")).alias("target"))


def rules_by_host(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """All rules that fit each distinct host of ``pages``, as an array ``_rules`` of (length, allows, path, rule)."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = pages.select("host").distinct().select("host", F.explode(suffixes).alias("rule_host"))
    rule = F.concat("rule_host", "rule_path")
    told = F.struct(F.char_length(rule).alias("length"), (F.col("rule_verdict") == "allow").alias("allows"),
                    F.col("rule_path").alias("path"), rule.alias("rule"))
    rules = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    return hosts.join(rules.where("rule_host is not null and rule_path is not null"), "rule_host").groupBy("host").agg(F.collect_set(told).alias("_rules"))


def with_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``addresses`` with ``host``, ``path``, ``_alias`` and the rule that decides on the ``url`` itself (``_best``)."""
    url = F.col("url")
    addresses = addresses.withColumns({"host": url_host(url), "path": url_path(url), "_alias": alias_key(url)})
    best = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["path"])))
    return addresses.join(rules_by_host(addresses, rules), "host", "left").withColumn("_best", best).drop("_rules")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Verdict on every page: its own rule's, else that of its aliases, else ``allow``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all subdomains
    where the url's path starts with the rule's path. The longest rule wins, and ``allow`` if two are as long.

    Pages without a rule are aliases if their addresses differ only in what ``alias_key`` leaves out, or if redirects or
    canonical links (``links`` with ``source`` and ``target`` urls) connect them over any number of steps. If a rule
    allows any alias, all of them are allowed; else, if a rule blocks one, all are blocked. Ends of links count as aliases
    also where they are no pages themselves.

    Returns the input columns with ``host``, ``path``, ``rule`` (null without one) and ``verdict``; input columns of these
    names are replaced. A null url, or one without ``://``, has an empty host and path, no rule and no alias.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = with_rule(pages.select(*kept), rules)
    linked = with_rule(links.select(F.explode(F.array("source", "target")).alias("url")).distinct(), rules)

    ends = links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"))
    groups = connected_components(ends).select(F.col("node").alias("_alias"), F.col("component").alias("_group"))
    judged, linked = (x.join(groups, "_alias", "left").withColumn("_group", F.coalesce("_group", "_alias")) for x in (judged, linked))
    known = judged.select("_group", "_best").unionAll(linked.select("_group", "_best")).where("_best is not null and _group is not null")
    known = known.groupBy("_group").agg(F.max("_best.allows").alias("_alias_allows"))
    judged = judged.join(known, "_group", "left")
    allows = F.coalesce("_best.allows", "_alias_allows", F.lit(True))
    return judged.select(*kept, "host", "path", F.col("_best.rule").alias("rule"), F.when(allows, "allow").otherwise("block").alias("verdict"))
