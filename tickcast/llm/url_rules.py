"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. It applies to that host and all its
subdomains. Each distinct (host, path) of the input is expanded into the expressions that
could equal a rule, the expressions meet the rules in an equi-join on a short hash prefix,
and the full digest decides. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8  # hexadecimal digits of the joined hash prefix: 32 bits, as in hashed block lists

#: (host, start of the path, action)
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a DataFrame of host, path and action."""
    rows = [F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "action"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls``.

    The longest fitting rule (host and path together) wins; of equally long ones, a block.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``. Existing columns
    of the four names are replaced. Repeated rows stay. Rules with a null or empty host never fit.

    A URL gets one expression for each pair of label count and path length that occurs among
    the rules, so a long host or path costs no more than a short one. Only distinct (host, path)
    pairs are expanded: a site with a third of all rows is judged once for each path.
    """
    named = urls.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else urls
    parts = named.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    known = (rules.where("host is not null and host <> '' and path is not null and action is not null")
             .select(F.concat("host", "path").alias("rule"), "action",
                     F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
             .withColumn("digest", F.sha2("rule", 256)))
    # One small row: the distinct shapes of the rules, not the rules.
    shapes = known.agg(F.collect_set(F.struct("labels", "length")).alias("shapes")).first()["shapes"]
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    expressions = F.array(*(
        F.when((F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["length"]),
               F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])))
        for s in sorted(shapes)))
    expanded = (parts.select("host", "path").distinct()
                .select("host", "path", F.explode(F.array_compact(expressions)).alias("expression"))
                .withColumn("digest", F.sha2("expression", 256)))
    prefix = lambda side: F.substring(side["digest"], 1, PREFIX_DIGITS)
    best = (expanded.join(known, prefix(expanded) == prefix(known))
            .where(expanded["digest"] == known["digest"])
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), (F.col("action") == "block").alias("blocks"),
                                "rule", "action")).alias("best")))
    return (parts.join(best, ["host", "path"], "left")
            .select(*[parts[c] for c in parts.columns], F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the site rules."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return (judge_urls(pages, rules_table(spark, SITE_RULES))
            .select("page_id", "host", "path", "rule", "verdict"))


JUDGE_PAGE_URLS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages),
rules(h, p, action) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                               ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path,
       (SELECT arg_max(h || p, length(h || p)) FROM rules
        WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)) AS rule,
       coalesce((SELECT arg_max(action, length(h || p)) FROM rules
                 WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)), 'allow') AS verdict
FROM parts
"""
