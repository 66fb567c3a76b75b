"""Allow and block rules for URLs, looked up by hash.

A rule is a host and the beginning of a path, and covers the host's subdomains. Each URL is
expanded into the host suffixes and path prefixes that a rule could name. These join the
rules on a short hash prefix; the full digest and the path then confirm a match, and the
longest rule decides. Each distinct host and path is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrace.llm.shared import join_groups, read_table

RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""
HASH_PREFIX = 8


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty if the URL is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; columns of these names are replaced.

    ``rules`` has host, path and verdict. A rule fits if the URL's host is the rule's or ends
    in a dot and it, and the URL's path starts with the rule's. Of several, the longest (host
    and path together) wins, then the one with the longer host, then ``block``. Without any,
    rule is null and verdict is ``default``. Null, repeated and malformed URLs are judged like
    any others. Rules with a null are ignored.
    """
    # a rule is looked up under its path up to the last slash
    anchor = F.regexp_extract("path", r"^(?s)(.*/)?", 0)
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("_rule"), F.col("path").alias("_rule_path"), F.length("host").alias("_rule_host"), F.col("verdict").alias("_verdict"),
        F.sha2(F.concat("host", anchor), 256).alias("_rule_digest"), (_count(F.col("host"), ".") + 1).alias("_labels"), _count(F.col("path"), "/").alias("_depth"),
    )
    # no rule has more labels or slashes than these, so longer expressions can't match
    labels, depth = rules.agg(F.coalesce(F.max("_labels"), F.lit(0)), F.coalesce(F.max("_depth"), F.lit(0))).first()
    rules = rules.withColumn("_short", F.substring("_rule_digest", 1, HASH_PREFIX))

    host, path = url_host_and_path(pages[url])
    judged = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(_count(F.col("host"), ".") + 1, F.lit(max(labels, 1)))), lambda i: F.call_function("substring_index", "host", F.lit("."), -i))
    slashes = F.least(_count(F.col("path"), "/"), F.lit(depth))
    prefixes = F.transform(
        F.sequence(F.lit(0), slashes), lambda i: F.when(i == 0, "").otherwise(F.concat(F.call_function("substring_index", "path", F.lit("/"), i), F.lit("/")))
    )
    expressions = (
        judged.select("host", "path").distinct()
        .withColumn("_suffix", F.explode(suffixes)).withColumn("_prefix", F.explode(prefixes))
        .withColumn("_digest", F.sha2(F.concat("_suffix", "_prefix"), 256)).withColumn("_short", F.substring("_digest", 1, HASH_PREFIX))
    )
    matches = expressions.join(rules, "_short").where((F.col("_digest") == F.col("_rule_digest")) & F.startswith("path", "_rule_path"))
    order = F.struct(F.length("_rule"), "_rule_host", F.col("_verdict") == "block", "_rule", "_verdict")
    best = matches.groupBy("host", "path").agg(F.max(order).alias("_best"))
    best = best.select("host", "path", F.col("_best._rule").alias("rule"), F.col("_best._verdict").alias("verdict"))
    return join_groups(judged, best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL under the library's rules."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")


# The same on DuckDB, comparing every URL with every rule.
JUDGED_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), urls AS (
  SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts
)
SELECT u.page_id, any_value(u.host) AS host, any_value(u.path) AS path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY u.page_id
"""
