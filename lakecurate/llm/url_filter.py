"""Allow and block lists over host suffixes and path prefixes.

A rule names a host and a path prefix.  It fits a URL whose host is the rule's
or a subdomain of it and whose path starts with the rule's.  Each URL expands
into host-suffix and path-prefix expressions; the expressions meet the rules
in an equi-join on short digest prefixes, full digests then confirm a match,
and the longest rule decides.  Everything is built-in functions: the scan reads
two columns, and only one small row per URL is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.tables import broadcast_if_small
from lakecurate.session import Tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGEST_PREFIX = 8  # hex digits of the equi-join key
DEFAULT_VERDICT = "allow"

# (host, path prefix, verdict)
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda start: F.array_join(F.slice(labels, start, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url)``.

    ``rules`` has ``host``, ``path`` and ``verdict``; the rule with the longest
    host and path together wins, and of equal rules the one that blocks.  A URL
    no rule fits gets a null rule and the default verdict; so does a null URL or
    one without ``://``, whose host and path are empty.  Repeated rows are
    judged separately; other columns of ``pages`` are left out.
    """
    rule = F.concat("host", "path")
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.substring(F.sha2(rule, 256), 1, DIGEST_PREFIX).alias("short"),
        F.sha2(rule, 256).alias("rule_digest"), rule.alias("rule"), "verdict")
    # A path prefix can only match a rule of its own length, so just those lengths are cut.
    lengths = rules.where("path IS NOT NULL").agg(
        F.array_sort(F.collect_set(F.length("path"))).alias("lengths"), F.count("*").alias("rules")).first()
    listed = broadcast_if_small(listed, lengths["rules"])

    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id",
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = F.filter(F.lit(lengths["lengths"] or [0]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(
        _host_suffixes(F.col("host")),
        lambda suffix: F.transform(fitting, lambda n: F.concat(suffix, F.col("path").substr(F.lit(1), n)))))
    expanded = urls.withColumn("expression", F.explode_outer(expressions)) \
        .withColumn("digest", F.sha2("expression", 256)).drop("expression") \
        .withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))
    fits = expanded.join(listed, "short", "left") \
        .withColumn("match", F.when(F.col("digest") == F.col("rule_digest"),
                                    F.struct(F.length("rule").alias("length"), "verdict", "rule")))
    return fits.groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max("match").alias("match")) \
        .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                F.coalesce("match.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the page rules on every page's URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(Tables(spark, tables_dir).read("pages"), rules)
