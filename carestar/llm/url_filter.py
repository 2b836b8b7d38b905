"""URL rules by host and path, matched as hashed expressions.

Every URL is expanded into the expressions that a rule for it could have: each
suffix of its host with each prefix of its path. Expressions meet rules in an
equi-join on a short piece of their digest; the full digest then confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8

PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, in lower case; '' if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each different url that a rule fits.

    rules has host, path and verdict. A rule fits its host and all subdomains
    where the path starts with the rule's. Of the rules that fit, the longest
    (host and path together) decides, then the one with the longer host; if the
    same rule is given with both verdicts, 'block' wins. Rules with a null part
    are ignored, and no rule fits a null url.
    """
    named = rules.where("host is not null and path is not null and verdict is not null").select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    digest = lambda text: F.sha2(text, 256)
    named = named.withColumn("rule", F.concat("rule_host", "rule_path")) \
        .groupBy("rule_host", "rule_path", "rule").agg(F.max("verdict").alias("verdict")) \
        .withColumn("full", digest(F.concat_ws("\n", "rule_host", "rule_path"))) \
        .withColumn("short", F.left("full", F.lit(PREFIX_DIGITS)))
    # Only prefixes as long as some rule's path can match one, at most one length per character of a URL,
    # and only suffixes with no more labels than some rule's host.
    longest = named.agg(F.struct(F.sort_array(F.collect_set(F.length("rule_path"))).alias("paths"),
                                 F.max(F.size(F.split("rule_host", r"\."))).alias("labels")))

    pages = urls.select("url").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    expanded = pages.withColumn("longest", longest.scalar()).withColumn("lengths", F.col("longest.paths")).select(
        "url",
        F.explode(F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - F.col("longest.labels") + 1), F.size(labels)),
                              lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("suffix"),
        F.filter("lengths", lambda n: n <= F.length("path")).alias("lengths"), "path") \
        .select("url", "suffix", F.explode("lengths").alias("n"), "path") \
        .select("url", digest(F.concat_ws("\n", "suffix", F.expr("left(path, n)"))).alias("url_full")) \
        .withColumn("short", F.left("url_full", F.lit(PREFIX_DIGITS)))
    return expanded.join(named, "short").where("url_full = full").groupBy("url").agg(
        F.max(F.struct(F.length("rule").alias("size"), F.length("rule_host").alias("host_size"),
                       "rule", "verdict")).alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of urls (id, url) with host, path, rule and verdict; other columns are left out.

    Without a fitting rule the rule is null and the verdict is the default.
    """
    urls = urls.select("id", "url")
    return urls.join(deciding_rules(urls, rules), "url", "left").select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each crawled page by its URL, under the crawl's host and path rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(F.col("page_id").alias("id"), "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).withColumnRenamed("id", "page_id")
