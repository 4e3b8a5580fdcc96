"""Allow and block rules for URLs, applied by a sorted sweep.

A host is written with its labels reversed (``www.example.org`` becomes ``org/example/www/``), so a host
and all its subdomains form one interval of keys. URLs and rule hosts are sorted together by key and swept once. At
each rule host the sweep takes over the stack of nested rules that are active there: its own and those of the
domains above it. A URL needs only the latest stack before it, since every rule host whose interval holds the
URL's key also holds all keys between the two.

The sorted rows are cut into slices of about equal size, also within a common host, and each slice starts with the last stack of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import ascii_lower
from tessera.operators.ranking import SLICE, slice_in_order
from tessera.sources.tables import read_table

SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each closed by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """host, path and verdict of each rule."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule host's key with the rules of that host and of all domains above it."""
    rule = rules.where("host is not null and path is not null").select(
        host_key(ascii_lower("host")).alias("key"), "path", "verdict", F.concat("host", "path").alias("rule")
    )
    labels = F.split(F.col("node"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "/"), F.lit("/")))
    nodes = rule.select(F.col("key").alias("node")).distinct().select("node", F.explode(above).alias("key"))
    # Longest rule first in order of comparison; of equally long ones the deeper host.
    entry = F.struct(F.length("rule").alias("size"), F.col("key"), F.col("path"), F.col("rule"), F.col("verdict"))
    return nodes.join(rule, "key").groupBy("node").agg(F.collect_set(entry).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, url, host, path, the longest fitting rule and its verdict.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path. Without one, ``rule`` is null and
    the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows are judged alike; no row is dropped. Other columns are not read.
    """
    host = host_of(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        host_key(host).alias("key"), F.lit(True).alias("is_url"), "page_id", "url", host.alias("host"), path_of(F.col("url")).alias("path"),
    )
    nodes = rule_stacks(rules).select(F.col("node").alias("key"), F.lit(False).alias("is_url"), "stack")
    sliced = slice_in_order(urls.unionByName(nodes, allowMissingColumns=True), [], ["key", "is_url", "page_id"])
    # One row per slice: the stack that is active at its start.
    ends = sliced.groupBy(SLICE).agg(F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("end"))
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(SLICE, F.last("end", ignorenulls=True).over(before).alias("carried"))
    in_order = Window.partitionBy(SLICE).orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = sliced.withColumn("stack", F.last("stack", ignorenulls=True).over(in_order)).join(carried, SLICE).withColumn("stack", F.coalesce("stack", "carried"))
    fits = F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"]))
    return swept.where("is_url").withColumn("best", F.array_max(fits)).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"), "url",
    )


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), rules_table(spark, SITE_RULES))
