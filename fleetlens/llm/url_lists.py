"""Judge URLs by a list of allowed and blocked hosts and paths.

A list entry is a canonical URL without its scheme: a host and the start of a
path. It fits the URLs of its host and all subdomains whose path starts with
its own. The longest fitting entry decides.

For every URL, the keys under which it could be listed are looked up in a
blocked Bloom filter of the list. Only possible hits go on to an exact hash
join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bloom import BlockedBloomFilter, bit_hash, block_hash
from fleetlens.sources.readings import read_table

ALLOW, BLOCK = "allow", "block"

#: The crawl's list: host, start of the path, verdict.
CRAWL_LIST = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host of a URL with A-Z in lower case; empty for null and for texts without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty for null and for texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to every row.

    ``listed`` has the columns host, path and verdict. Entries with a null are
    ignored; of equal entries that disagree, the blocking one counts. URLs that
    no entry fits, null and empty ones included, have no rule and get the
    ``unlisted`` verdict. All other columns and repeated rows stay; existing
    columns of the four new names are replaced.
    """
    entries = listed.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    known = BlockedBloomFilter(entries, F.col("host"), F.col("path"))
    shape = entries.agg(F.max(F.size(F.split("host", r"\."))), F.array_sort(F.collect_set(F.length("path")))).first()
    labels, lengths = shape[0] or 0, shape[1] or []

    # The keys under which a URL could be listed: ends of its host with starts of its path.
    host_labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(0), F.least(F.size(host_labels), F.lit(max(labels, 1))) - 1),
        lambda left_out: F.array_join(F.slice(host_labels, F.size(host_labels) - left_out, left_out + 1), "."),
    )
    paths = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path")))))

    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*names).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("keys", keys)
    possible = known.may_hold_each(
        F.transform("keys", lambda k: block_hash(k["host"], k["path"])), F.transform("keys", lambda k: bit_hash(k["host"], k["path"]))
    )
    hits = rows.withColumn("possible", possible).select(
        "row", "page", "host", "path", F.explode_outer(F.filter("keys", lambda k, i: F.get("possible", i))).alias("key")
    )
    exact = entries.select(F.struct("host", "path").alias("key"), F.col("verdict").alias("listed_verdict"))
    fitting = F.when(
        F.col("listed_verdict").isNotNull(),
        F.struct(
            (F.length("key.host") + F.length("key.path")).alias("length"),
            F.concat("key.host", "key.path").alias("rule"),
            F.col("listed_verdict").alias("verdict"),
        ),
    )
    judged = hits.join(exact, "key", "left").groupBy("row").agg(
        F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), F.max(fitting).alias("best")
    )
    return judged.select(
        *[F.col("page")[c].alias(c) for c in names],
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's host, path, deciding rule and verdict under the crawl's list."""
    listed = spark.createDataFrame(CRAWL_LIST, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")
