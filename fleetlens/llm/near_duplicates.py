"""Group documents that share most of their five-word shingles.

Documents with equal shingle sets are merged first. The others get a MinHash
signature, which is sorted in several orders of its values (an LSH forest).
Documents that share a prefix in an order form a region. Within it, those with
the longest common prefix are compared first, on their full shingle sets: in
crowded regions that prefix is long, in sparse ones short, so the depth adapts
by itself. What neighbours leave apart is compared with the rest of the region,
as separately edited copies can each be similar to their original and yet stand
far from it.

Regions are compared inside tasks, which return only the links that connect
groups, never all similar pairs. Large regions are cut into blocks. Documents
that are still outside a region's main group then visit its other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bloom import BlockedBloomFilter
from fleetlens.llm.components import connected_components
from fleetlens.llm.hashing import WordHashes
from fleetlens.session import checkpoint_root
from fleetlens.sources.readings import read_table

#: Values in a signature, orders in which it is sorted, and values compared in each.
VALUES, ORDERS, DEPTH = 96, 16, 12

#: Values that documents of a region share at least.
LEAST_DEPTH = 3

#: Documents of a region, and shingles of them together, that one task compares.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000

_draw = np.random.default_rng(7)
_SHIFT, _FACTOR = (_draw.integers(0, 1 << 63, (VALUES, 1), "u8") * np.uint64(2) + np.uint64(1) for _ in range(2))
_ORDERS = [_draw.permutation(VALUES)[:DEPTH] for _ in range(ORDERS)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``VALUES`` hash functions, 16 bits of the smallest hash among the shingles."""
    least = np.full(VALUES, np.iinfo("u8").max, "u8")
    for at in range(0, len(shingles), 4_096):
        least = np.minimum(least, ((shingles[at : at + 4_096] ^ _SHIFT) * _FACTOR).min(1))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype("<u2")


def _sketch(spark: SparkSession, text: Column) -> Column:
    """Shingle count, digest of the shingle set and signature of a text."""
    shared = spark.sparkContext.broadcast(WordHashes())

    @F.pandas_udf("n_shingles long, digest binary, signature binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shared.value.shingles(text)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found).tobytes()))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return sketched(F.coalesce(text.cast("string"), F.lit("")))


def _shingle_set(spark: SparkSession, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(WordHashes())

    @F.pandas_udf("binary")
    def collected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: shared.value.shingles(text).tobytes())

    return collected(text)


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _sorted_orders(signatures: pd.Series) -> pd.Series:
    values = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, VALUES)
    # Big-endian, so that binary order is the order of the values.
    keys = [np.ascontiguousarray(values[:, order]).astype(">u2") for order in _ORDERS]
    return pd.Series([[key[i].tobytes() for key in keys] for i in range(len(values))], dtype="O")


def _regions(sets: DataFrame) -> DataFrame:
    """``region``, ``blocks``, ``block``, ``key`` and ``doc_id`` of documents that share a prefix with others, in each order."""
    keys = sets.select("doc_id", "n_shingles", F.posexplode(_sorted_orders("signature")).alias("order", "key"))
    keys = keys.withColumn("region", F.xxhash64("order", F.substring("key", 1, 2 * LEAST_DEPTH)))
    parts = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    shared = keys.groupBy("region").agg(F.count("*").alias("n"), F.ceil(parts).cast("int").alias("blocks")).filter("n > 1")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    return keys.join(shared, "region").select("region", "blocks", block, "key", "doc_id", "n_shingles")


class _Region:
    """Documents of one block of a region, sorted by key, with the groups they are known to be in."""

    def __init__(self, rows: pd.DataFrame, percent: int):
        rows = rows.sort_values(["key", "doc_id"])
        self.ids, self.percent = rows["doc_id"].to_numpy(), percent
        self.sets = [np.frombuffer(s, "u8") for s in rows["shingles"]]
        self.sizes = np.array([len(s) for s in self.sets])
        self.group = np.unique(rows["component"], return_inverse=True)[1]
        self.guest = rows["guest"].to_numpy(bool)
        self.main = np.bincount(self.group).argmax()
        self.links: list[tuple[int, int]] = []

    def _similar(self, shared, a, b):
        return 100 * shared >= self.percent * (self.sizes[a] + self.sizes[b] - shared)

    def _link(self, a: int, b: int) -> None:
        self.links.append((self.ids[a], self.ids[b]))
        kept, gone = self.group[a], self.group[b]
        if gone == self.main:
            kept, gone = gone, kept
        self.group[self.group == gone] = kept

    def connect(self) -> list[tuple[int, int]]:
        """Links that connect everything similar enough, unless connected already; of guests, only those with others."""
        if not self.guest.any():
            for a in range(len(self.ids) - 1):
                if self.group[a] != self.group[a + 1]:
                    shared = len(np.intersect1d(self.sets[a], self.sets[a + 1], assume_unique=True))
                    if self._similar(shared, a, a + 1):
                        self._link(a, a + 1)
            self.main = np.bincount(self.group).argmax()
        compared = np.flatnonzero(self.guest) if self.guest.any() else np.arange(len(self.ids))
        if len(self.ids) > 2 or self.guest.any():
            self._compare(compared)
        return self.links

    def _compare(self, compared: np.ndarray) -> None:
        """Compare documents outside the main group with all but guests, through an index of their shingles."""
        hosts = np.flatnonzero(~self.guest)
        if not len(hosts) or (self.group == self.main).all():
            return
        shingles, owner = np.concatenate([self.sets[h] for h in hosts]), np.repeat(np.arange(len(hosts)), self.sizes[hosts])
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        for a in compared:
            if self.group[a] == self.main:
                continue  # the others are compared with it
            first, last = (np.searchsorted(shingles, self.sets[a], side) for side in ("left", "right"))
            found = last - first
            places = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
            shared = np.bincount(owner[places], minlength=len(hosts))
            for b in hosts[self._similar(shared, a, hosts) & (self.group[hosts] != self.group[a])]:
                if self.group[a] != self.group[b]:
                    self._link(a, b)


def _region_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found in the blocks of regions; small regions share a task."""
    load = rows.agg(F.sum("n_shingles")).first()[0] or 1
    alone, shared = F.xxhash64("region", "block"), F.pmod("region", F.lit(-(-load // BLOCK_SHINGLES)))
    tasks = rows.withColumn("task", F.when(F.col("blocks") > 1, alone).otherwise(shared))

    def connected(task: pd.DataFrame) -> pd.DataFrame:
        links = [link for _, region in task.groupby(["region", "block"]) for link in _Region(region, percent).connect()]
        return pd.DataFrame(links, columns=["a", "b"], dtype="i8")

    full = tasks.join(sets, "doc_id").select("task", "region", "block", "key", "doc_id", "component", "guest", "shingles")
    return full.groupBy("task").applyInPandas(connected, "a long, b long")


def _groups(sets: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all documents that are similar enough to others; ``sets`` has one of each shingle set."""
    members = _regions(sets).checkpoint()
    named = members.select("doc_id").distinct()
    compared = BlockedBloomFilter(named, F.col("doc_id"))
    full = rows.filter(compared.may_hold(F.col("doc_id"))).join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = full.select("doc_id", _shingle_set(rows.sparkSession, F.col("text")).alias("shingles")).checkpoint()

    alone = members.withColumns({"component": F.col("doc_id"), "guest": F.lit(False)})
    links = _region_links(alone, full, percent).checkpoint()
    roots = connected_components(links).checkpoint()

    large = members.filter("blocks > 1").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = large.withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    main = large.groupBy("region", "component").count().groupBy("region").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")
    )
    large = large.join(main.filter("groups > 1"), "region")
    visits = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    guests = large.filter("component != main").withColumn("block", F.explode(visits)).withColumn("guest", F.lit(True))
    both = large.withColumn("guest", F.lit(False)).union(guests).checkpoint()
    if both.isEmpty():
        return roots
    more = _region_links(both, full, percent)
    return connected_components(roots.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)).checkpoint()


def near_duplicates(documents: DataFrame, percent: int = 80, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked when their shingle sets share at least ``percent``
    percent of their union; ``component_id`` is the smallest doc_id reachable
    through links. A text with fewer than five words is one shingle; null texts
    and texts without words have none and link with nothing. Rows that repeat a
    doc_id with the same text are each returned.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select("doc_id", F.col(text).alias("text"))
    sketches = rows.select("doc_id", _sketch(spark, F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    filled = sketches.filter("n_shingles > 0")
    sets = filled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    sets = sets.checkpoint()

    roots = _groups(sets, rows, percent)
    roots = roots.withColumnRenamed("node", "first")
    classes = sets.select("digest", F.col("doc_id").alias("first")).join(roots, "first", "left")
    classes = classes.select("digest", F.coalesce("component", "first").alias("component"))
    grouped = filled.join(classes, "digest").select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    empty = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 85 percent shared shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), percent=85)


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with its columns unchanged.

    Of rows that repeat both the doc_id and the text, one stays.
    """
    groups = near_duplicates(documents.select("doc_id", "text"))
    left = documents.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    repeated = groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id").checkpoint()
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(again.select(*documents.columns))
