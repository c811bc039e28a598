"""Nearest neighbours by inner product, scanning each probed list only as far as needed.

The vectors are dealt to lists around centres, and every query probes the lists
nearest to it. All vectors are rotated at random, so any part of their columns
is a fair sample of the whole distance. Within a list, distances grow column
block by column block; after each block a hypothesis test abandons candidates
that are very unlikely to end among the nearest. What is left is scored exactly.

The largest inner product becomes the smallest distance when every candidate
gets one more component that brings all of them to the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import vectors
from fleetlens.session import checkpoint_root
from fleetlens.sources.readings import read_table

#: Candidates, and queries, that one task compares at once.
BLOCK_ROWS = 4_096

#: Lists, at most: what every executor gets are their centres.
MOST_LISTS = 1_024

#: Share of the lists that a query probes; embeddings without clusters need most of them.
PROBED = 0.8

#: Columns per scan step.
COLUMNS = 16

#: Standard errors that a partial distance may exceed its bound by before the candidate is abandoned.
DOUBT = 2.5

#: Share of open pairs below which following up only these costs less than a matrix product of all.
FEW = 1 / 64

_FOUND = "query_id long, vec_id long, score double"


class _Space:
    """Lists and rotation shared by all tasks."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float):
        self.longest = longest
        width = sample.shape[1] + 1
        self.rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((width, width)))[0]
        self.centres = vectors.centres_of(self.candidates(sample), lists)
        self.probes = math.ceil(PROBED * len(self.centres))

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Candidates brought to equal length, then rotated."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (points**2).sum(1)))
        return np.column_stack([points, rest]) @ self.rotation

    def queries(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.zeros(len(points))]) @ self.rotation


def _survivors(
    queries: np.ndarray, candidates: np.ndarray, bound: np.ndarray, near: np.ndarray, k: int, rounding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose squared distance may be within the query's ``bound`` and among its ``k`` smallest.

    Only pairs marked in ``near`` are considered. While many of them are open,
    matrix products advance all distances at once; then only the open pairs' go on.
    """
    width = queries.shape[1]
    partial, few = np.zeros(near.shape), False
    for start in range(0, width, COLUMNS):
        stop = min(width, start + COLUMNS)
        a, b = queries[:, start:stop], candidates[:, start:stop]
        slack = (1 + DOUBT / math.sqrt(stop)) ** 2 if stop < width else 1 + 1e-9
        limit = (bound * slack + rounding) * stop / width
        if few:
            partial += ((a[q] - b[c]) ** 2).sum(1)
            still = partial <= limit[q]
            partial, q, c = partial[still], q[still], c[still]
            continue
        partial += (b**2).sum(1) - 2 * a @ b.T  # without the query's own squares
        own = (queries[:, :stop] ** 2).sum(1)
        near &= partial <= (limit - own)[:, None]
        if np.count_nonzero(near) < FEW * near.size:
            few, (q, c) = True, np.nonzero(near)
            partial = partial[q, c] + own[q]
    if few:
        return q, c
    if k < len(candidates):
        partial[~near] = np.inf
        near &= partial <= np.partition(partial, k - 1, axis=1)[:, k - 1 : k] + rounding
    return np.nonzero(near)


def _search(space, k: int):
    """A task that compares a block of candidates with a block of queries and returns each query's best ``k``."""

    def found(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        here = space.value
        points, wanted = vectors.matrix(candidates["vector"]), vectors.matrix(queries["vector"])
        ids, query_ids, least = candidates["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["least"].to_numpy("f8")
        bound = (wanted**2).sum(1) + here.longest**2 - 2 * least  # no bound yet: infinite
        turned, turned_queries = here.candidates(points), here.queries(wanted)
        rounding = 1e-9 + 1e-12 * here.longest**2
        parts = []
        for at in range(0, len(wanted), 64):
            some = slice(at, at + 64)
            others = ids != query_ids[some, None]
            q, c = _survivors(turned_queries[some], turned, bound[some], others, k, rounding)
            q = q + at
            score = np.einsum("ij,ij->i", wanted[q], points[c])
            best = np.lexsort((ids[c], -score, q))
            q, c, score = q[best], c[best], score[best]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            keep = (place < k) & (score >= least[q])
            parts.append(pd.DataFrame({"query_id": query_ids[q[keep]], "vec_id": ids[c[keep]], "score": score[keep]}))
        return pd.concat(parts, ignore_index=True)

    return found


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: each query's ``k`` largest inner products.

    ``queries`` has query_id and vector; a candidate with the query's own id is
    left out. Vectors that are null, zero, not finite or of another length than
    most take no part. Ties go to the smaller vec_id. The search is approximate
    in which candidates it finds and exact in their scores.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(vectors.usable(F.col("vector")))
    asked = queries.select("query_id", F.col("vector").cast("array<double>").alias("vector")).filter(vectors.usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("count"), F.max(length).alias("longest"))
    usual = widths.orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.filter(F.size("vector") == usual.width) for x in (rows, asked))
    sample = vectors.matrix(vectors.sample_of(rows, "vec_id")["vector"])
    space = spark.sparkContext.broadcast(_Space(sample, max(1, min(MOST_LISTS, usual["count"] * 2 // BLOCK_ROWS)), usual.longest))

    @F.pandas_udf("int")
    def list_of(points: pd.Series) -> pd.Series:
        return pd.Series(vectors.nearest_centre(space.value.candidates(vectors.matrix(points)), space.value.centres) if len(points) else [], dtype="i4")

    @F.pandas_udf("array<int>")
    def probed(points: pd.Series) -> pd.Series:
        if not len(points):
            return pd.Series([], dtype="O")
        centres = space.value.centres
        order = ((centres**2).sum(1) - 2 * space.value.queries(vectors.matrix(points)) @ centres.T).argsort(1, kind="stable")
        return pd.Series(list(order[:, : space.value.probes].astype("i4")))

    listed = rows.withColumn("list", list_of("vector")).checkpoint()
    blocks = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = asked.withColumn("lists", probed("vector")).checkpoint()
    query_blocks = math.ceil(max(1, asked.count()) / BLOCK_ROWS)
    unit = ["list", "block", "query_block"]
    candidates = (
        listed.join(F.broadcast(blocks), "list")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .select(*unit, "vec_id", "vector")
        .groupBy(*unit)
    )
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))

    def probe(queries: DataFrame) -> DataFrame:
        """The best of every probed block that beat what the query already has."""
        placed = queries.join(F.broadcast(blocks), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return candidates.cogroup(placed.select(*unit, "query_id", "vector", "least").groupBy(*unit)).applyInPandas(_search(space, k), _FOUND)

    first = probe(asked.withColumn("list", F.col("lists")[0]).withColumn("least", F.lit(float("-inf")))).checkpoint()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    rest = asked.join(bounds, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    more = probe(rest.withColumn("list", F.explode(F.slice("lists", 2, 1 << 30))))
    ranked = first.union(more).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    queries = embeddings.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    return nearest(embeddings, queries)
