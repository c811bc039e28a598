"""Link near-equal embeddings of the same label, exactly and without writing out the pairs.

Equal vectors are merged first and counted with their number of copies. The
rest of each label is dealt to cells around centres; pairs of cells whose
covering radii keep them apart are dropped, and within the remaining pairs a
dual traversal of two cover trees finds every close pair. Cells with many
vectors are compared block by block, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import vectors
from fleetlens.llm.components import connected_components
from fleetlens.llm.cover_tree import CloseLinks, CoverTree, smallest_reachable
from fleetlens.session import checkpoint_root
from fleetlens.sources.readings import read_table

#: Vectors in one block; a task compares two blocks.
BLOCK_ROWS = 4_096

#: Cells over all labels, at most: what every executor gets are their centres.
MOST_CELLS = 2_048


def _cells(distinct: DataFrame) -> DataFrame:
    """Add the ``cell`` within each label, its ``centre`` and the ``distance`` to it; vectors become unit vectors."""
    total = distinct.count()
    sample = vectors.sample_of(distinct.select("first", "label", "width", "vector"), "first")
    cells = min(MOST_CELLS, total // BLOCK_ROWS)
    centres = {}
    for key, rows in sample.groupby(["label", "width"]):
        points = vectors.matrix(rows["vector"])
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        centres[key] = vectors.centres_of(points, max(1, round(cells * len(rows) / len(sample))))
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("unit array<double>, cell int, centre array<double>, distance double")
    def placed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for labels, rows in batches:
            out = []
            for label, row in zip(labels, rows):
                unit = row.astype("f8")
                unit = unit / np.abs(unit).max()
                unit /= np.linalg.norm(unit)
                known = shared.value.get((label, len(unit)))
                if known is None:  # a label too rare for the sample: one cell around the origin
                    known = np.zeros((1, len(unit)))
                apart = np.linalg.norm(known - unit, axis=1)
                cell = int(apart.argmin())
                out.append((unit, cell, known[cell], float(apart[cell])))
            yield pd.DataFrame(out, columns=["unit", "cell", "centre", "distance"])

    return distinct.withColumn("place", placed("label", "vector")).select("first", "copies", "label", "width", "place.*")


def _close_in_blocks(cosine: float):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        points, copies, ids = vectors.matrix(rows["unit"]), rows["copies"].to_numpy(), rows["first"].to_numpy()
        sides = [np.flatnonzero(rows["side"] == s) for s in (0, 1)]
        trees = [CoverTree(points[side]) if len(side) else None for side in sides]
        count, links = np.zeros(len(rows), "i8"), np.zeros((2, 0), int)
        if trees[0] is not None:
            other = 1 if trees[1] is not None else 0
            if other or rows["alone"].iloc[0]:
                found = CloseLinks(trees[0], trees[other], copies[sides[0]], copies[sides[other]], cosine)
                count[sides[0]] += found.left_count
                count[sides[other]] += found.right_count
                links = np.concatenate([links, *(np.stack([sides[0][i], sides[other][j]]) for i, j in found.links)], axis=1)
        root = smallest_reachable(len(rows), *links)
        linked = count > 0
        return pd.DataFrame({"first": ids[linked], "links": count[linked], "root": ids[root[linked]]})

    return compared


def link_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of equal, non-null label and equal length are linked when their
    cosine, in double precision, is at least ``cosine``. Null and zero vectors
    and those with null or non-finite components link with nothing. Rows that
    repeat a vec_id are each returned and count as vectors of their own.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    usable = F.col("label").isNotNull() & vectors.usable(F.col("vector"))
    distinct = (
        rows.filter(usable)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    placed = _cells(distinct).checkpoint()

    cell = ["label", "width", "cell"]
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    cells = placed.groupBy(*cell).agg(blocks.alias("blocks"), F.max("distance").alias("radius"), F.first("centre").alias("centre")).checkpoint()
    nodes = cells.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = nodes.select("label", "width", *[F.col(c).alias("other_" + c) for c in ("cell", "block", "radius", "centre")])
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-7
    pairs = (
        nodes.join(other, ["label", "width"])
        .filter(F.struct("cell", "block") <= F.struct("other_cell", "other_block"))
        .filter(apart <= F.col("radius") + F.col("other_radius") + reach)
        .withColumn("pair", F.struct("label", "width", "cell", "block", "other_cell", "other_block"))
        .withColumn("alone", F.struct("cell", "block") == F.struct("other_cell", "other_block"))
    )
    sides = pairs.select(*cell, "block", "pair", "alone", F.lit(0).alias("side")).union(
        pairs.filter(~F.col("alone")).select("label", "width", "other_cell", "other_block", "pair", "alone", F.lit(1))
    )
    dealt = placed.join(cells.select(*cell, "blocks"), cell).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
    compared = (
        dealt.join(sides, [*cell, "block"])
        .select("pair", "alone", "side", "first", "copies", "unit")
        .groupBy("pair")
        .applyInPandas(_close_in_blocks(cosine), "first long, links long, root long")
        .checkpoint()
    )
    counts = compared.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("first").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.select("label", "vector", "first", "copies")
        .join(counts, "first", "left")
        .join(roots.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    linked = rows.filter(usable).join(classes, ["label", "vector"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    single = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(single).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
