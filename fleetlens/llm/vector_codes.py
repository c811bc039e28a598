"""Vectors compressed to a few bytes: each of their parts is replaced by the number of a similar entry in a codebook.

The codebooks are fitted by rounds of k-means in whole numbers, so the result
does not depend on how the vectors are spread over tasks. Vectors are gathered
to blocks where they are read, and every block gets one metric tree per part
(see ``anchor_tree``), written once and used in all rounds. A round sends the
entries to the tasks and gets back one sum per entry and task.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.anchor_tree import AnchorTree
from fleetlens.llm.vectors import finite, matrix
from fleetlens.session import scratch_path
from fleetlens.sources.readings import read_table

#: Parts that a vector is cut into, and so the bytes of its code.
PARTS = 4

#: Entries of a codebook; a code has one byte for each part.
ENTRIES = 256

ROUNDS = 4

#: Components are multiplied by this before they are rounded down to whole numbers.
SCALE = 1024

#: Vectors that share a tree.
BLOCK_ROWS = 4_096

_BLOCKS = "ids array<long>, labels array<int>, trees array<binary>"


def _whole(vectors: pd.Series) -> np.ndarray:
    """Vectors as whole numbers; an error where squared distances between their parts would not be exact."""
    whole = np.floor(matrix(vectors) * SCALE)
    if whole.size and whole.shape[1] * (2 * np.abs(whole).max()) ** 2 >= 2**53:
        raise ValueError("vector components are too large to be compressed; scale them down")
    return whole


def _planted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors with their trees."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        parts = np.split(_whole(rows["vector"]), PARTS, axis=1)
        labels = rows["label"].astype("Int32").astype("O").where(rows["label"].notna(), None)
        trees = [pickle.dumps(AnchorTree(part)) for part in parts]
        return pd.DataFrame({"ids": [rows["vec_id"].to_numpy()], "labels": [labels.to_list()], "trees": [trees]})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            rows = pd.concat(waiting, ignore_index=True)
            full = len(rows) // BLOCK_ROWS * BLOCK_ROWS
            for at in range(0, full, BLOCK_ROWS):
                yield block(rows[at : at + BLOCK_ROWS])
            waiting = [rows[full:]]
    rows = pd.concat(waiting, ignore_index=True) if waiting else []
    if len(rows):
        yield block(rows)


def _summed(codebooks):
    """A task that gives, for each part and entry, the number and the sum of the parts nearest to it."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.value.shape), np.zeros(codebooks.value.shape[:2], "i8")
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(trees):
                    more, number = pickle.loads(tree).totals(codebooks.value[part])
                    sums[part] += more
                    counts[part] += number
        part, entry = np.nonzero(counts)
        columns = {"part": part, "entry": entry, "count": counts[part, entry]}
        yield pd.DataFrame(columns | {f"sum_{i}": total for i, total in enumerate(sums[part, entry].astype("i8").T)})

    return task


def _coded(codebooks):
    """A task that gives each vector's code and its squared distance from what the code stands for."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, error = np.empty((len(ids), PARTS), "u1"), np.zeros(len(ids))
                for part, tree in enumerate(map(pickle.loads, trees)):
                    codes[:, part] = code = tree.codes(codebooks.value[part])
                    error[tree.order] += ((tree.points - codebooks.value[part][code[tree.order]]) ** 2).sum(1)
                yield pd.DataFrame(
                    {
                        "vec_id": ids,
                        "label": pd.array(labels, "Int32"),
                        "code": [row.tobytes().hex() for row in codes],
                        "error": error.astype("i8"),
                    }
                )

    return task


def fit_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` of k-means from the vectors ``first``."""
    codebooks = np.stack(np.split(first, PARTS, axis=1))
    width = codebooks.shape[2]
    names = [f"sum_{i}" for i in range(width)]
    schema = "part int, entry int, count long, " + ", ".join(f"{name} long" for name in names)
    for _ in range(rounds):
        sent = blocks.sparkSession.sparkContext.broadcast(codebooks)
        totals = blocks.select("trees").mapInPandas(_summed(sent), schema).groupBy("part", "entry")
        found = totals.agg(*[F.sum(name).alias(name) for name in ("count", *names)]).toPandas()
        codebooks = codebooks.copy()
        means = found[names].to_numpy("i8") // found[["count"]].to_numpy("i8")
        codebooks[found["part"], found["entry"]] = means
    return codebooks


def compressed(embeddings: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector.

    ``code`` has two hex digits for each part. ``error`` is the squared
    distance, in whole steps, between the vector and what its code stands for;
    ``label_error`` sums it over all vectors of the label, those without a
    label together. The codebooks start from the vectors with the smallest ids.

    Vectors that are null or hold a null or non-finite component are left out,
    as are those of another length than most. Repeated rows are vectors of
    their own; other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("int").alias("label"))
    rows = rows.filter(finite(F.col("vector")) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    if usual.width % PARTS:
        raise ValueError(f"vectors of {usual.width} components cannot be cut into {PARTS} equal parts")
    rows = rows.filter(F.size("vector") == usual.width)
    path = scratch_path(spark, "vector-blocks")
    rows.mapInPandas(_planted, _BLOCKS).write.parquet(path)
    blocks = spark.read.parquet(path)
    first = _whole(rows.orderBy("vec_id", "vector").limit(entries).toPandas()["vector"])
    codebooks = fit_codebooks(blocks, first, rounds)
    listed = ",".join(map(str, codebooks.astype("i8").ravel().tolist()))

    path = scratch_path(spark, "vector-codes")
    sent = spark.sparkContext.broadcast(codebooks)
    blocks.mapInPandas(_coded(sent), "vec_id long, label int, code string, error long").write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    out = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    digest = hashlib.sha256(listed.encode()).hexdigest()
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compressed ``embeddings``."""
    return compressed(read_table(spark, data_dir, "embeddings"))
