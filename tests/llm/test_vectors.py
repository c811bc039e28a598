"""Vector links and neighbours against brute force, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import vector_search
from fleetlens.llm.cover_tree import CloseLinks, CoverTree
from fleetlens.llm.vector_links import link_vectors
from fleetlens.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    points = draw.standard_normal((400, 16))
    points[200:300] = points[0] + draw.standard_normal((100, 16)) * 0.12
    points[300:320] = points[1]
    points[320:330] = points[2] * 3
    return points.astype("f4")


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(1100, vectors[0].tolist(), None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tree_counts_all_close_pairs():
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.standard_normal((300, 8)), draw.standard_normal(8) + draw.standard_normal((700, 8)) * 0.2])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, one = CoverTree(points), np.ones(len(points), "i8")
    found = CloseLinks(tree, tree, one, one, 0.95)
    assert (found.left_count + found.right_count == (points @ points.T >= 0.95).sum(1) - 1).all()


def test_links(embeddings, vectors):
    found = {r.vec_id: r for r in link_vectors(embeddings, 0.98).collect()}
    assert len(found) == 407
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(close, False)
    reach = close | np.eye(400, dtype=bool)
    for _ in range(9):
        reach = reach.astype(int) @ reach.astype(int) > 0
    for i in range(400):
        assert (found[i].n_links, found[i].component_id) == (close[i].sum(), reach[i].argmax())
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)
    assert link_vectors(embeddings.limit(0)).count() == 0


def test_neighbours(spark, embeddings, vectors):
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr("vec_id AS query_id", "embedding AS vector")
    found = nearest(embeddings, queries, k=5).orderBy("query_id", "rank").collect()
    points = np.concatenate([vectors, vectors[:1]]).astype("f8")
    ids = np.array([*range(400), 1100])
    hits = 0
    for query in {r.query_id for r in found}:
        scores = points @ points[ids == query][0]
        order = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
        mine = [r.vec_id for r in found if r.query_id == query]
        assert len(mine) == 5
        hits += len(set(mine) & set(order))
    assert hits >= 0.9 * len(found)
    assert nearest(embeddings.limit(0), queries).count() == 0


def _one_by_one(query, candidates, bound):
    """Places of the candidates that the scan must keep for one query, compared pair by pair."""
    width, kept = len(query), []
    for i, candidate in enumerate(candidates):
        for stop in [*range(vector_search.COLUMNS, width, vector_search.COLUMNS), width]:
            slack = (1 + vector_search.DOUBT / stop**0.5) ** 2 if stop < width else 1
            if ((query - candidate)[:stop] ** 2).sum() * width / stop > bound * slack + 1e-9:
                break
        else:
            kept.append(i)
    return kept


@pytest.mark.parametrize("spread", [0.1, 1.0, 30.0])
def test_scan_keeps_pairs_as_if_compared_one_by_one(spread):
    draw = np.random.default_rng(7)
    middles = draw.standard_normal((20, 40))
    candidates = middles[draw.integers(0, 20, 500)] + spread * draw.standard_normal((500, 40))
    candidates[100:130] = candidates[0]
    queries = np.concatenate([candidates[:5], middles[:5] + spread * draw.standard_normal((5, 40))])
    distances = ((queries[:, None] - candidates) ** 2).sum(2)
    bound = np.sort(distances, 1)[:, 7]
    bound[[1, 7]] = np.inf
    others = np.ones(distances.shape, bool)
    others[np.arange(5), np.arange(5)] = False
    q, c = vector_search._survivors(queries, candidates, bound, others.copy(), 10, 1e-9)
    for i in range(10):
        wanted = [j for j in _one_by_one(queries[i], candidates, bound[i]) if others[i, j]]
        best = sorted(wanted, key=lambda j: distances[i, j])[:10]
        found = set(c[q == i])
        assert set(wanted) >= found and {distances[i, j].round(9) for j in best} <= {distances[i, j].round(9) for j in found}


def test_scan_without_bound_scores_only_the_nearest():
    points = np.random.default_rng(8).standard_normal((300, 40))
    q, _ = vector_search._survivors(points[:6], points, np.full(6, np.inf), np.ones((6, 300), bool), 5, 1e-9)
    assert (np.bincount(q) == 5).all()


def test_neighbours_over_several_lists_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    points = np.random.default_rng(9).standard_normal((600, 12)).astype("f4")
    points[40:70] = points[20]  # more ties than places
    ids = [*range(598), 20, 20]  # an id that three vectors have
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, points)]
    embeddings = spark.createDataFrame(rows, SCHEMA)
    asked = range(0, 598, 10)
    queries = spark.createDataFrame([(i, points[i].tolist()) for i in asked], "query_id long, vector array<float>")
    found = nearest(embeddings, queries, k=8).collect()
    hits = 0
    for query in asked:
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = points.astype("f8") @ points[query]
        order = [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != query][:8]
        assert [r["rank"] for r in mine] == list(range(1, 9)) and query not in {r.vec_id for r in mine}
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(order))
    assert hits >= 0.9 * len(found)


def test_neighbours_read_the_vectors_three_times(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(vector):
        reads.add(1)
        return vector

    rows = [(i, [1.0 + i, 2.0]) for i in range(10)] + [(10, [90.0])]  # the longest has another width
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    counted = embeddings.withColumn("embedding", F.udf(read, "array<double>").asNondeterministic()("embedding"))
    queries = embeddings.filter("vec_id = 0").selectExpr("vec_id AS query_id", "embedding AS vector")
    assert [r.vec_id for r in nearest(counted, queries, k=3).orderBy("rank").collect()] == [9, 8, 7]
    assert reads.value == 3 * len(rows)  # to measure them, to choose centres and to deal them to lists
