"""Vector codes against plain k-means in whole numbers. All vectors are made up for the tests, or from the odd table."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fleetlens.llm import vector_codes
from fleetlens.llm.anchor_tree import AnchorTree
from fleetlens.llm.vector_codes import compressed

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def _nearest(points, entries):
    return ((points[:, None] - entries) ** 2).sum(2).argmin(1)


def _by_hand(rows, entries=256, rounds=4):
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], "f4").astype("f8") * 1024).astype("i8")
    codes, error, listed = [], 0, []
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            nearest = _nearest(part, book)
            for entry in set(nearest.tolist()):
                book[entry] = part[nearest == entry].sum(0) // (nearest == entry).sum()
        nearest = _nearest(part, book)
        codes.append(nearest)
        error = error + ((part - book[nearest]) ** 2).sum(1)
        listed += book.ravel().tolist()
    by_label = Counter()
    for row, e in zip(rows, error):
        by_label[row[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest()
    return [(r[0], bytes(c).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, np.array(codes).T.tolist(), error)]


def _check(spark, rows, **settings):
    found = compressed(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), **settings).collect()
    assert sorted(map(tuple, found)) == sorted(_by_hand(rows, **settings))


@pytest.mark.parametrize("block", [4_096, 70])
def test_codes_equal_plain_k_means(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block)
    draw = np.random.default_rng(4)
    points = np.concatenate([draw.standard_normal((400, 8)), draw.standard_normal(8) + draw.standard_normal((300, 8)) * 0.01, np.ones((200, 8))])
    rows = [(int(i), p.tolist(), int(i) % 5 or None) for i, p in zip(draw.permutation(len(points)), points)]
    rows += [(2000, None, 1), (2001, [None] * 8, 1), (-1, [float("nan")] + [0.0] * 7, 1), (-2, [float("inf")] * 8, None), (2002, [0.0] * 8, None)]
    _check(spark, rows, entries=32)


def test_odd_table(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    _check(spark, rows)
    _check(spark, rows[:3])
    assert compressed(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("spread", [0, 1, 3, 500])
def test_tree_assigns_every_point_to_its_nearest_entry(spread):
    draw = np.random.default_rng(spread)
    points = np.concatenate([draw.integers(-spread, spread + 1, (1500, 3)), draw.integers(900, 905, (1500, 3))]).astype("f8")
    tree = AnchorTree(points)
    entries = np.concatenate([points[:40], points[:5], points[-40:], [[1e4] * 3]])
    nearest = _nearest(points, entries)
    assert (tree.codes(entries) == nearest).all()
    sums, counts = tree.totals(entries)
    assert (counts == np.bincount(nearest, minlength=len(entries))).all()
    assert all((sums[i] == points[nearest == i].sum(0)).all() for i in range(len(entries)))
    assert sum(tree.count[ball] for ball, owners in tree._owners(entries) if len(owners) == 1) > 0


def test_vectors_too_large_for_exact_distances_are_refused():
    with pytest.raises(ValueError):
        vector_codes._whole(pd.Series([[1e9] * 4]))
