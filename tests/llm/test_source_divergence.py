"""Divergence of sources against a direct computation in Python's whole numbers. All rows are made up or from the odd table."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from fleetlens.llm import source_divergence
from fleetlens.llm.source_divergence import divergences

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _by_hand(rows, listed=200):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = TERMS.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        usual = shares(sum((counts[lang, name] for name in names), Counter()))
        own = {name: shares(counts[lang, name]) for name in names}
        for a in names:
            pairs = [(b, sum((own[a][t] - own[b][t]) ** 2 // own[b][t] for t in kept)) for b in names if b != a]
            told = [(t, (own[a][t] - usual[t]) ** 2 // usual[t]) for t in kept if counts[lang, a][t] and own[a][t] > usual[t]]
            for part, items, last in (("pair", pairs, None), ("term", told, listed)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                found += [(lang, a, part, item, value, i) for i, (item, value) in enumerate(items[:last], 1)]
    return sorted(found)


def _check(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    assert sorted(map(tuple, divergences(docs, *settings.values()).collect())) == _by_hand(rows, **settings)


def test_small_tables(spark):
    rows = [("Tea tea time", "en", "a"), ("tea ÄÖ äö time", "en", "b"), ("tea time", "en", "b"), ("x1y TIME", "en", None),
            (None, "en", "c"), ("", "de", "a"), ("once", "de", "b"), ("lone", None, "a"), ("tea time", "en", "b")]
    _check(spark, rows)
    _check(spark, rows * 3, listed=1)
    _check(spark, [(" ".join(f"w{chr(97 + i)}" for i in range(20)), "en", s) for s in "aabb"] + [("wa wb", "en", "a")], listed=3)
    assert divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_odd_documents_in_small_portions(spark, odd, monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTED_AT_ONCE", 5_000)
    table = spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang", "source")
    assert sorted(map(tuple, divergences(table).collect())) == _by_hand(map(tuple, table.collect()))


def test_shares_and_sums_beyond_64_bits():
    counts, total = np.array([0, 10**12, 3 * 10**12]), np.array([4 * 10**12] * 3)
    assert source_divergence._shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // (4 * 10**12) for c in counts]
    values, times = np.array([10**18, 10**18 - 1]), np.array([10**6, 7])
    assert source_divergence._total(values, times) == 10**24 + 7 * (10**18 - 1)
