"""Document measures and host verdicts. All texts here are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

from fleetlens.llm.host_rules import document_verdicts, judged, measured, shrunk_rates

ODD = [None, "", " \n\t ", "one", "a b c a b c", "a a a a", "x y z\nx y z\n\nx y z \n w", "é ü #*$%&|<> &amp; \x0b\x0c\r\n ",
       "\U0001f600 b c d \U0001f600 b c", "na na " * 30_000, "b a r a b a r a b"]


def _by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_direct_count(spark, odd):
    texts = [(i, text) for i, text in enumerate(ODD)]
    texts += [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").limit(200).collect()]
    found = measured(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _by_hand(row.text), row.text


def _docs(spark, rows):
    return spark.createDataFrame([(i, host, text, 0) for i, (host, text) in enumerate(rows)], "doc_id long, source string, text string, n_words int")


def _clean(i: int) -> str:
    return " ".join(f"word{i}x{j}" for j in range(60))


def test_hosts_that_mostly_fail_are_rejected_whole(spark):
    rows = [("good", _clean(i)) for i in range(60)] + [("good", "too short")] * 3
    rows += [("junk", "too short")] * 40 + [("junk", _clean(i)) for i in range(5)]
    rows += [("new", "too short"), ("new", _clean(1)), (None, _clean(2)), (None, "too short")]
    rows += [(f"site{i}", _clean(i)) for i in range(30)]
    found = judged(_docs(spark, rows))
    assert found.count() == len(rows)
    kept = Counter((r.host, r.base_failed, r.kept) for r in found.collect())
    assert kept[("junk", False, False)] == 5 and kept[("good", False, True)] == 60
    assert kept[("new", False, True)] == 1 and kept[(None, False, True)] == 1
    assert not [k for k in kept if k[1] and k[2]]


def test_few_documents_say_little_about_a_host(spark):
    hosts = [("a", 1, 1), ("b", 1000, 900)] + [(f"h{i}", 100, i % 5) for i in range(50)]
    rates = {r.host: r.bad for r in shrunk_rates(spark.createDataFrame(hosts, "host string, n long, bad long"), ["bad"]).collect()}
    assert rates["h1"] < 0.02 < rates["a"] < 0.65 and 0.89 < rates["b"] < 0.9
    same = spark.createDataFrame([("a", 10, 1), ("b", 10, 1)], "host string, n long, bad long")
    assert all(abs(r.bad - 0.1) < 1e-9 for r in shrunk_rates(same, ["bad"]).collect())


def test_empty_and_whole_tables(spark, odd):
    assert judged(_docs(spark, [("a", "b")]).limit(0)).count() == 0
    assert document_verdicts(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
