"""How much the sources of a language differ in their words, and which words set each one apart.

Each language keeps the terms found in at least three of its documents. Sources
are compared pairwise over all kept terms, by smoothed shares in exact whole
numbers. Most terms are rare, and the same few counts occur again and again.
The vocabulary is therefore reordered so that equal counts lie together, each
source's column of counts becomes runs of equal values, and a pair is compared
once per stretch in which neither column changes, times the stretch's length.

Terms are counted where the documents are read. From then on no step holds
more than one batch of the vocabulary, or more than one number for each pair
of sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import scratch_path
from fleetlens.sources.readings import read_table

#: Documents of a language that must contain a term.
LEAST_DOCUMENTS = 3

#: Shares are counted in parts of this number.
PARTS = 1_000_000_000

#: Most telling terms listed for each source.
LISTED_TERMS = 200

#: Distinct terms that a task counts before it hands them on; about 250 MB.
COUNTED_AT_ONCE = 1_000_000

# ASCII letters become lower case, all other ASCII characters a blank; the bytes of other letters stay.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, n long, docs long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs, and in how many documents, by language and source."""
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, documents) in found.items():
            terms = pa.array(list(words), pa.binary()).cast(pa.string())
            counts = [pa.array([counter[term] for term in words], pa.int64()) for counter in (words, documents)]
            names = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, terms, *counts], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            terms = text.as_buffer().to_pybytes().translate(_FOLDED).split()
            words, documents = found.setdefault((lang, source), (Counter(), Counter()))
            words.update(terms)
            documents.update(set(terms))
            if len(words) > COUNTED_AT_ONCE // 8 and sum(len(words) for words, _ in found.values()) > COUNTED_AT_ONCE:
                yield from rows()
        if sum(len(words) for words, _ in found.values()) > COUNTED_AT_ONCE:
            yield from rows()
    yield from rows()


def vocabulary(docs: DataFrame) -> DataFrame:
    """The kept terms: ``lang``, ``term``, ``n`` and ``counts``, the term's count in each source that has it."""
    counted = docs.mapInArrow(_term_counts, _COUNTS).repartition("lang", "term")  # serves both groupings below
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    return terms.filter(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than each count's smoothed share, in whole parts; ``totals`` include one for each kept term.

    Divided in steps that stay within 64 bits.
    """
    rest, whole = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + step
    return whole + 1


def _runs(values: np.ndarray) -> np.ndarray:
    """For each column, whether a run of equal values starts in a row."""
    return np.vstack([np.ones((1, values.shape[1]), bool), values[1:] != values[:-1]])


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _entries(rows: pa.RecordBatch, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the source's place in ``sources`` and the count of every entry in the rows' lists."""
    lists = rows["counts"]
    place = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    entries = lists.flatten()
    return place, pc.index_in(entries.field("source"), sources).to_numpy(zero_copy_only=False), entries.field("n").to_numpy()


def _telling_terms(groups, listed: int):
    """A task that gives, from each batch of terms, all that may be among the ``listed`` most telling ones of a source."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _by_lang(batch):
                sources, totals, total = groups.value[lang]
                term, source, count = _entries(rows, sources)
                own, usual = _shares(count, totals[source]), _shares(rows["n"].to_numpy(), np.int64(total))[term]
                more = np.flatnonzero(own > usual)
                value = (own[more] - usual[more]) ** 2 // usual[more]
                order = np.lexsort((-value, source[more]))
                by_source = source[more][order]
                place = np.arange(len(order)) - np.searchsorted(by_source, by_source)
                least = np.zeros(len(sources), "i8")  # ties with the last listed one stay in
                last = place == listed - 1
                least[by_source[last]] = value[order][last]
                kept = np.flatnonzero(value >= least[source[more]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(pa.scalar(lang, pa.string()), len(kept)),
                        sources.take(pa.array(source[more][kept])),
                        rows["term"].take(pa.array(term[more][kept])),
                        pa.array(value[kept]),
                    ],
                    ["lang", "source", "item", "value"],
                )

    return told


def _pair_sums(groups):
    """A task that sums the divergence of all pairs of sources over its part of the vocabulary."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in _by_lang(batch):
                sources, totals, _ = groups.value[lang]
                sums[lang] = sums.get(lang, 0) + _compared(rows, sources, totals)
        for lang, values in sums.items():
            sources = groups.value[lang][0].to_pylist()
            own, other = np.divmod(np.arange(len(sources) ** 2), len(sources))
            names = [pa.array([sources[i] for i in side], pa.string()) for side in (own, other)]
            value = pa.array([str(v) for v in values.ravel()], pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(own)), *names, value], ["lang", "source", "item", "value"])

    return summed


def _compared(rows: pa.RecordBatch, sources: pa.Array, totals: np.ndarray) -> np.ndarray:
    """The divergence of every source (row) from every other (column), over a batch of distinct rows of counts."""
    counts = np.zeros((len(rows), len(sources)), "i8")
    place, source, count = _entries(rows, sources)
    counts[place, source] = count
    order = np.lexsort(counts.T)
    counts, terms = counts[order], np.concatenate([[0], np.cumsum(rows["terms"].to_numpy()[order])])
    starts, shares = _runs(counts), _shares(counts, totals)
    sums = np.zeros((len(sources), len(sources)), "O")
    for a in range(len(sources)):
        for b in range(a):
            run = np.flatnonzero(starts[:, a] | starts[:, b])
            length = np.diff(terms[np.append(run, len(counts))])
            p, q = shares[run, a], shares[run, b]
            square = (p - q) ** 2
            sums[a, b], sums[b, a] = _total(square // q, length), _total(square // p, length)
    return sums


def _total(values: np.ndarray, times: np.ndarray) -> int:
    """The exact sum of products whose sum may exceed 64 bits."""
    return (int(((values >> 30) * times).sum()) << 30) + int(((values & (2**30 - 1)) * times).sum())


def _ranked(rows: DataFrame, part: str, last: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    ranked = ranked.filter(F.col("rank") <= last) if last else ranked
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def divergences(docs: DataFrame, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, largest values first.

    Part ``pair`` has one row for each other source of the language, part
    ``term`` the terms that the source uses more than its language does. Nulls
    in ``text``, ``lang`` or ``source`` are read as empty; a source without kept
    terms is compared all the same, and a language without any has only zeros.
    Repeated rows are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path = scratch_path(spark, "vocabulary")
    vocabulary(docs).write.parquet(path)
    terms = spark.read.parquet(path)

    sizes = terms.groupBy("lang").agg(F.sum("n").alias("all_total"), F.count("*").alias("terms"))
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0).withColumns({c: F.col(c) + F.col("terms") for c in ("total", "all_total")}).checkpoint()
    table = _group_table(groups)

    equal = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    sums = equal.mapInArrow(_pair_sums(table), "lang string, source string, item string, value string")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("long"))
    told = terms.mapInArrow(_telling_terms(table, listed_terms), "lang string, source string, item string, value long")
    return _ranked(pairs, "pair").unionByName(_ranked(told, "term", listed_terms))


def _group_table(groups: DataFrame):
    """Every language's sources and their totals, for all tasks; the result has this table's size squared."""
    by_lang: dict[str, list] = {}
    for row in groups.filter("terms > 0").orderBy("lang", "source").toLocalIterator():
        by_lang.setdefault(row.lang, []).append((row.source, row.total, row.all_total))
    table = {}
    for lang, rows in by_lang.items():
        sources, totals, whole = zip(*rows)
        table[lang] = pa.array(sources, pa.string()), np.array(totals, "i8"), whole[0]
    return groups.sparkSession.sparkContext.broadcast(table)


def document_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the ``documents`` differ in their words."""
    return divergences(read_table(spark, data_dir, "documents"))
