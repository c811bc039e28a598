"""Quality rules judged by host: documents from hosts that mostly publish junk go, however each one looks.

Every document is measured, and each rule that it breaks is counted for its
host. A host with few documents says little about itself, so its failure rate
is drawn towards that of all hosts: a beta distribution is fitted to the hosts'
rates by moments, and each host's rate is the mean of that prior updated with
its own documents. A host is rejected when the rate of any rule is too high.

Everything runs in Spark's own functions. Repeated words are found inside each
row: windows of three words are hashed and sorted with their positions, so a
text's cost grows with its length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path
from fleetlens.sources.readings import read_table

_WHITE = " \t\n\x0b\f\r"
_NOT_IN_WORDS = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"

#: A document with fewer words fails.
LEAST_WORDS = 50

#: A document fails when more than this share of its words, in percent, is in windows of three that repeat.
MOST_REPEATED = 50

#: Rules that say little about one document but much about a host, as conditions on the measures.
HOST_RULES = {
    "symbols": "n_symbols * 10 > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "duplicate_lines": "n_dup_lines * 10 > 3 * n_lines",
}

#: Failure rate from which a host is rejected.
HIGHEST_RATE = 0.5

#: Documents of one host that count in fitting the prior.
MOST_WEIGHT = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(windows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in a window whose hash in ``_windows`` occurs again."""
    hashes = F.col("_windows")
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    by_hash = windows.withColumn("_placed", F.when(repeats, placed))

    def again(window: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["h"], F.get("_placed", i + 1)["h"]
        return F.when((window["h"] == before) | (window["h"] == after), window["i"])

    starts = by_hash.withColumn("_starts", F.array_compact(F.transform("_placed", again)))
    covered = F.concat("_starts", F.transform("_starts", lambda i: i + 1), F.transform("_starts", lambda i: i + 2))
    repeated = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
    return starts.withColumn("n_repeat_words", F.when(F.col("_starts").isNull(), 0).otherwise(repeated).cast("long"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_lines`` (lines with a word) and the columns of ``MEASURES`` for the whole text; a null one has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, _NOT_IN_WORDS), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")
    parts = docs.withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(whole, F.lit(_SYMBOLS)).cast("long")})
    window = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    counted = parts.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": window,
        }
    )
    return _repeated_words(counted).drop("_words", "_lines", "_windows", "_placed", "_starts")


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def shrunk_rates(hosts: DataFrame, rules: list[str]) -> DataFrame:
    """Replace each rule's failures among a host's ``n`` documents by its rate under the beta prior of all hosts.

    Hosts count in fitting the prior by their documents, up to ``MOST_WEIGHT``
    of them. The prior's strength follows from how much more the rates differ
    than chance would make them; where they do not, every host gets the common
    rate.
    """
    n = F.col("n").cast("double")
    weight = F.least(n, F.lit(float(MOST_WEIGHT)))
    sums = {"w": weight, "ww": weight * weight, "w_n": weight / n, "ww_n": weight * weight / n}
    for rule in rules:
        rate = F.col(rule) / n
        sums |= {f"rate_{rule}": weight * rate, f"square_{rule}": weight * rate * rate}
    total = hosts.agg(*[F.sum(value).alias(name) for name, value in sums.items()]).first()
    if total["w"] is None:
        return hosts
    by_chance = total["w_n"] - total["ww_n"] / total["w"]
    at_most = total["w"] - total["ww"] / total["w"]
    rates = {}
    for rule in rules:
        mean = total[f"rate_{rule}"] / total["w"]
        spread, scale = total[f"square_{rule}"] - mean**2 * total["w"], mean * (1 - mean)
        differing = (spread / scale - by_chance) / (at_most - by_chance) if scale > 0 and at_most > by_chance else 0.0
        differing = min(max(differing, 1e-6), 1.0)
        strength = (1 - differing) / differing
        rates[rule] = (F.col(rule) + strength * mean) / (n + strength)
    return hosts.withColumns(rates)


def judged(docs: DataFrame, host: str = "source", text: str = "text", highest_rate: float = HIGHEST_RATE) -> DataFrame:
    """Per document: ``doc_id``, its host, the measures, ``base_failed``, ``host_rejected`` and ``kept``.

    Each document is one row of the result, also where ids repeat. Without a
    host there is no verdict on it, and the document stands for itself. Other
    columns of ``docs`` are ignored.

    The measures are written to the shared scratch folder once, as they are
    needed for the hosts and for the documents.
    """
    spark = docs.sparkSession
    rows = measured(docs.select("doc_id", F.col(host).alias("_host"), F.col(text).alias("_text")), "_text").drop("_text")
    path = scratch_path(spark, "host-rules")
    rows.withColumn("base_failed", base_failed()).write.parquet(path)
    rows = spark.read.parquet(path)

    rules = {"base": F.col("base_failed")} | {name: F.expr(rule) for name, rule in HOST_RULES.items()}
    hosts = rows.filter("_host IS NOT NULL").groupBy("_host").agg(
        F.count("*").alias("n"), *[F.count_if(failed).alias(name) for name, failed in rules.items()]
    )
    rejected = shrunk_rates(hosts, list(rules)).filter(F.greatest(*rules, F.lit(0.0)) > highest_rate)
    verdicts = rejected.select("_host", F.lit(True).alias("_rejected"))
    out = rows.join(verdicts, "_host", "left").withColumn("host_rejected", F.coalesce("_rejected", F.lit(False)))
    kept = ~F.col("base_failed") & ~F.col("host_rejected")
    return out.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"), "host_rejected", F.col("_host").alias("host"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of the ``documents`` is kept, by its own measures and by its source's record."""
    return judged(read_table(spark, data_dir, "documents"))
