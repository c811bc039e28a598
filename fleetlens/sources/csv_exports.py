"""Daily CSV exports: one file per depot and day, each with its own header.

Files may order the nine reading columns differently or add others, so
columns are matched by header name per file, which Spark's CSV reader (one
schema, bound by position) cannot do. Files are therefore read as text lines
and split in the JVM:

* each line gets its 1-based number in its file from the scan itself: the
  rows of one file split arrive in order, so a line's number is the number of
  lines in the file's earlier splits plus its position in its own split;
* line 1 of each file is its header; it is found in the same small table, one
  row per file split, that counts the lines, so one join gives every line its
  number and its column names. How to join is left to Spark's measured sizes;
* commas and doubled quotes inside quoted fields and headers are part of them;
* a file whose first line does not name a timestamp and a vehicle fails the job;
* a field that is empty, ``NA``, ``N/A``, ``NaN``, ``nan`` or ``null`` is
  missing; surrounding double quotes are removed; an integer column may read
  ``3.0``;
* a timestamp must read ``YYYY-MM-DD HH:MM:SS`` with a blank or ``T`` and an
  optional fraction, in UTC. Any other non-missing text fails the job.

A line break always ends a line, also inside quotes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import parse_timestamp_text
from fleetlens.operators.clean import REJECT_REASONS, reject_reason
from fleetlens.schema import DOUBLE_FIELDS, INTEGER_FIELDS, READING_FIELDS

# Spellings of a missing value in the exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null")

# Order of a vehicle's CSV readings that share a timestamp: file, then line.
CSV_ORDER = ("timestamp", "file_name", "line_no")

# Columns without which a first line is not a header.
HEADER_COLUMNS = ("timestamp", "vehicle_id")


def _file_name(path: Column, root: str) -> Column:
    """The path below ``root``, or below its first folder without a wildcard; the bare name of a single file."""
    fixed = re.split(r"/[^/]*[*?\[{]", root.split("://", 1)[-1].removeprefix("file:"))[0]
    marker = "/" + fixed.strip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = F.instr(plain, F.lit(marker))
    below = F.substring(plain, start + F.lit(len(marker)), F.length(plain))
    return F.when(start > 0, below).otherwise(F.element_at(F.split(plain, "/"), -1))


def _split_fields(line: Column) -> Column:
    """The fields of a line; commas inside double quotes do not separate."""
    quoted = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def _unquoted(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1)
    return F.when(F.rtrim(F.ltrim(field)).rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def read_export_lines(spark: SparkSession, root: str, file_glob: str = "*.csv", strict: bool = True) -> DataFrame:
    """All lines of the export files under ``root``: ``file_name`` (relative path), ``line_no``, ``text``, ``names``.

    ``root`` is a folder, a single file or a path with wildcards; ``names``
    are the column names in the file's header. Unless ``strict``, a file
    without a proper header is read too, with what its first line names.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(root)
        .select(
            F.col("value").alias("text"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min_by("text", "_id").alias("_text")
    )
    in_file = Window.partitionBy("_path").orderBy("_block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    header = F.first("_text").over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    names = F.transform(_split_fields(header), _unquoted)
    unnamed = F.size(F.array_except(F.array(*map(F.lit, HEADER_COLUMNS)), names)) > 0
    message = F.concat(F.lit("no header in CSV export "), F.col("_path"))
    splits = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        (F.when(unnamed, F.raise_error(message)).otherwise(names) if strict else names).alias("names"),
    )
    numbered = raw.join(splits, ["_path", "_block"])
    return numbered.select(
        _file_name(F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "text",
        "names",
    )


def _field(fields: Column, names: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(fields, pos))
    unquoted = _unquoted(raw)
    return F.when(~unquoted.isin(*MISSING_TOKENS), unquoted)


def _typed(name: str, text: Column, strict: bool) -> Column:
    if name == "timestamp":
        parsed = parse_timestamp_text(text)
        if not strict:
            return parsed
        # Spark may judge parsed fields before it drops the header lines.
        bad = (F.col("line_no") > 1) & text.isNotNull() & parsed.isNull()
        message = F.concat(F.lit("unparsable timestamp in CSV export: "), F.coalesce(text, F.lit("")))
        return F.when(bad, F.raise_error(message)).otherwise(parsed)
    if name in DOUBLE_FIELDS:
        return text.try_cast("double")
    if name in INTEGER_FIELDS:
        return text.try_cast("double").cast("int")
    return text


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed readings from export lines: one row per data line (line_no > 1), repeats kept.

    Columns: ``file_name``, ``line_no`` and the nine reading fields, NULL
    where missing. Nothing is checked for range here.
    """
    return lines.where(F.col("line_no") > 1).select("file_name", "line_no", *_reading_fields())


def _reading_fields(strict: bool = True) -> list[Column]:
    fields, names = _split_fields(F.col("text")), F.col("names")
    return [_typed(f, _field(fields, names, f), strict).alias(f) for f in READING_FIELDS]


def read_csv_exports(spark: SparkSession, root: str, file_glob: str = "*.csv") -> DataFrame:
    """Read every export file under ``root`` into typed readings (see :func:`parse_export_lines`)."""
    return parse_export_lines(read_export_lines(spark, root, file_glob))


def export_quality(lines: DataFrame) -> DataFrame:
    """Per export file, before it is loaded: how many of its data lines are valid, repeated or rejected, and why.

    ``lines`` come from :func:`read_export_lines` with ``strict=False``, so
    that no file fails the check; a field that is absent or cannot be read
    counts as missing. Each invalid line counts once, under the first rule it
    breaks. Repeated lines are those equal to an earlier one of their file.

    Equal lines are counted before they are parsed, by file and text, so a
    large file is spread over tasks.
    """
    is_data = (F.col("line_no") > 1).alias("_data")
    distinct = lines.groupBy("file_name", "names", "text", is_data).agg(F.count(F.lit(1)).alias("_n"))
    # The header stays in with no weight, as it may be its file's only line.
    parsed = distinct.select("file_name", "_n", "_data", *_reading_fields(strict=False)).withColumn("_reason", reject_reason())
    data = F.col("_data")

    def lines_where(condition: Column) -> Column:
        return F.sum(F.when(data & condition, F.col("_n")).otherwise(0))

    return parsed.groupBy("file_name").agg(
        lines_where(F.lit(True)).alias("data_lines"),
        lines_where(F.col("_reason").isNull()).alias("valid_lines"),
        *[lines_where(F.col("_reason") == reason).alias(reason) for reason in REJECT_REASONS],
        F.sum(F.when(data, F.col("_n") - 1).otherwise(0)).alias("repeated_lines"),
        F.min(F.when(data, F.col("timestamp"))).alias("first_timestamp"),
        F.max(F.when(data, F.col("timestamp"))).alias("last_timestamp"),
    )
