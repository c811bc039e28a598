"""The daily batch job: CSV exports -> valid readings -> hourly rollup -> rollup table (+ Parquet).

One lazy plan per run: the exports are read once, the rollup is computed
once and checkpointed (it is small next to the readings) so that the table
append and the optional Parquet export do not recompute it. Row counts per
stage come from ``DataFrame.observe``, filled in by the actions that run
anyway, not from extra passes.

Run it from a scheduler once a day::

    python -m fleetlens.plans.batch_job --exports s3a://bucket/exports \\
        --table-path s3a://bucket/autonomous_telemetry --run-date 2025-03-16

An unparsable timestamp fails the run; the whole run is retried once.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.clean import clean_readings, invalid_readings
from fleetlens.operators.rollup import hourly_rollup
from fleetlens.schema import HOURLY_COLUMNS
from fleetlens.session import checkpoint_root
from fleetlens.sinks.exports import export_for_run_date
from fleetlens.sinks.rollup_store import JdbcRollupStore, ParquetRollupStore, RollupStore, append_rollup
from fleetlens.sources.csv_exports import CSV_ORDER, read_csv_exports

log = logging.getLogger("fleetlens.batch")


@dataclass(frozen=True)
class BatchRun:
    """What a run produced: the rollup as appended and the row count of each stage."""

    rollup: DataFrame
    rows_extracted: int
    rows_valid: int
    rows_aggregated: int
    rows_loaded: int


def run_batch_etl(
    spark: SparkSession,
    exports_root: str,
    store: RollupStore,
    run_date: dt.date | None = None,
    parquet_root: str | None = None,
    rejects_root: str | None = None,
) -> BatchRun:
    """Run the job once: read, clean, roll up, append to ``store`` and optionally export.

    ``parquet_root`` set: the rollup is also written under
    ``<parquet_root>/telemetry/<run_date>/processed.parquet``, replacing only
    that date's export. ``rejects_root`` set: the rejected lines, with the
    first rule each breaks, go to ``<rejects_root>/<run_date>/rejected.parquet``.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    checkpoint_root(spark)
    extracted_obs, valid_obs, loaded_obs = Observation("extracted"), Observation("valid"), Observation("loaded")
    extracted = read_csv_exports(spark, exports_root).observe(extracted_obs, F.count(F.lit(1)).alias("rows"))
    valid = clean_readings(extracted).observe(valid_obs, F.count(F.lit(1)).alias("rows"))
    rollup = hourly_rollup(valid, order=CSV_ORDER).select(*HOURLY_COLUMNS).checkpoint(eager=True)
    rows_extracted = extracted_obs.get["rows"]
    rows_valid = valid_obs.get["rows"]
    log.info("Extracted %d rows", rows_extracted)
    rows_aggregated = rollup.count()
    log.info("Transformed to %d aggregated rows", rows_aggregated)
    if parquet_root:
        target = export_for_run_date(rollup, parquet_root, run_date)
        log.info("Exported the rollup to %s", target)
    if rejects_root:
        target = f"{rejects_root.rstrip('/')}/{run_date.isoformat()}/rejected.parquet"
        rejected = invalid_readings(read_csv_exports(spark, exports_root))
        rejected.select(
            "file_name", "line_no", "timestamp", "vehicle_id", "speed_kmh", "steering_angle", "reason"
        ).write.mode("overwrite").parquet(target)
        log.info("Wrote rejected lines to %s", target)
    # Appending comes last: the writes above replace what a failed run left, an append would repeat it.
    append_rollup(store, rollup.observe(loaded_obs, F.count(F.lit(1)).alias("rows")))
    rows_loaded = loaded_obs.get["rows"]
    log.info("Loaded %d rows into the rollup table", rows_loaded)
    return BatchRun(rollup, rows_extracted, rows_valid, rows_aggregated, rows_loaded)


def run_with_retry(run, retries: int = 1):
    """Call ``run()``; on failure retry the whole run up to ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return run()
        except Exception:
            if attempt == retries:
                raise
            log.exception("Run failed; retrying the whole run")


def stage_counts(spark: SparkSession, run: BatchRun) -> DataFrame:
    """The run's stage counts as a one-row table."""
    return spark.createDataFrame(
        [(run.rows_extracted, run.rows_valid, run.rows_aggregated, run.rows_loaded)],
        "rows_extracted long, rows_valid long, rows_aggregated long, rows_loaded long",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Daily telemetry batch rollup")
    parser.add_argument("--exports", required=True, help="folder holding the CSV export files")
    parser.add_argument("--table-path", help="Parquet location of the rollup table (partitioned by event date)")
    parser.add_argument("--jdbc-url", help="JDBC URL of the database holding the rollup table")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    parser.add_argument("--parquet-root", help="also export under <root>/telemetry/<run date>/")
    parser.add_argument("--rejects-root", help="write rejected lines under <root>/<run date>/")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="scheduled date of the run (UTC today)")
    parser.add_argument("--retries", type=int, default=1)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from fleetlens.session import build_session

    spark = build_session("fleetlens-batch")
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or "", "driver": args.jdbc_driver}
        store: RollupStore = JdbcRollupStore(args.jdbc_url, properties=props)
    elif args.table_path:
        store = ParquetRollupStore(args.table_path, by_event_date=True)
    else:
        parser.error("give --table-path or --jdbc-url")
    run_with_retry(
        lambda: run_batch_etl(spark, args.exports, store, args.run_date, args.parquet_root, args.rejects_root),
        args.retries,
    )


if __name__ == "__main__":
    main()
