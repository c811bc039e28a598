"""Stored-table maintenance, exports and rollup stores."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import stored
from fleetlens.plans import exports as EX
from fleetlens.plans import readings as R
from fleetlens.plans import stored as ST
from fleetlens.session import scratch_path
from fleetlens.sinks import exports
from fleetlens.sinks.rollup_store import ParquetRollupStore, append_rollup, merge_rollup, upsert_rollup
from tests.compare import assert_matches_sql, assert_same_rows, duckdb_frame


def test_rerun_duplicates(spark, odd):
    out = ST.rerun_duplicates_table(spark, odd)
    assert_matches_sql(out, ST.RERUN_DUPLICATES_SQL, odd)
    assert out.agg(F.sum("copies")).first()[0] == ST.read_stored_rollups(spark, odd).count()


def test_stored_preview_is_a_sub_multiset(spark, odd):
    preview = ST.stored_preview_table(spark, odd)
    table = ST.read_stored_rollups(spark, odd)
    assert preview.count() == 10
    assert preview.exceptAll(table).count() == 0


def test_late_data_refresh(spark, sf001):
    assert_matches_sql(ST.late_data_refresh_table(spark, sf001), ST.LATE_DATA_REFRESH_SQL, sf001)


def test_late_data_refresh_law(spark, odd):
    valid = R.clean_readings_table(spark, odd)
    cutoff = ST.default_cutoff(spark, odd)
    before = R.rollup.hourly_rollup(valid.where(F.col("seq") <= cutoff))
    patched = merge_rollup(before, stored.refreshed_rows(valid, cutoff))
    assert_same_rows(patched, R.rollup.hourly_rollup(valid).toPandas())


def test_parquet_export_replaces_target(spark, odd):
    target = scratch_path(spark, "export-test")
    spark.range(3).write.parquet(target)
    out = EX.parquet_export_table(spark, odd, target)
    assert_matches_sql(out, EX.PARQUET_EXPORT_SQL, odd)


def test_event_date_export_replaces_only_its_dates(spark, odd):
    root = scratch_path(spark, "event-export-test")
    rollup = R.hourly_rollup_table(spark, odd)
    exports.export_by_event_date(rollup, root)
    first_date = exports.read_event_date_exports(spark, root).agg(F.min("event_date")).first()[0]
    # A backfill covering only the first date replaces that date and leaves the rest.
    one_day = rollup.where(exports.utc_date(F.col("hour")) == F.lit(first_date)).limit(1)
    exports.export_by_event_date(one_day, root)
    back = exports.read_event_date_exports(spark, root)
    assert back.where(F.col("event_date") == F.lit(first_date)).count() == 1
    assert back.where(F.col("event_date") != F.lit(first_date)).count() == rollup.where(
        exports.utc_date(F.col("hour")) != F.lit(first_date)).count()
    assert_matches_sql(EX.event_date_export_table(spark, odd), EX.EVENT_DATE_EXPORT_SQL, odd)


def test_dated_export_keeps_other_dates(spark, odd):
    root = scratch_path(spark, "dated-test")
    rollup = R.hourly_rollup_table(spark, odd)
    exports.export_for_run_date(rollup, root, dt.date(2025, 3, 16))
    exports.export_for_run_date(rollup.limit(2), root, dt.date(2025, 3, 17))
    exports.export_for_run_date(rollup.limit(1), root, dt.date(2025, 3, 17))
    back = exports.read_run_date_exports(spark, root)
    counts = {r["run_date"]: r["count"] for r in back.groupBy("run_date").count().collect()}
    assert counts == {dt.date(2025, 3, 16): rollup.count(), dt.date(2025, 3, 17): 1}
    local_root = root.removeprefix("file:")
    assert os.path.isdir(os.path.join(local_root, "telemetry", "2025-03-16", "processed.parquet"))


def test_append_twice_doubles_and_upsert_twice_is_stable(spark, odd):
    store = ParquetRollupStore(scratch_path(spark, "store-test"))
    stored_rows = ST.read_stored_rollups(spark, odd)
    store.replace(stored_rows)
    rollup = R.hourly_rollup_table(spark, odd)
    append_rollup(store, rollup)
    append_rollup(store, rollup)
    assert store.read(spark).count() == stored_rows.count() + 2 * rollup.count()
    store.replace(stored_rows)
    upsert_rollup(store, rollup)
    once = store.read(spark)
    assert_matches_sql(once, ST.ROLLUP_UPSERT_SQL, odd)
    upsert_rollup(store, rollup)
    assert_same_rows(store.read(spark), duckdb_frame(ST.ROLLUP_UPSERT_SQL, odd))


def test_missing_store_reads_empty(spark):
    assert ParquetRollupStore(scratch_path(spark, "absent")).read(spark).count() == 0


def test_refreshing_the_store_equals_a_full_rebuild(spark, odd):
    from fleetlens.plans.stored import refresh_rollup_store

    valid = R.clean_readings_table(spark, odd)
    cutoff = ST.default_cutoff(spark, odd)
    store = ParquetRollupStore(scratch_path(spark, "refresh-test"))
    store.replace(R.rollup.hourly_rollup(valid.where(F.col("seq") <= cutoff)))
    refresh_rollup_store(store, valid, cutoff)
    assert_same_rows(store.read(spark), R.rollup.hourly_rollup(valid).toPandas())


def test_date_partitioned_store_merges_only_touched_dates(spark, odd):
    store = ParquetRollupStore(scratch_path(spark, "dated-store"), by_event_date=True)
    stored_rows = ST.read_stored_rollups(spark, odd)
    store.replace(stored_rows)
    rollup = R.hourly_rollup_table(spark, odd)
    upsert_rollup(store, rollup)
    assert_matches_sql(store.read(spark), ST.ROLLUP_UPSERT_SQL, odd)
    upsert_rollup(store, rollup)
    assert_matches_sql(store.read(spark), ST.ROLLUP_UPSERT_SQL, odd)
    append_rollup(store, rollup.limit(3))
    assert store.read(spark).count() == duckdb_frame(ST.ROLLUP_UPSERT_SQL, odd).shape[0] + 3


def test_hours_survive_a_database_without_zones_in_any_session_zone(spark):
    from fleetlens.sinks.rollup_store import from_utc_wall_clock, utc_wall_clock

    # Made-up hours around the changes to and from summer time in New York.
    hours = spark.sql("SELECT timestamp_seconds(s) AS hour FROM (SELECT explode(sequence(1741496400, 1741510800, 3600)) AS s "
                      "UNION ALL SELECT explode(sequence(1762056000, 1762074000, 3600)))")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stored = utc_wall_clock(hours.selectExpr("hour", "unix_seconds(hour) AS s"))
        assert dict(stored.dtypes)["hour"] == "timestamp_ntz"
        assert stored.where("hour(hour) != s div 3600 % 24").count() == 0
        assert from_utc_wall_clock(stored).where("unix_seconds(hour) = s").count() == hours.count() == 11
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
