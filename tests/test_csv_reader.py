"""The CSV export reader on small made-up files: failures, header-only files, column order and spellings."""

from __future__ import annotations

import pytest

from fleetlens.sources.csv_exports import read_csv_exports

def test_unparsable_timestamp_fails_the_run(spark, tmp_path):
    # A made-up export file with one bad timestamp.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "depot.csv").write_text(
        "vehicle_id,timestamp,latitude,longitude,speed_kmh,steering_angle,camera_detections,radar_distance,autopilot_mode\n"
        "AV1,2025-03-08 02:10:06.450,1,2,3,4,5.0,6,1\n"
        "AV1,junk,1,2,3,4,5,6,1\n"
    )
    with pytest.raises(Exception, match="unparsable timestamp"):
        read_csv_exports(spark, str(folder)).collect()


def test_header_only_file_and_missing_spellings(spark, tmp_path):
    # Made-up export files: one with only a header, one with reordered columns, quotes and NA spellings.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "empty.csv").write_text("timestamp,vehicle_id,latitude,longitude,speed_kmh,steering_angle,"
                                      "camera_detections,radar_distance,autopilot_mode\n")
    (folder / "odd.csv").write_text(
        "speed_kmh,firmware,vehicle_id,timestamp,latitude,longitude,steering_angle,camera_detections,"
        "radar_distance,autopilot_mode\n"
        '50.0,7.1,"AV1",2025-03-08T02:10:06,N/A,2.5,1.5,3.0,NA,1.0\n'
    )
    rows = read_csv_exports(spark, str(folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.file_name, r.line_no, r.vehicle_id, r.speed_kmh) == ("odd.csv", 2, "AV1", 50.0)
    assert r.latitude is None and r.radar_distance is None and r.camera_detections == 3 and r.autopilot_mode == 1


def test_batch_command_line_appends_each_run(spark, tmp_path):
    from fleetlens.plans.batch_job import main
    from fleetlens.sinks.rollup_store import ParquetRollupStore

    # A made-up export file for one vehicle over two hours.
    folder = tmp_path / "exports" / "depot-1"
    folder.mkdir(parents=True)
    (folder / "telemetry_20250308.csv").write_text(
        "timestamp,vehicle_id,latitude,longitude,speed_kmh,steering_angle,camera_detections,radar_distance,autopilot_mode\n"
        "2025-03-08 09:59:59,AV1,0,0,30,0,1,10,1\n"
        "2025-03-08 10:00:01,AV1,0,1,30,15,,20,0\n"
        "2025-03-08 10:00:02,AV1,0,1,300,15,,20,0\n"
    )
    table = tmp_path / "table"
    args = ["--exports", str(tmp_path / "exports"), "--table-path", str(table), "--parquet-root", str(tmp_path),
            "--rejects-root", str(tmp_path / "rejects"), "--run-date", "2025-03-08"]
    main(args)
    main(args)
    rows = ParquetRollupStore(str(table), by_event_date=True).read(spark).collect()
    assert len(rows) == 4  # two hours, appended twice
    ten = [r for r in rows if r.hour.hour == 10][0]
    assert ten.lane_changes == 1 and round(ten.total_distance_km, 6) == 111.194927 and ten.camera_events == 0
    assert (tmp_path / "telemetry" / "2025-03-08" / "processed.parquet").is_dir()
    rejected = spark.read.parquet(str(tmp_path / "rejects" / "2025-03-08" / "rejected.parquet")).collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(4, "speed_out_of_range")]


HEADER = "timestamp,vehicle_id,latitude,longitude,speed_kmh,steering_angle,camera_detections,radar_distance,autopilot_mode"


@pytest.mark.parametrize("path", ["my exports", "my exports/depot 1+2.csv", "my exports/*.csv"])
def test_paths_with_blanks_single_files_and_wildcards(spark, tmp_path, path):
    # A made-up export file with a quoted header, a quoted comma and a doubled quote.
    folder = tmp_path / "my exports"
    folder.mkdir()
    header = ",".join(f'"{name}"' for name in HEADER.split(","))
    (folder / "depot 1+2.csv").write_text(header + '\n2025-03-08 02:10:06,"AV,1 ""x""",1,2,50,4,5,6,1\n')
    row = read_csv_exports(spark, str(tmp_path / path)).collect()[0]
    assert (row.file_name, row.line_no, row.vehicle_id) == ("depot 1+2.csv", 2, 'AV,1 "x"')
    assert (row.latitude, row.speed_kmh, row.autopilot_mode) == (1.0, 50.0, 1)


def test_file_without_header_fails(spark, tmp_path):
    # A made-up export file that starts with data.
    (tmp_path / "bare.csv").write_text("2025-03-08 02:10:06,AV1,1,2,3,4,5,6,1\n2025-03-08 02:10:07,AV1,1,2,3,4,5,6,1\n")
    with pytest.raises(Exception, match="no header"):
        read_csv_exports(spark, str(tmp_path)).collect()


def test_retried_run_appends_once(spark, tmp_path, monkeypatch):
    from fleetlens.plans import batch_job
    from fleetlens.sinks.rollup_store import ParquetRollupStore

    # A made-up export file; the first attempt to export fails.
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(HEADER + "\n2025-03-08 02:10:06,AV1,1,2,3,4,5,6,1\n")
    store, real, calls = ParquetRollupStore(str(tmp_path / "table")), batch_job.export_for_run_date, []

    def unreliable(*args):
        calls.append(args)
        if len(calls) == 1:
            raise OSError("made-up failure")
        return real(*args)

    monkeypatch.setattr(batch_job, "export_for_run_date", unreliable)
    batch_job.run_with_retry(lambda: batch_job.run_batch_etl(spark, str(tmp_path / "exports"), store, parquet_root=str(tmp_path)))
    assert len(calls) == 2
    assert store.read(spark).count() == 1


def test_quality_check_reads_what_a_load_would_refuse(spark, tmp_path):
    from fleetlens.sources.csv_exports import export_quality, read_export_lines

    # Made-up export files: unreadable fields and repeated lines, no header at all, and only a header.
    good = "2025-03-08 02:10:06,AV1,1,2,50,4,5,6,1\n"
    (tmp_path / "mixed.csv").write_text(
        HEADER + "\n" + good * 3 + "junk,AV1,1,2,50,4,5,6,1\n2025-03-08 02:10:09,,1,2,50,4,5,6,1\n"
        "2025-03-08 02:10:08,AV1,1,2,fast,4,5,6,1\n2025-03-08 02:10:07,AV1,1,2,50,46,5,6,1\n2025-03-08 02:10:07\n"
    )
    (tmp_path / "bare.csv").write_text(good * 2)
    (tmp_path / "empty.csv").write_text(HEADER + "\n")
    found = {r.file_name: r for r in export_quality(read_export_lines(spark, str(tmp_path), strict=False)).collect()}
    counts = {name: tuple(row)[1:8] for name, row in found.items()}
    assert counts == {"mixed.csv": (8, 3, 2, 1, 1, 1, 2), "bare.csv": (1, 0, 1, 0, 0, 0, 0), "empty.csv": (0,) * 7}
    assert [found["mixed.csv"][c].second for c in ("first_timestamp", "last_timestamp")] == [6, 9]
    assert found["bare.csv"].first_timestamp is None
