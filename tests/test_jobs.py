"""Report jobs write what the queries compute and replace only their own partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from routeledger.plans import jobs, queries
from tests.oracle import rows_equal


def _rows(df, order):
    return sorted((tuple(r) for r in df.select(*order).collect()), key=lambda r: tuple(str(x) for x in r))


def test_month_bounds():
    assert jobs.month_bounds("2025-02") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert jobs.month_bounds("12_2024") == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def test_monthly_run_publishes_reports(spark, small_root, tmp_path):
    out = str(tmp_path / "out")
    jobs.monthly_reporting_run(spark, small_root, out, "2025-03")
    layout = jobs.Layout(out)
    daily = spark.read.parquet(layout.plan_fact_daily)
    expected = queries.plan_fact_report(spark, small_root).where(F.month("trip_date") == 3)
    cols = ["scope", "trip_date", "plan_trips", "fact_trips", "max_damage"]
    got, want = _rows(daily, cols), _rows(expected, cols)
    assert len(got) == len(want) and all(rows_equal(a, b) for a, b in zip(got, want))
    pivot = spark.read.option("header", True).csv(layout.completion_pivot(dt.date(2025, 3, 1)))
    assert pivot.count() == queries.completion_pivot(spark, small_root).where(F.month("month") == 3).count()
    matrix = spark.read.parquet(layout.damage_matrix)
    assert matrix.where(F.col("scope") == "all").count() == 31
    report = queries.damage_report(spark, small_root).where(F.month("event_date") == 3)
    mcols = ["scope", "event_date", "no_driver_fc", "repair_fd", "operations_fs", "oedo_cd"]
    got, want = _rows(matrix, mcols), _rows(report, mcols)
    assert len(got) == len(want) and all(rows_equal(a, b) for a, b in zip(got, want))


def test_rerun_keeps_other_months(spark, small_root, tmp_path):
    layout = jobs.Layout(str(tmp_path / "out"))
    jobs.prepare_trips_job(spark, small_root, layout, "2025-01")
    jobs.prepare_trips_job(spark, small_root, layout, "2025-02")
    before = spark.read.parquet(layout.prepared_trips).groupBy("month").count().collect()
    jobs.prepare_trips_job(spark, small_root, layout, "2025-02")
    after = spark.read.parquet(layout.prepared_trips).groupBy("month").count().collect()
    assert sorted(before) == sorted(after)
    assert {r["month"] for r in after} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1)}


def test_consolidation_quarantines_undated_rows(spark, small_root, tmp_path):
    layout = jobs.Layout(str(tmp_path / "out"))
    jobs.consolidate_exports_job(spark, small_root, layout)
    stored = spark.read.parquet(layout.current_trips)
    undated = spark.read.parquet(layout.undated_trips)
    current = queries.consolidate_trip_exports(spark, small_root)
    assert stored.count() + undated.count() == current.count()
    assert undated.where(F.col("trip_date").isNotNull()).count() == 0


def test_cli_reports_failure():
    from routeledger.__main__ import main
    assert main(["run", "--source", "/nonexistent-input", "--output", "/nonexistent-output", "--month", "13-2025"]) == 1


def test_monthly_run_from_stored_trips_matches_raw(spark, small_root, tmp_path):
    raw, stored = str(tmp_path / "raw"), str(tmp_path / "stored")
    jobs.monthly_reporting_run(spark, small_root, raw, "2025-04")
    jobs.consolidate_exports_job(spark, small_root, jobs.Layout(stored))
    jobs.monthly_reporting_run(spark, small_root, stored, "2025-04", stored_trips=True)
    cols = ["scope", "event_date", "no_driver_fc", "repair_fd", "operations_fs", "oedo_cd"]
    a = _rows(spark.read.parquet(jobs.Layout(raw).damage_matrix), cols)
    b = _rows(spark.read.parquet(jobs.Layout(stored).damage_matrix), cols)
    assert len(a) == len(b) and all(rows_equal(x, y) for x, y in zip(a, b))
    pa = spark.read.parquet(jobs.Layout(raw).prepared_trips).count()
    assert pa == spark.read.parquet(jobs.Layout(stored).prepared_trips).count() > 0


def test_rerun_of_a_month_drops_blocks_that_are_gone(spark, tmp_path):
    import datetime as dt

    from routeledger.sources import sinks
    path, month = str(tmp_path / "report"), dt.date(2025, 1, 1)
    for scopes in (["all", "north"], ["all"]):
        rows = spark.createDataFrame([(s, 1, month) for s in scopes], "scope string, trips int, month date")
        sinks.replace_month_blocks(rows, path, month, "scope")
    sinks.replace_month_blocks(rows, path, dt.date(2025, 2, 1), "scope")
    assert {(r.month, r.scope) for r in spark.read.parquet(path).collect()} == {(month, "all"), (dt.date(2025, 2, 1), "all")}
