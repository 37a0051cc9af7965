"""What keeps large tables cheap: rows that stay in place, lookups that are left out, and compact intermediates."""

from __future__ import annotations

import datetime as dt

import pytest

from routeledger.operators import enrich, plan_fact, trips
from routeledger.operators.joins import repeated_keys_apart, reuse
from routeledger.plans import jobs, queries
from routeledger.sources.tables import TransitTables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_with_a_repeated_key_are_set_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")], "id long, text string")
    alone, shared = repeated_keys_apart(rows.repartition(3), "id")
    assert sorted(r.text for r in alone.collect()) == ["a", "f"]
    assert sorted(r.text for r in shared.collect()) == ["b", "c", "d", "e"]


def test_trips_exported_once_are_not_aggregated(spark, small_root):
    records = TransitTables(spark, small_root).trip_records
    current = trips.current_trips(records)
    assert "Union" in _plan(current)
    assert sorted(current.select("trip_id", "exported_at").collect()) == sorted(
        trips.latest_versions(records).select("trip_id", "exported_at").collect())


def test_reports_without_sites_skip_the_roster(spark, small_root):
    prepared = queries.prepared_trips(spark, small_root)
    assert "roster_date" not in _plan(plan_fact.route_month_valuation(prepared))
    assert _plan(plan_fact.daily_totals(prepared, by_site=True)).count("roster_date") > 0


def test_one_roster_row_per_route_and_day(spark):
    roster = spark.createDataFrame(
        [(2, "1", ["07", None, "x"], "Unit 5", "B"), (1, "1", None, None, "A")],
        "roster_id long, route string, duties array<string>, unit_label string, site string").selectExpr(
        "*", "date'2025-01-01' as roster_date")
    rows = spark.createDataFrame([(1, "7"), (2, "8"), (3, None)], "trip_id long, duty string").selectExpr(
        "*", "'1' as route", "date'2025-01-01' as trip_date")
    found = enrich.with_roster(rows, roster)
    assert sorted((r.trip_id, r.match, r.roster_id, r.fleet_unit, r.site) for r in found.collect()) == [
        (1, "duty", 2, "5", "B"), (2, "fallback", 1, None, "A"), (3, "fallback", 1, None, "A")]
    assert _plan(found).count("Join") == 1


def test_intermediates_are_stored_as_parquet(spark):
    kept = reuse(spark.range(5))
    assert kept.count() == 5 and kept.inputFiles() and all(name.endswith(".parquet") for name in kept.inputFiles())


def test_stored_trips_are_dealt_once(spark):
    exports = [(1, "01.02.2025", 1), (1, None, 2), (2, "x", 1), (2, "03.02.2025", 2), (3, "04.03.2025", 1), (4, "", 1)]
    records = spark.createDataFrame(exports, "trip_id long, trip_date string, version int").selectExpr(
        "trip_id", "'7' as route", "trip_date", "string(null) as reason", "'КП' as direction", "'05:00' as planned_start",
        "'1' as duty", "concat('v', version) as export_file", "timestamp_seconds(version) as exported_at")
    dated, undated = trips.dated_trips_by_id(records), trips.undated_trips(records)
    assert sorted((r.trip_id, r.export_file, r.month.month) for r in dated.collect()) == [(2, "v2", 2), (3, "v1", 3)]
    assert sorted((r.trip_id, r.export_file, r.month) for r in undated.collect()) == [(1, "v2", None), (4, "v1", None)]
    plan = trips.dated_trips_by_id(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(trip_id") == 1


def test_damage_reports_price_incidents_once(spark, small_root, tmp_path, monkeypatch):
    seen, unclassified = [], jobs._unclassified
    monkeypatch.setattr(jobs, "_unclassified", lambda facts: seen.append(facts) or unclassified(facts))
    layout = jobs.Layout(str(tmp_path))
    jobs.plan_fact_report_job(spark, small_root, layout, "2025-02")
    jobs.damage_report_job(spark, small_root, layout, "2025-02")
    jobs.publish_damage(spark, small_root, layout)
    assert len(seen) == 2 and all("Join" not in _plan(facts) for facts in seen)


@pytest.mark.parametrize("report", [
    "site_daily_scorecard",
    "plan_fact_daily_by_site",
    "damage_matrix_by_unit",
    "plan_fact_daily_by_unit",
])
def test_counting_reports_carry_no_texts_of_trips(spark, small_root, monkeypatch, report):
    seen, totals = [], plan_fact.daily_totals
    monkeypatch.setattr(plan_fact, "daily_totals", lambda rows, **by: seen.append((rows, by)) or totals(rows, **by))
    getattr(queries, report)(spark, small_root)
    (rows, by), = seen
    texts = rows.select("reason", "planned_start").distinct().collect()
    assert {text for row in texts for text in row} == {None, ""}
    assert sorted(totals(rows, **by).collect()) == sorted(totals(queries.prepared_trips(spark, small_root), **by).collect())
