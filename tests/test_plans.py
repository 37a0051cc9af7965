"""Physical plans: no row-at-a-time Python, no Cartesian products, filters and partitions pruned at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from routeledger.plans import jobs, queries


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["prepared_trips", "completion_pivot",
                                  "route_catalogue_mismatch", "correction_impact"])
def test_no_python_rows_or_cartesian_products(spark, small_root, name):
    text = plan_text(getattr(queries, name)(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_lookups_are_broadcast_and_trips_read_once(spark, small_root):
    text = plan_text(queries.prepared_trips(spark, small_root))
    assert text.count("BroadcastHashJoin") >= 5
    # whole rows of trips exported once and of those exported again, each with the ids that tell them apart
    scans = re.findall(r"trip_records\.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", text)
    assert len(scans) == text.count("trip_records.parquet]") == 4 and scans.count("struct<trip_id:bigint>") == 2
    assert "SortMergeJoin" not in text


def test_stored_month_read_prunes_partitions(spark, small_root, tmp_path):
    layout = jobs.Layout(str(tmp_path / "out"))
    jobs.prepare_trips_job(spark, small_root, layout)
    text = plan_text(jobs.stored_prepared_trips(spark, layout, "2025-02"))
    assert "PartitionFilters: [isnotnull(month" in text and "2025-02-01" in text


def test_register_month_filter_reaches_the_scan(spark, small_root):
    first, last = jobs.month_bounds("2025-03")
    regs = queries._tables(spark, small_root).forecast_incidents.where(
        F.col("event_date").between(F.lit(first), F.lit(last)))
    text = plan_text(regs.select("id"))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2025-03-01)" in text
    assert "ReadSchema: struct<id:bigint,event_date:date>" in text


def test_consolidation_partial_aggregate_before_shuffle(spark, small_root):
    text = plan_text(queries.current_trips(spark, small_root))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    # ids and their bitmap for each of the two parts, and whole rows only once, after the partial aggregate
    assert "partial_max_by" in text and sorted(re.sub(r"#\d+L?", "", columns) for columns in shuffled) == [
        "_word, bit_or", "_word, bit_or", "trip_id, count", "trip_id, count",
        "trip_id, valueWithExtremumOrdering, extremumOrdering"]


@pytest.mark.parametrize("name", ["trip_audit_sample", "top_failure_reasons", "route_loss_ranking"])
def test_top_k_is_cut_before_the_shuffle(spark, small_root, name):
    text = plan_text(getattr(queries, name)(spark, small_root))
    assert "WindowGroupLimit" in text


def test_many_distance_versions_join_on_route_and_month(spark, small_root):
    from routeledger.operators import enrich, trips
    tables = queries._tables(spark, small_root)
    dated = trips.current_trips(tables.trip_records).where("trip_date IS NOT NULL")
    columns = ("trip_id", "distance_km")
    want = enrich.with_asof_distance(dated, tables.route_distances).select(*columns)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich.with_asof_distance(dated, tables.route_distances, sizes={"distances": 10**9}).select(*columns)
        assert re.search(r"hashpartitioning\(route#\d+, trunc\(trip_date", plan_text(found))
        assert sorted(found.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
