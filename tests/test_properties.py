"""Laws that hold whatever the data: joins never multiply trips, order does not matter, subtotals add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from routeledger.operators import completion, damage, enrich, plan_fact, trips
from routeledger.plans import queries
from routeledger.sources.tables import TransitTables
from tests.oracle import rows_equal


def _dated(spark, root):
    return trips.current_trips(TransitTables(spark, root).trip_records).where("trip_date IS NOT NULL")


def test_lookups_keep_one_row_per_trip(spark, odd_root):
    t = TransitTables(spark, odd_root)
    dated = _dated(spark, odd_root)
    n = dated.count()
    assert enrich.with_asof_distance(dated, t.route_distances).count() == n
    assert enrich.with_roster(dated, t.duty_roster).count() == n


def test_prepared_rows_per_trip_follow_rate_rows(spark, odd_root):
    t = TransitTables(spark, odd_root)
    prepared = queries.prepared_trips(spark, odd_root)
    per_trip = prepared.groupBy("trip_id", "route").agg(F.count(F.lit(1)).alias("n"))
    rate_rows = t.route_rates.groupBy(F.upper("route").alias("route")).agg(F.count(F.lit(1)).alias("k"))
    check = per_trip.join(rate_rows, "route", "left").where(F.col("n") != F.greatest(F.coalesce("k", F.lit(0)),
                                                                                      F.lit(1)))
    assert check.count() == 0


def test_results_ignore_input_order(spark, odd_root):
    t = TransitTables(spark, odd_root)
    shuffled = t.trip_records.repartition(7, F.rand(seed=5)).orderBy(F.rand(seed=9))
    a = plan_fact.daily_totals(enrich.prepare_trips(trips.current_trips(shuffled), t.route_distances,
                                                    t.route_capacities, t.route_rates, t.duty_roster))
    b = queries.plan_fact_daily(spark, odd_root)
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert len(ra) == len(rb) and all(rows_equal(x, y) for x, y in zip(ra, rb))


def test_unserved_totals_obey_the_penalty_law(spark, odd_root):
    for r in queries.plan_fact_daily_unserved(spark, odd_root).collect():
        assert r.delta_trips == r.plan_trips - r.fact_trips
        assert abs(r.delta_cost - (r.plan_cost - r.fact_cost)) <= 1e-6 * max(1.0, abs(r.plan_cost))
        assert abs(r.max_damage - (r.delta_trips * 1000 + r.delta_cost * 1.01)) <= 1e-6 * max(1.0, abs(r.max_damage))


def test_subtotals_equal_the_sum_of_their_details(spark, odd_root):
    base = completion.completion_base(queries.prepared_trips(spark, odd_root))
    route_day = completion.completion_route_day(base)
    unit_day = {(r.fleet_unit, r.trip_date): (r.plan, r.fact) for r in completion.completion_unit_day(route_day).collect()}
    sums: dict = {}
    for r in route_day.collect():
        p, f = sums.get((r.fleet_unit, r.trip_date), (0, 0))
        sums[(r.fleet_unit, r.trip_date)] = (p + r.plan, f + r.fact)
    assert unit_day == sums


def test_matrix_has_every_calendar_day(spark, small_root):
    matrix = queries.damage_matrix(spark, small_root)
    days = [r.event_date for r in matrix.select("event_date").collect()]
    first, last = min(days), max(days)
    assert first.day == 1 and (last + dt.timedelta(days=1)).day == 1
    assert len(days) == len(set(days)) == (last - first).days + 1
    assert set(damage.MATRIX_COLUMNS) <= set(matrix.columns)


def test_unit_matrix_is_dense_and_consistent(spark, small_root):
    from routeledger.operators.incidents import FORECAST
    matrix = queries.damage_matrix_by_unit(spark, small_root)
    rows = matrix.collect()
    units = {r.fleet_unit for r in rows}
    days = {r.event_date for r in rows}
    assert len(rows) == len(units) * len(days)
    facts = queries._facts(spark, small_root, with_site=False)
    long_form = damage.damage_by_unit_group(facts).where(
        (F.col("register") == FORECAST) & (F.col("grp") == "repair") & F.col("fleet_unit").isin(*units))
    want = sum(r.incidents for r in long_form.collect())
    got = sum(r.repair_fc or 0 for r in rows)
    assert got == want
