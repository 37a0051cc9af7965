"""Laws of the queries whose output is not exact: sketches, samples and models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from routeledger.operators import audits
from routeledger.plans import queries


def test_approx_distinct_within_five_percent(spark, small_root):
    approx = queries.approx_distinct_incidents(spark, small_root)
    from routeledger.operators import incidents
    from routeledger.sources.tables import TransitTables
    t = TransitTables(spark, small_root)
    rows = incidents.with_unit_site(incidents.all_incidents(t.forecast_incidents, t.confirmed_incidents), t.fleet_units)
    exact = rows.groupBy("register", "site", "event_date").agg(F.count_distinct("id").alias("exact"),
                                                               F.count(F.lit(1)).alias("n"))
    a, e = approx.alias("a"), exact.alias("e")
    cond = ((F.col("a.register") == F.col("e.register")) & F.col("a.site").eqNullSafe(F.col("e.site"))
            & (F.col("a.event_date") == F.col("e.event_date")))
    joined = a.join(e, cond, "full").select("a.approx_incidents", "a.rows", "e.exact", "e.n").collect()
    assert joined and all(r.exact is not None and r.approx_incidents is not None for r in joined)
    off = [abs(r.approx_incidents - r.exact) / r.exact for r in joined]
    assert sum(o <= 0.05 for o in off) >= 0.95 * len(off) and max(off) <= 0.15
    assert all(r.rows == r.n for r in joined)


def test_approx_quantiles_rank_error(spark, small_root):
    prepared = queries.prepared_trips(spark, small_root)
    got = {r.month: r for r in queries.approx_completion_quantiles(spark, small_root).collect()}
    values = defaultdict(list)
    for r in prepared.groupBy("route", "trip_date").agg(
            F.count("planned_start").alias("plan"), F.count_if(F.col("reason").isNull()).alias("fact"),
            F.first("month").alias("month")).where("plan > 0").collect():
        values[r.month].append(r.fact / r.plan)
    assert set(got) == set(values)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[month].n == n
        for q, p in ((0.5, got[month].p50), (0.9, got[month].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_audit_sample_counts_and_repeatability(spark, small_root):
    current = queries.current_trips(spark, small_root)
    a = audits.trip_audit_sample(current, seed=3).collect()
    b = audits.trip_audit_sample(current, seed=3).collect()
    c = audits.trip_audit_sample(current, seed=4).collect()
    assert sorted(r.trip_id for r in a) == sorted(r.trip_id for r in b)
    assert sorted(r.trip_id for r in a) != sorted(r.trip_id for r in c)
    assert len({r.trip_id for r in a}) == len(a)
    sizes = Counter((r.month, r.route) for r in a)
    for r in current.where("month IS NOT NULL").groupBy("month", "route").count().collect():
        assert sizes[(r.month, r.route)] == min(20, r["count"])
