"""Vehicle risk: assignments after an exchange, estimates without history, and quality on later trips."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from routeledger.operators import vehicles
from routeledger.plans import queries

D = dt.date
SINCE = D(2025, 6, 1)


def test_last_assignment_of_the_day_counts(spark):
    trips = spark.createDataFrame(
        [("1", D(2025, 5, 1), "07", None), ("1", D(2025, 5, 1), "7", "Сход"), ("1", D(2025, 5, 1), "7.0", None),
         ("1", None, "7", None), ("1", D(2025, 5, 1), "8", "опоздание р/с"), ("2", D(2025, 5, 1), "7", None)],
        "route string, trip_date date, duty string, reason string")
    duties = spark.createDataFrame(
        [(1, "1", D(2025, 5, 1), 7, 50), (2, "1", D(2025, 5, 1), 7, 51), (3, "1", D(2025, 5, 1), 8, 50),
         (4, "2", D(2025, 5, 1), 7, 50), (5, "2", D(2025, 5, 1), 7, None)],
        "assignment_id long, route string, service_date date, duty int, vehicle_id long")
    # the null vehicle of the last assignment doesn't fall back to the one before
    found = sorted((r.vehicle_id, r.failed) for r in vehicles.vehicle_trips(trips, duties).collect())
    assert found == [(50, False), (51, False), (51, True)]


def test_estimates_without_history(spark):
    known = spark.createDataFrame([(1, "A"), (2, None)], "vehicle_id long, model string")
    trips = spark.createDataFrame([(9, SINCE, True), (2, SINCE, False)], "vehicle_id long, trip_date date, failed boolean")
    found = {r.vehicle_id: (r.trips, r.failed, r.p_fail) for r in vehicles.failure_risk(trips, known, SINCE).collect()}
    assert found == {9: (1, 1, 0.5), 2: (1, 0, 0.5)}
    assert vehicles.failure_risk(trips.limit(0), known, SINCE).isEmpty()


def test_risk_beats_the_overall_rate(spark, small_root):
    tables = queries._tables(spark, small_root)
    before = vehicles.vehicle_trips(queries.current_trips(spark, small_root), tables.vehicle_duties).where(
        F.col("trip_date") < F.lit(SINCE))
    rate = before.agg(F.avg(F.col("failed").cast("int"))).first()[0]
    rows = queries.vehicle_failure_risk(spark, small_root).collect()

    def loss(estimate):
        return -sum(r.failed * math.log(estimate(r)) + (r.trips - r.failed) * math.log(1 - estimate(r)) for r in rows)

    assert rows and loss(lambda r: r.p_fail) < loss(lambda r: rate)
