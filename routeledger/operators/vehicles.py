"""Failure risk and services of vehicles from the trips that they ran."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.text import digits_key
from routeledger.operators.enrich import ASOF_DISTANCE_SQL, clear_excused_reason
from routeledger.operators.joins import reuse
from routeledger.rules import DEFAULT_RULES, ReportRules

#: A vehicle is due for a service each time it has driven this many km.
SERVICE_KM = 5000


def vehicle_trips(current: DataFrame, duties: DataFrame, rules: ReportRules = DEFAULT_RULES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated trips with the vehicle that ran their duty: vehicle_id, trip_date, failed.

    After an exchange during the day the last assignment counts. Trips whose duty has no vehicle are left out.
    Columns of ``current`` named in ``keep`` are carried along.
    """
    last = duties.groupBy("route", F.col("service_date").alias("trip_date"), F.col("duty").cast("string").alias("duty_key")).agg(
        F.max_by("vehicle_id", "assignment_id").alias("vehicle_id")).where("vehicle_id is not null")
    trips = current.where("trip_date is not null").select(
        "route", "trip_date", digits_key("duty").alias("duty_key"),
        clear_excused_reason(F.col("reason"), rules).isNotNull().alias("failed"), *keep)
    return trips.join(last, ["route", "trip_date", "duty_key"]).select("vehicle_id", "trip_date", "failed", *keep)


def failure_risk(trips: DataFrame, vehicles: DataFrame, since: dt.date) -> DataFrame:
    """Per vehicle with trips from ``since`` on: their number, how many failed, and the share expected beforehand.

    The estimate uses earlier trips only. A vehicle's own rate is pulled towards the rate of its model, and that towards
    the overall rate, the more so the fewer trips there are. How strongly follows from how much the rates of vehicles
    differ beyond chance; where they don't, all get the overall rate. Vehicles without earlier trips, or unknown ones,
    get the rate of what is known about them.
    """
    before = F.col("trip_date") < F.lit(since)
    counts = trips.groupBy("vehicle_id").agg(
        F.count_if(~before).alias("trips"), F.count_if(~before & F.col("failed")).alias("failed"),
        F.count_if(before).alias("n"), F.count_if(before & F.col("failed")).alias("k"))
    counts = reuse(counts.join(vehicles.select("vehicle_id", "model").dropDuplicates(["vehicle_id"]), "vehicle_id", "left"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.count_if(F.col("n") > 0).alias("vehicles"),
                       F.sum(F.col("n").cast("double") * F.col("n")).alias("squares")).first()
    rate = total["k"] / total["n"] if total["n"] else 0.5
    # variance between vehicles by the method of moments: weighted spread less what chance alone gives
    spread = counts.where("n > 0").agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - rate, 2))).first()[0] or 0.0
    chance = rate * (1 - rate)
    room = total["n"] - total["squares"] / total["n"] if total["n"] else 0
    between = (spread - (total["vehicles"] - 1) * chance) / room if room else 0.0
    # so many trips at the general rate are added to each vehicle's own
    weight = chance / between - 1 if between > 0 and chance > between else 1e12
    by_model = counts.groupBy("model").agg(F.sum("n").alias("model_n"), F.sum("k").alias("model_k"))
    known = counts.join(by_model.where("model is not null"), "model", "left")
    of_model = ((F.coalesce("model_k", F.lit(0)) + F.lit(weight * rate)) / (F.coalesce("model_n", F.lit(0)) + F.lit(weight)))
    return known.where("trips > 0").select(
        "vehicle_id", "trips", "failed", ((F.col("k") + weight * of_model) / (F.col("n") + F.lit(weight))).alias("p_fail"))


def service_plan(trips: DataFrame, every_km: int = SERVICE_KM) -> DataFrame:
    """Per vehicle, the km of its completed trips, the services that fell due and the km since the last of them.

    ``trips`` are vehicle trips with their ``distance_km``; those without a distance don't count. ``last_due`` is the
    first day by whose end the km of the last service had been driven, null before the first service. The km of one day
    are added up before the running total, which so has one row per vehicle and day.
    """
    km = F.col("km").cast("decimal(20,3)")
    days = trips.where("not failed and distance_km is not null").groupBy("vehicle_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance_km").alias("km"))
    vehicle = Window.partitionBy("vehicle_id")
    days = (days.withColumn("driven", F.sum("km").over(vehicle.orderBy("trip_date")))
            .withColumn("services", F.floor(F.sum("km").over(vehicle) / every_km)))
    due = (F.col("services") > 0) & (F.col("driven") >= F.col("services") * every_km)
    plan = days.groupBy("vehicle_id").agg(F.sum("trips").alias("trips"), F.sum("km").alias("km"), F.max("services").alias(
        "services"), F.min(F.when(due, F.col("trip_date"))).alias("last_due"))
    return plan.select("vehicle_id", "trips", km.alias("km"), F.col("services").cast("long").alias("services"), "last_due",
                       (km - F.col("services") * every_km).cast("decimal(20,3)").alias("km_since"))


# DuckDB statement used to check the Spark plan: one running total over single trips.
VEHICLE_SERVICE_PLAN_SQL = ASOF_DISTANCE_SQL.rsplit("SELECT", 1)[0] + f""",
assigned AS (
    SELECT route, service_date, CAST(duty AS VARCHAR) AS duty_key,
           list(vehicle_id ORDER BY assignment_id DESC)[1] AS vehicle_id
    FROM vehicle_duties GROUP BY ALL
),
driven AS (
    SELECT a.vehicle_id, t.trip_date, t.distance_km,
           sum(t.distance_km) OVER (PARTITION BY a.vehicle_id ORDER BY t.trip_date) AS so_far,
           sum(t.distance_km) OVER (PARTITION BY a.vehicle_id) AS total
    FROM with_dist t JOIN assigned a ON a.route = t.route AND a.service_date = t.trip_date AND a.duty_key = t.duty_key
    WHERE t.reason IS NULL AND t.distance_km IS NOT NULL AND a.vehicle_id IS NOT NULL
)
SELECT vehicle_id, count(*) AS trips, max(total) AS km, CAST(floor(max(total) / {SERVICE_KM}) AS BIGINT) AS services,
       min(trip_date) FILTER (WHERE total >= {SERVICE_KM} AND so_far >= {SERVICE_KM} * floor(total / {SERVICE_KM})) AS last_due,
       max(total) - {SERVICE_KM} * floor(max(total) / {SERVICE_KM}) AS km_since
FROM driven GROUP BY vehicle_id
"""
