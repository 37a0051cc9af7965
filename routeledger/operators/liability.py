"""What lost trips cost by the penalty rules, against the damage registered for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators import enrich, incidents
from routeledger.operators.plan_fact import trip_price
from routeledger.rules import DEFAULT_RULES, ReportRules


def lost_trip_liability(prepared: DataFrame, event_rules: DataFrame, facts: DataFrame,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per day and responsibility group: penalty of the lost trips against the damage of registered forecast incidents.

    A lost trip is planned, priced and has a reason, which decides its penalty and department by the event rule of that
    name. Trips are added up per day and reason first, so only those sums meet the rules. Routes whose incidents don't
    count are left out. A side without rows is 0.
    """
    lost = (prepared.where(~F.col("route").isin(*rules.incident_excluded_routes))
            .dropna(subset=["reason", "planned_start", "distance_km", "rate", "capacity"])
            .groupBy(F.col("trip_date").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(trip_price()).cast("decimal(30,7)").alias("price")))
    by_event = event_rules.select(F.col("event").alias("reason"), "department", "penalty_free")
    price, fines = F.col("price"), F.col("trips").cast("decimal(12,0)") * F.lit(rules.lost_trip_fine).cast("decimal(6,0)")
    surcharge = price * F.lit(rules.lost_revenue_surcharge).cast("decimal(3,2)")
    penalty = F.when(F.coalesce("penalty_free", F.lit(False)), price).otherwise(price + surcharge + fines)
    none = F.lit(0).cast("long")
    trips = lost.join(by_event, "reason", "left").select(
        "day", incidents.responsibility_group(F.col("department"), F.col("reason")).alias("grp"), "trips",
        penalty.cast("decimal(32,6)").alias("penalty"), none.alias("incidents"), F.lit(0).cast("decimal(32,4)").alias("damage"))
    registered = (facts.where(F.col("register") == incidents.FORECAST).groupBy(F.col("event_date").alias("day"), "grp")
                  .agg(F.count_distinct("id").alias("incidents"), F.sum("damage").cast("decimal(32,4)").alias("damage"))
                  .select("day", "grp", none.alias("trips"), F.lit(0).cast("decimal(32,6)").alias("penalty"), "incidents", "damage"))
    return trips.unionByName(registered).groupBy("day", "grp").agg(
        F.sum("trips").alias("lost_trips"), F.sum("penalty").cast("double").alias("lost_penalty"),
        F.sum("incidents").alias("incidents"), F.coalesce(F.sum("damage"), F.lit(0)).cast("double").alias("registered_damage"))


LOST_TRIP_LIABILITY_SQL = enrich.PREPARED_TRIPS_SQL_CTE + "," + incidents.INCIDENT_SQL_CTES + """,
lost AS (
    SELECT p.trip_date AS day, p.reason, r.department,
           CASE WHEN r.penalty_free THEN distance_km * rate * capacity ELSE distance_km * rate * capacity * 1.01 + 1000 END AS penalty
    FROM prepared p LEFT JOIN event_rules r ON r.event = p.reason
    WHERE p.reason IS NOT NULL AND planned_start IS NOT NULL AND distance_km * rate * capacity IS NOT NULL
      AND route NOT IN ('557', '531', '462', '665', '670')
),
grouped AS (
    SELECT *, CASE
        WHEN department = 'Ремзона' THEN 'repair' WHEN department = 'ОЭДО' THEN 'oedo'
        WHEN department = 'Эксплуатация' AND NOT contains(reason, 'Запланированный срыв') THEN 'no_driver'
        WHEN (department IN ('ОЭ', 'Эксплуатация') OR regexp_full_match(department, 'Колонна № [0-9]+'))
             AND NOT contains(reason, 'Отсутствие водителя') THEN 'operations'
        WHEN department IN ('ОБД', 'Топливо', 'Другое', 'ОБД/Топливо/Другое', 'ЦДС') THEN 'other'
        ELSE 'unknown' END AS grp
    FROM lost
),
l AS (SELECT day, grp, count(*) AS lost_trips, sum(penalty) AS lost_penalty FROM grouped GROUP BY ALL),
f AS (
    SELECT event_date AS day, grp, count(DISTINCT id) AS incidents, sum(damage) AS registered_damage
    FROM classified WHERE register = 'forecast' GROUP BY ALL
)
SELECT day, grp, coalesce(lost_trips, 0) AS lost_trips, CAST(coalesce(lost_penalty, 0) AS DOUBLE) AS lost_penalty,
       coalesce(incidents, 0) AS incidents, CAST(coalesce(registered_damage, 0) AS DOUBLE) AS registered_damage
FROM l FULL JOIN f USING (day, grp)
"""
