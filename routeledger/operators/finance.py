"""Finance views across time: restated months and the reasons for a change in revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import utc_midnight_seconds
from routeledger.operators import enrich, plan_fact, trips
from routeledger.operators.joins import repeated_keys_apart

#: A month's report is closed at 00:00 UTC on this day of the next month.
CLOSING_DAY = 2

FINANCE_MEASURES = ("plan_trips", "fact_trips", "plan_km", "fact_km")


def _closing_micros(month: Column) -> Column:
    return utc_midnight_seconds(F.date_add(F.add_months(month, 1), CLOSING_DAY - 1)) * 1_000_000


def reported_trip_versions(trip_records: DataFrame) -> DataFrame:
    """Trip versions that count now (``is_current``), or counted when their month was closed (``was_reported``).

    A version holds from its export until the trip's next one. Both states come from one pass over the exports. Repeated
    copies of a version hold for no time at all, except for one.
    """
    following = F.lead("exported_at").over(Window.partitionBy("trip_id").orderBy("exported_at"))
    once, again = repeated_keys_apart(trip_records, "trip_id")
    versions = trips.with_service_date(again.withColumn("replaced_at", following).unionByName(
        once.withColumn("replaced_at", F.lit(None).cast("timestamp"))))
    closing = _closing_micros(F.col("month"))
    held = ((F.unix_micros("exported_at") < closing)
            & (F.col("replaced_at").isNull() | (F.unix_micros("replaced_at") >= closing)))
    return (versions.withColumn("is_current", F.col("replaced_at").isNull())
            .withColumn("was_reported", F.coalesce(held, F.lit(False))).where(F.col("is_current") | F.col("was_reported")))


def finance_restatement(trip_records: DataFrame, distances: DataFrame, capacities: DataFrame, rates: DataFrame,
                        roster: DataFrame) -> DataFrame:
    """The finance report per month and route as it was at the month's close and as it is now.

    A trip that a later export moves to another month or route leaves the one and joins the other. A side without trips
    is 0.
    """
    states = ("is_current", "was_reported")
    prepared = enrich.prepare_trips(reported_trip_versions(trip_records), distances, capacities, rates, roster, keep=states)
    rows = prepared.dropna(subset=["route", "direction", "distance_km"])
    done, measures = F.col("reason").isNull(), []
    for prefix, state in (("", "is_current"), ("reported_", "was_reported")):
        held, km = F.col(state), F.col("distance_km")
        measures += [F.count_if(held).alias(f"{prefix}plan_trips"), F.count_if(held & done).alias(f"{prefix}fact_trips"),
                     _km_sum(F.when(held, km)).alias(f"{prefix}plan_km"),
                     _km_sum(F.when(held & done, km)).alias(f"{prefix}fact_km")]
    return rows.groupBy("month", "route").agg(*measures).select(
        "month", "route", "reported_plan_trips", "plan_trips", "reported_fact_trips", "fact_trips",
        (F.col("fact_trips") - F.col("reported_fact_trips")).alias("fact_trips_change"),
        "reported_plan_km", "plan_km", "reported_fact_km", "fact_km",
        (F.col("fact_km") - F.col("reported_fact_km")).cast("decimal(21,3)").alias("fact_km_change"))


def _km_sum(km: Column) -> Column:
    return F.coalesce(F.sum(km), F.lit(0)).cast("decimal(20,3)")


def revenue_bridge(valuation: DataFrame) -> DataFrame:
    """Each route's change in delivered revenue against the month before, by trips, trip length and price.

    ``valuation`` has one row per month and route. Every row counts once in its own month and once as the month before
    the next, so the two sides meet in one aggregate; a missing one is 0. A service that began or stopped has no trips or
    km to compare with, and its whole change is the service effect. The first month has nothing before it.
    """
    values = {"trips": "fact_trips", "km": "fact_km", "cost": "fact_cost"}
    sides = F.array(*[F.struct(F.add_months("month", shift).alias("month"), F.lit(shift).alias("shift")) for shift in (0, 1)])
    span = valuation.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    rows = (valuation.select("route", *values.values(), F.inline(sides)).groupBy("month", "route").agg(
        *[F.coalesce(F.sum(F.when(F.col("shift") == shift, F.col(column))), F.lit(0)).alias(f"{name}{shift}")
          for name, column in values.items() for shift in (0, 1)])
        .join(F.broadcast(span), (F.col("month") > F.col("first_month")) & (F.col("month") <= F.col("last_month"))))
    now, before = F.col("cost0"), F.col("cost1")
    compared = (F.col("trips0") != 0) & (F.col("trips1") != 0) & (F.col("km1") != 0)
    by_trips = before * F.try_divide("trips0", "trips1")
    by_km = before * F.try_divide("km0", "km1")

    def effect(value: Column, other: Column) -> Column:
        return F.round(F.when(compared, value).otherwise(other), 2)

    none = F.lit(0.0)
    return rows.select(
        "month", "route", F.round(before, 2).alias("previous_revenue"), F.round(now, 2).alias("revenue"),
        F.round(now - before, 2).alias("change"), effect(by_trips - before, none).alias("trips_effect"),
        effect(by_km - by_trips, none).alias("length_effect"), effect(now - by_km, none).alias("price_effect"),
        effect(none, now - before).alias("service_effect"))


# DuckDB statements used to check the Spark plans. The restatement runs the finance statement once over all exports and
# once per month over those before its close; the bridge joins neighbouring months of a complete grid.
def _finance_sql(records: str) -> str:
    return plan_fact.FINANCE_ROUTE_MONTH_SQL.replace("FROM trip_records", f"FROM {records}")


FINANCE_MONTH_RESTATEMENT_SQL = "WITH " + ",\n".join(
    f"m{i} AS (SELECT * FROM ({_finance_sql(f'(SELECT * FROM trip_records WHERE exported_at < {close})')}) WHERE month = {month})"
    for i, (month, close) in enumerate(
        (f"DATE '2025-{m:02}-01'", f"TIMESTAMPTZ '2025-{m + 1:02}-{CLOSING_DAY:02} 00:00:00+00'") for m in range(1, 7))) + f""",
reported AS ({" UNION ALL ".join(f"SELECT * FROM m{i}" for i in range(6))}),
present AS ({_finance_sql("trip_records")})
SELECT month, route, coalesce(r.plan_trips, 0) AS reported_plan_trips, coalesce(p.plan_trips, 0) AS plan_trips,
       coalesce(r.fact_trips, 0) AS reported_fact_trips, coalesce(p.fact_trips, 0) AS fact_trips,
       coalesce(p.fact_trips, 0) - coalesce(r.fact_trips, 0) AS fact_trips_change,
       coalesce(r.plan_km, 0) AS reported_plan_km, coalesce(p.plan_km, 0) AS plan_km,
       coalesce(r.fact_km, 0) AS reported_fact_km, coalesce(p.fact_km, 0) AS fact_km,
       coalesce(p.fact_km, 0) - coalesce(r.fact_km, 0) AS fact_km_change
FROM present p FULL JOIN reported r USING (month, route)
"""

REVENUE_CHANGE_BRIDGE_SQL = f"""
WITH v AS ({plan_fact.ROUTE_MONTH_VALUATION_SQL}),
months AS (SELECT DISTINCT month FROM v),
grid AS (SELECT m.month, r.route FROM months m, (SELECT DISTINCT route FROM v) r WHERE m.month > (SELECT min(month) FROM v)),
sides AS (
    SELECT g.month, g.route, coalesce(a.fact_trips, 0) AS t, coalesce(a.fact_km, 0) AS k, coalesce(a.fact_cost, 0) AS c,
           coalesce(b.fact_trips, 0) AS t0, coalesce(b.fact_km, 0) AS k0, coalesce(b.fact_cost, 0) AS c0
    FROM grid g LEFT JOIN v a ON a.route = g.route AND a.month = g.month
    LEFT JOIN v b ON b.route = g.route AND b.month = g.month - INTERVAL 1 MONTH
    WHERE a.route IS NOT NULL OR b.route IS NOT NULL
)
SELECT month, route, round(c0, 2) AS previous_revenue, round(c, 2) AS revenue, round(c - c0, 2) AS change,
       CASE WHEN t * t0 * k0 <> 0 THEN round(c0 * t / t0 - c0, 2) ELSE 0 END AS trips_effect,
       CASE WHEN t * t0 * k0 <> 0 THEN round(c0 * k / k0 - c0 * t / t0, 2) ELSE 0 END AS length_effect,
       CASE WHEN t * t0 * k0 <> 0 THEN round(c - c0 * k / k0, 2) ELSE 0 END AS price_effect,
       CASE WHEN t * t0 * k0 <> 0 THEN 0 ELSE round(c - c0, 2) END AS service_effect
FROM sides
"""
