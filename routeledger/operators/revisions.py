"""How published daily plan/fact figures changed as later exports arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import utc_date
from routeledger.operators import enrich, plan_fact, trips
from routeledger.operators.joins import repeated_keys_apart

FIGURES = ("plan_trips", "fact_trips", "fact_cost")


def trip_versions_by_day(trip_records: DataFrame) -> DataFrame:
    """Every trip version that some day's report used: from ``valid_from`` until the day before ``valid_to``.

    Of the exports of one UTC day only a trip's latest counts. ``valid_to`` is null while no later day replaces it.
    """
    values = F.struct("exported_at", *trips.TRIP_VALUE_COLUMNS)
    once, again = repeated_keys_apart(trip_records, "trip_id")
    daily = (again.groupBy("trip_id", utc_date("exported_at").alias("valid_from"))
             .agg(F.max_by(values, "exported_at").alias("version")))
    following = F.lead("valid_from").over(Window.partitionBy("trip_id").orderBy("valid_from"))
    replaced = daily.withColumn("valid_to", following).select("trip_id", "valid_from", "valid_to", "version.*")
    never = once.select("*", utc_date("exported_at").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return trips.with_service_date(replaced.unionByName(never.select(*replaced.columns)))


def plan_fact_revisions(trip_records: DataFrame, distances: DataFrame, capacities: DataFrame, rates: DataFrame,
                        roster: DataFrame) -> DataFrame:
    """Per operating day, each report day on which its plan, fact or delivered revenue differed from the day before.

    All three figures are sums over trips, so a version adds its share on the day it arrives and takes it back on the
    day it is replaced. The changes of a day are added up once, and their running total gives every report without
    computing any of them anew. Revenue is compared in exact decimals.
    """
    span = ("valid_from", "valid_to")
    prepared = enrich.prepare_trips(trip_versions_by_day(trip_records), distances, capacities, rates, roster, keep=span)
    done = F.col("reason").isNull()
    shares = prepared.dropna(subset=list(plan_fact.GROUP_KEYS)).select(
        "trip_date", *span, F.col("planned_start").isNotNull().cast("long").alias("plan_trips"),
        done.cast("long").alias("fact_trips"), F.when(done, plan_fact.trip_price()).otherwise(0).cast("decimal(27,7)").alias("fact_cost"))
    changes = F.array(F.struct(F.col("valid_from").alias("published_on"), *FIGURES),
                      F.struct(F.col("valid_to").alias("published_on"), *[(-F.col(c)).alias(c) for c in FIGURES]))
    daily = (shares.select("trip_date", F.inline(changes)).where("published_on is not null")
             .groupBy("trip_date", "published_on").agg(*[F.sum(c).alias(c) for c in FIGURES])
             .where(" or ".join(f"{c} <> 0" for c in FIGURES)))
    order = Window.partitionBy("trip_date").orderBy("published_on")
    return daily.select(
        "trip_date", "published_on", F.row_number().over(order).alias("revision"),
        *[F.sum(c).over(order).cast("double" if c == "fact_cost" else "long").alias(c) for c in FIGURES],
        F.lead("published_on").over(order).isNull().alias("is_final"))


# DuckDB statement used to check the Spark plan. It does compute every day's report anew: each trip gets an id per
# report day, and the prepared trips of all of them are counted per report.
PLAN_FACT_REVISIONS_SQL = """
WITH bounds AS (
    SELECT CAST(min(exported_at) AS DATE) AS first_day, CAST(max(exported_at) AS DATE) AS last_day FROM trip_records
),
report_days AS (SELECT first_day, unnest(range(0, last_day - first_day + 1)) AS k FROM bounds),
known AS (
    SELECT r.* REPLACE (r.trip_id * 10000 + d.k AS trip_id)
    FROM trip_records r JOIN report_days d ON CAST(r.exported_at AS DATE) <= d.first_day + CAST(d.k AS INTEGER)
),
""" + enrich.PREPARED_TRIPS_SQL_CTE.replace("FROM trip_records", "FROM known").split("WITH", 1)[1] + """,
reports AS (
    SELECT trip_date, trip_id % 10000 AS k, count(planned_start) AS plan_trips, count(*) FILTER (WHERE reason IS NULL) AS fact_trips,
           coalesce(sum(distance_km * rate * capacity) FILTER (WHERE reason IS NULL), 0) AS fact_cost
    FROM prepared WHERE direction IS NOT NULL AND distance_km IS NOT NULL AND rate IS NOT NULL AND capacity IS NOT NULL
    GROUP BY ALL
),
filled AS (
    SELECT t.trip_date, d.k, d.first_day + CAST(d.k AS INTEGER) AS published_on, coalesce(plan_trips, 0) AS plan_trips,
           coalesce(fact_trips, 0) AS fact_trips, coalesce(fact_cost, 0) AS fact_cost
    FROM (SELECT DISTINCT trip_date FROM reports) t CROSS JOIN report_days d LEFT JOIN reports r USING (trip_date, k)
),
compared AS (
    SELECT *, lag((plan_trips, fact_trips, fact_cost), 1) OVER (PARTITION BY trip_date ORDER BY k) AS before FROM filled
),
changed AS (
    SELECT * FROM compared WHERE CASE WHEN before IS NULL THEN plan_trips + fact_trips + fact_cost <> 0
                                      ELSE before <> (plan_trips, fact_trips, fact_cost) END
)
SELECT trip_date, published_on, CAST(row_number() OVER (PARTITION BY trip_date ORDER BY k) AS INTEGER) AS revision, plan_trips,
       fact_trips, CAST(fact_cost AS DOUBLE) AS fact_cost,
       k = max(k) OVER (PARTITION BY trip_date) AS is_final
FROM changed
"""
