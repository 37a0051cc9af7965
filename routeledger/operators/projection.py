"""Projected damage of recent days, whose incidents are still being recorded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger.functions.dates import utc_midnight_seconds
from routeledger.operators.incidents import INCIDENT_SQL_CTES

#: Days after which a day's incidents count as completely recorded.
COMPLETE_AGE = 45


def _days_until_recorded(event_date: str, created_at: str) -> Column:
    """Whole days after 00:00 UTC of the event date by which an incident is recorded; at least 0."""
    late = F.unix_micros(created_at) - utc_midnight_seconds(event_date) * 1_000_000
    return F.greatest(F.floor(late / F.lit(86_400_000_000)) + 1, F.lit(0))


def projected_damage(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per register and open day: damage known at ``as_of``, the share recorded by that age, and the projected total.

    Days older than ``COMPLETE_AGE`` give the curve: which share of their damage was recorded by each age. Facts shrink to
    one row per day and delay first; the curve has one row per register and delay.
    """
    cutoff = F.lit(as_of)
    known = F.unix_seconds("created_at") < utc_midnight_seconds(cutoff)
    daily = facts.groupBy("register", "event_date", _days_until_recorded("event_date", "created_at").alias("delay")).agg(
        F.coalesce(F.sum(F.when(known, F.col("damage"))), F.lit(0)).alias("known"), F.coalesce(F.sum("damage"), F.lit(0)).alias("final"))
    daily = daily.withColumn("age", F.date_diff(cutoff, "event_date"))
    # recorded by age 1, 2, ...: delays of 0 count for every age, those beyond the last age for none
    total = F.sum("known").alias("total")
    curve = (daily.where(F.col("age") > COMPLETE_AGE).groupBy("register").agg(
        total, *[F.sum(F.when(F.col("delay") <= age, F.col("known")).otherwise(0)).alias(f"by{age}") for age in range(1, COMPLETE_AGE + 1)])
        .select("register", "total", F.posexplode(F.array(*[f"by{age}" for age in range(1, COMPLETE_AGE + 1)])).alias("place", "recorded"))
        .select("register", (F.col("place") + 1).alias("age"),
                F.try_divide(F.col("recorded").cast("double"), F.col("total").cast("double")).alias("recorded_share")))
    days = daily.where(F.col("age").between(1, COMPLETE_AGE)).groupBy("register", "event_date", "age").agg(
        F.sum("known").cast("double").alias("known_damage"), F.sum("final").cast("double").alias("final_damage"))
    return days.join(F.broadcast(curve), ["register", "age"], "left").select(
        "register", "event_date", "age", "known_damage", "recorded_share",
        F.try_divide("known_damage", "recorded_share").alias("projected_damage"), "final_damage")


# DuckDB statement used to check the Spark plan: every open day sums the complete days again for its own age.
RECENT_DAMAGE_PROJECTION_SQL = "WITH " + INCIDENT_SQL_CTES + """,
f AS (
    SELECT *, DATE '2025-07-01' - event_date AS age, created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS known FROM facts
),
days AS (
    SELECT register, event_date, age, coalesce(sum(damage) FILTER (WHERE known), 0) AS known_damage,
           coalesce(sum(damage), 0) AS final_damage
    FROM f WHERE age BETWEEN 1 AND 45 GROUP BY ALL
),
shares AS (
    SELECT d.register, d.age,
           CAST(coalesce(sum(f.damage) FILTER (WHERE epoch(f.created_at) < epoch(f.event_date) + 86400 * d.age), 0) AS DOUBLE)
             / nullif(CAST(sum(f.damage) AS DOUBLE), 0) AS share
    FROM (SELECT DISTINCT register, age FROM days) d JOIN f ON f.register = d.register AND f.age > 45 AND f.known
    GROUP BY ALL
)
SELECT d.register, d.event_date, CAST(d.age AS INTEGER) AS age, CAST(known_damage AS DOUBLE) AS known_damage,
       share AS recorded_share, CAST(known_damage AS DOUBLE) / nullif(share, 0) AS projected_damage,
       CAST(final_damage AS DOUBLE) AS final_damage
FROM days d LEFT JOIN shares s ON s.register = d.register AND s.age = d.age
"""
