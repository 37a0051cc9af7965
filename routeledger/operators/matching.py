"""Forecast incidents paired with the confirmed incidents that they became."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.operators.incidents import CONFIRMED, FORECAST, INCIDENT_SQL_CTES

MATCH_KEYS = ("event_date", "route", "event")


def confirmation_matches(counted: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per pair of a forecast and a confirmed incident, and per incident without a partner.

    Incidents (both registers, tagged) can belong together when day, route and event are equal. Each register is
    numbered in recording order within these, and equal numbers form a pair, so no incident is used twice. A null key
    equals nothing. Damage is the sum over the incident's priced rows in ``facts``, null without any.
    """
    damage = facts.groupBy("register", "id").agg(F.sum("damage").alias("damage"))
    rows = counted.select("register", "id", "created_at", *MATCH_KEYS).join(damage, ["register", "id"], "left")
    complete = F.lit(True)
    for key in MATCH_KEYS:
        complete &= F.col(key).isNotNull()
    order = Window.partitionBy("register", *MATCH_KEYS).orderBy("created_at", "id")
    numbered = rows.where(complete).withColumn("number", F.row_number().over(order))

    def side(register: str, column: str):
        return F.max(F.when(F.col("register") == register, F.col(column)))

    sides = [side(FORECAST, "id").alias("forecast_id"), side(CONFIRMED, "id").alias("confirmed_id"),
             side(FORECAST, "damage").alias("forecast_damage"), side(CONFIRMED, "damage").alias("confirmed_damage")]
    paired = numbered.groupBy(*MATCH_KEYS, "number").agg(*sides).drop("number")
    alone = rows.where(~complete).groupBy("register", "id", *MATCH_KEYS).agg(*sides).drop("register", "id")
    status = (F.when(F.col("confirmed_id").isNull(), F.lit("forecast_only"))
              .when(F.col("forecast_id").isNull(), F.lit("confirmed_only")).otherwise(F.lit("matched")))
    return paired.unionByName(alone).select("forecast_id", "confirmed_id", status.alias("status"), *MATCH_KEYS,
                                            "forecast_damage", "confirmed_damage")


# DuckDB statement used to check the Spark plan: a full join of the two numbered registers.
INCIDENT_CONFIRMATION_MATCH_SQL = "WITH " + INCIDENT_SQL_CTES + """,
numbered AS (
    SELECT i.*, d.damage AS total,
           row_number() OVER (PARTITION BY register, event_date, route, event ORDER BY created_at, id) AS n
    FROM inc i LEFT JOIN (SELECT register, id, sum(damage) AS damage FROM facts GROUP BY ALL) d USING (register, id)
)
SELECT f.id AS forecast_id, c.id AS confirmed_id,
       CASE WHEN c.id IS NULL THEN 'forecast_only' WHEN f.id IS NULL THEN 'confirmed_only' ELSE 'matched' END AS status,
       coalesce(f.event_date, c.event_date) AS event_date, coalesce(f.route, c.route) AS route,
       coalesce(f.event, c.event) AS event, f.total AS forecast_damage, c.total AS confirmed_damage
FROM (SELECT * FROM numbered WHERE register = 'forecast') f
FULL JOIN (SELECT * FROM numbered WHERE register = 'confirmed') c
  ON f.event_date = c.event_date AND f.route = c.route AND f.event = c.event AND f.n = c.n
"""
