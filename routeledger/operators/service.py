"""How long passengers waited: gaps that lost departures left between the departures that ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.operators.enrich import clear_excused_reason, trips_for_reports
from routeledger.operators.trips import CURRENT_TRIPS_SQL_CTE
from routeledger.rules import DEFAULT_RULES, ReportRules

DEPARTURE_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def service_gaps(current: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per route, day and direction, each gap between running departures in which a planned one was lost.

    Trips are first counted per minute, so a window sorts at most the 1,440 minutes of one day. A lost trip at the same
    minute as a running one leaves no gap; a gap before the first or after the last running one is open on that side.
    """
    side = F.when(F.col("direction").isin(*rules.outbound_directions), F.lit("out")).otherwise(F.lit("back"))
    day = ["route", "trip_date", "side"]
    ran = clear_excused_reason(F.col("reason"), rules).isNull()
    minutes = (trips_for_reports(current, rules).where(F.col("direction").isNotNull() & F.col("planned_start").rlike(DEPARTURE_TIME))
               .groupBy("route", "trip_date", side.alias("side"), "planned_start")
               .agg(F.bool_or(ran).alias("ran"), F.count_if(~ran).alias("lost")))
    order = Window.partitionBy(*day).orderBy("planned_start")
    running = F.when(F.col("ran"), F.col("planned_start"))
    gaps = (minutes.withColumn("from_time", F.last(running, ignorenulls=True).over(order))
            .withColumn("to_time", F.first(running, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
            .where(~F.col("ran")).groupBy(*day, "from_time", "to_time")
            .agg(F.min("planned_start").alias("first_lost"), F.sum("lost").alias("lost")))

    def minute(time: str):
        return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")

    return gaps.select(*day, "first_lost", "from_time", "to_time", (minute("to_time") - minute("from_time")).alias("minutes"), "lost")


# DuckDB statement used to check the Spark plan: each lost trip looks up the nearest running times.
SERVICE_GAPS_SQL = CURRENT_TRIPS_SQL_CTE + r""",
t AS (
    SELECT route, trip_date, CASE WHEN direction IN ('от НП', 'Прямое', 'НП') THEN 'out' ELSE 'back' END AS side,
           planned_start, reason IS NULL OR regexp_matches(reason, '(?i)р/с') AS ran
    FROM cur WHERE route <> '557' AND trip_date IS NOT NULL AND direction IS NOT NULL
      AND regexp_full_match(planned_start, '([01][0-9]|2[0-3]):[0-5][0-9]')
),
running AS (SELECT DISTINCT route, trip_date, side, planned_start FROM t WHERE ran),
lost AS (
    SELECT l.*, b.planned_start AS from_time, a.planned_start AS to_time
    FROM (SELECT * FROM t WHERE NOT ran) l
    ASOF LEFT JOIN running b ON l.route = b.route AND l.trip_date = b.trip_date AND l.side = b.side AND l.planned_start >= b.planned_start
    ASOF LEFT JOIN running a ON l.route = a.route AND l.trip_date = a.trip_date AND l.side = a.side AND l.planned_start <= a.planned_start
)
SELECT route, trip_date, side, min(planned_start) AS first_lost, from_time, to_time,
       CAST((epoch(CAST(to_time AS TIME)) - epoch(CAST(from_time AS TIME))) / 60 AS INTEGER) AS minutes, count(*) AS lost
FROM lost WHERE from_time IS NULL OR from_time <> planned_start GROUP BY ALL
"""
