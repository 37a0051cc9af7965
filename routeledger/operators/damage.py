"""Damage by responsibility group: daily, monthly and per site, and the daily matrix.

The matrix is long-form first (register, site, day, group) and pivoted last with
the five groups fixed in advance, so no job has to discover pivot values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import month_start, utc_date, utc_midnight_seconds
from routeledger.functions.ratios import share_of
from routeledger.functions.text import unit_from_label
from routeledger.operators import incidents as incidents_sql
from routeledger.operators import plan_fact as plan_fact_sql
from routeledger.operators.incidents import CONFIRMED, FORECAST
from routeledger.rules import GROUPS, SCOPE_ALL

MATRIX_METRICS = ("fc", "fd", "fs", "cd")
MATRIX_COLUMNS = tuple(f"{g}_{m}" for g in GROUPS for m in MATRIX_METRICS)


def _damage_sum(col: str = "damage") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(30,4)")


def damage_by_site_group(facts: DataFrame) -> DataFrame:
    """Damage and exact distinct incidents per register, site, day and group (rows without site left out).

    An incident with two price rows adds its damage twice but counts once.
    """
    return (facts.where(F.col("site").isNotNull())
            .groupBy("register", "site", "event_date", "grp")
            .agg(_damage_sum().alias("damage_sum"), F.count_distinct("id").alias("incidents")))


def damage_all_sites(by_site: DataFrame) -> DataFrame:
    """Per register, day and group, summed over sites (incidents is a sum of per-site distinct counts)."""
    return (by_site.groupBy("register", "event_date", "grp")
            .agg(_damage_sum("damage_sum").alias("damage_sum"),
                 F.sum("incidents").cast("long").alias("incidents")))


def department_damage_monthly(facts: DataFrame) -> DataFrame:
    """Per register, month and group (unknown and site-less included): damage, incidents, priced rows."""
    return facts.groupBy("register", "month", "grp").agg(
        _damage_sum().alias("damage_sum"), F.count_distinct("id").alias("incidents"),
        F.count(F.lit(1)).alias("priced_rows"))


def forecast_confirmed_reconciliation(monthly: DataFrame) -> DataFrame:
    """Forecast against confirmed damage and incidents per month and group, with the confirmed ratio."""
    def pick(register: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("register") == register, F.col(col))), F.lit(0))

    agg = monthly.groupBy("month", "grp").agg(
        pick(FORECAST, "incidents").cast("long").alias("forecast_incidents"),
        pick(CONFIRMED, "incidents").cast("long").alias("confirmed_incidents"),
        pick(FORECAST, "damage_sum").cast("double").alias("forecast_damage"),
        pick(CONFIRMED, "damage_sum").cast("double").alias("confirmed_damage"))
    return agg.withColumn("confirmed_ratio", share_of(F.col("confirmed_damage"), F.col("forecast_damage")))


def price_anomalies(counted: DataFrame, prices: DataFrame) -> DataFrame:
    """Counted incidents with no price row, several price rows, or a null price.

    Prices are folded per incident before the join, so each incident meets one row.
    """
    per_incident = prices.groupBy("register", "incident_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_distinct("trip_price").alias("distinct_prices"),
        F.count_if(F.col("trip_price").isNull()).alias("null_prices"))
    i = counted.select("register", "id", "event_date").alias("i")
    p = per_incident.alias("p")
    joined = i.join(p, (F.col("i.register") == F.col("p.register")) & (F.col("i.id") == F.col("p.incident_id")),
                    "left")
    rows = F.coalesce(F.col("p.price_rows"), F.lit(0))
    nulls = F.coalesce(F.col("p.null_prices"), F.lit(0))
    return (joined.select("i.register", "i.id", "i.event_date", rows.alias("price_rows"),
                          F.coalesce(F.col("p.distinct_prices"), F.lit(0)).alias("distinct_prices"),
                          nulls.alias("null_prices"))
            .where((F.col("price_rows") != 1) | (F.col("null_prices") > 0)))


def late_incident_report(incidents: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Recording delay per register and month: incidents, late ones and the largest delay in days."""
    delay = F.datediff(utc_date("created_at"), F.col("event_date"))
    return (incidents.withColumn("delay_days", delay).withColumn("month", month_start("event_date"))
            .groupBy("register", "month").agg(
                F.count(F.lit(1)).alias("incidents"),
                F.count_if(F.col("delay_days") > late_after_days).alias("late"),
                F.max("delay_days").cast("int").alias("max_delay_days")))


def recorded_in_time(created_at: Column, event_date: Column, close_after_days: int = 3) -> Column:
    """True when an incident was recorded before its day closes (00:00 UTC, day + close + 1)."""
    return F.unix_seconds(created_at) < utc_midnight_seconds(event_date) + F.lit((close_after_days + 1) * 86400)


def lateness_cutoff_daily(facts: DataFrame, close_after_days: int = 3) -> DataFrame:
    """Forecast incidents and damage per day that close ``close_after_days`` after the day.

    Rows recorded later are left out of the day and counted in ``dropped``.
    """
    f = facts.where(F.col("register") == FORECAST)
    counted = recorded_in_time(F.col("created_at"), F.col("event_date"), close_after_days)
    agg = f.groupBy("event_date").agg(
        F.count_distinct(F.when(counted, F.col("id"))).alias("incidents"),
        F.coalesce(F.sum(F.when(counted, F.col("damage"))), F.lit(0)).cast("decimal(30,4)").alias("damage_sum"),
        F.count_distinct(F.when(~counted, F.col("id"))).alias("dropped"))
    return agg.where(F.col("incidents") > 0)


def approx_distinct_incidents(incidents_with_site: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incidents per register, site and day, with exact row counts."""
    return incidents_with_site.groupBy("register", "site", "event_date").agg(
        F.approx_count_distinct("id", rsd).alias("approx_incidents"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- matrix

def report_days(*dated: tuple[DataFrame, str]) -> Column:
    """Array of every calendar day from the earliest month's first day to the latest month's last day.

    Only the first and the last date over the given ``(frame, date column)`` pairs reach the driver. Without any
    date the array is null, and exploding it gives no day.
    """
    dates = reduce(DataFrame.unionByName, (df.select(F.col(col).alias("d")) for df, col in dated))
    first, last = dates.agg(F.min("d"), F.max("d")).first()
    return calendar_days(F.lit(first).cast("date"), F.lit(last).cast("date"))


def calendar_days(first: Column, last: Column) -> Column:
    """Array of all days of the months from ``first`` to ``last``; null when either is null."""
    return F.sequence(F.trunc(first, "month"), F.last_day(last))


def day_spine(spark: SparkSession, days: Column) -> DataFrame:
    """One row per calendar day."""
    return spark.range(1).select(F.explode(days).alias("event_date"))


def site_spine(fleet_units: DataFrame, days: Column) -> DataFrame:
    """Every calendar day for each distinct site of the fleet-unit register."""
    return _keyed_spine(fleet_units.select("site"), days)


def unit_spine(fleet_units: DataFrame, days: Column) -> DataFrame:
    """Every calendar day for each distinct short unit number of the fleet-unit register."""
    return _keyed_spine(fleet_units.select(unit_from_label("unit_label").alias("fleet_unit")), days)


def _keyed_spine(keys: DataFrame, days: Column) -> DataFrame:
    key = keys.columns[0]
    return keys.where(F.col(key).isNotNull()).distinct().select(key, F.explode(days).alias("event_date"))


def _group_cells(long_form: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot long-form damage rows to forecast count, forecast damage and confirmed damage per group."""
    cells = []
    for g in GROUPS:
        is_g = F.col("grp") == g
        fc = is_g & (F.col("register") == FORECAST)
        cd = is_g & (F.col("register") == CONFIRMED)
        cells += [F.sum(F.when(fc, F.col("incidents"))).alias(f"{g}_fc"),
                  F.sum(F.when(fc, F.col("damage_sum"))).alias(f"{g}_fd"),
                  F.sum(F.when(cd, F.col("damage_sum"))).alias(f"{g}_cd")]
    return long_form.where(F.col("grp").isin(*GROUPS)).groupBy(*keys).agg(*cells)


def _matrix_values(max_damage: Column) -> list[Column]:
    """The 20 matrix values, with the share rules and zero-filling applied."""
    out = []
    for g in GROUPS:
        fd = F.col(f"{g}_fd")
        share = (F.when(fd.isNull() | max_damage.isNull(), F.lit(0.0))
                 .when((fd == 0) & (max_damage == 0), F.lit(0.0))
                 .when(max_damage == 0, F.lit(None).cast("double"))
                 .otherwise(F.try_divide(fd.cast("double"), max_damage.cast("double"))))
        out += [F.coalesce(F.col(f"{g}_fc"), F.lit(0)).cast("long").alias(f"{g}_fc"),
                F.coalesce(fd, F.lit(0)).cast("double").alias(f"{g}_fd"),
                share.alias(f"{g}_fs"),
                F.coalesce(F.col(f"{g}_cd"), F.lit(0)).cast("double").alias(f"{g}_cd")]
    return out


def _blank_empty_days(matrix: DataFrame, keys: list[str]) -> DataFrame:
    """A day whose 20 values are all zero keeps its row with all values null (a null share is not zero)."""
    all_zero = F.lit(True)
    for c in MATRIX_COLUMNS:
        all_zero = all_zero & F.coalesce(F.col(c) == 0, F.lit(False))
    return matrix.select(*keys, *[F.when(~all_zero, F.col(c)).alias(c) for c in MATRIX_COLUMNS])


def damage_matrix(spine: DataFrame, all_sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily matrix: per group forecast count, forecast damage, forecast share of the day's penalty, confirmed damage.

    ``spine`` holds every calendar day; ``daily`` supplies ``trip_date`` and ``max_damage``.
    """
    cells = _group_cells(all_sites, ["event_date"])
    pen = daily.select(F.col("trip_date").alias("event_date"), F.col("max_damage").alias("_max_damage"))
    joined = spine.join(cells, "event_date", "left").join(pen, "event_date", "left")
    matrix = joined.select("event_date", *_matrix_values(F.col("_max_damage")))
    return _blank_empty_days(matrix, ["event_date"])


def damage_matrix_by_key(spine: DataFrame, long_form: DataFrame, daily: DataFrame, key: str) -> DataFrame:
    """The daily matrix per value of ``key`` (a site or a fleet unit), each share against its own daily penalty.

    ``spine`` holds ``key`` and every calendar day; ``daily`` supplies ``key``,
    ``trip_date`` and ``max_damage``.
    """
    cells = _group_cells(long_form, [key, "event_date"])
    pen = daily.select(key, F.col("trip_date").alias("event_date"), F.col("max_damage").alias("_max_damage"))
    joined = spine.join(cells, [key, "event_date"], "left").join(pen, [key, "event_date"], "left")
    matrix = joined.select(key, "event_date", *_matrix_values(F.col("_max_damage")))
    return _blank_empty_days(matrix, [key, "event_date"])


def damage_matrix_by_site(site_spine: DataFrame, by_site: DataFrame, daily_by_site: DataFrame) -> DataFrame:
    """The daily matrix per site, each share against that site's own daily penalty."""
    return damage_matrix_by_key(site_spine, by_site, daily_by_site, "site")


def damage_by_unit_group(facts: DataFrame) -> DataFrame:
    """Damage and exact distinct incidents per register, fleet unit, day and group (rows without unit left out)."""
    return (facts.withColumn("fleet_unit", unit_from_label("unit_label"))
            .where(F.col("fleet_unit").isNotNull())
            .groupBy("register", "fleet_unit", "event_date", "grp")
            .agg(_damage_sum().alias("damage_sum"), F.count_distinct("id").alias("incidents")))


def with_next_day_empty(rows: DataFrame, keys: tuple[str, ...] = ("scope",)) -> DataFrame:
    """Flag rows whose next day (within the same scope) has all matrix values blank; false on the last day."""
    empty = F.coalesce(*[F.col(c) for c in MATRIX_COLUMNS]).isNull()
    w = Window.partitionBy(*keys).orderBy("event_date")
    return rows.withColumn("next_day_empty", F.lead(empty, 1, False).over(w))


def damage_report_rows(matrix: DataFrame, matrix_by_site: DataFrame) -> DataFrame:
    """The overall matrix (scope all) stacked with the per-site matrices (scope = site)."""
    return (matrix.select(F.lit(SCOPE_ALL).alias("scope"), "*")
            .unionByName(matrix_by_site.withColumnRenamed("site", "scope")))


# ---------------------------------------------------------------- cross-domain views

def damage_per_lost_trip(valuation: DataFrame, facts: DataFrame) -> DataFrame:
    """Forecast damage against lost trips per route and day.

    The two sides are stacked and folded in one aggregate rather than full-outer
    joined, so a busy route costs no extra shuffle.
    """
    lost = valuation.select("route", F.col("trip_date").alias("day"),
                            F.col("delta_trips").alias("lost"), F.lit(None).cast("decimal(20,4)").alias("dmg"))
    dmg = (facts.where(F.col("register") == FORECAST)
           .select("route", F.col("event_date").alias("day"), F.lit(None).cast("long").alias("lost"),
                   F.col("damage").alias("dmg")))
    agg = lost.unionByName(dmg).groupBy("route", "day").agg(
        F.coalesce(F.sum("lost"), F.lit(0)).cast("long").alias("lost_trips"),
        F.coalesce(F.sum("dmg"), F.lit(0)).cast("double").alias("forecast_damage"))
    return agg.withColumn("damage_per_lost_trip", share_of(F.col("forecast_damage"), F.col("lost_trips")))


def site_daily_scorecard(daily_by_site: DataFrame, by_site: DataFrame) -> DataFrame:
    """One line per site and day: delivery, lost revenue, penalty and incident damage of both registers."""
    pf = daily_by_site.select(
        "site", F.col("trip_date").alias("day"), "plan_trips", "fact_trips",
        "delta_cost", "max_damage",
        F.lit(None).cast("long").alias("f_inc"), F.lit(None).cast("decimal(30,4)").alias("f_dmg"),
        F.lit(None).cast("decimal(30,4)").alias("c_dmg"))
    is_f = F.col("register") == FORECAST
    dm = by_site.select(
        "site", F.col("event_date").alias("day"), F.lit(None).cast("long").alias("plan_trips"),
        F.lit(None).cast("long").alias("fact_trips"), F.lit(None).cast("double").alias("delta_cost"),
        F.lit(None).cast("double").alias("max_damage"),
        F.when(is_f, F.col("incidents")).alias("f_inc"), F.when(is_f, F.col("damage_sum")).alias("f_dmg"),
        F.when(~is_f, F.col("damage_sum")).alias("c_dmg"))

    def zero_sum(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    agg = pf.unionByName(dm).groupBy("site", "day").agg(
        zero_sum("plan_trips").cast("long").alias("plan_trips"),
        zero_sum("fact_trips").cast("long").alias("fact_trips"),
        zero_sum("delta_cost").cast("double").alias("delta_cost"),
        zero_sum("max_damage").cast("double").alias("max_damage"),
        zero_sum("f_inc").cast("long").alias("forecast_incidents"),
        zero_sum("f_dmg").cast("double").alias("forecast_damage"),
        zero_sum("c_dmg").cast("double").alias("confirmed_damage"))
    return agg.select("site", "day", "plan_trips", "fact_trips",
                      share_of(F.col("fact_trips"), F.col("plan_trips")).alias("completion"),
                      "delta_cost", "max_damage", "forecast_incidents", "forecast_damage", "confirmed_damage")


# DuckDB statements used to check the Spark plans.
_WITH_INCIDENTS = "WITH " + incidents_sql.INCIDENT_SQL_CTES

DAMAGE_BY_SITE_GROUP_SQL = _WITH_INCIDENTS + "SELECT * FROM by_site"

DAMAGE_ALL_SITES_SQL = _WITH_INCIDENTS + "SELECT * FROM all_sites"

DEPARTMENT_DAMAGE_MONTHLY_SQL = _WITH_INCIDENTS + """
SELECT register, month, grp, CAST(coalesce(sum(damage), 0) AS DECIMAL(30,4)) AS damage_sum,
       count(DISTINCT id) AS incidents, count(*) AS priced_rows
FROM classified GROUP BY ALL
"""

FORECAST_CONFIRMED_RECONCILIATION_SQL = f"""
WITH m AS ({DEPARTMENT_DAMAGE_MONTHLY_SQL}),
f AS (SELECT * FROM m WHERE register = 'forecast'),
c AS (SELECT * FROM m WHERE register = 'confirmed')
SELECT coalesce(f.month, c.month) AS month, coalesce(f.grp, c.grp) AS grp,
       CAST(coalesce(f.incidents, 0) AS BIGINT) AS forecast_incidents,
       CAST(coalesce(c.incidents, 0) AS BIGINT) AS confirmed_incidents,
       CAST(coalesce(f.damage_sum, 0) AS DOUBLE) AS forecast_damage,
       CAST(coalesce(c.damage_sum, 0) AS DOUBLE) AS confirmed_damage,
       CASE WHEN coalesce(f.damage_sum, 0) <> 0 THEN CAST(coalesce(c.damage_sum, 0) AS DOUBLE)
                                                     / CAST(f.damage_sum AS DOUBLE) END AS confirmed_ratio
FROM f FULL JOIN c ON f.month = c.month AND f.grp = c.grp
"""

INCIDENT_PRICE_ANOMALIES_SQL = _WITH_INCIDENTS + """
SELECT i.register, i.id, i.event_date, count(p.incident_id) AS price_rows,
       count(DISTINCT p.trip_price) AS distinct_prices,
       count(p.incident_id) FILTER (WHERE p.trip_price IS NULL) AS null_prices
FROM inc i LEFT JOIN prices p ON p.register = i.register AND p.incident_id = i.id
GROUP BY i.register, i.id, i.event_date
HAVING count(p.incident_id) <> 1 OR count(p.incident_id) FILTER (WHERE p.trip_price IS NULL) > 0
"""

LATE_INCIDENT_REPORT_SQL = """
WITH a AS (
    SELECT 'forecast' AS register, event_date, created_at FROM forecast_incidents
    UNION ALL SELECT 'confirmed', event_date, created_at FROM confirmed_incidents
),
d AS (
    SELECT register, CAST(date_trunc('month', event_date) AS DATE) AS month,
           CAST(timezone('UTC', created_at) AS DATE) - event_date AS delay_days
    FROM a
)
SELECT register, month, count(*) AS incidents, count(*) FILTER (WHERE delay_days > 3) AS late,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY ALL
"""

INCIDENT_LATENESS_CUTOFF_SQL = _WITH_INCIDENTS + """,
f AS (
    SELECT *, epoch(created_at) < epoch(CAST(event_date AS TIMESTAMP)) + 4 * 86400 AS in_time
    FROM facts WHERE register = 'forecast'
)
SELECT event_date, count(DISTINCT id) FILTER (WHERE in_time) AS incidents,
       CAST(coalesce(sum(damage) FILTER (WHERE in_time), 0) AS DECIMAL(30,4)) AS damage_sum,
       count(DISTINCT id) FILTER (WHERE NOT in_time) AS dropped
FROM f GROUP BY event_date HAVING count(*) FILTER (WHERE in_time) > 0
"""


def _matrix_sql(site_level: bool) -> str:
    """Statement of the daily matrix, overall or per site, over the plan/fact and incident statements."""
    key = "site, " if site_level else ""
    long_form = "by_site" if site_level else "all_sites"
    daily = ("SELECT site, trip_date, CAST(coalesce(sum(max_damage), 0) AS DOUBLE) AS md FROM site_valued "
             "GROUP BY site, trip_date") if site_level else \
        "SELECT trip_date, CAST(coalesce(sum(max_damage), 0) AS DOUBLE) AS md FROM valued GROUP BY trip_date"
    spine = ("SELECT s.site, g.event_date FROM g, (SELECT DISTINCT site FROM fleet_units WHERE site IS NOT NULL) s"
             if site_level else "SELECT event_date FROM g")
    cells, values, zero_tests = [], [], []
    for grp in GROUPS:
        cells.append(f"sum(l.incidents) FILTER (WHERE l.register = 'forecast' AND l.grp = '{grp}') AS {grp}_fc_raw")
        cells.append(f"sum(l.damage_sum) FILTER (WHERE l.register = 'forecast' AND l.grp = '{grp}') AS {grp}_fd_raw")
        cells.append(f"sum(l.damage_sum) FILTER (WHERE l.register = 'confirmed' AND l.grp = '{grp}') AS {grp}_cd_raw")
        values += [
            f"CAST(coalesce({grp}_fc_raw, 0) AS BIGINT) AS {grp}_fc",
            f"CAST(coalesce({grp}_fd_raw, 0) AS DOUBLE) AS {grp}_fd",
            f"CASE WHEN {grp}_fd_raw IS NULL OR md IS NULL THEN 0.0 WHEN {grp}_fd_raw = 0 AND md = 0 THEN 0.0 "
            f"WHEN md = 0 THEN NULL ELSE CAST({grp}_fd_raw AS DOUBLE) / md END AS {grp}_fs",
            f"CAST(coalesce({grp}_cd_raw, 0) AS DOUBLE) AS {grp}_cd"]
    for c in MATRIX_COLUMNS:
        zero_tests.append(f"coalesce({c} = 0, false)")
    blank = ",\n       ".join(f"CASE WHEN NOT ({' AND '.join(zero_tests)}) THEN {c} END AS {c}" for c in MATRIX_COLUMNS)
    sp_keys = "sp.site, sp.event_date" if site_level else "sp.event_date"
    c_keys = "c.site, c.event_date" if site_level else "c.event_date"
    join_site = "AND l.site = sp.site " if site_level else ""
    join_daily = "AND d.site = sp.site " if site_level else ""
    return f""",
daily AS ({daily}),
bounds AS (
    SELECT min(x) AS lo, max(x) AS hi FROM (SELECT event_date AS x FROM all_sites
                                            UNION ALL SELECT trip_date FROM valued GROUP BY trip_date)
),
g AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), last_day(hi), INTERVAL 1 DAY)) AS DATE)
           AS event_date FROM bounds WHERE lo IS NOT NULL
),
sp AS ({spine}),
cells AS (
    SELECT {sp_keys}, {", ".join(cells)}
    FROM sp LEFT JOIN {long_form} l ON l.event_date = sp.event_date {join_site}
    GROUP BY ALL
),
vals AS (
    SELECT {c_keys}, {", ".join(values)}
    FROM cells c LEFT JOIN daily d ON d.trip_date = c.event_date {join_daily.replace('sp.', 'c.')}
)
SELECT {key}event_date,
       {blank}
FROM vals
"""


_MATRIX_BASE = plan_fact_sql.PLAN_FACT_COUNTS_SQL.split("\nSELECT route, direction, distance_km")[0]
_SITE_VALUED = """,
site_complete AS (SELECT * FROM complete WHERE site IS NOT NULL),
site_plan AS (
    SELECT site, route, direction, distance_km, rate, capacity, trip_date, count(planned_start) AS plan_trips
    FROM site_complete GROUP BY ALL
),
site_fact AS (
    SELECT site, route, direction, distance_km, rate, capacity, trip_date, count(*) AS fact_trips
    FROM site_complete WHERE reason IS NULL GROUP BY ALL
),
site_valued AS (
    SELECT p.site, p.trip_date,
           (p.plan_trips - f.fact_trips) * 1000
             + (p.plan_trips - f.fact_trips) * p.distance_km * p.rate * p.capacity * 0.01
             + (p.plan_trips - f.fact_trips) * p.distance_km * p.rate * p.capacity AS max_damage
    FROM site_plan p LEFT JOIN site_fact f USING (site, route, direction, distance_km, rate, capacity, trip_date)
)
"""

DAMAGE_MATRIX_SQL = _MATRIX_BASE + ",\n" + incidents_sql.INCIDENT_SQL_CTES + _matrix_sql(False)

DAMAGE_MATRIX_BY_SITE_SQL = (_MATRIX_BASE + _SITE_VALUED + ",\n" + incidents_sql.INCIDENT_SQL_CTES
                             + _matrix_sql(True))

DAMAGE_REPORT_SQL = f"""
SELECT 'all' AS scope, * FROM ({DAMAGE_MATRIX_SQL})
UNION ALL
SELECT * RENAME (site AS scope) FROM ({DAMAGE_MATRIX_BY_SITE_SQL})
"""

DAMAGE_PER_LOST_TRIP_SQL = _MATRIX_BASE + ",\n" + incidents_sql.INCIDENT_SQL_CTES + """,
lost AS (SELECT route, trip_date AS day, sum(delta_trips) AS lost_trips FROM valued GROUP BY ALL),
dmg AS (SELECT route, event_date AS day, sum(damage) AS forecast_damage FROM facts
        WHERE register = 'forecast' GROUP BY ALL)
SELECT coalesce(l.route, d.route) AS route, coalesce(l.day, d.day) AS day,
       CAST(coalesce(l.lost_trips, 0) AS BIGINT) AS lost_trips,
       CAST(coalesce(d.forecast_damage, 0) AS DOUBLE) AS forecast_damage,
       CASE WHEN coalesce(l.lost_trips, 0) <> 0
            THEN CAST(coalesce(d.forecast_damage, 0) AS DOUBLE) / coalesce(l.lost_trips, 0) END AS damage_per_lost_trip
FROM lost l FULL JOIN dmg d ON l.route = d.route AND l.day = d.day
"""

SITE_DAILY_SCORECARD_SQL = plan_fact_sql.PLAN_FACT_DAILY_BY_SITE_SQL.split("\nSELECT site, trip_date,")[0] + ",\n" \
    + incidents_sql.INCIDENT_SQL_CTES + """,
pf AS (
    SELECT site, trip_date AS day, CAST(coalesce(sum(plan_trips), 0) AS BIGINT) AS plan_trips,
           CAST(coalesce(sum(fact_trips), 0) AS BIGINT) AS fact_trips,
           CAST(coalesce(sum(delta_cost), 0) AS DOUBLE) AS delta_cost,
           CAST(coalesce(sum(max_damage), 0) AS DOUBLE) AS max_damage
    FROM valued GROUP BY site, trip_date
),
dm AS (
    SELECT site, event_date AS day,
           coalesce(sum(incidents) FILTER (WHERE register = 'forecast'), 0) AS forecast_incidents,
           coalesce(sum(damage_sum) FILTER (WHERE register = 'forecast'), 0) AS forecast_damage,
           coalesce(sum(damage_sum) FILTER (WHERE register = 'confirmed'), 0) AS confirmed_damage
    FROM by_site GROUP BY site, event_date
)
SELECT coalesce(pf.site, dm.site) AS site, coalesce(pf.day, dm.day) AS day,
       coalesce(pf.plan_trips, 0) AS plan_trips, coalesce(pf.fact_trips, 0) AS fact_trips,
       CASE WHEN coalesce(pf.plan_trips, 0) <> 0 THEN CAST(pf.fact_trips AS DOUBLE) / pf.plan_trips END AS completion,
       coalesce(pf.delta_cost, 0) AS delta_cost, coalesce(pf.max_damage, 0) AS max_damage,
       CAST(coalesce(dm.forecast_incidents, 0) AS BIGINT) AS forecast_incidents,
       CAST(coalesce(dm.forecast_damage, 0) AS DOUBLE) AS forecast_damage,
       CAST(coalesce(dm.confirmed_damage, 0) AS DOUBLE) AS confirmed_damage
FROM pf FULL JOIN dm ON pf.site = dm.site AND pf.day = dm.day
"""
