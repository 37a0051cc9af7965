"""Data-quality audits and review aids over trips, rosters and route dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import utc_date
from routeledger.functions.text import digits_key, normalise_reason, route_key_upper, unit_from_label
from routeledger.operators import enrich as enrich_sql
from routeledger.operators import trips as trips_sql
from routeledger.operators.joins import bounded_broadcast, input_sizes

DIMENSIONS = ("distances", "capacities", "rates", "roster")


def enrichment_gap_audit(prepared: DataFrame) -> DataFrame:
    """Per month and route: prepared rows and how many lack each enrichment and so drop out of reports."""
    def missing(c: str):
        return F.count_if(F.col(c).isNull())

    return prepared.groupBy("month", "route").agg(
        F.count(F.lit(1)).alias("rows"), missing("distance_km").alias("no_distance"),
        missing("capacity").alias("no_capacity"), missing("rate").alias("no_rate"),
        missing("fleet_unit").alias("no_unit"), missing("direction").alias("no_direction"),
        missing("planned_start").alias("unplanned"))


def roster_coverage(assigned: DataFrame) -> DataFrame:
    """Per month and route: trips matched by duty, by the fallback row, or without a roster row."""
    m = F.col("match")
    return assigned.groupBy("month", "route").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(m == "duty").alias("by_duty"),
        F.count_if(m == "fallback").alias("by_fallback"), F.count_if(m == "none").alias("no_roster"))


def _trimmed_upper(c):
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def route_catalogue_mismatch(current: DataFrame, distances: DataFrame, capacities: DataFrame,
                             rates: DataFrame, roster: DataFrame) -> DataFrame:
    """Trip routes missing from a dimension, with whether a case/space-insensitive near match exists.

    Each trip route is paired with the four dimension names by exploding a literal
    list (no join), then checked against the dimension keys with two equi-joins.
    """
    trip_routes = current.groupBy("route").agg(F.count(F.lit(1)).alias("trips"))
    keys = (distances.select(F.lit("distances").alias("dimension"), "route")
            .unionByName(capacities.select(F.lit("capacities").alias("dimension"), "route"))
            .unionByName(rates.select(F.lit("rates").alias("dimension"), route_key_upper("route").alias("route")))
            .unionByName(roster.select(F.lit("roster").alias("dimension"), "route"))
            .where(F.col("route").isNotNull()))
    exact = keys.distinct().withColumn("present", F.lit(True))
    near = (keys.select("dimension", _trimmed_upper(F.col("route")).alias("norm")).distinct()
            .withColumn("near_match", F.lit(True)))
    paired = trip_routes.select("route", "trips", F.explode(F.array(*[F.lit(d) for d in DIMENSIONS])).alias("dimension"))
    absent = (paired.join(exact, ["dimension", "route"], "left").where(F.col("present").isNull())
              .withColumn("norm", _trimmed_upper(F.col("route"))))
    return (absent.join(near, ["dimension", "norm"], "left")
            .select("route", "dimension", "trips", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def unit_site_conflicts(roster: DataFrame, fleet_units: DataFrame) -> DataFrame:
    """Roster rows whose site differs from the site registered for their unit (null against a value differs)."""
    units_rows = input_sizes({"fleet_units": (fleet_units, None)})["fleet_units"]
    units = bounded_broadcast(fleet_units.select(F.col("unit_label").alias("fu_label"),
                                                 F.col("site").alias("registered_site")), units_rows)
    r = roster.where(F.col("unit_label").isNotNull())
    joined = r.join(units, r["unit_label"] == units["fu_label"], "left")
    return (joined.where(~F.col("site").eqNullSafe(F.col("registered_site")))
            .select("roster_id", "route", "roster_date", "unit_label", F.col("site").alias("roster_site"),
                    "registered_site"))


def top_failure_reasons(prepared: DataFrame, top: int = 5) -> DataFrame:
    """The most frequent normalised failure reasons per month with their share of the month's failures.

    ``rank() <= top`` lets Spark keep only the leading reasons of each month on the
    map side before the window's shuffle.
    """
    failed = prepared.where(F.col("reason").isNotNull()).withColumn("reason", normalise_reason("reason"))
    counts = failed.groupBy("month", "reason").agg(F.count(F.lit(1)).alias("failed"))
    totals = counts.groupBy("month").agg(F.sum("failed").alias("month_failed"))
    w = Window.partitionBy("month").orderBy(F.col("failed").desc())
    top_rows = counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
    return (top_rows.join(totals, "month")
            .select("month", "reason", "rank", "failed",
                    (F.col("failed").cast("double") / F.col("month_failed").cast("double")).alias("share")))


def trip_audit_sample(current: DataFrame, per_group: int = 20, seed: int = 7) -> DataFrame:
    """A uniform random sample of ``per_group`` trips (or all, if fewer) per month and route.

    Trips are ordered by a seeded hash of their id, which gives every subset of a
    group the same chance and the same sample for the same seed. The row-number
    filter is applied per map partition before the shuffle, so a busy route sends
    at most ``per_group`` rows per partition.
    """
    trips = current.where(F.col("month").isNotNull())
    w = Window.partitionBy("month", "route").orderBy(F.xxhash64(F.lit(seed), "trip_id"), "trip_id")
    return (trips.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= per_group)
            .select("month", "route", "trip_id", "trip_date", "reason", "direction", "planned_start", "duty"))


# DuckDB statements used to check the Spark plans.
ENRICHMENT_GAP_AUDIT_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + """
SELECT month, route, count(*) AS rows, count(*) FILTER (WHERE distance_km IS NULL) AS no_distance,
       count(*) FILTER (WHERE capacity IS NULL) AS no_capacity, count(*) FILTER (WHERE rate IS NULL) AS no_rate,
       count(*) FILTER (WHERE fleet_unit IS NULL) AS no_unit, count(*) FILTER (WHERE direction IS NULL) AS no_direction,
       count(*) FILTER (WHERE planned_start IS NULL) AS unplanned
FROM prepared GROUP BY month, route
"""

ROSTER_COVERAGE_SQL = (enrich_sql.ASSIGN_ROSTER_SQL.split("SELECT t.trip_id, coalesce(p.match")[0] + """
SELECT t.month, t.route, count(*) AS trips,
       count(*) FILTER (WHERE p.match = 'duty') AS by_duty,
       count(*) FILTER (WHERE p.match = 'fallback') AS by_fallback,
       count(*) FILTER (WHERE p.match IS NULL) AS no_roster
FROM rep t LEFT JOIN roster_pick p ON p.trip_id = t.trip_id
GROUP BY t.month, t.route
""")

ROUTE_CATALOGUE_MISMATCH_SQL = trips_sql.CURRENT_TRIPS_SQL_CTE + r""",
dims AS (
    SELECT 'distances' AS dimension, route FROM route_distances
    UNION SELECT 'capacities', route FROM route_capacities
    UNION SELECT 'rates', upper(route) FROM route_rates
    UNION SELECT 'roster', route FROM duty_roster
),
tr AS (SELECT route, count(*) AS trips FROM cur_m GROUP BY route),
pairs AS (SELECT tr.*, d.dimension FROM tr, (VALUES ('distances'), ('capacities'), ('rates'), ('roster')) d(dimension))
SELECT p.route, p.dimension, p.trips,
       EXISTS (SELECT 1 FROM dims x WHERE x.dimension = p.dimension AND x.route IS NOT NULL
               AND upper(regexp_replace(x.route, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
                 = upper(regexp_replace(p.route, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS near_match
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM dims x WHERE x.dimension = p.dimension AND x.route = p.route)
"""

UNIT_SITE_CONFLICTS_SQL = """
SELECT r.roster_id, r.route, r.roster_date, r.unit_label, r.site AS roster_site, f.site AS registered_site
FROM duty_roster r LEFT JOIN fleet_units f ON f.unit_label = r.unit_label
WHERE r.unit_label IS NOT NULL AND r.site IS DISTINCT FROM f.site
"""

TOP_FAILURE_REASONS_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + r""",
failed AS (
    SELECT month, lower(regexp_replace(regexp_replace(reason, '[\s\pZ]+', ' ', 'g'), '^ | $', '', 'g')) AS reason
    FROM prepared WHERE reason IS NOT NULL
),
counts AS (SELECT month, reason, count(*) AS failed FROM failed GROUP BY ALL),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY failed DESC) AS INTEGER) AS rank,
           CAST(failed AS DOUBLE) / sum(failed) OVER (PARTITION BY month) AS share
    FROM counts
)
SELECT month, reason, rank, failed, share FROM ranked WHERE rank <= 5
"""


def unit_site_history(roster: DataFrame, fleet_units: DataFrame) -> DataFrame:
    """Per fleet unit, day and site of the roster: roster rows, and whether that site is the unit's registered one.

    Shows which depot each unit actually served from day to day, which explains
    site totals that move when a unit works out of another depot.
    """
    units_rows = input_sizes({"fleet_units": (fleet_units, None)})["fleet_units"]
    registered = bounded_broadcast(fleet_units.select(F.col("unit_label").alias("fu_label"),
                                                      F.col("site").alias("registered_site")), units_rows)
    r = roster.where(F.col("unit_label").isNotNull())
    joined = r.join(registered, r["unit_label"] == registered["fu_label"], "left")
    return (joined.groupBy(unit_from_label("unit_label").alias("fleet_unit"), "roster_date", "site")
            .agg(F.count(F.lit(1)).alias("roster_rows"),
                 F.max(F.coalesce(F.col("site") == F.col("registered_site"), F.lit(False))).alias("registered")))

UNIT_SITE_HISTORY_SQL = r"""
SELECT nullif(regexp_extract(r.unit_label, '([^\s\pZ]+)[\s\pZ]*$', 1), '') AS fleet_unit, r.roster_date, r.site,
       count(*) AS roster_rows, bool_or(coalesce(r.site = f.site, false)) AS registered
FROM duty_roster r LEFT JOIN fleet_units f ON f.unit_label = r.unit_label
WHERE r.unit_label IS NOT NULL
GROUP BY ALL
"""


def missing_duty_exports(trip_records: DataFrame, roster: DataFrame) -> DataFrame:
    """Per route and day, the rostered duties without a single trip in the exports.

    Duties compare as numbers, so ``07`` is ``7``; entries that are no number are left out. Days from that of the latest
    export on can't have been exported yet and don't count. ``no_trips`` tells a day that is missing altogether from one
    that lacks single duties. Rosters and trips meet in one aggregate rather than in a join, so a busy route's trips
    collapse to its duties before the shuffle.
    """
    latest = trip_records.agg(utc_date(F.max("exported_at")).alias("latest_export"))
    rostered = (roster.select("route", F.col("roster_date").alias("service_date"), F.explode("duties").alias("duty"))
                .join(F.broadcast(latest), F.col("service_date") < F.col("latest_export"))
                .select("route", "service_date", digits_key("duty").alias("duty"), F.lit(True).alias("rostered"))
                .where("duty is not null"))
    ran = (trips_sql.current_trips(trip_records).where("trip_date is not null")
           .select("route", F.col("trip_date").alias("service_date"), digits_key("duty").alias("duty"), F.lit(False).alias("rostered")))
    duties = rostered.unionByName(ran).groupBy("route", "service_date", "duty").agg(
        F.bool_or("rostered").alias("rostered"), F.bool_or(~F.col("rostered")).alias("exported"))
    missing = F.col("rostered") & ~F.col("exported")
    # numbers of any length in ascending order: shorter ones first, then by their digits
    ordered = F.array_sort(F.collect_list(F.when(missing, F.struct(F.length("duty"), "duty"))))
    days = duties.groupBy("route", "service_date").agg(
        F.count_if("rostered").alias("rostered"), F.count_if(missing).alias("missing"),
        F.array_join(F.transform(ordered, lambda entry: entry["duty"]), ", ").alias("missing_duties"),
        (~F.bool_or("exported")).alias("no_trips"))
    return days.where("missing > 0")


MISSING_DUTY_EXPORTS_SQL = trips_sql.CURRENT_TRIPS_SQL_CTE + r""",
listed AS (SELECT route, roster_date, unnest(duties) AS duty FROM duty_roster),
due AS (
    SELECT DISTINCT route, roster_date AS service_date, CAST(duty AS HUGEINT) AS duty
    FROM listed WHERE regexp_full_match(duty, '[0-9]+')
      AND roster_date < (SELECT CAST(max(exported_at) AS DATE) FROM trip_records)
),
checked AS (
    SELECT *, EXISTS (SELECT 1 FROM cur_m t WHERE t.route = due.route AND t.trip_date = due.service_date
                      AND CASE WHEN regexp_full_match(t.duty, '[0-9]+') THEN CAST(t.duty AS HUGEINT) END = due.duty) AS present
    FROM due
)
SELECT route, service_date, count(*) AS rostered, count(*) FILTER (WHERE NOT present) AS missing,
       string_agg(CAST(duty AS VARCHAR), ', ' ORDER BY duty) FILTER (WHERE NOT present) AS missing_duties,
       NOT EXISTS (SELECT 1 FROM cur_m t WHERE t.route = c.route AND t.trip_date = c.service_date) AS no_trips
FROM checked c GROUP BY route, service_date HAVING count(*) FILTER (WHERE NOT present) > 0
"""
