"""Trip enrichment: excused reasons, capacity, as-of distance, duty roster and tariff rate.

Every lookup is reduced to one row per join key before it meets the trips, so each
enrichment is a single equi-join (plus a range test for dated versions) and never
multiplies trips except where duplicate rate rows are meant to.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger import schemas
from routeledger.operators import trips as trips_sql
from routeledger.functions.dates import month_start, parse_service_date
from routeledger.functions.text import digits_key, route_key_upper, unit_from_label
from routeledger.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, input_sizes
from routeledger.rules import DEFAULT_RULES, ReportRules

PREPARED_COLUMNS = (
    "trip_id", "route", "trip_date", "reason", "direction", "planned_start", "duty",
    "distance_km", "capacity", "rate", "fleet_unit", "site", "month",
)


def lookup_sizes(distances: DataFrame | None = None, capacities: DataFrame | None = None,
                 rates: DataFrame | None = None, roster: DataFrame | None = None) -> dict[str, int]:
    """Upper bounds on the rows of each reduced lookup, measured together in one job."""
    frames: dict = {}
    if distances is not None:
        frames["distances"] = (distances, None)
    if capacities is not None:
        frames["capacities"] = (capacities, None)
    if rates is not None:
        frames["rates"] = (rates, None)
    if roster is not None:
        frames["roster"] = (roster, None)
        frames["roster_duties"] = (roster, F.size("duties"))
    return input_sizes(frames)


# ---------------------------------------------------------------- reasons

def clear_excused_reason(reason: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """Null the whole reason when it carries the excused rolling-stock marker."""
    return F.when(reason.rlike(rules.excused_reason_pattern), F.lit(None).cast("string")).otherwise(reason)


def excused_reasons_cleared(trips: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per trip: the raw reason, the cleared reason and whether the trip counts as completed."""
    cleared = clear_excused_reason(F.col("reason"), rules)
    return trips.select("trip_id", F.col("reason").alias("reason_raw"), cleared.alias("reason"),
                        cleared.isNull().alias("completed"))


# ---------------------------------------------------------------- capacity

def route_capacity(capacities: DataFrame) -> DataFrame:
    """One capacity per exact route text: the value on the route's last sheet row, even if null."""
    return capacities.groupBy("route").agg(F.max_by("capacity", "row_no").alias("capacity"))


# ---------------------------------------------------------------- distances

def parsed_distance_versions(distances: DataFrame) -> DataFrame:
    """Distance versions with a valid effective date (others are ignored)."""
    return (distances.withColumn("effective_date", parse_service_date("effective_date"))
            .where(F.col("effective_date").isNotNull()))


def latest_distance_version(distances: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per route, the version in force at ``cutoff``: latest date on or before it, lowest row_no on ties."""
    versions = parsed_distance_versions(distances).where(F.col("effective_date") <= F.lit(cutoff))
    best = F.min_by(F.struct("effective_date", "km_outbound", "km_inbound", "row_no"),
                    F.struct(-F.unix_date("effective_date"), F.col("row_no")))
    return (versions.groupBy("route").agg(best.alias("v"))
            .select("route", "v.effective_date", "v.km_outbound", "v.km_inbound", "v.row_no"))


def distance_intervals(distances: DataFrame) -> DataFrame:
    """Non-overlapping validity intervals ``[valid_from, valid_to)`` per route.

    Same-date versions keep the lowest row_no; ``valid_to`` is the next version's date,
    null for the newest. The window runs over one route's few versions.
    """
    first_per_date = (parsed_distance_versions(distances)
                      .groupBy("route", "effective_date")
                      .agg(F.min_by(F.struct("km_outbound", "km_inbound", "row_no"), "row_no").alias("v"))
                      .select("route", F.col("effective_date").alias("valid_from"),
                              "v.km_outbound", "v.km_inbound", "v.row_no"))
    w = Window.partitionBy("route").orderBy("valid_from")
    return (first_per_date.withColumn("valid_to", F.lead("valid_from").over(w))
            .select("route", "valid_from", "valid_to", "km_outbound", "km_inbound", "row_no"))


def _cut_by_month(intervals: DataFrame, trips: DataFrame) -> DataFrame:
    """Repeat each validity interval for every month of the trips that it touches."""
    span = trips.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last")).first()
    first, last = (F.lit(span[side]).cast("date") for side in ("first", "last"))
    start = month_start(F.greatest("valid_from", first))
    stop = F.least(F.coalesce(F.date_sub("valid_to", 1), last), last)
    return intervals.where(start <= stop).withColumn("month", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))))


def with_asof_distance(trips: DataFrame, distances: DataFrame, rules: ReportRules = DEFAULT_RULES,
                       sizes: dict[str, int] | None = None) -> DataFrame:
    """Attach ``distance_km``: the version in force on the trip date, by direction.

    Backward, inclusive as-of join expressed as an equi-join on route plus a range
    test against the validity intervals, which never overlap, so a trip matches at
    most one version. Versions that are too many to broadcast are cut by month, so that
    trips are dealt by route and month and no busy route fills one task. Outbound directions take ``km_outbound``, any other non-null
    direction ``km_inbound``; a null direction or no earlier version gives null.
    """
    sizes = sizes or lookup_sizes(distances=distances)
    intervals, many = distance_intervals(distances), sizes["distances"] > BROADCAST_ROW_LIMIT
    if many:
        intervals = _cut_by_month(intervals, trips)
    iv = bounded_broadcast(intervals.alias("iv"), sizes["distances"])
    t = trips.alias("t")
    cond = ((F.col("t.route") == F.col("iv.route"))
            & (F.col("t.trip_date") >= F.col("iv.valid_from"))
            & (F.col("iv.valid_to").isNull() | (F.col("t.trip_date") < F.col("iv.valid_to"))))
    if many:
        cond &= month_start("t.trip_date") == F.col("iv.month")
    direction = F.col("t.direction")
    km = (F.when(direction.isNull(), F.lit(None).cast("decimal(8,3)"))
          .when(direction.isin(*rules.outbound_directions), F.col("iv.km_outbound"))
          .otherwise(F.col("iv.km_inbound")))
    return t.join(iv, cond, "left").select("t.*", km.alias("distance_km"))


# ---------------------------------------------------------------- roster

def roster_days(roster: DataFrame) -> DataFrame:
    """One row per route and day: its roster rows by ascending id, with short unit number, site and duty numbers."""
    entry = F.struct("roster_id", unit_from_label("unit_label").alias("fleet_unit"), "site",
                     F.transform("duties", digits_key).alias("duties"))
    return roster.groupBy("route", "roster_date").agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def with_roster(trips: DataFrame, roster: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """Attach ``match`` (duty, fallback or none), ``roster_id``, ``fleet_unit`` and ``site``.

    The trip's duty matches when a roster row of its route and day lists the same
    integer; otherwise the day's first row is used; otherwise everything is null.
    """
    sizes = sizes or lookup_sizes(roster=roster)
    days = bounded_broadcast(roster_days(roster), max(sizes["roster"], sizes["roster_duties"]))
    joined = trips.alias("t").join(days.alias("d"), (F.col("t.route") == F.col("d.route"))
                    & (F.col("t.trip_date") == F.col("d.roster_date")), "left")
    lists_duty = F.filter("d.entries", lambda entry: F.array_contains(entry["duties"], digits_key("t.duty")))
    found = joined.select("t.*", F.get(lists_duty, F.lit(0)).alias("_hit"), F.get("d.entries", F.lit(0)).alias("_first"))
    chosen = F.coalesce("_hit", "_first")
    match = (F.when(F.col("_hit").isNotNull(), F.lit("duty"))
             .when(F.col("_first").isNotNull(), F.lit("fallback"))
             .otherwise(F.lit("none")))
    return found.select(*trips.columns, match.alias("match"),
                        *[chosen[name].alias(name) for name in ("roster_id", "fleet_unit", "site")])


# ---------------------------------------------------------------- rates

def rate_periods(rates: DataFrame) -> list[tuple[str, dt.date, dt.date]]:
    """The period columns of the rate sheet with their first and last day (both inclusive)."""
    out = []
    for name in rates.columns:
        m = re.match(schemas.RATE_COLUMN_PATTERN, name)
        if m:
            start = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
            end = dt.datetime.strptime(m.group(2), "%Y%m%d").date()
            out.append((name, start, end))
    return out


def rates_long(rates: DataFrame) -> DataFrame:
    """One row per rate row and period: upper-cased route key, period dates and rate (nulls kept)."""
    periods = rate_periods(rates)
    entries = F.array(*[
        F.struct(F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
                 F.col(name).cast("decimal(8,4)").alias("rate"))
        for name, start, end in periods])
    return (rates.select(route_key_upper("route").alias("route_key"), F.inline(entries)))


def with_period_rate(trips: DataFrame, rates: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """Attach ``rate``: the trip date's period column of every rate row whose upper-cased route matches.

    Only the rate side is upper-cased, so a trip route with lower-case letters finds
    no rate. Duplicate rate rows repeat the trip; a trip without a match keeps one
    row with a null rate.
    """
    periods = rate_periods(rates)
    sheet = rates.select(route_key_upper("route").alias("route_key"),
                         *[F.col(name).cast("decimal(8,4)").alias(name) for name, _, _ in periods])
    sizes = sizes or lookup_sizes(rates=rates)
    sheet = bounded_broadcast(sheet.alias("r"), sizes["rates"])
    t = trips.alias("t")
    d = F.col("t.trip_date")
    rate = F.lit(None).cast("decimal(8,4)")
    for name, start, end in reversed(periods):
        rate = F.when(d.between(F.lit(start), F.lit(end)), F.col(f"r.{name}")).otherwise(rate)
    return t.join(sheet, F.col("t.route") == F.col("r.route_key"), "left").select("t.*", rate.alias("rate"))


# ---------------------------------------------------------------- whole enrichment

def for_sites(df: DataFrame, sites: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of the given depot sites only."""
    return df.where(F.col("site").isin(*sites))


def trips_for_reports(current: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Current trips that enter the reports: a valid service date and not an excluded route."""
    return current.where(F.col("trip_date").isNotNull()
                         & ~F.col("route").isin(*rules.trip_excluded_routes))


def texts_as_marks(trips: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Trips whose failure reason and planned start are empty texts where they have one, and null otherwise.

    Reports that only count planned and completed trips need no more. The texts are almost half of what a large roster
    shuffles.
    """
    reason = clear_excused_reason(F.col("reason"), rules)
    return trips.withColumns({
        "reason": F.when(reason.isNotNull(), F.lit("")),
        "planned_start": F.when(F.col("planned_start").isNotNull(), F.lit(""))})


def prepare_trips(current: DataFrame, distances: DataFrame, capacities: DataFrame,
                  rates: DataFrame, roster: DataFrame, rules: ReportRules = DEFAULT_RULES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Enrich each reportable trip with distance, capacity, rate, fleet unit and site.

    The roster is joined first, as a large one shuffles the trips, which are narrow then. The rate join
    comes last because duplicate rate rows intentionally repeat a trip. Further columns
    of ``current`` named in ``keep`` are carried along.
    """
    trips = (trips_for_reports(current, rules)
             .select("trip_id", "route", "trip_date", clear_excused_reason(F.col("reason"), rules).alias("reason"),
                     "direction", "planned_start", "duty", *keep))
    sizes = lookup_sizes(distances=distances, capacities=capacities, rates=rates, roster=roster)
    cap = bounded_broadcast(route_capacity(capacities).alias("c"), sizes["capacities"])
    with_cap = (with_roster(trips, roster, sizes).alias("t").join(cap, F.col("t.route") == F.col("c.route"), "left")
                .select("t.*", F.col("c.capacity")))
    return (with_period_rate(with_asof_distance(with_cap, distances, rules, sizes), rates, sizes)
            .withColumn("month", month_start("trip_date"))
            .select(*PREPARED_COLUMNS, *keep))


def unit_numbers(roster: DataFrame) -> DataFrame:
    """Each distinct non-null unit label of the roster with its short unit number."""
    labels = roster.where(F.col("unit_label").isNotNull()).select("unit_label").distinct()
    return labels.select("unit_label", unit_from_label("unit_label").alias("fleet_unit"))


# DuckDB statement of the prepared trips, used to check the Spark plan. It takes a
# different route on purpose: an ASOF join for distances, a candidate join ranked
# by a window for the roster, and a CASE over the sheet's period columns for rates.
PREPARED_TRIPS_SQL_CTE = trips_sql.CURRENT_TRIPS_SQL_CTE + r""",
rep AS (
    SELECT trip_id, route, trip_date,
           CASE WHEN regexp_matches(reason, '(?i)р/с') THEN NULL ELSE reason END AS reason,
           direction, planned_start, duty, month,
           CASE WHEN regexp_full_match(duty, '[0-9]+') THEN coalesce(nullif(ltrim(duty, '0'), ''), '0') END AS duty_key
    FROM cur_m WHERE trip_date IS NOT NULL AND route <> '557'
),
cap AS (
    SELECT route, capacity FROM (
        SELECT *, row_number() OVER (PARTITION BY route ORDER BY row_no DESC) AS rn FROM route_capacities)
    WHERE rn = 1
),
dv AS (
    SELECT * FROM (
        SELECT route, d, km_outbound, km_inbound, row_number() OVER (PARTITION BY route, d ORDER BY row_no) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(effective_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                             THEN CAST(try_strptime(effective_date, '%d.%m.%Y') AS DATE) END AS d
              FROM route_distances))
    WHERE rn = 1 AND d IS NOT NULL
),
with_dist AS (
    SELECT t.*, CASE WHEN t.direction IS NULL THEN NULL
                     WHEN t.direction IN ('от НП', 'Прямое', 'НП') THEN dv.km_outbound
                     ELSE dv.km_inbound END AS distance_km
    FROM rep t ASOF LEFT JOIN dv ON t.route = dv.route AND t.trip_date >= dv.d
),
cand AS (
    SELECT t.trip_id, r.roster_id, r.unit_label, r.site,
           row_number() OVER (
               PARTITION BY t.trip_id
               ORDER BY CASE WHEN t.duty_key IS NOT NULL AND list_contains(
                            list_transform(r.duties, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+')
                                                          THEN coalesce(nullif(ltrim(x, '0'), ''), '0') END),
                            t.duty_key) THEN 0 ELSE 1 END,
                        r.roster_id) AS rn,
           CASE WHEN t.duty_key IS NOT NULL AND list_contains(
                    list_transform(r.duties, lambda x: CASE WHEN regexp_full_match(x, '[0-9]+')
                                                  THEN coalesce(nullif(ltrim(x, '0'), ''), '0') END),
                    t.duty_key) THEN 'duty' ELSE 'fallback' END AS match
    FROM rep t JOIN duty_roster r ON r.route = t.route AND r.roster_date = t.trip_date
),
roster_pick AS (
    SELECT trip_id, roster_id, match, site,
           nullif(regexp_extract(unit_label, '([^\s\pZ]+)[\s\pZ]*$', 1), '') AS fleet_unit
    FROM cand WHERE rn = 1
),
prepared AS (
    SELECT t.trip_id, t.route, t.trip_date, t.reason, t.direction, t.planned_start, t.duty,
           t.distance_km, c.capacity,
           CASE WHEN t.trip_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' THEN r.rate_20241001_20241231
                WHEN t.trip_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' THEN r.rate_20250101_20250331
                WHEN t.trip_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN r.rate_20250401_20250630
           END AS rate,
           p.fleet_unit, p.site, t.month
    FROM with_dist t
    LEFT JOIN cap c ON c.route = t.route
    LEFT JOIN roster_pick p ON p.trip_id = t.trip_id
    LEFT JOIN route_rates r ON upper(r.route) = t.route
)
"""

PREPARE_TRIPS_SQL = PREPARED_TRIPS_SQL_CTE + """
SELECT * FROM prepared
"""

TRIPS_CLEAR_REASONS_SQL = trips_sql.CURRENT_TRIPS_SQL_CTE + r"""
SELECT trip_id, reason AS reason_raw,
       CASE WHEN regexp_matches(reason, '(?i)р/с') THEN NULL ELSE reason END AS reason,
       (CASE WHEN regexp_matches(reason, '(?i)р/с') THEN NULL ELSE reason END) IS NULL AS completed
FROM cur_m
"""

JOIN_CAPACITY_SQL = """
SELECT route, capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY row_no DESC) AS rn FROM route_capacities)
WHERE rn = 1
"""

ASOF_DISTANCE_SQL = PREPARED_TRIPS_SQL_CTE.replace("FROM cur_m WHERE trip_date IS NOT NULL AND route <> '557'",
                                                   "FROM cur_m WHERE trip_date IS NOT NULL") + """
SELECT trip_id, route, trip_date, direction, distance_km FROM with_dist
"""

ASSIGN_ROSTER_SQL = PREPARED_TRIPS_SQL_CTE.replace("FROM cur_m WHERE trip_date IS NOT NULL AND route <> '557'",
                                                   "FROM cur_m WHERE trip_date IS NOT NULL") + """
SELECT t.trip_id, coalesce(p.match, 'none') AS match, p.roster_id, p.fleet_unit, p.site
FROM rep t LEFT JOIN roster_pick p ON p.trip_id = t.trip_id
"""

LATEST_DISTANCE_VERSION_SQL = r"""
SELECT route, d AS effective_date, km_outbound, km_inbound, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY d DESC, row_no) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(effective_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                         THEN CAST(try_strptime(effective_date, '%d.%m.%Y') AS DATE) END AS d
          FROM route_distances)
    WHERE d IS NOT NULL AND d <= DATE '2025-06-30')
WHERE rn = 1
"""

DISTANCE_VALIDITY_INTERVALS_SQL = r"""
WITH v AS (
    SELECT * FROM (
        SELECT route, d, km_outbound, km_inbound, row_no,
               row_number() OVER (PARTITION BY route, d ORDER BY row_no) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(effective_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                             THEN CAST(try_strptime(effective_date, '%d.%m.%Y') AS DATE) END AS d
              FROM route_distances))
    WHERE rn = 1 AND d IS NOT NULL
)
SELECT route, d AS valid_from, lead(d) OVER (PARTITION BY route ORDER BY d) AS valid_to,
       km_outbound, km_inbound, row_no
FROM v
"""

UNIT_FROM_LABEL_SQL = r"""
SELECT DISTINCT unit_label, nullif(regexp_extract(unit_label, '([^\s\pZ]+)[\s\pZ]*$', 1), '') AS fleet_unit
FROM duty_roster WHERE unit_label IS NOT NULL
"""

RATE_LONG_FORM_SQL = """
SELECT upper(route) AS route_key, DATE '2024-10-01' AS period_start, DATE '2024-12-31' AS period_end,
       rate_20241001_20241231 AS rate FROM route_rates
UNION ALL
SELECT upper(route), DATE '2025-01-01', DATE '2025-03-31', rate_20250101_20250331 FROM route_rates
UNION ALL
SELECT upper(route), DATE '2025-04-01', DATE '2025-06-30', rate_20250401_20250630 FROM route_rates
"""

JOIN_PERIOD_RATE_SQL = trips_sql.CURRENT_TRIPS_SQL_CTE + """
SELECT t.trip_id, t.route, t.trip_date,
       CASE WHEN t.trip_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' THEN r.rate_20241001_20241231
            WHEN t.trip_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' THEN r.rate_20250101_20250331
            WHEN t.trip_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' THEN r.rate_20250401_20250630
       END AS rate
FROM cur_m t LEFT JOIN route_rates r ON upper(r.route) = t.route
WHERE t.trip_date IS NOT NULL
"""
