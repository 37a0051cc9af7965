"""Trip export handling: consolidation, validation, arrival tracking and corrections.

Daily exports arrive as files; a later ``_v2`` file re-sends some trips of a day
with corrected reasons, some rows repeat and some trips arrive in a later day's
file. The current trip table keeps, per trip, the row of the latest export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import month_start, parse_service_date
from routeledger.functions.text import digits_key
from routeledger.operators.joins import keys_apart, repeated_keys_apart
from routeledger.rules import DEFAULT_RULES, ReportRules

TRIP_VALUE_COLUMNS = ("route", "trip_date", "reason", "direction", "planned_start", "duty", "export_file")

CURRENT_TRIP_COLUMNS = (
    "trip_id", "route", "trip_date", "trip_date_text", "reason", "direction",
    "planned_start", "duty", "export_file", "exported_at", "month",
)

FILE_NAME_PATTERN = r"_([0-9]{8})_v([0-9]+)\.csv$"
VERSION_PATTERN = r"_v([0-9]+)\.csv$"


def with_service_date(trips: DataFrame) -> DataFrame:
    """Keep the raw date text as ``trip_date_text`` and parse ``trip_date`` and ``month``."""
    return (trips.withColumnRenamed("trip_date", "trip_date_text")
            .withColumn("trip_date", parse_service_date("trip_date_text"))
            .withColumn("month", month_start("trip_date")))


def latest_versions(trip_records: DataFrame) -> DataFrame:
    """The row of each trip's latest export; rows that tie on ``exported_at`` are identical."""
    return (trip_records
            .groupBy("trip_id")
            .agg(F.max_by(F.struct("exported_at", *TRIP_VALUE_COLUMNS), "exported_at").alias("r"))
            .select("trip_id", "r.*"))


def current_trips(trip_records: DataFrame) -> DataFrame:
    """One row per trip: the row of its latest export (``exported_at``), dates parsed.

    Most trips are exported once. Their rows stay where they are, and only those of trips exported again are shuffled
    to find the latest.
    """
    once, again = repeated_keys_apart(trip_records, "trip_id")
    latest = latest_versions(again)
    return with_service_date(latest.unionByName(once.select(*latest.columns))).select(*CURRENT_TRIP_COLUMNS)


def in_id_order(current: DataFrame) -> DataFrame:
    """Current trips dealt and sorted by month and trip_id, so that each stored file covers a narrow range of ids."""
    return current.repartitionByRange("month", "trip_id").sortWithinPartitions("month", "trip_id")


def dated_trips_by_id(trip_records: DataFrame) -> DataFrame:
    """Current trips with a valid date, to be stored by month in files that cover narrow ranges of ids.

    The export rows are dealt by trip_id once, which serves both to find the latest export and to store the trips in order.
    Columns that rows of one export have in common come first, as they compress better side by side.
    """
    rows = trip_records.select("export_file", "exported_at", "trip_date", "direction", "reason", "route", "duty",
                               "planned_start", "trip_id")
    current = with_service_date(latest_versions(rows.repartitionByRange("trip_id")))
    return (current.where(F.col("month").isNotNull()).select(*CURRENT_TRIP_COLUMNS)
            .sortWithinPartitions("month", "trip_id"))


def undated_trips(trip_records: DataFrame) -> DataFrame:
    """Current trips without a valid date. Only trips that were exported without one at least once are shuffled."""
    without_date = trip_records.where(parse_service_date("trip_date").isNull())
    _, candidates = keys_apart(trip_records, without_date, "trip_id")
    return with_service_date(latest_versions(candidates)).where(F.col("month").isNull()).select(*CURRENT_TRIP_COLUMNS)


def service_date_lookup(trip_records: DataFrame) -> DataFrame:
    """Each distinct non-null raw date text, the date it denotes (or null) and its row count."""
    return (trip_records.where(F.col("trip_date").isNotNull())
            .groupBy(F.col("trip_date").alias("trip_date_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("trip_date_text", parse_service_date("trip_date_text").alias("trip_date"), "rows"))


def violation_flags(trips: DataFrame, rules: ReportRules = DEFAULT_RULES) -> dict[str, F.Column]:
    """Row-level rule tests of an export row (all exact: case and spaces count)."""
    direction = F.col("direction")
    return {
        "bad_date": parse_service_date("trip_date").isNull(),
        "bad_direction": direction.isNull() | ~direction.isin(*rules.valid_directions),
        "bad_duty": digits_key("duty").isNull(),
        "no_start": F.col("planned_start").isNull(),
        "excused": F.coalesce(F.col("reason").rlike("(?u)[рР]/[сС]"), F.lit(False)),
    }


def export_validation(trip_records: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Rule-violation counts per export file, repeats included.

    Rows are first reduced to distinct rows with their multiplicity (so a file full
    of copies is cheap to shuffle), then folded per file.
    """
    flags = violation_flags(trip_records, rules)
    value_cols = [c for c in trip_records.columns]
    distinct_rows = (trip_records
                     .groupBy(*value_cols)
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .select("export_file", "copies",
                             *[flags[k].alias(k) for k in ("bad_date", "bad_direction", "bad_duty", "no_start", "excused")]))
    c = F.col("copies")
    return (distinct_rows.groupBy("export_file").agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(F.col("bad_date"), c).otherwise(0)).alias("bad_date"),
        F.sum(F.when(F.col("bad_direction"), c).otherwise(0)).alias("bad_direction"),
        F.sum(F.when(F.col("bad_duty"), c).otherwise(0)).alias("bad_duty"),
        F.sum(F.when(F.col("no_start"), c).otherwise(0)).alias("no_start"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("excused"), c).otherwise(0)).alias("excused"),
    ))


def export_violations(trip_records: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Export rows breaking the date, direction or duty rule, with the rules they failed."""
    flags = violation_flags(trip_records, rules)
    failed = F.filter(
        F.array(*[F.when(flags[k], F.lit(k)) for k in ("bad_date", "bad_direction", "bad_duty")]),
        lambda x: x.isNotNull())
    return trip_records.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def export_arrivals(trip_records: DataFrame) -> DataFrame:
    """Per export file: operating day, version, arrival time, size and lateness in hours.

    Lateness is measured from 00:00 UTC of the day after the operating day, using
    epoch arithmetic so that the session time zone does not matter.
    """
    per_file = (trip_records.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips")))
    day = F.try_to_date(F.regexp_extract("export_file", FILE_NAME_PATTERN, 1), "yyyyMMdd")
    version = F.regexp_extract("export_file", FILE_NAME_PATTERN, 2)
    return (per_file
            .withColumn("operating_day", day)
            .withColumn("version", F.when(version != "", version.try_cast("int")))
            .withColumn("lag_hours",
                        (F.unix_micros("exported_at") - (F.unix_date(F.col("operating_day")).cast("long") + 1)
                         * F.lit(86_400_000_000)).cast("double") / F.lit(3_600_000_000.0))
            .withColumn("is_correction", F.col("version") > 1)
            .select("export_file", "operating_day", "version", "exported_at", "rows", "trips",
                    "lag_hours", "is_correction"))


def correction_effects(trip_records: DataFrame) -> DataFrame:
    """What each correction file (version above 1) changed against the trips' previous versions.

    Trip versions are distinct ``(trip_id, exported_at)`` rows (equal pairs are copies).
    The previous version of a trip is the one just before in ``exported_at`` order,
    found with ``lag`` over the trip's few versions.
    """
    versions = (trip_records.select("trip_id", "exported_at", "export_file", "reason")
                .dropDuplicates(["trip_id", "exported_at"]))
    w = Window.partitionBy("trip_id").orderBy("exported_at")
    with_prev = (versions
                 .withColumn("prev_at", F.lag("exported_at").over(w))
                 .withColumn("prev_reason", F.lag("reason").over(w)))
    version = F.regexp_extract("export_file", VERSION_PATTERN, 1)
    corrections = with_prev.where((version != "") & (version.try_cast("int") > 1))
    has_prev = F.col("prev_at").isNotNull()
    return (corrections.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("resent"),
        F.count_if(~has_prev).alias("new_trips"),
        F.count_if(has_prev & ~F.col("reason").eqNullSafe(F.col("prev_reason"))).alias("changed"),
        (F.count_if(has_prev & F.col("reason").isNull())
         - F.count_if(has_prev & F.col("prev_reason").isNull())).alias("net_completed"),
    ))


# DuckDB statement of the current trip table, used to check the Spark plan:
# latest export per trip by a window (a different shape from the aggregate above).
CURRENT_TRIPS_SQL_CTE = r"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY exported_at DESC) AS rn
        FROM trip_records) WHERE rn = 1
),
cur AS (
    SELECT trip_id, route,
           CASE WHEN regexp_full_match(trip_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                THEN CAST(try_strptime(trip_date, '%d.%m.%Y') AS DATE) END AS trip_date,
           trip_date AS trip_date_text, reason, direction, planned_start, duty, export_file, exported_at
    FROM latest
),
cur_m AS (
    SELECT *, CAST(date_trunc('month', trip_date) AS DATE) AS month FROM cur
)
"""

CONSOLIDATE_TRIP_EXPORTS_SQL = CURRENT_TRIPS_SQL_CTE + """
SELECT trip_id, route, trip_date, trip_date_text, reason, direction, planned_start, duty, export_file,
       exported_at, month
FROM cur_m
"""

PARSE_SERVICE_DATE_SQL = r"""
SELECT trip_date AS trip_date_text,
       CASE WHEN regexp_full_match(trip_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            THEN CAST(try_strptime(trip_date, '%d.%m.%Y') AS DATE) END AS trip_date,
       count(*) AS rows
FROM trip_records WHERE trip_date IS NOT NULL GROUP BY trip_date
"""

TRIP_EXPORT_VALIDATION_SQL = r"""
WITH flagged AS (
    SELECT export_file,
           CASE WHEN regexp_full_match(trip_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                     AND try_strptime(trip_date, '%d.%m.%Y') IS NOT NULL THEN 0 ELSE 1 END AS bad_date,
           CASE WHEN direction IN ('от НП', 'Прямое', 'НП', 'от КП', 'Обратное', 'КП') THEN 0 ELSE 1 END AS bad_direction,
           CASE WHEN regexp_full_match(duty, '[0-9]+') THEN 0 ELSE 1 END AS bad_duty,
           CASE WHEN planned_start IS NULL THEN 1 ELSE 0 END AS no_start,
           CASE WHEN regexp_matches(reason, '[рР]/[сС]') THEN 1 ELSE 0 END AS excused
    FROM trip_records
),
distinct_rows AS (
    SELECT export_file, count(*) AS n FROM (SELECT DISTINCT * FROM trip_records) GROUP BY export_file
)
SELECT f.export_file, CAST(count(*) AS BIGINT) AS rows, CAST(sum(bad_date) AS BIGINT) AS bad_date,
       CAST(sum(bad_direction) AS BIGINT) AS bad_direction, CAST(sum(bad_duty) AS BIGINT) AS bad_duty,
       CAST(sum(no_start) AS BIGINT) AS no_start, CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
       CAST(sum(excused) AS BIGINT) AS excused
FROM flagged f JOIN distinct_rows d USING (export_file)
GROUP BY f.export_file
"""

EXPORT_VIOLATION_ROWS_SQL = r"""
WITH flagged AS (
    SELECT *,
           [CASE WHEN NOT (regexp_full_match(coalesce(trip_date, ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                           AND try_strptime(trip_date, '%d.%m.%Y') IS NOT NULL) THEN 'bad_date' END,
            CASE WHEN direction IS NULL OR direction NOT IN ('от НП', 'Прямое', 'НП', 'от КП', 'Обратное', 'КП')
                 THEN 'bad_direction' END,
            CASE WHEN NOT regexp_full_match(coalesce(duty, ''), '[0-9]+') THEN 'bad_duty' END] AS flags
    FROM trip_records
)
SELECT trip_id, route, trip_date, reason, direction, planned_start, duty, export_file, exported_at,
       list_filter(flags, lambda x: x IS NOT NULL) AS failed_rules
FROM flagged WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
"""

EXPORT_ARRIVAL_MONITOR_SQL = r"""
SELECT export_file,
       CAST(strptime(regexp_extract(export_file, '_([0-9]{8})_v([0-9]+)\.csv$', 1), '%Y%m%d') AS DATE) AS operating_day,
       CAST(regexp_extract(export_file, '_([0-9]{8})_v([0-9]+)\.csv$', 2) AS INTEGER) AS version,
       max(exported_at) AS exported_at, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       (epoch(max(exported_at)) - epoch(CAST(strptime(regexp_extract(export_file, '_([0-9]{8})_v', 1), '%Y%m%d') AS DATE) + 1)) / 3600.0 AS lag_hours,
       CAST(regexp_extract(export_file, '_v([0-9]+)\.csv$', 1) AS INTEGER) > 1 AS is_correction
FROM trip_records GROUP BY export_file
"""

CORRECTION_IMPACT_SQL = r"""
WITH versions AS (SELECT DISTINCT trip_id, exported_at, export_file, reason FROM trip_records),
corr AS (
    SELECT * FROM versions
    WHERE CAST(nullif(regexp_extract(export_file, '_v([0-9]+)\.csv$', 1), '') AS INTEGER) > 1
),
paired AS (
    SELECT c.export_file, c.exported_at, c.trip_id, c.reason,
           (SELECT max(v.exported_at) FROM versions v WHERE v.trip_id = c.trip_id AND v.exported_at < c.exported_at) AS prev_at
    FROM corr c
),
with_prev AS (
    SELECT p.*, v.reason AS prev_reason FROM paired p
    LEFT JOIN versions v ON v.trip_id = p.trip_id AND v.exported_at = p.prev_at
)
SELECT export_file, max(exported_at) AS exported_at, count(*) AS resent,
       count(*) FILTER (WHERE prev_at IS NULL) AS new_trips,
       count(*) FILTER (WHERE prev_at IS NOT NULL AND reason IS DISTINCT FROM prev_reason) AS changed,
       count(*) FILTER (WHERE prev_at IS NOT NULL AND reason IS NULL)
         - count(*) FILTER (WHERE prev_at IS NOT NULL AND prev_reason IS NULL) AS net_completed
FROM with_prev GROUP BY export_file
"""
