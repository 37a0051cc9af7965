"""Completion reporting: what share of planned trips each route, fleet unit and site delivered.

Every percent is a ratio of sums (never a mean of percents), rounded to two
decimals half to even. Subtotals come from grouping sets over one base aggregate,
so a whole report level costs one shuffle rather than one per subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import month_start
from routeledger.functions.ratios import completion_percent
from routeledger.operators import enrich as enrich_sql

BASE_KEYS = ("route", "fleet_unit", "trip_date", "site")
#: Columns of a published completion summary.
SUMMARY_SCHEMA = "site string, fleet_unit string, is_total boolean, plan long, fact long, pct double, month date"
DAY_COLUMNS = tuple(f"d{day:02d}" for day in range(1, 32))


def completion_base(prepared: DataFrame) -> DataFrame:
    """Plan, fact and percent per route, fleet unit, day and site (rows with a null key left out).

    ``fact`` is null when nothing ran; the percent is then null, as it is for a zero plan.
    """
    done = F.count_if(F.col("reason").isNull())
    base = (prepared.dropna(subset=list(BASE_KEYS)).groupBy(*BASE_KEYS)
            .agg(F.count("planned_start").alias("plan"), F.when(done > 0, done).alias("fact")))
    return base.withColumn("pct", completion_percent(F.col("fact"), F.col("plan"), hundred_first=True))


def _summed(df: DataFrame) -> list:
    return [F.sum("plan").cast("long").alias("plan"),
            F.sum(F.coalesce(F.col("fact"), F.lit(0))).cast("long").alias("fact")]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("pct", completion_percent(F.col("fact"), F.col("plan")))


def completion_route_day(base: DataFrame) -> DataFrame:
    """Per fleet unit, route and day, summed across sites (a null fact counts 0)."""
    return _with_pct(base.groupBy("fleet_unit", "route", "trip_date").agg(*_summed(base)))


def completion_unit_day(route_day: DataFrame) -> DataFrame:
    """Per fleet unit and day, across all its routes."""
    return _with_pct(route_day.groupBy("fleet_unit", "trip_date").agg(*_summed(route_day)))


def completion_month_totals(route_day: DataFrame) -> DataFrame:
    """Month totals per fleet unit and route (``is_total`` false) and per fleet unit (true)."""
    df = route_day.withColumn("month", month_start("trip_date"))
    totals = (df.groupingSets([["month", "fleet_unit", "route"], ["month", "fleet_unit"]],
                              "month", "fleet_unit", "route")
              .agg(*_summed(df), F.grouping("route").alias("g_route")))
    return (_with_pct(totals)
            .select("month", "fleet_unit", "route", (F.col("g_route") == 1).alias("is_total"),
                    "plan", "fact", "pct"))


def completion_site_summary(base: DataFrame) -> DataFrame:
    """Month percent per site and fleet unit, plus one total row per site; no grand total."""
    df = base.withColumn("month", month_start("trip_date"))
    totals = (df.groupingSets([["month", "site", "fleet_unit"], ["month", "site"]],
                              "month", "site", "fleet_unit")
              .agg(*_summed(df), F.grouping("fleet_unit").alias("g_unit")))
    return (_with_pct(totals)
            .select("month", "site", "fleet_unit", (F.col("g_unit") == 1).alias("is_total"),
                    "plan", "fact", "pct"))


def completion_levels(base: DataFrame) -> DataFrame:
    """All four pivot levels in one aggregate: route and unit rows, per day and per month.

    ``is_total`` marks unit rows (route rolled up); ``trip_date`` is null on month totals.
    """
    df = base.withColumn("month", month_start("trip_date"))
    levels = (df.groupingSets(
        [["month", "fleet_unit", "route", "trip_date"], ["month", "fleet_unit", "trip_date"],
         ["month", "fleet_unit", "route"], ["month", "fleet_unit"]],
        "month", "fleet_unit", "route", "trip_date")
        .agg(*_summed(df), F.grouping("route").alias("g_route"), F.grouping("trip_date").alias("g_day")))
    return _with_pct(levels).withColumn("is_total", F.col("g_route") == 1)


def completion_pivot(base: DataFrame) -> DataFrame:
    """Supervisor sheet: route and unit-total rows, one column per day of month plus the month total.

    The pivot is a conditional aggregate with the 31 day columns fixed in advance,
    so no extra job discovers pivot values. Rows whose cells are all null (every
    plan 0) are dropped.
    """
    levels = completion_levels(base)
    day = F.dayofmonth("trip_date")
    is_day = F.col("g_day") == 0
    cells = [F.max(F.when(is_day & (day == k), F.col("pct"))).alias(name)
             for k, name in enumerate(DAY_COLUMNS, start=1)]
    month_total = F.max(F.when(~is_day, F.col("pct"))).alias("month_total")
    pivot = levels.groupBy("month", "fleet_unit", "route", "is_total").agg(*cells, month_total)
    any_value = F.coalesce(*[F.col(c) for c in (*DAY_COLUMNS, "month_total")]).isNotNull()
    return pivot.where(any_value)


def completion_display_order(pivot: DataFrame) -> DataFrame:
    """Sort a pivot for display: unit, then its routes, then the unit's total row."""
    return pivot.orderBy("month", "fleet_unit", "is_total", "route")


def duty_completion(prepared: DataFrame) -> DataFrame:
    """Per month, route and duty text: trips, distinct days, plan, fact and percent."""
    df = prepared.where(F.col("duty").isNotNull())
    agg = df.groupBy("month", "route", "duty").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("trip_date").alias("days"),
        F.count("planned_start").alias("plan"),
        F.count_if(F.col("reason").isNull()).alias("fact"))
    return agg.withColumn("pct", completion_percent(F.col("fact"), F.col("plan")))


def route_day_plan_fact(prepared: DataFrame) -> DataFrame:
    """Plan (trips with a planned start) and fact (completed trips) per route and day."""
    return prepared.groupBy("route", "trip_date").agg(
        F.count("planned_start").alias("plan"),
        F.count_if(F.col("reason").isNull()).alias("fact"))


def route_shortfall_streaks(prepared: DataFrame, threshold_tenths: int = 9) -> DataFrame:
    """Maximal runs of consecutive shortfall days per route (fact under 90% of a positive plan).

    Gaps and islands: among shortfall days, ``date - row_number`` is constant along a
    run of consecutive days. The window runs over one route's days, which the
    calendar bounds however many trips the route has.
    """
    days = route_day_plan_fact(prepared)
    short = days.where((F.col("plan") > 0) & (F.col("fact") * 10 < F.col("plan") * threshold_tenths))
    w = Window.partitionBy("route").orderBy("trip_date")
    islands = short.withColumn("island", F.date_sub("trip_date", F.row_number().over(w)))
    return (islands.groupBy("route", "island").agg(
        F.min("trip_date").alias("streak_start"), F.max("trip_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.col("plan") - F.col("fact")).cast("long").alias("lost"))
        .drop("island"))


def approx_completion_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily route completion (fact / plan) per month.

    ``percentile_approx`` keeps a bounded sketch per month, so the answer costs one
    aggregate whatever the number of route-days; rank error is at most 1/accuracy.
    """
    days = route_day_plan_fact(prepared).where(F.col("plan") > 0)
    value = F.col("fact").cast("double") / F.col("plan").cast("double")
    return (days.withColumn("month", month_start("trip_date")).withColumn("value", value)
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("n"),
                F.percentile_approx("value", 0.5, accuracy).alias("p50"),
                F.percentile_approx("value", 0.9, accuracy).alias("p90")))


# DuckDB statements used to check the Spark plans: subtotals as separate
# aggregates stacked with UNION ALL, the pivot as 31 filtered aggregates.
_PCT_HUNDRED_FIRST = "round_even(100 * CAST(fact AS DOUBLE) / CAST(plan AS DOUBLE) * 100, 0) / 100"
_PCT = "CASE WHEN plan > 0 THEN round_even(CAST(fact AS DOUBLE) / CAST(plan AS DOUBLE) * 100 * 100, 0) / 100 END"

_BASE_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + f""",
base AS (
    SELECT route, fleet_unit, trip_date, site, count(planned_start) AS plan,
           CAST(nullif(count(*) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS fact
    FROM prepared
    WHERE route IS NOT NULL AND fleet_unit IS NOT NULL AND trip_date IS NOT NULL AND site IS NOT NULL
    GROUP BY ALL
),
route_day AS (
    SELECT fleet_unit, route, trip_date, CAST(sum(plan) AS BIGINT) AS plan,
           CAST(sum(coalesce(fact, 0)) AS BIGINT) AS fact
    FROM base GROUP BY ALL
),
unit_day AS (
    SELECT fleet_unit, trip_date, CAST(sum(plan) AS BIGINT) AS plan, CAST(sum(fact) AS BIGINT) AS fact
    FROM route_day GROUP BY ALL
),
month_totals AS (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, fleet_unit, route, false AS is_total,
           CAST(sum(plan) AS BIGINT) AS plan, CAST(sum(fact) AS BIGINT) AS fact
    FROM route_day GROUP BY ALL
    UNION ALL
    SELECT CAST(date_trunc('month', trip_date) AS DATE), fleet_unit, NULL, true,
           CAST(sum(plan) AS BIGINT), CAST(sum(fact) AS BIGINT)
    FROM route_day GROUP BY ALL
)
"""

COMPLETION_BASE_SQL = _BASE_SQL + f"""
SELECT route, fleet_unit, trip_date, site, plan, fact,
       CASE WHEN plan > 0 AND fact IS NOT NULL THEN {_PCT_HUNDRED_FIRST} END AS pct
FROM base
"""

COMPLETION_ROUTE_DAY_SQL = _BASE_SQL + f"SELECT *, {_PCT} AS pct FROM route_day"

COMPLETION_UNIT_DAY_SQL = _BASE_SQL + f"SELECT *, {_PCT} AS pct FROM unit_day"

COMPLETION_MONTH_TOTALS_SQL = _BASE_SQL + f"SELECT *, {_PCT} AS pct FROM month_totals"

COMPLETION_SITE_SUMMARY_SQL = _BASE_SQL + f"""
SELECT *, {_PCT} AS pct FROM (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, site, fleet_unit, false AS is_total,
           CAST(sum(plan) AS BIGINT) AS plan, CAST(sum(coalesce(fact, 0)) AS BIGINT) AS fact
    FROM base GROUP BY ALL
    UNION ALL
    SELECT CAST(date_trunc('month', trip_date) AS DATE), site, NULL, true,
           CAST(sum(plan) AS BIGINT), CAST(sum(coalesce(fact, 0)) AS BIGINT)
    FROM base GROUP BY ALL)
"""

_DAY_CELLS = ",\n".join(
    f"       max(pct) FILTER (WHERE dom = {d}) AS d{d:02d}" for d in range(1, 32))

COMPLETION_PIVOT_SQL = _BASE_SQL + f""",
cells AS (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, fleet_unit, route, false AS is_total,
           dayofmonth(trip_date) AS dom, {_PCT} AS pct FROM route_day
    UNION ALL
    SELECT CAST(date_trunc('month', trip_date) AS DATE), fleet_unit, NULL, true, dayofmonth(trip_date), {_PCT}
    FROM unit_day
),
day_grid AS (
    SELECT month, fleet_unit, route, is_total,
{_DAY_CELLS}
    FROM cells GROUP BY month, fleet_unit, route, is_total
),
totals AS (SELECT month, fleet_unit, route, is_total, {_PCT} AS month_total FROM month_totals)
SELECT p.*, t.month_total FROM day_grid p
JOIN totals t ON t.month = p.month AND t.fleet_unit = p.fleet_unit AND t.is_total = p.is_total
             AND t.route IS NOT DISTINCT FROM p.route
WHERE coalesce({", ".join(f"p.d{d:02d}" for d in range(1, 32))}, t.month_total) IS NOT NULL
"""

DUTY_COMPLETION_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + f"""
SELECT *, {_PCT} AS pct FROM (
    SELECT month, route, duty, count(*) AS trips, count(DISTINCT trip_date) AS days,
           count(planned_start) AS plan, count(*) FILTER (WHERE reason IS NULL) AS fact
    FROM prepared WHERE duty IS NOT NULL GROUP BY ALL)
"""

ROUTE_SHORTFALL_STREAKS_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + """,
days AS (
    SELECT route, trip_date, count(planned_start) AS plan, count(*) FILTER (WHERE reason IS NULL) AS fact
    FROM prepared GROUP BY ALL
),
short AS (SELECT * FROM days WHERE plan > 0 AND fact < 0.9 * plan),
marked AS (
    SELECT *, CASE WHEN lag(trip_date) OVER (PARTITION BY route ORDER BY trip_date) = trip_date - 1
                   THEN 0 ELSE 1 END AS starts
    FROM short
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY route ORDER BY trip_date) AS run FROM marked)
SELECT route, min(trip_date) AS streak_start, max(trip_date) AS streak_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(plan - fact) AS BIGINT) AS lost
FROM runs GROUP BY route, run
"""
