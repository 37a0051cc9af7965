"""Plan versus fact: trip counts per group, their valuation and daily, site and monthly totals.

A group is a route, direction, distance, rate, capacity and day. Plan counts trips
with a planned start; fact counts completed trips (null reason) and is null, not
zero, for a group where nothing ran. Such a group adds plan but no delta or
penalty to the totals unless ``count_unserved`` is set. Money and km are valued in
exact decimals and reported as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeledger.functions.dates import month_start
from routeledger.operators import enrich as enrich_sql
from routeledger.rules import DEFAULT_RULES, SCOPE_ALL, ReportRules

GROUP_KEYS = ("route", "direction", "distance_km", "rate", "capacity", "trip_date")
#: Columns that a trip needs to enter the finance report.
FINANCE_KEYS = ("route", "direction", "distance_km", "trip_date")
COUNT_MEASURES = ("plan_trips", "fact_trips", "delta_trips")
MONEY_MEASURES = ("plan_km", "fact_km", "delta_km", "plan_cost", "fact_cost", "delta_cost", "max_damage")
MEASURES = COUNT_MEASURES + MONEY_MEASURES


def plan_fact_counts(prepared: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Plan and fact trip counts per group; rows with a null key are left out.

    One conditional aggregate computes both counts in a single pass and shuffle.
    """
    keys = (*extra_keys, *GROUP_KEYS)
    complete = prepared.dropna(subset=list(keys))
    done = F.count_if(F.col("reason").isNull())
    return complete.groupBy(*keys).agg(
        F.count("planned_start").alias("plan_trips"),
        F.when(done > 0, done).alias("fact_trips"),
    )


def trip_price() -> Column:
    """Revenue of one trip (km * rate * capacity), exact: no product of these columns' types is cut."""
    return (F.col("distance_km") * F.col("rate") * F.col("capacity").cast("decimal(10,0)")).cast("decimal(27,7)")


def _valued(counts: DataFrame, rules: ReportRules, count_unserved: bool) -> DataFrame:
    """Add the valuation in decimals (internal form, before casting to double).

    Declared precisions are kept small enough that Spark never trims the scale:
    trip counts as DECIMAL(10,0), the cost of one trip (km * rate * capacity) as
    DECIMAL(27,7), so every product and the penalty stay exact.
    """
    plan = F.col("plan_trips")
    fact = F.coalesce(F.col("fact_trips"), F.lit(0).cast("long")) if count_unserved else F.col("fact_trips")
    km = F.col("distance_km")
    unit_cost = trip_price()

    def trips_dec(c: Column) -> Column:
        return c.cast("decimal(10,0)")

    delta_trips = plan - fact
    delta_cost = trips_dec(delta_trips) * unit_cost
    surcharge = F.lit(rules.lost_revenue_surcharge).cast("decimal(3,2)")
    cost_28 = delta_cost.cast("decimal(28,7)")
    max_damage = (trips_dec(delta_trips) * F.lit(rules.lost_trip_fine).cast("decimal(10,0)")
                  + cost_28 * surcharge + cost_28)
    return counts.select(
        *[c for c in counts.columns if c not in ("plan_trips", "fact_trips")],
        plan.alias("plan_trips"), fact.alias("fact_trips"), delta_trips.alias("delta_trips"),
        (trips_dec(plan) * km).alias("plan_km"), (trips_dec(fact) * km).alias("fact_km"),
        (trips_dec(delta_trips) * km).alias("delta_km"),
        (trips_dec(plan) * unit_cost).alias("plan_cost"), (trips_dec(fact) * unit_cost).alias("fact_cost"),
        delta_cost.alias("delta_cost"), max_damage.alias("max_damage"),
    )


def plan_fact_valuation(counts: DataFrame, rules: ReportRules = DEFAULT_RULES,
                        count_unserved: bool = False) -> DataFrame:
    """Value each group in km, revenue and worst-case penalty, reported as doubles.

    ``max_damage = delta_trips * fine + delta_cost * surcharge + delta_cost``. Every
    value built from a null fact is null, unless ``count_unserved`` takes it as 0.
    """
    valued = _valued(counts, rules, count_unserved)
    return valued.select(*[F.col(c).cast("double").alias(c) if c in MONEY_MEASURES else F.col(c)
                           for c in valued.columns])


def _sum_measures(valued: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the ten measures per key, nulls skipped and an all-null sum 0; money to double."""
    aggs = []
    for m in MEASURES:
        s = F.coalesce(F.sum(m), F.lit(0))
        aggs.append((s.cast("long") if m in COUNT_MEASURES else s.cast("double")).alias(m))
    return valued.groupBy(*keys).agg(*aggs)


def daily_totals(prepared: DataFrame, rules: ReportRules = DEFAULT_RULES, by_site: bool = False,
                 count_unserved: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily sums of the ten measures, overall or recounted per non-null site (or other ``by`` keys).

    Per site, groups are recounted within the site, so a group's fact may be null
    in one site and not in another and site rows need not add up to the overall.
    """
    extra = ("site",) if by_site else tuple(by)
    counts = plan_fact_counts(prepared, extra)
    valued = _valued(counts, rules, count_unserved)
    return _sum_measures(valued, [*extra, "trip_date"])


def daily_overall_and_sites(prepared: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Overall and per-site daily totals from one pass over the prepared trips.

    Grouping sets count each group both without and with its site in a single
    aggregate (one shuffle of the trips); ``site`` is null on the overall rows, which
    ``overall`` marks. Site rows with a null site are dropped, as site totals only
    cover trips with a known site.
    """
    complete = prepared.dropna(subset=list(GROUP_KEYS))
    done = F.count_if(F.col("reason").isNull())
    counts = (complete.groupingSets([list(GROUP_KEYS), ["site", *GROUP_KEYS]], "site", *GROUP_KEYS)
              .agg(F.count("planned_start").alias("plan_trips"), F.when(done > 0, done).alias("fact_trips"),
                   (F.grouping("site") == 1).alias("overall")))
    counts = counts.where(F.col("overall") | F.col("site").isNotNull())
    return _sum_measures(_valued(counts, rules, False), ["overall", "site", "trip_date"])


def daily_report_rows(prepared: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Overall daily rows (scope ``all``) stacked with each site's daily rows (scope = site)."""
    both = daily_overall_and_sites(prepared, rules)
    scope = F.when(F.col("overall"), F.lit(SCOPE_ALL)).otherwise(F.col("site"))
    return both.select(scope.alias("scope"), "trip_date", *MEASURES)


def monthly_report_rows(daily_rows: DataFrame) -> DataFrame:
    """Daily report rows summed per scope and month, with the number of days summed."""
    return (daily_rows.withColumn("month", month_start("trip_date"))
            .groupBy("scope", "month")
            .agg(F.count(F.lit(1)).alias("days"),
                 *[F.sum(m).alias(m) for m in MEASURES]))


def finance_route_month(prepared: DataFrame) -> DataFrame:
    """Per month and route: all and completed trips and their km (plan counts every row)."""
    rows = prepared.dropna(subset=list(FINANCE_KEYS))
    done = F.col("reason").isNull()
    km = F.col("distance_km")
    return (rows.groupBy("month", "route").agg(
        F.count(F.lit(1)).alias("plan_trips"),
        F.count_if(done).alias("fact_trips"),
        F.coalesce(F.sum(km), F.lit(0)).cast("decimal(20,3)").alias("plan_km"),
        F.coalesce(F.sum(F.when(done, km)), F.lit(0)).cast("decimal(20,3)").alias("fact_km"),
    ))


def route_month_valuation(prepared: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per month and route: groups, unserved groups and the summed valuation."""
    valued = _valued(plan_fact_counts(prepared), rules, False).withColumn("month", month_start("trip_date"))
    money = ("plan_km", "fact_km", "plan_cost", "fact_cost", "delta_cost", "max_damage")
    return valued.groupBy("month", "route").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("fact_trips").isNull()).alias("unserved_groups"),
        F.coalesce(F.sum("plan_trips"), F.lit(0)).cast("long").alias("plan_trips"),
        F.coalesce(F.sum("fact_trips"), F.lit(0)).cast("long").alias("fact_trips"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(m) for m in money],
    )


def route_loss_ranking(prepared: DataFrame, rules: ReportRules = DEFAULT_RULES, top: int = 10) -> DataFrame:
    """Routes ranked by summed worst-case penalty within each month; ranks up to ``top`` (ties kept)."""
    valued = _valued(plan_fact_counts(prepared), rules, False).withColumn("month", month_start("trip_date"))
    per_route = valued.groupBy("month", "route").agg(
        F.coalesce(F.sum("delta_trips"), F.lit(0)).cast("long").alias("delta_trips"),
        F.coalesce(F.sum("max_damage"), F.lit(0)).alias("max_damage_dec"))
    w = Window.partitionBy("month").orderBy(F.col("max_damage_dec").desc())
    return (per_route.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("month", "route", "rank", "delta_trips", F.col("max_damage_dec").cast("double").alias("max_damage")))


# DuckDB statements used to check the Spark plans. Counts come from two separate
# aggregates joined back (rather than one conditional aggregate), and valuation is
# done in the same decimal arithmetic, cast to double last.
_COUNTS_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + r""",
complete AS (
    SELECT * FROM prepared
    WHERE route IS NOT NULL AND direction IS NOT NULL AND distance_km IS NOT NULL AND rate IS NOT NULL
      AND capacity IS NOT NULL AND trip_date IS NOT NULL
),
plan AS (
    SELECT route, direction, distance_km, rate, capacity, trip_date, count(planned_start) AS plan_trips
    FROM complete GROUP BY ALL
),
fact AS (
    SELECT route, direction, distance_km, rate, capacity, trip_date, count(*) AS fact_trips
    FROM complete WHERE reason IS NULL GROUP BY ALL
),
counts AS (
    SELECT p.*, CAST(f.fact_trips AS BIGINT) AS fact_trips FROM plan p
    LEFT JOIN fact f USING (route, direction, distance_km, rate, capacity, trip_date)
),
valued AS (
    SELECT *, plan_trips - fact_trips AS delta_trips,
           plan_trips * distance_km AS plan_km, fact_trips * distance_km AS fact_km,
           (plan_trips - fact_trips) * distance_km AS delta_km,
           plan_trips * distance_km * rate * capacity AS plan_cost,
           fact_trips * distance_km * rate * capacity AS fact_cost,
           (plan_trips - fact_trips) * distance_km * rate * capacity AS delta_cost,
           (plan_trips - fact_trips) * 1000
             + (plan_trips - fact_trips) * distance_km * rate * capacity * 0.01
             + (plan_trips - fact_trips) * distance_km * rate * capacity AS max_damage
    FROM counts
)
"""

_DAILY_SUMS = """
       CAST(coalesce(sum(plan_trips), 0) AS BIGINT) AS plan_trips, CAST(coalesce(sum(fact_trips), 0) AS BIGINT) AS fact_trips,
       CAST(coalesce(sum(delta_trips), 0) AS BIGINT) AS delta_trips,
       CAST(coalesce(sum(plan_km), 0) AS DOUBLE) AS plan_km, CAST(coalesce(sum(fact_km), 0) AS DOUBLE) AS fact_km,
       CAST(coalesce(sum(delta_km), 0) AS DOUBLE) AS delta_km,
       CAST(coalesce(sum(plan_cost), 0) AS DOUBLE) AS plan_cost, CAST(coalesce(sum(fact_cost), 0) AS DOUBLE) AS fact_cost,
       CAST(coalesce(sum(delta_cost), 0) AS DOUBLE) AS delta_cost, CAST(coalesce(sum(max_damage), 0) AS DOUBLE) AS max_damage
"""

PLAN_FACT_COUNTS_SQL = _COUNTS_SQL + """
SELECT route, direction, distance_km, rate, capacity, trip_date, plan_trips, fact_trips FROM counts
"""

PLAN_FACT_VALUATION_SQL = _COUNTS_SQL + """
SELECT route, direction, distance_km, rate, capacity, trip_date, plan_trips, fact_trips, delta_trips,
       CAST(plan_km AS DOUBLE) AS plan_km, CAST(fact_km AS DOUBLE) AS fact_km, CAST(delta_km AS DOUBLE) AS delta_km,
       CAST(plan_cost AS DOUBLE) AS plan_cost, CAST(fact_cost AS DOUBLE) AS fact_cost,
       CAST(delta_cost AS DOUBLE) AS delta_cost, CAST(max_damage AS DOUBLE) AS max_damage
FROM valued
"""

PLAN_FACT_DAILY_SQL = _COUNTS_SQL + f"""
SELECT trip_date, {_DAILY_SUMS} FROM valued GROUP BY trip_date
"""

PLAN_FACT_DAILY_UNSERVED_SQL = _COUNTS_SQL.replace(
    "CAST(f.fact_trips AS BIGINT) AS fact_trips", "CAST(coalesce(f.fact_trips, 0) AS BIGINT) AS fact_trips"
) + f"""
SELECT trip_date, {_DAILY_SUMS} FROM valued GROUP BY trip_date
"""

_SITE_COUNTS_SQL = (_COUNTS_SQL
                    .replace("AND capacity IS NOT NULL AND trip_date IS NOT NULL",
                             "AND capacity IS NOT NULL AND trip_date IS NOT NULL AND site IS NOT NULL")
                    .replace("SELECT route, direction, distance_km, rate, capacity, trip_date, count(",
                             "SELECT site, route, direction, distance_km, rate, capacity, trip_date, count(")
                    .replace("USING (route, direction", "USING (site, route, direction"))

PLAN_FACT_DAILY_BY_SITE_SQL = _SITE_COUNTS_SQL + f"""
SELECT site, trip_date, {_DAILY_SUMS} FROM valued GROUP BY site, trip_date
"""

PLAN_FACT_DAILY_BY_UNIT_SQL = (_COUNTS_SQL
                               .replace("AND capacity IS NOT NULL AND trip_date IS NOT NULL",
                                        "AND capacity IS NOT NULL AND trip_date IS NOT NULL AND fleet_unit IS NOT NULL")
                               .replace("SELECT route, direction, distance_km, rate, capacity, trip_date, count(",
                                        "SELECT fleet_unit, route, direction, distance_km, rate, capacity, trip_date, count(")
                               .replace("USING (route, direction", "USING (fleet_unit, route, direction")) + f"""
SELECT fleet_unit, trip_date, {_DAILY_SUMS} FROM valued GROUP BY fleet_unit, trip_date
"""

PLAN_FACT_REPORT_SQL = _COUNTS_SQL + f"""
SELECT 'all' AS scope, trip_date, {_DAILY_SUMS} FROM valued GROUP BY trip_date
UNION ALL
SELECT * FROM ({_SITE_COUNTS_SQL.replace("WITH latest AS", "WITH latest2 AS").replace("FROM latest", "FROM latest2")}
SELECT site AS scope, trip_date, {_DAILY_SUMS} FROM valued GROUP BY site, trip_date)
"""

PLAN_FACT_MONTHLY_BY_SITE_SQL = f"""
SELECT scope, CAST(date_trunc('month', trip_date) AS DATE) AS month, count(*) AS days,
       CAST(sum(plan_trips) AS BIGINT) AS plan_trips, CAST(sum(fact_trips) AS BIGINT) AS fact_trips,
       CAST(sum(delta_trips) AS BIGINT) AS delta_trips, sum(plan_km) AS plan_km, sum(fact_km) AS fact_km,
       sum(delta_km) AS delta_km, sum(plan_cost) AS plan_cost, sum(fact_cost) AS fact_cost,
       sum(delta_cost) AS delta_cost, sum(max_damage) AS max_damage
FROM ({PLAN_FACT_REPORT_SQL}) GROUP BY ALL
"""

FINANCE_ROUTE_MONTH_SQL = enrich_sql.PREPARED_TRIPS_SQL_CTE + """
SELECT month, route, count(*) AS plan_trips, count(*) FILTER (WHERE reason IS NULL) AS fact_trips,
       CAST(coalesce(sum(distance_km), 0) AS DECIMAL(20,3)) AS plan_km,
       CAST(coalesce(sum(distance_km) FILTER (WHERE reason IS NULL), 0) AS DECIMAL(20,3)) AS fact_km
FROM prepared
WHERE route IS NOT NULL AND direction IS NOT NULL AND distance_km IS NOT NULL AND trip_date IS NOT NULL
GROUP BY month, route
"""

ROUTE_MONTH_VALUATION_SQL = _COUNTS_SQL + """
SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, route, count(*) AS groups,
       count(*) FILTER (WHERE fact_trips IS NULL) AS unserved_groups,
       CAST(coalesce(sum(plan_trips), 0) AS BIGINT) AS plan_trips, CAST(coalesce(sum(fact_trips), 0) AS BIGINT) AS fact_trips,
       CAST(coalesce(sum(plan_km), 0) AS DOUBLE) AS plan_km, CAST(coalesce(sum(fact_km), 0) AS DOUBLE) AS fact_km,
       CAST(coalesce(sum(plan_cost), 0) AS DOUBLE) AS plan_cost, CAST(coalesce(sum(fact_cost), 0) AS DOUBLE) AS fact_cost,
       CAST(coalesce(sum(delta_cost), 0) AS DOUBLE) AS delta_cost, CAST(coalesce(sum(max_damage), 0) AS DOUBLE) AS max_damage
FROM valued GROUP BY ALL
"""

ROUTE_LOSS_RANKING_SQL = _COUNTS_SQL + """,
per_route AS (
    SELECT CAST(date_trunc('month', trip_date) AS DATE) AS month, route,
           CAST(coalesce(sum(delta_trips), 0) AS BIGINT) AS delta_trips, coalesce(sum(max_damage), 0) AS md
    FROM valued GROUP BY ALL
)
SELECT month, route, rank, delta_trips, CAST(md AS DOUBLE) AS max_damage FROM (
    SELECT *, CAST((SELECT count(*) FROM per_route q WHERE q.month = p.month AND q.md > p.md) + 1 AS INTEGER) AS rank
    FROM per_route p)
WHERE rank <= 10
"""
