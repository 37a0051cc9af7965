"""Incident registers: selection, pricing, damage and department imputation, responsibility groups.

Two registers feed the damage reports: forecast incidents (raised by dispatch) and
confirmed incidents (after review). Both are handled as one DataFrame with a
``register`` column, so each step is one join or projection over both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeledger import rules as R
from routeledger.functions.dates import month_start
from routeledger.operators.joins import bounded_broadcast, input_sizes
from routeledger.rules import DEFAULT_RULES, ReportRules

FORECAST = "forecast"
CONFIRMED = "confirmed"

INCIDENT_COLUMNS = ("id", "event_date", "month", "route", "status", "event", "reason", "department",
                    "damage", "unit_label")
# Selected registers also carry the recording time, used by the lateness reports.
SELECTED_COLUMNS = (*INCIDENT_COLUMNS, "created_at")


def forecast_kept(rules: ReportRules = DEFAULT_RULES) -> Column:
    """A forecast incident counts: a route outside the excluded list, status not exactly rejected."""
    return (F.col("route").isNotNull() & ~F.col("route").isin(*rules.incident_excluded_routes)
            & ~F.col("status").eqNullSafe(F.lit(rules.forecast_rejected_status)))


def confirmed_kept(rules: ReportRules = DEFAULT_RULES) -> Column:
    """A confirmed incident counts unless its violation was exactly withdrawn."""
    return ~F.col("status").eqNullSafe(F.lit(rules.confirmed_withdrawn_status))


def forecast_selection(incidents: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Forecast incidents that count, with their month."""
    return (incidents.where(forecast_kept(rules)).withColumn("month", month_start("event_date"))
            .select(*SELECTED_COLUMNS))


def confirmed_selection(incidents: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Confirmed incidents that count, with their month."""
    return (incidents.where(confirmed_kept(rules)).withColumn("month", month_start("event_date"))
            .select(*SELECTED_COLUMNS))


def counted_incidents(forecast: DataFrame, confirmed: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Both selected registers stacked, tagged with ``register``."""
    return (forecast_selection(forecast, rules).select(F.lit(FORECAST).alias("register"), "*")
            .unionByName(confirmed_selection(confirmed, rules).select(F.lit(CONFIRMED).alias("register"), "*")))


def all_incidents(forecast: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Both registers unfiltered, tagged with ``register``."""
    return (forecast.select(F.lit(FORECAST).alias("register"), "*")
            .unionByName(confirmed.select(F.lit(CONFIRMED).alias("register"), "*")))


def stacked_prices(forecast_prices: DataFrame, confirmed_prices: DataFrame) -> DataFrame:
    """Both price tables stacked, tagged with ``register``."""
    return (forecast_prices.select(F.lit(FORECAST).alias("register"), "incident_id", "trip_price")
            .unionByName(confirmed_prices.select(F.lit(CONFIRMED).alias("register"), "incident_id", "trip_price")))


def priced(incidents: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join of incidents to their register's price rows: one row per price row, unpriced dropped."""
    p = prices.alias("p")
    i = incidents.alias("i")
    return (i.join(p, (F.col("i.register") == F.col("p.register")) & (F.col("i.id") == F.col("p.incident_id")),
                   "inner")
            .select("i.*", F.col("p.trip_price")))


def imputed_damage(damage: Column, department: Column, trip_price: Column, penalty_free: Column,
                   rules: ReportRules = DEFAULT_RULES) -> Column:
    """Damage estimate for an incident without a department whose damage is recorded as 0.

    Penalty-free events cost the trip price; any other (or unknown) event costs the
    price plus the surcharge plus the fixed fine. A null price gives null. Other rows
    keep their damage, a null damage included.
    """
    price = trip_price.cast("decimal(20,4)")
    surcharged = price * (F.lit(1) + F.lit(rules.lost_revenue_surcharge).cast("decimal(4,3)")) \
        + F.lit(rules.lost_trip_fine).cast("decimal(10,0)")
    estimate = F.when(F.coalesce(penalty_free, F.lit(False)), price).otherwise(surcharged)
    return (F.when(department.isNull() & (damage == 0), estimate)
            .otherwise(damage)).cast("decimal(20,4)")


def responsibility_group(department: Column, reason: Column) -> Column:
    """First matching responsibility rule; ``unknown`` when none applies (null department included)."""

    def lacks(text: str) -> Column:
        return ~F.coalesce(reason.contains(text), F.lit(False))

    rule4_dept = department.isin(R.DEPT_OPERATIONS, R.DEPT_EXPLOITATION) | department.rlike(R.DEPT_UNIT_PATTERN)
    return (F.when(department == R.DEPT_REPAIR, F.lit("repair"))
            .when(department == R.DEPT_OEDO, F.lit("oedo"))
            .when((department == R.DEPT_EXPLOITATION) & lacks(R.REASON_PLANNED_CANCELLATION), F.lit("no_driver"))
            .when(rule4_dept & lacks(R.REASON_NO_DRIVER), F.lit("operations"))
            .when(department.isin(*R.OTHER_DEPARTMENTS), F.lit("other"))
            .otherwise(F.lit(R.UNKNOWN_GROUP)))


def rule_flags(department: Column) -> list[Column]:
    """Department tests of rules 1-5, ignoring reasons; false (never null) for a null department."""
    tests = [department == R.DEPT_REPAIR, department == R.DEPT_OEDO, department == R.DEPT_EXPLOITATION,
             department.isin(R.DEPT_OPERATIONS, R.DEPT_EXPLOITATION) | department.rlike(R.DEPT_UNIT_PATTERN),
             department.isin(*R.OTHER_DEPARTMENTS)]
    return [F.coalesce(t, F.lit(False)).alias(f"rule{i}") for i, t in enumerate(tests, start=1)]


def incident_facts(forecast: DataFrame, confirmed: DataFrame, forecast_prices: DataFrame,
                   confirmed_prices: DataFrame, event_rules: DataFrame, fleet_units: DataFrame | None = None,
                   rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Priced incident rows of both registers with imputed damage, filled department, group and site.

    Damage is imputed before the department is filled, from the original department.
    The event and unit lookups are tiny and broadcast once their size is checked.
    """
    rows = priced(counted_incidents(forecast, confirmed, rules), stacked_prices(forecast_prices, confirmed_prices))
    sizes = input_sizes({"event_rules": (event_rules, None)}
                        | ({"fleet_units": (fleet_units, None)} if fleet_units is not None else {}))
    ev = bounded_broadcast(event_rules.select(F.col("event").alias("rule_event"),
                                              F.col("department").alias("rule_department"),
                                              "penalty_free"), sizes["event_rules"])
    with_rule = rows.join(ev, rows["event"] == ev["rule_event"], "left")
    damage = imputed_damage(F.col("damage"), F.col("department"), F.col("trip_price"), F.col("penalty_free"), rules)
    department = F.coalesce(F.col("department"), F.col("rule_department"))
    facts = with_rule.select(
        "register", "id", "event_date", "month", "route", "status", "event", "reason",
        F.col("department").alias("department_in"), department.alias("department"),
        F.col("damage").alias("damage_in"), damage.alias("damage"), "trip_price", "unit_label", "created_at",
    ).withColumn("grp", responsibility_group(F.col("department"), F.col("reason")))
    if fleet_units is None:
        return facts
    return with_unit_site(facts, fleet_units, sizes["fleet_units"])


def with_unit_site(incidents: DataFrame, fleet_units: DataFrame, units_rows: int | None = None) -> DataFrame:
    """Attach ``site`` by exact unit label; an unknown or null label, or a unit without site, gives null."""
    if units_rows is None:
        units_rows = input_sizes({"fleet_units": (fleet_units, None)})["fleet_units"]
    units = bounded_broadcast(fleet_units.select(F.col("unit_label").alias("fu_label"), "site"), units_rows)
    return (incidents.join(units, incidents["unit_label"] == units["fu_label"], "left").drop("fu_label"))


# DuckDB statements used to check the Spark plans. Registers are selected and
# priced separately and stacked, the rules are one CASE, lookups are plain joins.
INCIDENT_SQL_CTES = r"""
inc AS (
    SELECT 'forecast' AS register, id, event_date, CAST(date_trunc('month', event_date) AS DATE) AS month, route,
           status, event, reason, department, damage, unit_label, created_at
    FROM forecast_incidents
    WHERE route IS NOT NULL AND route NOT IN ('557', '531', '462', '665', '670') AND status IS DISTINCT FROM 'Нет'
    UNION ALL
    SELECT 'confirmed', id, event_date, CAST(date_trunc('month', event_date) AS DATE), route,
           status, event, reason, department, damage, unit_label, created_at
    FROM confirmed_incidents WHERE status IS DISTINCT FROM 'Нарушение снято'
),
prices AS (
    SELECT 'forecast' AS register, incident_id, trip_price FROM forecast_prices
    UNION ALL SELECT 'confirmed', incident_id, trip_price FROM confirmed_prices
),
priced AS (
    SELECT i.*, p.trip_price FROM inc i JOIN prices p ON p.register = i.register AND p.incident_id = i.id
),
facts AS (
    SELECT p.register, p.id, p.event_date, p.month, p.route, p.event, p.reason, p.unit_label, p.created_at,
           p.trip_price, p.department AS department_in, p.damage AS damage_in,
           CAST(CASE WHEN p.department IS NULL AND p.damage = 0 THEN
                     CASE WHEN coalesce(er.penalty_free, false) THEN p.trip_price ELSE p.trip_price * 1.01 + 1000 END
                ELSE p.damage END AS DECIMAL(20,4)) AS damage,
           coalesce(p.department, er.department) AS department
    FROM priced p LEFT JOIN event_rules er ON er.event = p.event
),
classified AS (
    SELECT *, CASE
        WHEN department = 'Ремзона' THEN 'repair'
        WHEN department = 'ОЭДО' THEN 'oedo'
        WHEN department = 'Эксплуатация' AND NOT coalesce(contains(reason, 'Запланированный срыв'), false)
            THEN 'no_driver'
        WHEN (department IN ('ОЭ', 'Эксплуатация') OR regexp_full_match(department, 'Колонна № [0-9]+'))
             AND NOT coalesce(contains(reason, 'Отсутствие водителя'), false) THEN 'operations'
        WHEN department IN ('ОБД', 'Топливо', 'Другое', 'ОБД/Топливо/Другое', 'ЦДС') THEN 'other'
        ELSE 'unknown' END AS grp
    FROM facts
),
sited AS (
    SELECT c.*, fu.site FROM classified c LEFT JOIN fleet_units fu ON fu.unit_label = c.unit_label
),
by_site AS (
    SELECT register, site, event_date, grp, CAST(coalesce(sum(damage), 0) AS DECIMAL(30,4)) AS damage_sum,
           count(DISTINCT id) AS incidents
    FROM sited WHERE site IS NOT NULL GROUP BY ALL
),
all_sites AS (
    SELECT register, event_date, grp, CAST(sum(damage_sum) AS DECIMAL(30,4)) AS damage_sum,
           CAST(sum(incidents) AS BIGINT) AS incidents
    FROM by_site GROUP BY ALL
)
"""

INCIDENTS_FORECAST_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT id, event_date, month, route, status, event, reason, department, damage, unit_label
FROM inc WHERE register = 'forecast'
"""

INCIDENTS_CONFIRMED_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT id, event_date, month, route, status, event, reason, department, damage, unit_label
FROM inc WHERE register = 'confirmed'
"""

JOIN_INCIDENT_PRICE_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT register, id, event_date, route, event, reason, department, damage, unit_label, trip_price FROM priced
"""

IMPUTE_DAMAGE_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT register, id, trip_price, damage_in, damage FROM facts
"""

IMPUTE_DEPARTMENT_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT register, id, event, department_in, department FROM facts
"""

CLASSIFY_RESPONSIBILITY_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT register, id, department, reason, grp FROM classified
"""

UNCLASSIFIED_AUDIT_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT register, id, department, reason,
       coalesce(department = 'Ремзона', false) AS rule1, coalesce(department = 'ОЭДО', false) AS rule2,
       coalesce(department = 'Эксплуатация', false) AS rule3,
       coalesce(department IN ('ОЭ', 'Эксплуатация') OR regexp_full_match(department, 'Колонна № [0-9]+'), false) AS rule4,
       coalesce(department IN ('ОБД', 'Топливо', 'Другое', 'ОБД/Топливо/Другое', 'ЦДС'), false) AS rule5
FROM classified WHERE grp = 'unknown'
"""

JOIN_UNIT_SITE_SQL = "WITH " + INCIDENT_SQL_CTES + """
SELECT i.register, i.id, i.unit_label, fu.site FROM inc i LEFT JOIN fleet_units fu ON fu.unit_label = i.unit_label
"""
