"""Named report queries over a dataset root: each takes ``(spark, root)`` and returns a DataFrame.

These compose the operators over the stored input tables. Only lookup sizes, the first
and last report date and fitted models reach the driver; the caller decides whether to
show, count or write a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.operators import (
    audits, completion, damage, enrich, finance, incidents, liability, matching, plan_fact, projection,
    reconciliation, revisions, service, trips, vehicles)
from routeledger.operators.joins import reuse
from routeledger.sources.tables import TransitTables


def _tables(spark: SparkSession, root: str) -> TransitTables:
    return TransitTables(spark, root)


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip: its latest exported version, service date parsed, month derived."""
    return trips.current_trips(_tables(spark, root).trip_records)


def prepared_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every reportable trip enriched with distance, capacity, rate, fleet unit and site."""
    t = _tables(spark, root)
    return enrich.prepare_trips(trips.current_trips(t.trip_records), t.route_distances,
                                t.route_capacities, t.route_rates, t.duty_roster)


def counted_trips(spark: SparkSession, root: str) -> DataFrame:
    """Prepared trips for reports that count them per site or unit: without the texts of reasons and planned starts."""
    t = _tables(spark, root)
    return enrich.prepare_trips(enrich.texts_as_marks(trips.current_trips(t.trip_records)), t.route_distances,
                                t.route_capacities, t.route_rates, t.duty_roster)


# ---------------------------------------------------------------- trip exports

def trip_export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule-violation counts per export file."""
    return trips.export_validation(_tables(spark, root).trip_records)


def parse_service_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw trip date text with the date it denotes and its row count."""
    return trips.service_date_lookup(_tables(spark, root).trip_records)


def export_arrival_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: operating day, version, arrival, size, lateness and correction flag."""
    return trips.export_arrivals(_tables(spark, root).trip_records)


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each correction export changed against the previous versions of its trips."""
    return trips.correction_effects(_tables(spark, root).trip_records)


# ---------------------------------------------------------------- enrichment

def trips_clear_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per current trip: raw reason, reason with excused delays cleared, and completion."""
    return enrich.excused_reasons_cleared(current_trips(spark, root))


def join_capacity(spark: SparkSession, root: str) -> DataFrame:
    """The capacity that applies to each route (last sheet row wins)."""
    return enrich.route_capacity(_tables(spark, root).route_capacities)


def asof_distance(spark: SparkSession, root: str) -> DataFrame:
    """Each dated trip with the route length in force on its date and in its direction."""
    t = _tables(spark, root)
    dated = trips.current_trips(t.trip_records).where("trip_date IS NOT NULL")
    return (enrich.with_asof_distance(dated, t.route_distances)
            .select("trip_id", "route", "trip_date", "direction", "distance_km"))


def latest_distance_version(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """The distance version of each route in force at the cut-off date."""
    return enrich.latest_distance_version(_tables(spark, root).route_distances, cutoff)


def distance_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Distance versions as non-overlapping validity intervals per route."""
    return enrich.distance_intervals(_tables(spark, root).route_distances)


def assign_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each dated trip with the roster row that ran its duty, the fallback row, or none."""
    t = _tables(spark, root)
    dated = trips.current_trips(t.trip_records).where("trip_date IS NOT NULL")
    return (enrich.with_roster(dated, t.duty_roster)
            .select("trip_id", "match", "roster_id", "fleet_unit", "site"))


def join_period_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each dated trip with the tariff rate of its period, once per matching rate row."""
    t = _tables(spark, root)
    dated = trips.current_trips(t.trip_records).where("trip_date IS NOT NULL")
    return enrich.with_period_rate(dated, t.route_rates).select("trip_id", "route", "trip_date", "rate")


def rate_long_form(spark: SparkSession, root: str) -> DataFrame:
    """The wide rate sheet as one row per rate row and period."""
    return enrich.rates_long(_tables(spark, root).route_rates)


# ---------------------------------------------------------------- plan / fact

def plan_fact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Planned and delivered trips per route, direction, distance, rate, capacity and day."""
    return plan_fact.plan_fact_counts(prepared_trips(spark, root))


def plan_fact_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each plan/fact group valued in km, revenue and worst-case penalty."""
    return plan_fact.plan_fact_valuation(plan_fact.plan_fact_counts(prepared_trips(spark, root)))


def plan_fact_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily operator-wide totals of plan, fact and loss."""
    return plan_fact.daily_totals(prepared_trips(spark, root))


def plan_fact_daily_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Daily plan/fact totals recounted per depot site."""
    return plan_fact.daily_totals(counted_trips(spark, root), by_site=True)


def plan_fact_daily_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Daily plan/fact totals recounted per fleet unit, the level a supervisor answers for."""
    return plan_fact.daily_totals(counted_trips(spark, root), by=("fleet_unit",))


def plan_fact_daily_unserved(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals where a group without any delivered trip counts as fully lost."""
    return plan_fact.daily_totals(prepared_trips(spark, root), count_unserved=True)


def plan_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily plan/fact rows for the whole operator (scope all) and per site."""
    return plan_fact.daily_report_rows(counted_trips(spark, root))


def plan_fact_monthly_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums of the daily report rows per scope."""
    return plan_fact.monthly_report_rows(plan_fact.daily_report_rows(counted_trips(spark, root)))


def finance_route_month(spark: SparkSession, root: str) -> DataFrame:
    """Finance view: trips and km planned and delivered per route and month."""
    return plan_fact.finance_route_month(prepared_trips(spark, root))


def route_loss_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The routes with the largest worst-case penalty in each month."""
    return plan_fact.route_loss_ranking(prepared_trips(spark, root))


def route_month_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly km, revenue and penalty per route."""
    return plan_fact.route_month_valuation(prepared_trips(spark, root))


# ---------------------------------------------------------------- completion

def completion_base(spark: SparkSession, root: str) -> DataFrame:
    """Plan, fact and percent per route, fleet unit, day and site."""
    return completion.completion_base(counted_trips(spark, root))


def completion_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Completion per fleet unit, route and day across sites."""
    return completion.completion_route_day(completion_base(spark, root))


def completion_unit_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily completion per fleet unit across its routes."""
    return completion.completion_unit_day(completion_route_day(spark, root))


def completion_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Month completion per fleet unit and route, and per fleet unit."""
    return completion.completion_month_totals(completion_route_day(spark, root))


def completion_site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Month completion per site and fleet unit, and per site."""
    return completion.completion_site_summary(completion_base(spark, root))


def completion_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Supervisor sheet: route and unit-total rows by day of month with a month-total column."""
    return completion.completion_pivot(completion_base(spark, root))


def duty_completion(spark: SparkSession, root: str) -> DataFrame:
    """Completion per route and duty over each month."""
    return completion.duty_completion(prepared_trips(spark, root))


def route_shortfall_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days on which a route delivered under 90% of plan."""
    return completion.route_shortfall_streaks(prepared_trips(spark, root))


def approx_completion_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of daily route completion per month."""
    return completion.approx_completion_quantiles(prepared_trips(spark, root))


# ---------------------------------------------------------------- incidents and damage

def _facts(spark: SparkSession, root: str, with_site: bool = True) -> DataFrame:
    t = _tables(spark, root)
    return incidents.incident_facts(t.forecast_incidents, t.confirmed_incidents, t.forecast_prices,
                                    t.confirmed_prices, t.event_rules, t.fleet_units if with_site else None)


def incidents_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast incidents that count toward damage."""
    return (incidents.forecast_selection(_tables(spark, root).forecast_incidents)
            .select(*incidents.INCIDENT_COLUMNS))


def incidents_confirmed(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed incidents that count toward damage."""
    return (incidents.confirmed_selection(_tables(spark, root).confirmed_incidents)
            .select(*incidents.INCIDENT_COLUMNS))


def join_incident_price(spark: SparkSession, root: str) -> DataFrame:
    """Counted incidents of both registers with their price rows."""
    t = _tables(spark, root)
    rows = incidents.priced(incidents.counted_incidents(t.forecast_incidents, t.confirmed_incidents),
                            incidents.stacked_prices(t.forecast_prices, t.confirmed_prices))
    return rows.select("register", "id", "event_date", "route", "event", "reason", "department", "damage",
                       "unit_label", "trip_price")


def impute_damage(spark: SparkSession, root: str) -> DataFrame:
    """Priced incidents with missing damage estimated from price and penalty rules."""
    return _facts(spark, root, with_site=False).select("register", "id", "trip_price", "damage_in", "damage")


def impute_department(spark: SparkSession, root: str) -> DataFrame:
    """Priced incidents with a missing department filled from the event type."""
    return _facts(spark, root, with_site=False).select("register", "id", "event", "department_in", "department")


def classify_responsibility(spark: SparkSession, root: str) -> DataFrame:
    """Priced incidents assigned to a responsibility group."""
    return _facts(spark, root, with_site=False).select("register", "id", "department", "reason", "grp")


def unclassified_audit(spark: SparkSession, root: str) -> DataFrame:
    """Incidents no rule classifies, with the department test of each rule."""
    facts = _facts(spark, root, with_site=False).where(F.col("grp") == "unknown")
    return facts.select("register", "id", "department", "reason", *incidents.rule_flags(F.col("department")))


def join_unit_site(spark: SparkSession, root: str) -> DataFrame:
    """Counted incidents of both registers with their unit's depot site."""
    t = _tables(spark, root)
    counted = incidents.counted_incidents(t.forecast_incidents, t.confirmed_incidents)
    return incidents.with_unit_site(counted, t.fleet_units).select("register", "id", "unit_label", "site")


def damage_by_site_group(spark: SparkSession, root: str) -> DataFrame:
    """Daily damage and distinct incidents per register, site and group."""
    return damage.damage_by_site_group(_facts(spark, root))


def damage_all_sites(spark: SparkSession, root: str) -> DataFrame:
    """Daily damage and incidents per register and group across sites."""
    return damage.damage_all_sites(damage_by_site_group(spark, root))


def department_damage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly damage and incidents per register and group."""
    return damage.department_damage_monthly(_facts(spark, root, with_site=False))


def forecast_confirmed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Forecast against confirmed damage per month and group."""
    return damage.forecast_confirmed_reconciliation(department_damage_monthly(spark, root))


def incident_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Counted incidents whose price is missing, repeated or null."""
    t = _tables(spark, root)
    return damage.price_anomalies(incidents.counted_incidents(t.forecast_incidents, t.confirmed_incidents),
                                  incidents.stacked_prices(t.forecast_prices, t.confirmed_prices))


def late_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """How late incidents are recorded, per register and month."""
    t = _tables(spark, root)
    return damage.late_incident_report(incidents.all_incidents(t.forecast_incidents, t.confirmed_incidents))


def incident_lateness_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast incidents and damage closing three days after each day."""
    return damage.lateness_cutoff_daily(_facts(spark, root, with_site=False))


def approx_distinct_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct incidents per register, site and day."""
    t = _tables(spark, root)
    rows = incidents.with_unit_site(incidents.all_incidents(t.forecast_incidents, t.confirmed_incidents),
                                    t.fleet_units)
    return damage.approx_distinct_incidents(rows)


def damage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Daily responsibility matrix for the whole operator."""
    daily = reuse(plan_fact.daily_totals(prepared_trips(spark, root)))
    all_sites = reuse(damage.damage_all_sites(damage.damage_by_site_group(_facts(spark, root))))
    days = damage.report_days((all_sites, "event_date"), (daily, "trip_date"))
    return damage.damage_matrix(damage.day_spine(spark, days), all_sites, daily)


def _matrices(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    both = reuse(plan_fact.daily_overall_and_sites(counted_trips(spark, root)))
    daily = both.where(F.col("overall")).drop("overall", "site")
    daily_by_site = both.where(~F.col("overall")).drop("overall")
    by_site = reuse(damage.damage_by_site_group(_facts(spark, root)))
    days = damage.report_days((by_site, "event_date"), (daily, "trip_date"))
    overall = damage.damage_matrix(damage.day_spine(spark, days), damage.damage_all_sites(by_site), daily)
    sites = damage.site_spine(_tables(spark, root).fleet_units, days)
    return overall, damage.damage_matrix_by_site(sites, by_site, daily_by_site)


def damage_matrix_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Daily responsibility matrix per depot site."""
    return _matrices(spark, root)[1]


def damage_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily responsibility matrix overall (scope all) and per site."""
    overall, per_site = _matrices(spark, root)
    return damage.damage_report_rows(overall, per_site)


def damage_per_lost_trip(spark: SparkSession, root: str) -> DataFrame:
    """Forecast incident damage against lost trips per route and day."""
    valuation = plan_fact.plan_fact_valuation(plan_fact.plan_fact_counts(prepared_trips(spark, root)))
    return damage.damage_per_lost_trip(valuation, _facts(spark, root, with_site=False))


def site_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery, loss, penalty and incident damage per site."""
    daily_by_site = plan_fact.daily_totals(counted_trips(spark, root), by_site=True)
    return damage.site_daily_scorecard(daily_by_site, damage.damage_by_site_group(_facts(spark, root)))


# ---------------------------------------------------------------- audits

def enrichment_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per month and route, prepared trips lacking each enrichment."""
    return audits.enrichment_gap_audit(prepared_trips(spark, root))


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month and route, trips matched by duty, by fallback, or without roster."""
    t = _tables(spark, root)
    dated = trips.current_trips(t.trip_records).where("trip_date IS NOT NULL")
    return audits.roster_coverage(enrich.with_roster(dated, t.duty_roster))


def route_catalogue_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Trip routes missing from a route dimension, with near misses flagged."""
    t = _tables(spark, root)
    return audits.route_catalogue_mismatch(trips.current_trips(t.trip_records), t.route_distances,
                                           t.route_capacities, t.route_rates, t.duty_roster)


def unit_site_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows whose site disagrees with their unit's registered site."""
    t = _tables(spark, root)
    return audits.unit_site_conflicts(t.duty_roster, t.fleet_units)


def top_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent failure reasons per month with their share."""
    return audits.top_failure_reasons(prepared_trips(spark, root))


def trip_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded random sample of up to 20 trips per route and month."""
    return audits.trip_audit_sample(current_trips(spark, root))


def consolidate_trip_exports(spark: SparkSession, root: str) -> DataFrame:
    """The current trip table: one row per trip, latest export wins."""
    return current_trips(spark, root)


def prepare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Prepared trips (enriched, by month)."""
    return prepared_trips(spark, root)


def unit_from_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct roster unit label with its short fleet unit number."""
    roster = _tables(spark, root).duty_roster
    return enrich.unit_numbers(roster)


# ---------------------------------------------------------------- models


def export_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows that break the date, direction or duty rule, each with the rules it failed."""
    return trips.export_violations(_tables(spark, root).trip_records)


def damage_matrix_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Daily responsibility matrix per fleet unit of the register, against that unit's own daily penalty."""
    t = _tables(spark, root)
    daily = reuse(plan_fact.daily_totals(counted_trips(spark, root), by=("fleet_unit",)))
    by_unit = reuse(damage.damage_by_unit_group(_facts(spark, root, with_site=False)))
    spine = damage.unit_spine(t.fleet_units, damage.report_days((by_unit, "event_date"), (daily, "trip_date")))
    return damage.damage_matrix_by_key(spine, by_unit, daily, "fleet_unit")


def unit_site_history(spark: SparkSession, root: str) -> DataFrame:
    """Which site each fleet unit served on each roster day, against its registered site."""
    t = _tables(spark, root)
    return audits.unit_site_history(t.duty_roster, t.fleet_units)


def incident_confirmation_match(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast incident with the confirmed incident it became, and those without a partner."""
    t = _tables(spark, root)
    counted = incidents.counted_incidents(t.forecast_incidents, t.confirmed_incidents)
    return matching.confirmation_matches(counted, _facts(spark, root, with_site=False))


def service_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between running departures in which a planned one was lost."""
    return service.service_gaps(current_trips(spark, root))


def recent_damage_projection(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Projected final damage of the days whose incidents are still being recorded."""
    return projection.projected_damage(_facts(spark, root, with_site=False), as_of)


def revenue_change_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each route's monthly change in delivered revenue by trips, trip length and price."""
    return finance.revenue_bridge(reuse(route_month_valuation(spark, root)))


def vehicle_failure_risk(spark: SparkSession, root: str, since: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Expected share of failing trips of each vehicle in service since a day, from its earlier trips."""
    t = _tables(spark, root)
    return vehicles.failure_risk(vehicles.vehicle_trips(current_trips(spark, root), t.vehicle_duties), t.vehicles, since)


def finance_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    """The finance report per month and route as reported at the month's close and as known now."""
    t = _tables(spark, root)
    return finance.finance_restatement(t.trip_records, t.route_distances, t.route_capacities, t.route_rates, t.duty_roster)


def vehicle_service_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's driven km with the services that fell due and the km since the last."""
    t = _tables(spark, root)
    dated = current_trips(spark, root).where("trip_date is not null")
    return vehicles.service_plan(vehicles.vehicle_trips(
        enrich.with_asof_distance(dated, t.route_distances), t.vehicle_duties, keep=("distance_km",)))


def missing_duty_exports(spark: SparkSession, root: str) -> DataFrame:
    """Route days whose rostered duties are missing from the exports."""
    t = _tables(spark, root)
    return audits.missing_duty_exports(t.trip_records, t.duty_roster)


def plan_fact_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each day's published plan/fact figures changed with later exports."""
    t = _tables(spark, root)
    return revisions.plan_fact_revisions(t.trip_records, t.route_distances, t.route_capacities, t.route_rates, t.duty_roster)


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month, which prepared trips the plan/fact, finance and completion reports count."""
    return reconciliation.report_coverage(counted_trips(spark, root))


def lost_trip_liability(spark: SparkSession, root: str) -> DataFrame:
    """What lost trips cost by the penalty rules against the damage registered for them, per day and group."""
    return liability.lost_trip_liability(prepared_trips(spark, root), _tables(spark, root).event_rules,
                                      _facts(spark, root, with_site=False))
