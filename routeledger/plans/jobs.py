"""Report jobs: each reads its inputs, computes one report and writes it to storage.

A job only replaces the partitions it recomputed, so months already published
stay untouched, and every published row carries its date.
"""

from __future__ import annotations

import datetime as dt
import re
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.operators import completion, damage, enrich, finance, incidents, plan_fact, reconciliation, trips
from routeledger.operators.joins import reuse
from routeledger.rules import SCOPE_ALL, UNKNOWN_GROUP
from routeledger.sources import sinks
from routeledger.sources.delivered import DeliveredFiles
from routeledger.sources.exports import read_trip_exports
from routeledger.sources.tables import TransitTables


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a month given as ``YYYY-MM`` or ``MM_YYYY``."""
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", month)
    if m:
        year, mon = int(m.group(1)), int(m.group(2))
    else:
        m = re.fullmatch(r"([0-9]{1,2})_([0-9]{4})", month)
        if not m:
            raise ValueError(f"month must be YYYY-MM or MM_YYYY, got {month!r}")
        mon, year = int(m.group(1)), int(m.group(2))
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


@dataclass(frozen=True)
class Layout:
    """Where a reporting run keeps its tables, under one output root."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def current_trips(self) -> str:
        return self._p("current_trips")

    @property
    def undated_trips(self) -> str:
        return self._p("quarantine/undated_trips")

    @property
    def export_violations(self) -> str:
        return self._p("quarantine/export_violations")

    @property
    def prepared_trips(self) -> str:
        return self._p("prepared_trips")

    @property
    def plan_fact_daily(self) -> str:
        return self._p("plan_fact_daily")

    @property
    def finance(self) -> str:
        return self._p("finance_route_month")

    @property
    def disagreements(self) -> str:
        return self._p("report_disagreements")

    @property
    def completion_summaries(self) -> str:
        return self._p("completion_summary")

    def completion_pivot(self, month: dt.date) -> str:
        return self._p(f"completion_pivot/month={month.isoformat()}")

    def completion_summary(self, month: dt.date) -> str:
        return f"{self.completion_summaries}/month={month.isoformat()}"

    @property
    def damage_matrix(self) -> str:
        return self._p("damage_matrix")

    @property
    def unclassified(self) -> str:
        return self._p("unclassified_incidents")


# ---------------------------------------------------------------- trips

def consolidate_exports_job(spark: SparkSession, source_root: str | None, layout: Layout,
                            exports: str | None = None) -> None:
    """Write the current trip table by month (only months present are replaced) and quarantine undated rows.

    The trips come from the stored ``trip_records`` table, or from the export CSV files of the folder ``exports``.
    """
    records = (TransitTables(spark, source_root).trip_records if exports is None
               else read_trip_exports(spark, exports).drop("source_path"))
    sinks.write_partitions(trips.dated_trips_by_id(records), layout.current_trips, ["month"])
    sinks.replace_table(trips.undated_trips(records).drop("month"), layout.undated_trips)


def export_validation_job(spark: SparkSession, source_root: str, layout: Layout) -> DataFrame:
    """Set rows breaking the date, direction or duty rule aside, and return the per-file counts."""
    records = TransitTables(spark, source_root).trip_records
    sinks.replace_table(trips.export_violations(records), layout.export_violations)
    return trips.export_validation(records)


def current_trips_for(spark: SparkSession, source_root: str, layout: Layout, month: str | None = None,
                      stored_trips: bool = False) -> DataFrame:
    """Current trips, from the stored month-partitioned table or consolidated from the raw exports.

    The stored table (kept by the consolidation job or the upsert stream) is read
    with the month's partition filter, so a monthly run touches one month of trips
    instead of the whole export history.
    """
    if stored_trips:
        current = spark.read.parquet(layout.current_trips)
    else:
        current = trips.current_trips(TransitTables(spark, source_root).trip_records)
    if month is not None:
        first, _ = month_bounds(month)
        current = current.where(F.col("month") == F.lit(first))
    return current


def prepare_trips_job(spark: SparkSession, source_root: str, layout: Layout,
                      month: str | None = None, stored_trips: bool = False) -> None:
    """Enrich current trips and store them by month, replacing only the recomputed months.

    For a single month only its days of the roster are read.
    """
    t = TransitTables(spark, source_root)
    current = current_trips_for(spark, source_root, layout, month, stored_trips)
    roster = t.duty_roster
    if month is not None:
        first, last = month_bounds(month)
        roster = roster.where(F.col("roster_date").between(F.lit(first), F.lit(last)))
    prepared = enrich.prepare_trips(current, t.route_distances, t.route_capacities, t.route_rates, roster)
    if month is None:
        sinks.write_partitions(prepared, layout.prepared_trips, ["month"])
    else:
        sinks.replace_month(prepared, layout.prepared_trips, month_bounds(month)[0])


def stored_prepared_trips(spark: SparkSession, layout: Layout, month: str | None = None) -> DataFrame:
    """Read stored prepared trips, pruned to one month's partition when given."""
    df = spark.read.parquet(layout.prepared_trips)
    if month is not None:
        first, _ = month_bounds(month)
        df = df.where(F.col("month") == F.lit(first))
    return df


# ---------------------------------------------------------------- reports

def plan_fact_report_job(spark: SparkSession, source_root: str, layout: Layout, month: str,
                         stored_trips: bool = False) -> DataFrame:
    """Build and store the month's prepared trips, then publish its daily rows per scope.

    The daily table is partitioned by month and scope; a rerun replaces the whole
    month, so a site that left the roster leaves no rows behind. The finance report for the month is written alongside.
    """
    prepare_trips_job(spark, source_root, layout, month, stored_trips)
    prepared = stored_prepared_trips(spark, layout, month)
    rows = plan_fact.daily_report_rows(prepared).withColumn("month", F.trunc("trip_date", "month"))
    sinks.replace_month_blocks(rows, layout.plan_fact_daily, month_bounds(month)[0], "scope")
    sinks.replace_month(plan_fact.finance_route_month(prepared), layout.finance, month_bounds(month)[0])
    return rows


def publish_plan_fact(spark: SparkSession, layout: Layout, trip_records: DataFrame, distances: DataFrame,
                      capacities: DataFrame, rates: DataFrame, roster: DataFrame) -> DataFrame:
    """Plan/fact report of all months in ``trip_records``, returned as it was published.

    Prepared trips are stored by month, and the daily rows by month and scope; both replace the partitions they hold.
    """
    prepared = enrich.prepare_trips(trips.current_trips(trip_records), distances, capacities, rates, roster)
    sinks.write_partitions(prepared, layout.prepared_trips, ["month"])
    rows = plan_fact.daily_report_rows(spark.read.schema(prepared.schema).parquet(layout.prepared_trips))
    sinks.write_partitions(rows.withColumn("month", F.trunc("trip_date", "month")), layout.plan_fact_daily, ["month", "scope"])
    return spark.read.schema(rows.schema).parquet(layout.plan_fact_daily).select(*rows.columns)


def plan_fact_from_files(spark: SparkSession, files: DeliveredFiles, roster: DataFrame, layout: Layout) -> DataFrame:
    """Plan/fact report straight from the delivered exports and workbooks; the roster comes as a table.

    The order of the files doesn't matter, and a second copy of an export file changes nothing.
    """
    return publish_plan_fact(spark, layout, files.trip_records(spark), files.route_distances(spark),
                             files.route_capacities(spark), files.route_rates(spark), roster)


def finance_report_job(spark: SparkSession, source_root: str, layout: Layout) -> DataFrame:
    """Publish the finance report of every month by itself, and return how it differs from the one at the month's close.

    It needs none of the other reports. Months that the exports no longer have stay as they are.
    """
    t = TransitTables(spark, source_root)
    restated = reuse(finance.finance_restatement(
        t.trip_records, t.route_distances, t.route_capacities, t.route_rates, t.duty_roster))
    current = restated.where("plan_trips > 0").select("month", "route", *finance.FINANCE_MEASURES)
    sinks.write_partitions(current, layout.finance, ["month"])
    return restated


def completion_report_job(spark: SparkSession, layout: Layout, month: str) -> DataFrame:
    """Publish the month's completion pivot and site summary from the stored prepared trips."""
    first, _ = month_bounds(month)
    base = completion.completion_base(stored_prepared_trips(spark, layout, month))
    pivot = completion.completion_pivot(base)
    summary = completion.completion_site_summary(base).drop("month")
    sinks.replace_csv_report(completion.completion_display_order(pivot).drop("month"),
                             layout.completion_pivot(first))
    sinks.replace_csv_report(summary, layout.completion_summary(first))
    return pivot


def publish_completion_summaries(spark: SparkSession, layout: Layout) -> None:
    """Publish the completion summary of every month of the stored prepared trips at once."""
    summary = completion.completion_site_summary(completion.completion_base(stored_prepared_trips(spark, layout)))
    sinks.write_csv_partitions(summary, layout.completion_summaries, ["month"])


def reconcile_reports_job(spark: SparkSession, layout: Layout) -> DataFrame:
    """Check the published plan/fact, finance and completion reports against the stored prepared trips.

    Returns how many trips each report counts or leaves out per month. Every month and report whose totals differ from
    its trips is stored with both totals and named in a warning; there are at most three per month.
    """
    coverage = reuse(reconciliation.report_coverage(stored_prepared_trips(spark, layout)))
    summaries = spark.read.schema(completion.SUMMARY_SCHEMA).option("header", True).csv(layout.completion_summaries)
    published = {
        "plan_fact": spark.read.parquet(layout.plan_fact_daily).where(F.col("scope") == SCOPE_ALL).select(
            "month", F.col("plan_trips").alias("planned"), F.col("fact_trips").alias("fact")),
        "finance": spark.read.parquet(layout.finance).select(
            "month", F.col("plan_trips").alias("planned"), F.col("fact_trips").alias("fact")),
        "completion": summaries.where("is_total").select("month", F.col("plan").alias("planned"), "fact"),
    }
    sinks.replace_table(reconciliation.disagreements(coverage, published), layout.disagreements)
    named = [f"{row['report']} {row['month']:%Y-%m}" for row in
             spark.read.parquet(layout.disagreements).orderBy("month", "report").collect()]
    if named:
        warnings.warn(f"published totals differ from the trips: {', '.join(named)}", stacklevel=2)
    return coverage


def _unclassified(facts: DataFrame) -> DataFrame:
    """Incidents that no responsibility rule fits, with the conditions that each one met."""
    return facts.where(F.col("grp") == UNKNOWN_GROUP).select(
        "register", "id", "event_date", "department", "reason", *incidents.rule_flags(F.col("department")))


def _damage_rows(facts: DataFrame, daily_rows: DataFrame, fleet_units: DataFrame, days: Column | None = None) -> DataFrame:
    """Responsibility matrix overall and per site for ``days``, by default all months with incidents or trips.

    ``daily_rows`` is the published daily plan/fact table, whose penalties the damage is measured against.
    """
    overall = F.col("scope") == SCOPE_ALL
    daily = daily_rows.where(overall).select("trip_date", "max_damage")
    daily_by_site = daily_rows.where(~overall).select(F.col("scope").alias("site"), "trip_date", "max_damage")
    by_site = reuse(damage.damage_by_site_group(facts))
    days = damage.report_days((by_site, "event_date"), (daily, "trip_date")) if days is None else days
    return damage.damage_report_rows(
        damage.damage_matrix(damage.day_spine(facts.sparkSession, days), damage.damage_all_sites(by_site), daily),
        damage.damage_matrix_by_site(damage.site_spine(fleet_units, days), by_site, daily_by_site))


def publish_damage(spark: SparkSession, source_root: str, layout: Layout) -> DataFrame:
    """Responsibility matrix of all months, returned as it was published by month and scope.

    Needs the published daily plan/fact table. Unclassified incidents are stored by month beside it.
    """
    t = TransitTables(spark, source_root)
    facts = reuse(incidents.incident_facts(
        t.forecast_incidents, t.confirmed_incidents, t.forecast_prices, t.confirmed_prices, t.event_rules, t.fleet_units))
    month = F.trunc("event_date", "month")
    sinks.write_partitions(_unclassified(facts).withColumn("month", month), layout.unclassified, ["month"])
    rows = _damage_rows(facts, spark.read.parquet(layout.plan_fact_daily), t.fleet_units)
    sinks.write_partitions(rows.withColumn("month", month), layout.damage_matrix, ["month", "scope"])
    return spark.read.schema(rows.schema).parquet(layout.damage_matrix).select(*rows.columns)


def damage_report_job(spark: SparkSession, source_root: str, layout: Layout, month: str) -> DataFrame:
    """Publish the month's responsibility matrix overall and per site, with unclassified incidents aside.

    Both registers are read for the month only (the date range reaches the scan),
    the penalty denominators come from the published daily plan/fact table.
    """
    first, last = month_bounds(month)
    t = TransitTables(spark, source_root)
    in_month = F.col("event_date").between(F.lit(first), F.lit(last))
    facts = reuse(incidents.incident_facts(
        t.forecast_incidents.where(in_month), t.confirmed_incidents.where(in_month),
        t.forecast_prices, t.confirmed_prices, t.event_rules, t.fleet_units))
    sinks.replace_month(_unclassified(facts).withColumn("month", F.lit(first)), layout.unclassified, first)
    daily_rows = spark.read.parquet(layout.plan_fact_daily).where(F.col("month") == F.lit(first))
    rows = _damage_rows(facts, daily_rows, t.fleet_units, damage.calendar_days(F.lit(first), F.lit(last)))
    rows = rows.withColumn("month", F.lit(first))
    sinks.replace_month_blocks(rows, layout.damage_matrix, first, "scope")
    return rows


def monthly_reporting_run(spark: SparkSession, source_root: str, output_root: str, month: str,
                          stored_trips: bool = False) -> None:
    """Run the plan/fact, completion and damage reports for one month, in that order.

    With ``stored_trips`` the current trips come from the stored table under the
    output root (kept by the consolidation job or the upsert stream) rather than
    from consolidating every raw export again.
    """
    layout = Layout(output_root)
    plan_fact_report_job(spark, source_root, layout, month, stored_trips)
    completion_report_job(spark, layout, month)
    damage_report_job(spark, source_root, layout, month)
