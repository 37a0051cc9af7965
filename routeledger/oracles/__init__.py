"""DuckDB statements of what the queries return, keyed by query name.

Each statement runs over views named like the input tables. They are written in
a different shape from the Spark plans (as-of joins, windows, unions) so that the
two implementations check each other.
"""

from __future__ import annotations

from routeledger.operators import (
    audits, completion, damage, enrich, finance, incidents, liability, matching, plan_fact, projection,
    reconciliation, service, trips, vehicles)

ORACLE_SQL: dict[str, str] = {
    "parse_service_date": trips.PARSE_SERVICE_DATE_SQL,
    "export_violation_rows": trips.EXPORT_VIOLATION_ROWS_SQL,
    "correction_impact": trips.CORRECTION_IMPACT_SQL,
    "trips_clear_reasons": enrich.TRIPS_CLEAR_REASONS_SQL,
    "join_capacity": enrich.JOIN_CAPACITY_SQL,
    "asof_distance": enrich.ASOF_DISTANCE_SQL,
    "assign_roster": enrich.ASSIGN_ROSTER_SQL,
    "latest_distance_version": enrich.LATEST_DISTANCE_VERSION_SQL,
    "distance_validity_intervals": enrich.DISTANCE_VALIDITY_INTERVALS_SQL,
    "unit_from_label": enrich.UNIT_FROM_LABEL_SQL,
    "rate_long_form": enrich.RATE_LONG_FORM_SQL,
    "join_period_rate": enrich.JOIN_PERIOD_RATE_SQL,
    "plan_fact_counts": plan_fact.PLAN_FACT_COUNTS_SQL,
    "plan_fact_valuation": plan_fact.PLAN_FACT_VALUATION_SQL,
    "plan_fact_daily": plan_fact.PLAN_FACT_DAILY_SQL,
    "plan_fact_daily_unserved": plan_fact.PLAN_FACT_DAILY_UNSERVED_SQL,
    "plan_fact_daily_by_site": plan_fact.PLAN_FACT_DAILY_BY_SITE_SQL,
    "plan_fact_daily_by_unit": plan_fact.PLAN_FACT_DAILY_BY_UNIT_SQL,
    "plan_fact_monthly_by_site": plan_fact.PLAN_FACT_MONTHLY_BY_SITE_SQL,
    "route_month_valuation": plan_fact.ROUTE_MONTH_VALUATION_SQL,
    "route_loss_ranking": plan_fact.ROUTE_LOSS_RANKING_SQL,
    "revenue_change_bridge": finance.REVENUE_CHANGE_BRIDGE_SQL,
    "vehicle_service_plan": vehicles.VEHICLE_SERVICE_PLAN_SQL,
    "missing_duty_exports": audits.MISSING_DUTY_EXPORTS_SQL,
    "lost_trip_liability": liability.LOST_TRIP_LIABILITY_SQL,
    "service_gaps": service.SERVICE_GAPS_SQL,
    "incident_confirmation_match": matching.INCIDENT_CONFIRMATION_MATCH_SQL,
    "recent_damage_projection": projection.RECENT_DAMAGE_PROJECTION_SQL,
    "completion_base": completion.COMPLETION_BASE_SQL,
    "completion_route_day": completion.COMPLETION_ROUTE_DAY_SQL,
    "completion_unit_day": completion.COMPLETION_UNIT_DAY_SQL,
    "completion_month_totals": completion.COMPLETION_MONTH_TOTALS_SQL,
    "completion_site_summary": completion.COMPLETION_SITE_SUMMARY_SQL,
    "completion_pivot": completion.COMPLETION_PIVOT_SQL,
    "duty_completion": completion.DUTY_COMPLETION_SQL,
    "route_shortfall_streaks": completion.ROUTE_SHORTFALL_STREAKS_SQL,
    "incidents_forecast": incidents.INCIDENTS_FORECAST_SQL,
    "incidents_confirmed": incidents.INCIDENTS_CONFIRMED_SQL,
    "join_incident_price": incidents.JOIN_INCIDENT_PRICE_SQL,
    "impute_damage": incidents.IMPUTE_DAMAGE_SQL,
    "impute_department": incidents.IMPUTE_DEPARTMENT_SQL,
    "classify_responsibility": incidents.CLASSIFY_RESPONSIBILITY_SQL,
    "unclassified_audit": incidents.UNCLASSIFIED_AUDIT_SQL,
    "join_unit_site": incidents.JOIN_UNIT_SITE_SQL,
    "damage_by_site_group": damage.DAMAGE_BY_SITE_GROUP_SQL,
    "damage_all_sites": damage.DAMAGE_ALL_SITES_SQL,
    "department_damage_monthly": damage.DEPARTMENT_DAMAGE_MONTHLY_SQL,
    "forecast_confirmed_reconciliation": damage.FORECAST_CONFIRMED_RECONCILIATION_SQL,
    "incident_price_anomalies": damage.INCIDENT_PRICE_ANOMALIES_SQL,
    "late_incident_report": damage.LATE_INCIDENT_REPORT_SQL,
    "incident_lateness_cutoff": damage.INCIDENT_LATENESS_CUTOFF_SQL,
    "damage_matrix": damage.DAMAGE_MATRIX_SQL,
    "damage_matrix_by_site": damage.DAMAGE_MATRIX_BY_SITE_SQL,
    "damage_per_lost_trip": damage.DAMAGE_PER_LOST_TRIP_SQL,
    "site_daily_scorecard": damage.SITE_DAILY_SCORECARD_SQL,
    "enrichment_gap_audit": audits.ENRICHMENT_GAP_AUDIT_SQL,
    "roster_coverage": audits.ROSTER_COVERAGE_SQL,
    "route_catalogue_mismatch": audits.ROUTE_CATALOGUE_MISMATCH_SQL,
    "unit_site_conflicts": audits.UNIT_SITE_CONFLICTS_SQL,
    "unit_site_history": audits.UNIT_SITE_HISTORY_SQL,
    "top_failure_reasons": audits.TOP_FAILURE_REASONS_SQL,
}
