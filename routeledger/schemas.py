"""Declared schemas of the stored input tables.

Every read compares a table's columns with these, so a table whose columns drift
is refused instead of producing wrong totals later.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_RECORDS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("trip_date", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("planned_start", T.StringType()),
    T.StructField("duty", T.StringType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

ROUTE_DISTANCES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("effective_date", T.StringType()),
    T.StructField("km_outbound", T.DecimalType(8, 3)),
    T.StructField("km_inbound", T.DecimalType(8, 3)),
])

ROUTE_CAPACITIES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

DUTY_ROSTER = T.StructType([
    T.StructField("roster_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("roster_date", T.DateType()),
    T.StructField("duties", T.ArrayType(T.StringType())),
    T.StructField("unit_label", T.StringType()),
    T.StructField("site", T.StringType()),
])

FLEET_UNITS = T.StructType([
    T.StructField("unit_label", T.StringType()),
    T.StructField("site", T.StringType()),
])

EVENT_RULES = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("penalty_free", T.BooleanType()),
])

INCIDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("route", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("damage", T.DecimalType(18, 4)),
    T.StructField("unit_label", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PRICES = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("trip_price", T.DecimalType(18, 2)),
])

VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("built_year", T.IntegerType()),
    T.StructField("last_overhaul", T.DateType()),
])

VEHICLE_DUTIES = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("duty", T.IntegerType()),
    T.StructField("vehicle_id", T.LongType()),
])

# The rate sheet has one DECIMAL(8,4) column per tariff period, so its width
# varies; only the key column is fixed and the period columns are validated by name.
RATE_KEY = "route"
RATE_COLUMN_PATTERN = r"^rate_([0-9]{8})_([0-9]{8})$"

FIXED_SCHEMAS: dict[str, T.StructType] = {
    "trip_records": TRIP_RECORDS,
    "route_distances": ROUTE_DISTANCES,
    "route_capacities": ROUTE_CAPACITIES,
    "duty_roster": DUTY_ROSTER,
    "fleet_units": FLEET_UNITS,
    "event_rules": EVENT_RULES,
    "forecast_incidents": INCIDENTS,
    "confirmed_incidents": INCIDENTS,
    "forecast_prices": PRICES,
    "confirmed_prices": PRICES,
    "vehicles": VEHICLES,
    "vehicle_duties": VEHICLE_DUTIES,
}
