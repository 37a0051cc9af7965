"""Streaming damage: keep daily damage per register, site and group current as incidents are recorded.

Incidents stream in by recording time and may arrive weeks after their day, so
no watermark drops them: the running aggregate is keyed by calendar day, site and
group, which the calendar bounds, and a late incident updates its own day.

Each incident meets its price rows folded to one row (row count, priced rows and
price sum), which turns the damage imputation into per-incident arithmetic that
equals the sum over its price rows. The streaming aggregate then needs no
distinct count: one row is one incident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeledger import schemas
from routeledger.operators import incidents as inc
from routeledger.operators.damage import recorded_in_time
from routeledger.operators.joins import bounded_broadcast, input_sizes
from routeledger.rules import DEFAULT_RULES, ReportRules
from routeledger.streaming.state import materialise, merge_updates


INCIDENT_FILES = T.StructType([*schemas.INCIDENTS.fields, T.StructField("register", T.StringType())])


def stream_incidents(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream newly arrived incident files (Parquet) of both registers.

    Files lie under ``register=forecast`` and ``register=confirmed`` folders, so one
    source carries both registers and the register comes from the folder name.
    """
    reader = spark.readStream.schema(INCIDENT_FILES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def folded_prices(prices: DataFrame) -> DataFrame:
    """Per register and incident: price rows, priced rows and the sum of prices."""
    return prices.groupBy("register", "incident_id").agg(
        F.count(F.lit(1)).alias("price_rows"), F.count("trip_price").alias("priced_rows"),
        F.sum("trip_price").alias("price_sum"))


def incident_damage_total(rules: ReportRules = DEFAULT_RULES) -> Column:
    """Sum over an incident's price rows of its (imputed) damage, computed from the folded prices.

    Imputed rows cost the price (penalty-free events) or price * (1 + surcharge) +
    fine; a null price adds nothing. Other incidents add their damage once per price row.
    """
    price_sum = F.col("price_sum").cast("decimal(28,4)")
    factor = F.lit(1) + F.lit(rules.lost_revenue_surcharge).cast("decimal(4,3)")
    imputed = F.when(F.coalesce(F.col("penalty_free"), F.lit(False)), price_sum).otherwise(
        price_sum * factor + F.col("priced_rows").cast("decimal(20,0)") * F.lit(rules.lost_trip_fine))
    kept = F.col("damage") * F.col("price_rows").cast("decimal(20,0)")
    return (F.when(F.col("department").isNull() & (F.col("damage") == 0), imputed)
            .otherwise(kept)).cast("decimal(30,4)")


def priced_incident_rows(stream: DataFrame, prices: DataFrame, event_rules: DataFrame,
                         fleet_units: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """One row per counted, priced incident with its damage total, group and site (stream-static joins).

    Prices are folded once, when the stream starts.
    """
    sizes = input_sizes({"prices": (prices, None), "event_rules": (event_rules, None),
                         "fleet_units": (fleet_units, None)})
    folded = bounded_broadcast(materialise(folded_prices(prices)), sizes["prices"])
    ev = bounded_broadcast(event_rules.select(F.col("event").alias("rule_event"),
                                              F.col("department").alias("rule_department"), "penalty_free"),
                           sizes["event_rules"])
    units = bounded_broadcast(fleet_units.select(F.col("unit_label").alias("fu_label"), "site"),
                              sizes["fleet_units"])
    s = stream.alias("s")
    priced = s.join(folded.alias("p"), (F.col("s.register") == F.col("p.register"))
                    & (F.col("s.id") == F.col("p.incident_id")), "inner").select("s.*", "price_rows",
                                                                                   "priced_rows", "price_sum")
    with_rule = priced.join(ev, priced["event"] == ev["rule_event"], "left")
    rows = with_rule.select(
        "register", "id", "event_date", "created_at", "reason",
        incident_damage_total(rules).alias("damage_total"),
        F.coalesce(F.col("department"), F.col("rule_department")).alias("department_filled"),
        "unit_label")
    rows = rows.withColumn("grp", inc.responsibility_group(F.col("department_filled"), F.col("reason")))
    return rows.join(units, rows["unit_label"] == units["fu_label"], "left").drop("fu_label")


def counted_selection(stream: DataFrame, registers: tuple[str, ...] = (inc.FORECAST, inc.CONFIRMED),
                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Incidents of the given registers that count toward damage, by each register's own rule."""
    register = F.col("register")
    keep = ((register == inc.FORECAST) & inc.forecast_kept(rules)) | ((register == inc.CONFIRMED)
                                                                      & inc.confirmed_kept(rules))
    return stream.where(register.isin(*registers) & keep)


DAILY_DAMAGE_KEYS = ["register", "site", "event_date", "grp"]


def start_damage_daily(spark: SparkSession, incident_stream: DataFrame, prices: DataFrame,
                       event_rules: DataFrame, fleet_units: DataFrame, table_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain daily damage and incidents per register, site, day and group in ``table_path``."""
    rows = priced_incident_rows(counted_selection(incident_stream), prices, event_rules, fleet_units)
    agg = (rows.where(F.col("site").isNotNull()).groupBy(*DAILY_DAMAGE_KEYS)
           .agg(F.coalesce(F.sum("damage_total"), F.lit(0)).cast("decimal(30,4)").alias("damage_sum"),
                F.count(F.lit(1)).alias("incidents")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_updates(batch, table_path, DAILY_DAMAGE_KEYS, ["register", "event_date"])

    writer = (agg.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_lateness_cutoff(spark: SparkSession, incident_stream: DataFrame, prices: DataFrame,
                          event_rules: DataFrame, fleet_units: DataFrame, table_path: str, checkpoint: str,
                          close_after_days: int = 3, available_now: bool = True) -> StreamingQuery:
    """Maintain daily forecast incidents and damage that count only if recorded before the day closes."""
    rows = priced_incident_rows(counted_selection(incident_stream, (inc.FORECAST,)), prices, event_rules,
                                fleet_units)
    in_time = recorded_in_time(F.col("created_at"), F.col("event_date"), close_after_days)
    agg = rows.groupBy("event_date").agg(
        F.count_if(in_time).alias("incidents"),
        F.coalesce(F.sum(F.when(in_time, F.col("damage_total"))), F.lit(0)).cast("decimal(30,4)").alias("damage_sum"),
        F.count_if(~in_time).alias("dropped"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_updates(batch, table_path, ["event_date"], ["event_date"])

    writer = (agg.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lateness_cutoff(spark: SparkSession, path: str) -> DataFrame:
    """The stored cutoff table: days with at least one incident recorded in time."""
    return (spark.read.parquet(path).where(F.col("incidents") > 0)
            .select("event_date", "incidents", "damage_sum", "dropped"))
