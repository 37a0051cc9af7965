"""Whether the monthly reports agree with the trips, and which trips make their totals differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.operators import completion, enrich, plan_fact

#: What a trip needs, besides its month, to be counted by each report.
REQUIRED = {"plan_fact": plan_fact.GROUP_KEYS, "finance": plan_fact.FINANCE_KEYS, "completion": completion.BASE_KEYS}


def report_coverage(prepared: DataFrame) -> DataFrame:
    """Per month and combination of reports that count them: prepared rows, planned and delivered trips."""
    flags = [reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]).alias(f"in_{report}")
             for report, columns in REQUIRED.items()]
    return prepared.groupBy("month", *flags).agg(
        F.count(F.lit(1)).alias("rows"), F.count("planned_start").alias("planned"),
        F.count_if(F.col("reason").isNull()).alias("fact"))


def disagreements(coverage: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Months and reports whose published totals are not those of the trips they count, with both totals.

    ``published`` maps a report to its rows (month, planned, fact). The finance report plans every row. A month that is
    missing on one side counts as 0 there.
    """
    sides = []
    for report, rows in published.items():
        planned = "rows" if report == "finance" else "planned"
        trips = coverage.where(f"in_{report}").select(
            "month", F.col(planned).alias("trips_planned"), F.col("fact").alias("trips_fact"),
            F.lit(0).alias("report_planned"), F.lit(0).alias("report_fact"))
        stated = rows.select("month", F.lit(0).alias("trips_planned"), F.lit(0).alias("trips_fact"),
                             F.col("planned").alias("report_planned"), F.col("fact").alias("report_fact"))
        sides.append(trips.unionByName(stated).withColumn("report", F.lit(report)))
    totals = reduce(DataFrame.unionByName, sides).groupBy("month", "report").agg(
        *[F.coalesce(F.sum(f"{side}_{measure}"), F.lit(0)).alias(f"{side}_{measure}")
          for measure in ("planned", "fact") for side in ("trips", "report")])
    return totals.where("trips_planned <> report_planned or trips_fact <> report_fact")


REPORT_RECONCILIATION_SQL = enrich.PREPARED_TRIPS_SQL_CTE + """
SELECT month, distance_km * rate * capacity IS NOT NULL AND direction IS NOT NULL AS in_plan_fact,
       direction IS NOT NULL AND distance_km IS NOT NULL AS in_finance,
       fleet_unit IS NOT NULL AND site IS NOT NULL AS in_completion,
       count(*) AS rows, count(planned_start) AS planned, count(*) FILTER (WHERE reason IS NULL) AS fact
FROM prepared GROUP BY ALL
"""
