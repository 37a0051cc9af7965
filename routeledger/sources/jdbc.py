"""The operator's incident database: registers, their prices and the duty roster over JDBC.

Filters are written as plain column predicates (a half-open date range for a
month) so that Spark pushes them into the database query; large registers are
read in parallel slices of the incident id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict[str, str]) -> tuple[int, int]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(spark: SparkSession, url: str, table: str, props: dict[str, str],
               split_column: str | None = None, partitions: int = 1) -> DataFrame:
    """Read one database table, split into ``partitions`` id ranges when a split column is given."""
    if split_column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = _bounds(spark, url, table, split_column, props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)


def read_incident_registers(spark: SparkSession, url: str, props: dict[str, str],
                            month: tuple[dt.date, dt.date] | None = None, partitions: int = 8,
                            tables: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Both incident registers and their price tables, plus the duty roster.

    ``month`` bounds the registers to ``first <= event_date < last + 1 day``; the
    predicate reaches the database. Names of the database tables default to the
    register names used in this package.
    """
    names = {"forecast_incidents": "forecast_incidents", "confirmed_incidents": "confirmed_incidents",
             "forecast_prices": "forecast_prices", "confirmed_prices": "confirmed_prices",
             "duty_roster": "duty_roster", **(tables or {})}
    out = {}
    for key in ("forecast_incidents", "confirmed_incidents"):
        df = read_table(spark, url, names[key], props, "id", partitions)
        if month is not None:
            first, last = month
            df = df.where((F.col("event_date") >= F.lit(first))
                          & (F.col("event_date") < F.lit(last + dt.timedelta(days=1))))
        out[key] = df
    for key in ("forecast_prices", "confirmed_prices"):
        out[key] = read_table(spark, url, names[key], props, "incident_id", partitions)
    out["duty_roster"] = read_table(spark, url, names["duty_roster"], props, "roster_id", partitions)
    return out

