"""Sinks: month-partitioned tables that a rerun replaces partition by partition, and CSV reports."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A folder that nothing else uses, below the checkpoint folder that all executors share.

    A session without one gets a temporary folder when it runs in one local process; a cluster must name one.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("name an output folder, or set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="reports-")
        spark.sparkContext.setCheckpointDir(shared)
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...]) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every other month (or scope) of the table as
    it was, so rerunning one month never touches the rest.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def in_months(months: list[dt.date | None]) -> Column:
    """Whether a row's ``month`` is one of ``months``, in a form that lets Spark skip the other partitions."""
    dated = F.col("month").isin([month for month in months if month is not None])
    return dated | F.col("month").isNull() if None in months else dated


def replace_months(df: DataFrame, path: str, months: list[dt.date | None],
                   arranged: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace all of ``months`` in a table partitioned by ``month`` with the rows of ``df``, stored as ``arranged``.

    A month without rows becomes an empty partition, so nothing of its old content stays. ``df`` may read from
    ``path``, as partitions are only exchanged once all rows are written.
    """
    present = {row["month"] for row in df.select("month").distinct().collect()}
    write_partitions(arranged(df), path, ["month"])
    for month in set(months) - present:
        name = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
        df.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={name}")


def replace_month(df: DataFrame, path: str, month: dt.date) -> None:
    """Replace one month of a table partitioned by ``month``, also when ``df`` has no rows for it any more."""
    df.drop("month").write.mode("overwrite").parquet(f"{path}/month={month.isoformat()}")


def replace_month_blocks(df: DataFrame, path: str, month: dt.date, block: str) -> None:
    """Replace one month of a table partitioned by month and ``block``, with every block that it had."""
    (df.drop("month").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(block).parquet(f"{path}/month={month.isoformat()}"))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table (used for side outputs such as quarantined rows)."""
    df.write.mode("overwrite").parquet(path)


def replace_csv_report(df: DataFrame, path: str) -> None:
    """Clear a report folder and rewrite it as CSV with a header row.

    Reports are small (one row per unit and route), but the write still runs in
    parallel; readers take the folder as one table.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def write_csv_partitions(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...]) -> None:
    """Write ``df`` as CSV folders with a header row, one per partition, replacing only the partitions it holds."""
    (df.repartition(*partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy(*partition_cols).csv(path))
