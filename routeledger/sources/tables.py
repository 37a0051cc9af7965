"""Reading the stored input tables with their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routeledger import schemas


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; a table that lacks a declared column, or has it in another type, is refused."""
    stored = spark.read.parquet(table_path(root, name))
    if name in schemas.FIXED_SCHEMAS:
        return check_columns(stored, schemas.FIXED_SCHEMAS[name], name)
    if name == "route_rates":
        return check_rate_sheet(stored)
    return stored


def check_columns(stored: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """The declared columns of a table, in their order; other columns are left out.

    A missing column or a type other than the declared one raises an error that names them, since a renamed column
    would otherwise read as null.
    """
    found = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    wrong = [f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in declared.fields if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"columns of {name}: {'; '.join(wrong)}")
    return stored.select(*declared.fieldNames())


def check_rate_sheet(rates: DataFrame) -> DataFrame:
    """Validate the wide rate sheet: a text route key and only ``rate_yyyymmdd_yyyymmdd`` decimals."""
    fields = {f.name: f.dataType for f in rates.schema.fields}
    if not isinstance(fields.get(schemas.RATE_KEY), T.StringType):
        raise ValueError("rate sheet needs a text 'route' column")
    for name, dtype in fields.items():
        if name == schemas.RATE_KEY:
            continue
        if not re.match(schemas.RATE_COLUMN_PATTERN, name):
            raise ValueError(f"unexpected rate sheet column {name!r}")
        if not isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
            raise ValueError(f"rate column {name!r} is not numeric")
    return rates


@dataclass
class TransitTables:
    """Lazy handles on every input table of one dataset root."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
