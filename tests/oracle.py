"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("trip_records", "route_distances", "route_capacities", "route_rates", "duty_roster", "fleet_units",
          "event_rules", "forecast_incidents", "confirmed_incidents", "forecast_prices", "confirmed_prices",
          "vehicle_duties")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bool, int, float, str, dt.date)):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, root: str, sql: str) -> tuple[list, list]:
    """Return the rows of both sides that have no equal partner in the other (empty lists when equal)."""
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    right = [tuple(_norm(r[i]) for i in idx) for r in data]
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    only_left, only_right = [], []
    j = 0
    unmatched_right = list(right)
    for row in left:
        for k, cand in enumerate(unmatched_right):
            if rows_equal(row, cand):
                unmatched_right.pop(k)
                break
        else:
            only_left.append(row)
        j += 1
    only_right = unmatched_right
    return only_left, only_right
