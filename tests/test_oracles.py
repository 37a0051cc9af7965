"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from routeledger.oracles import ORACLE_SQL
from routeledger.plans import queries
from tests.oracle import compare


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("dataset", ["small_root", "odd_root"])
def test_query_matches_oracle(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    df = getattr(queries, name)(spark, root)
    only_spark, only_oracle = compare(df, root, ORACLE_SQL[name])
    assert not only_spark and not only_oracle, (
        f"{name}: {len(only_spark)} rows only in Spark, e.g. {only_spark[:3]}; "
        f"{len(only_oracle)} rows only in DuckDB, e.g. {only_oracle[:3]}")
