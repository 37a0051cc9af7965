"""Published reports against their trips, and the history of published figures."""

from __future__ import annotations

import datetime as dt

import pytest

from routeledger.operators import revisions
from routeledger.plans import queries
from tests.oracle import compare

MARCH = dt.date(2025, 3, 1)


def test_revisions_equal_every_days_report_computed_anew(spark, small_root):
    found = queries.plan_fact_revisions(spark, small_root)
    assert compare(found, small_root, revisions.PLAN_FACT_REVISIONS_SQL) == ([], [])


def test_last_revision_holds_the_present_figures(spark, odd_root):
    figures = ["trip_date", *revisions.FIGURES]
    final = queries.plan_fact_revisions(spark, odd_root).where("is_final and plan_trips + fact_trips > 0").select(figures)
    now = queries.plan_fact_daily(spark, odd_root).where("plan_trips + fact_trips > 0").select(figures)
    assert sorted(final.collect()) == sorted(now.collect())
