"""Ratio helpers that keep ANSI mode happy and round the way the reports do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals: scale by 100, round half to even, unscale.

    ``rint`` is used rather than ``bround`` because it works on the scaled double
    (1.015 gives 1.01), matching NumPy-style rounding of report percents.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def completion_percent(fact: Column, plan: Column, hundred_first: bool = False) -> Column:
    """Completion percent rounded to 2 decimals; null when the plan is not positive.

    ``hundred_first`` computes ``100 * fact / plan`` instead of ``fact / plan * 100``;
    the two orders differ in the last bit of some doubles, so each report keeps its own.
    """
    f = fact.cast("double")
    p = plan.cast("double")
    raw = F.try_divide(F.lit(100.0) * f, p) if hundred_first else F.try_divide(f, p) * F.lit(100.0)
    return F.when(plan > 0, round_half_even_2(raw))


def share_of(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when the whole is zero or null."""
    return F.when(whole != 0, F.try_divide(part.cast("double"), whole.cast("double")))
