"""Text helpers for route keys, duty numbers, unit labels and reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key_upper(route: Column | str) -> Column:
    """Upper-case a route code by Unicode rules (``1к`` becomes ``1К``)."""
    return F.upper(_col(route))


def digits_key(text: Column | str) -> Column:
    """Canonical text of a digits-only number (leading zeros dropped), else null.

    ``07`` and ``7`` share the key ``7``; ``7.0``, ``б/н`` and ``12а`` give null. Working on
    text keeps arbitrarily long numbers exact.
    """
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, "^0+(?=[0-9])", ""))


def unit_from_label(label: Column | str) -> Column:
    """Last whitespace-separated token of a unit label: ``Колонна № 7`` gives ``7``.

    ``(?U)`` makes ``\\s`` match Unicode white space, so a no-break space separates too.
    """
    token = F.regexp_extract(_col(label), r"(?U)(\S+)\s*$", 1)
    return F.when(token != "", token)


def normalise_reason(reason: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case by Unicode rules."""
    collapsed = F.regexp_replace(_col(reason), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
