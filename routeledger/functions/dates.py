"""Date helpers: service-date parsing, month keys and time-zone-free UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year with a 1-2 digit day and month and a 4-digit year, nothing else.
SERVICE_DATE_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_service_date(text: Column | str) -> Column:
    """Parse ``d.m.yyyy`` / ``dd.mm.yyyy`` text into a date; anything else gives null.

    The shape test rejects ISO dates, padding and trailing text; ``try_to_date``
    rejects impossible calendar days such as 31.02.2025 without raising under ANSI.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(SERVICE_DATE_SHAPE), F.try_to_date(c, "d.M.yyyy"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date (null stays null)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_midnight_seconds(day: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_date(c).cast("long") * F.lit(86400)


# Month names as printed on the reports (nominative, capitalised), January first.
MONTH_NAMES_RU = ("Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
                  "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь")


def day_label(day: Column | str) -> Column:
    """``dd.mm`` label of a date, as used for report columns."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "dd.MM")


def previous_day(day: Column | str) -> Column:
    """The day before a date (the operating day of an export that arrives on ``day``)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_sub(c, 1)


def month_name(day: Column | str) -> Column:
    """Capitalised Russian name of a date's month (``date_format`` would give English)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_RU]), F.month(c))
