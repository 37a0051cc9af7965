"""Column expressions shared by the operators (pure ``Column -> Column`` helpers)."""

from routeledger.functions.dates import month_start, parse_service_date, utc_date
from routeledger.functions.ratios import completion_percent, share_of
from routeledger.functions.text import (
    digits_key,
    normalise_reason,
    route_key_upper,
    unit_from_label,
)

__all__ = [
    "completion_percent",
    "digits_key",
    "month_start",
    "normalise_reason",
    "parse_service_date",
    "route_key_upper",
    "share_of",
    "unit_from_label",
    "utc_date",
]
