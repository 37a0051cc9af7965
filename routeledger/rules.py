"""Business rules of the transit reports, kept as data.

The values below are the operator's own conventions. They are grouped here so
that a report run can be re-parameterised without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Route left out of the trip-based reports.
TRIP_EXCLUDED_ROUTES: tuple[str, ...] = ("557",)

# Routes whose forecast incidents do not count toward damage.
INCIDENT_EXCLUDED_ROUTES: tuple[str, ...] = ("557", "531", "462", "665", "670")

# Direction labels that mean an outbound trip (measured from the start point).
OUTBOUND_DIRECTIONS: tuple[str, ...] = ("от НП", "Прямое", "НП")

# Every direction label a well-formed export may carry.
VALID_DIRECTIONS: tuple[str, ...] = ("от НП", "Прямое", "НП", "от КП", "Обратное", "КП")

# Marker of an excused rolling-stock delay inside a failure reason ("р/с",
# Cyrillic letters, any case). Java regex needs (?iu) for Cyrillic case folding.
EXCUSED_REASON_PATTERN = "(?iu)р/с"

# Fine per lost trip and surcharge on lost revenue in the worst-case penalty.
LOST_TRIP_FINE = 1000
LOST_REVENUE_SURCHARGE = "0.01"

# Forecast status that withdraws an incident, and the confirmed status that
# withdraws a violation.
FORECAST_REJECTED_STATUS = "Нет"
CONFIRMED_WITHDRAWN_STATUS = "Нарушение снято"

# Responsibility groups, in report column order: slug and department label.
GROUPS: tuple[str, ...] = ("no_driver", "repair", "operations", "other", "oedo")
UNKNOWN_GROUP = "unknown"

# Department names used by the ordered responsibility rules.
DEPT_REPAIR = "Ремзона"
DEPT_OEDO = "ОЭДО"
DEPT_EXPLOITATION = "Эксплуатация"
DEPT_OPERATIONS = "ОЭ"
# A fleet unit named as the department: "Колонна № <digits>".
DEPT_UNIT_PATTERN = "^Колонна № [0-9]+$"
OTHER_DEPARTMENTS: tuple[str, ...] = ("ОБД", "Топливо", "Другое", "ОБД/Топливо/Другое", "ЦДС")
# Reason texts that veto rules 3 and 4.
REASON_PLANNED_CANCELLATION = "Запланированный срыв"
REASON_NO_DRIVER = "Отсутствие водителя"

# Label of the overall block in reports published per site.
SCOPE_ALL = "all"


@dataclass(frozen=True)
class ReportRules:
    """One bundle of the rules above, passed to the operators that use them."""

    trip_excluded_routes: tuple[str, ...] = TRIP_EXCLUDED_ROUTES
    incident_excluded_routes: tuple[str, ...] = INCIDENT_EXCLUDED_ROUTES
    outbound_directions: tuple[str, ...] = OUTBOUND_DIRECTIONS
    valid_directions: tuple[str, ...] = VALID_DIRECTIONS
    excused_reason_pattern: str = EXCUSED_REASON_PATTERN
    lost_trip_fine: int = LOST_TRIP_FINE
    lost_revenue_surcharge: str = LOST_REVENUE_SURCHARGE
    forecast_rejected_status: str = FORECAST_REJECTED_STATUS
    confirmed_withdrawn_status: str = CONFIRMED_WITHDRAWN_STATUS
    other_departments: tuple[str, ...] = field(default=OTHER_DEPARTMENTS)


DEFAULT_RULES = ReportRules()
