"""Report parameters shared by the sales reports."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from enum import Enum


class Mode(str, Enum):
    """Exclusion mode of the sales reports.

    FILTERED drops bills of blocked customers (and bills without a customer
    name) and bills carrying a blocked comment; UNFILTERED keeps every bill.
    """

    FILTERED = "Filtered"
    UNFILTERED = "Unfiltered"


# Customer names whose bills are not real sales (staff, owner and
# compensation orders); excluded in Filtered mode.
BLOCKED_NAMES = (
    "Owner Family Order",
    "Marketing Sample 100%",
    "Return & Cancel (after prep)",
    "Return & Cancel (before prep)",
    "Police Discount 100%",
    "Manager Meal 100%",
)

# Bill comments that mark a bill as not a real sale; excluded in Filtered mode.
BLOCKED_COMMENTS = (
    "Owner Family Order",
    "Return & Cancel (after prep)",
    "Marketing order in day",
    "Mistake",
    "Order changed then returned",
    "100% discount owner",
)

# Branches shown by default in the sales reports.
DEFAULT_SHOPS = (2, 3, 4, 6, 8, 10, 14)

# external_ref_type value that marks a sale placed through the QR ordering app.
QR_MARKER = "QR Order"

# Customer names that are order channels rather than people.
CHANNEL_LABELS = (
    "Dine In",
    "Takeaway",
    "Home Delivery",
    "App Paid Order",
    "App Cash Order",
    "Card Counter",
    "Staff Card",
    "Call Center",
)


def as_date(value) -> _dt.date:
    """A date from a date, a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportParams:
    """Window, branch selection and exclusion lists of a sales report.

    The window is inclusive on both ends with the dates read as midnight, so
    sales later on the end day fall outside it (a datetime compared with a
    date reads the date as midnight).
    """

    start: _dt.date = _dt.date(2026, 1, 1)
    end: _dt.date = _dt.date(2026, 1, 31)
    shop_ids: tuple[int, ...] | None = DEFAULT_SHOPS
    mode: Mode = Mode.FILTERED
    blocked_names: tuple[str, ...] = BLOCKED_NAMES
    blocked_comments: tuple[str, ...] = BLOCKED_COMMENTS
    end_inclusive_day: bool = False

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        object.__setattr__(self, "mode", Mode(self.mode))
        if self.shop_ids is not None:
            object.__setattr__(self, "shop_ids", tuple(int(s) for s in self.shop_ids))
        if self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)

    @property
    def filtered(self) -> bool:
        return self.mode == Mode.FILTERED


def params_from(base: ReportParams | None = None, **overrides) -> ReportParams:
    """ReportParams from a base (default ReportParams()) and keyword overrides."""
    base = base or ReportParams()
    return base.with_(**overrides) if overrides else base


# Window defaults used by the admin overview reports.
OVERVIEW_WINDOW = (_dt.date(2025, 12, 1), _dt.date(2025, 12, 18))
