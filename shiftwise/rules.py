"""Business constants shared by every operator.

They live in one frozen object so a caller can change a policy (the weekly
cap, the default lunch, the standard rates) in one place and pass it on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Standard hourly base rate of each recognised position.
STANDARD_RATES = {"general labor": Decimal("16.00"), "forklift driver": Decimal("18.00")}

# Fixed, undated markups stamped on hand-entered rates, by agency alias.
STATIC_MARKUPS = {
    "JJ": Decimal("0.25"),
    "JJ Staffing": Decimal("0.25"),
    "Stride": Decimal("0.30"),
    "Stride Staffing": Decimal("0.30"),
}

# Reports take an explicit reference date instead of the wall clock.
DEFAULT_AS_OF = dt.date(2025, 12, 31)


@dataclass(frozen=True)
class Rules:
    weekly_cap_minutes: int = 40 * 60
    warning_minutes: int = 35 * 60
    default_lunch: int = 30
    max_lunch: int = 120
    min_shift_minutes: int = 30
    fallback_rate: Decimal = Decimal("16.00")
    default_position: str = "general labor"
    rate_tolerance: Decimal = Decimal("0.01")
    markup_tolerance: Decimal = Decimal("0.001")
    rounding_minutes: int = 15
    standard_rates: dict = field(default_factory=lambda: dict(STANDARD_RATES))
    static_markups: dict = field(default_factory=lambda: dict(STATIC_MARKUPS))

    def __hash__(self) -> int:  # dict fields are fixed after construction
        return hash((self.weekly_cap_minutes, self.default_lunch, self.default_position))


DEFAULT_RULES = Rules()
