"""Parameters shared by the models, reports and checks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Business constants.

    The defaults describe the 2023 analysis of the order logs: a half-open
    calendar-year period, a five-minute rapid-repeat gap, a 30-day return
    window, Q1 against Q4, and the report thresholds and limits.
    """

    period_start: dt.date = dt.date(2023, 1, 1)
    period_end: dt.date = dt.date(2024, 1, 1)
    repeat_gap_seconds: int = 300
    return_window_days: int = 30
    early_quarter: int = 1
    late_quarter: int = 4
    min_pair_purchases: int = 20
    min_promo_customers: int = 5
    growth_driver_limit: int = 200
    top_limit: int = 100
    reconciliation_tolerance: Decimal = Decimal("0.0001")

    @property
    def return_cutoff(self) -> dt.date:
        """Last first-purchase date whose whole return window lies in the period."""
        return self.period_end - dt.timedelta(days=1 + self.return_window_days)
