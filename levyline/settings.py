"""Job settings: the business parameters a filing run depends on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Transaction statuses that count as a completed sale, compared upper-cased
# after trimming.
PAID_STATUSES = ("PAID", "APPROVED", "SUCCESSFUL CHARGE")


@dataclass(frozen=True)
class TaxSettings:
    """Parameters of a tax run.

    ``time_zone`` is the business zone used to date vendor sales recorded in
    UTC. ``state_rate`` is the fixed state share removed for local-only goods
    in the flat-rate mode, which prices every line at ``flat_as_of``.
    """

    time_zone: str = "America/Denver"
    paid_statuses: tuple[str, ...] = PAID_STATUSES
    filing_frequency: str = "Quarterly"
    state_rate: Decimal = Decimal("0.029")
    flat_as_of: dt.date = dt.date(2025, 12, 31)
    parity_tolerance: Decimal = Decimal("0.02")
    coverage_threshold: float = 0.99
    close_lag_days: int = 30
    # Largest number of rows a policy table (rules, exemptions) may have to
    # be shipped whole to every task.
    broadcast_row_limit: int = 100_000


DEFAULT = TaxSettings()
