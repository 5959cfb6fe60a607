"""Business thresholds of the close, in one place.

Defaults are the values of the commission-close runbook.  Operators take a
``Policy`` so a team can tighten a rule without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Split percentages must total this value per deal...
    split_target: Decimal = Decimal("100")
    # ...within this many percentage points.
    split_tolerance: Decimal = Decimal("0.01")
    # Usage and billing may arrive this many hours after their day ended.
    max_lag_hours: int = 48
    # Late usage may be at most this share (percent) of period earnings.
    missing_usage_pct: Decimal = Decimal("1.0")
    # An issue is material from this absolute impact on.
    material_amount: Decimal = Decimal("10000")
    # ...or above this share (percent) of the period payout.
    material_pct: Decimal = Decimal("2")
    # A retro HR change is immaterial up to this amount...
    retro_amount: Decimal = Decimal("500")
    # ...and up to this share (percent) of the rep's payout.
    retro_pct: Decimal = Decimal("0.5")
    # A documented variance may proceed up to this share (percent) of payout.
    documented_variance_pct: Decimal = Decimal("0.05")
    # Product lines may differ from the deal amount by this much.
    line_tolerance: Decimal = Decimal("0.01")
    # FX rounding differences up to this amount per deal are acceptable.
    fx_tolerance: Decimal = Decimal("0.01")
    # Deals drawn per period for the audit sample.
    audit_sample_size: int = 25
    # Largest dimension (rows) that may be broadcast to every executor.
    max_broadcast_rows: int = 2_000_000


DEFAULT_POLICY = Policy()
