"""Reusable column expressions shared by the operators."""

from compclose.functions.money import (
    MONEY,
    PCT,
    amount4,
    cents,
    credit_amount,
    pct4,
)
from compclose.functions.timing import day_end_plus_hours, lag_seconds
from compclose.functions.hashing import row_fingerprint, multiset_hash

__all__ = [
    "MONEY",
    "PCT",
    "amount4",
    "cents",
    "credit_amount",
    "pct4",
    "day_end_plus_hours",
    "lag_seconds",
    "row_fingerprint",
    "multiset_hash",
]
