"""Exact money arithmetic.

Source systems send money and percentages as doubles.  Everything the close
adds up is first rounded half-up to a fixed decimal scale, so totals are exact
and do not depend on the order in which partitions are summed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Curated money: cents.
MONEY = "decimal(18,2)"
# Curated split percentage, 0-100 scale, four decimals.
PCT = "decimal(9,4)"
# Wide intermediate used before rounding a double, so the rounding sees the
# double's decimal value rather than a truncated one.
_WIDE = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """A text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), "^\\s+|\\s+$", "")


def cents(c) -> Column:
    """A double rounded half-up to cents, as ``decimal(18,2)``."""
    return F.round(_col(c).cast(_WIDE), 2).cast(MONEY)


def pct4(c) -> Column:
    """A percentage rounded half-up to four decimals, as ``decimal(9,4)``."""
    return F.round(_col(c).cast(_WIDE), 4).cast(PCT)


def amount4(c) -> Column:
    """A metered amount rounded half-up to four decimals."""
    return F.round(_col(c).cast(_WIDE), 4).cast("decimal(22,4)")


def credit_amount(amount, split_pct) -> Column:
    """Exact credit: amount times percentage over one hundred.

    Multiplying by 0.01 keeps the result a decimal (eight places for cents
    times four-place percentages); NULL when either side is NULL.
    """
    return _col(amount) * _col(split_pct) * F.lit(Decimal("0.01"))
