"""Order-independent content fingerprints of tables.

A row fingerprint is the SHA-256 of a canonical string of the row in which
every NULL is spelled out, so ``('a', NULL)`` and ``(NULL, 'a')`` differ.  A
table fingerprint adds the first 15 hex digits of every row fingerprint as a
``decimal(38,0)``: addition is commutative, so the result does not depend on
row order or partitioning, and a multiset differs from another whenever a row
is added, removed or changed (with overwhelming probability).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _canonical(cols: list[str]) -> Column:
    parts = [
        F.coalesce(
            F.concat(F.lit("v:"), F.col(c).cast("string")), F.lit("null")
        )
        for c in cols
    ]
    return F.concat_ws("\u001f", *parts)


def row_fingerprint(cols: list[str]) -> Column:
    """Hex SHA-256 of the canonical form of the given columns."""
    return F.sha2(_canonical(cols), 256)


def row_digest(cols: list[str]) -> Column:
    """A row's fingerprint as a number that can be added up."""
    return F.conv(F.substring(row_fingerprint(cols), 1, 15), 16, 10).cast("decimal(38,0)")


def multiset_hash(cols: list[str]) -> Column:
    """Aggregate expression: order-independent fingerprint of all rows.

    Returns ``<row count>-<sum of row digests>``.
    """
    # count is mixed in so that the empty table and a table of zeros differ.
    total = F.coalesce(F.sum(row_digest(cols)), F.lit(0).cast("decimal(38,0)"))
    return F.concat_ws("-", F.count(F.lit(1)).cast("string"), total.cast("string"))
