"""A small hand-made close: one period, two reps, two deals, four splits.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from compclose.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime
LOAD = TS(2026, 1, 25, 12, 0, 0)

SEED = {
    "comp_periods": [("2026-01", D(2026, 1, 1), D(2026, 1, 31), None)],
    "raw_employees": [
        ("E001", "R001", True, D(2024, 1, 15), None, LOAD),
        ("E002", "R002", False, D(2023, 6, 1), D(2025, 12, 15), LOAD),
    ],
    "raw_opportunities": [
        ("O100", "A10", "Closed Won", D(2026, 1, 10), 100000.0, "USD", True, LOAD),
        ("O200", "A20", "Closed Won", D(2026, 1, 20), 200000.0, "USD", True, LOAD),
    ],
    "raw_splits": [
        ("O100", "R001", "Revenue", 60.0, LOAD),
        ("O100", "R002", "Revenue", 40.0, LOAD),
        ("O200", "R001", "Revenue", 50.0, LOAD),
        ("O200", "R002", "Revenue", 40.0, LOAD),
    ],
    "raw_invoices": [
        ("INV-L1", "CUST-001", D(2026, 1, 5), 5000.0, "USD", LOAD),
        ("INV-L1", "CUST-001", D(2026, 1, 5), 5000.0, "USD", LOAD),
    ],
    "raw_usage": [("U1", "CUST-999", D(2026, 1, 12), 123.45, LOAD)],
}


def frame(spark, name: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def seed_frames(spark, **overrides):
    data = {**SEED, **overrides}
    return {k: frame(spark, k, v) for k, v in data.items()}
