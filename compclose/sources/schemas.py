"""Declared schemas of every input table.

Nothing is inferred: each extract is read with these names and types, and
every column is nullable because no source system enforces keys or NOT NULL.
Money and percentages arrive as doubles and are rounded by the operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
F64 = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
I32 = T.IntegerType()
I64 = T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "comp_periods": _schema(
        ("comp_period_id", S), ("period_start", D), ("period_end", D), ("lock_ts", TS)
    ),
    "comp_plans": _schema(
        ("plan_id", S), ("plan_year", I32), ("plan_name", S), ("is_vp_plus", B),
        ("component", S), ("tier_from", F64), ("tier_to", F64), ("rate_pct", F64),
        ("period_cap", F64), ("threshold", F64),
    ),
    "raw_opportunities": _schema(
        ("oppty_id", S), ("account_id", S), ("stage_name", S), ("close_date", D),
        ("amount", F64), ("currency", S), ("is_closed_won", B), ("ingest_ts", TS),
    ),
    "raw_splits": _schema(
        ("oppty_id", S), ("rep_id", S), ("split_type", S), ("split_pct", F64),
        ("ingest_ts", TS),
    ),
    "opportunity_lines": _schema(
        ("oppty_id", S), ("line_id", S), ("line_number", I32), ("product_code", S),
        ("quantity", F64), ("amount", F64),
    ),
    "raw_employees": _schema(
        ("employee_id", S), ("rep_id", S), ("active_flag", B), ("hire_date", D),
        ("termination_date", D), ("ingest_ts", TS),
    ),
    "raw_invoices": _schema(
        ("invoice_line_id", S), ("customer_external_id", S), ("invoice_date", D),
        ("amount", F64), ("currency", S), ("ingest_ts", TS),
    ),
    "raw_usage": _schema(
        ("usage_event_id", S), ("customer_external_id", S), ("usage_date", D),
        ("usage_amount", F64), ("ingest_ts", TS),
    ),
    "account_map": _schema(
        ("customer_external_id", S), ("account_id", S), ("source_system", S),
        ("mapped_ts", TS),
    ),
    "rep_assignments": _schema(
        ("assignment_id", S), ("rep_id", S), ("kind", S), ("value", S),
        ("effective_start", D), ("effective_end", D),
    ),
    "payouts": _schema(
        ("comp_period_id", S), ("employee_id", S), ("earned_paid", F64),
        ("adjustment_paid", F64), ("currency", S), ("paid_ts", TS),
    ),
    "adjustments": _schema(
        ("adjustment_id", I64), ("comp_period_id", S), ("rep_id", S),
        ("reason_code", S), ("amount", F64), ("approved", B), ("approved_by", S),
        ("approved_date", D), ("created_ts", TS), ("note", S),
    ),
    "fx_rates": _schema(
        ("currency", S), ("rate_date", D), ("usd_rate", F64), ("published_ts", TS)
    ),
    "issue_log": _schema(
        ("issue_id", I64), ("comp_period_id", S), ("rep_id", S), ("issue_type", S),
        ("impact", F64), ("opened_ts", TS), ("resolved_ts", TS), ("finance_acknowledged", B),
        ("description", S),
    ),
    "variance_explanations": _schema(
        ("comp_period_id", S), ("stage", S), ("entity_id", S), ("reason_code", S),
        ("explanation", S), ("finance_approved", B), ("approved_by", S), ("explained_ts", TS),
    ),
    "reported_earnings": _schema(
        ("comp_period_id", S), ("rep_id", S), ("plan_id", S), ("component", S),
        ("earned", F64), ("reported_ts", TS),
    ),
}

# The five raw extracts a close stages (CRM deals and splits, HR, billing, usage).
RAW_TABLES = (
    "raw_opportunities",
    "raw_splits",
    "raw_employees",
    "raw_invoices",
    "raw_usage",
)

# Curated fact and dimension schemas written by the curation operators.
CURATED_SCHEMAS: dict[str, T.StructType] = {
    "reps": _schema(
        ("rep_id", S), ("employee_id", S), ("active_flag", B), ("hire_date", D),
        ("termination_date", D),
    ),
    "opportunities": _schema(
        ("oppty_id", S), ("account_id", S), ("close_date", D),
        ("amount", T.DecimalType(18, 2)), ("currency", S), ("comp_period_id", S),
    ),
    "splits": _schema(
        ("oppty_id", S), ("rep_id", S), ("split_type", S),
        ("split_pct", T.DecimalType(9, 4)), ("comp_period_id", S),
    ),
}
