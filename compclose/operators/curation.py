"""Curation: raw extracts to period-stamped facts and clean dimensions.

Curated facts keep the raw grain on purpose: repeated and re-extracted rows
all stay, because the close must see (and the checks must count) what the
source systems sent.  Version resolution is a separate, explicit operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compclose.functions.money import cents, pct4
from compclose.operators.calendar import assign_period

OPPORTUNITY_COLUMNS = [
    "oppty_id", "account_id", "close_date", "amount", "currency", "comp_period_id",
]
SPLIT_COLUMNS = ["oppty_id", "rep_id", "split_type", "split_pct", "comp_period_id"]
REP_COLUMNS = ["rep_id", "employee_id", "active_flag", "hire_date", "termination_date"]


def won_rows(raw_opportunities: DataFrame) -> DataFrame:
    """Rows the CRM flags closed-won; a NULL flag is not a win, stage text is ignored."""
    return raw_opportunities.where(F.col("is_closed_won"))


def curate_opportunities(raw_opportunities: DataFrame, periods: DataFrame) -> DataFrame:
    """Won deals whose close date lies in a period, stamped with it; amount in cents."""
    won = won_rows(raw_opportunities).select(
        "oppty_id", "account_id", "close_date", "amount", "currency"
    )
    return assign_period(won, "close_date", periods).select(
        "oppty_id", "account_id", "close_date", cents("amount").alias("amount"),
        "currency", "comp_period_id",
    )


def curate_splits(raw_splits: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Every pair of a raw split and a curated deal row of the same deal id.

    An inner join, not a semi join: a deal kept k times with m split rows gives
    k*m rows, exactly as the raw data implies.
    """
    deals = opportunities.select("oppty_id", "comp_period_id")
    s = raw_splits.select("oppty_id", "rep_id", "split_type", "split_pct")
    return s.join(deals, "oppty_id", "inner").select(
        "oppty_id", "rep_id", "split_type", pct4("split_pct").alias("split_pct"),
        "comp_period_id",
    )


def curate_reps(raw_employees: DataFrame) -> DataFrame:
    """The rep dimension: one row per HR row, no filtering or deduplication."""
    return raw_employees.select(*REP_COLUMNS)


def newest_first(ts_col: str):
    """Sort key that puts the greatest timestamp first (zone-free microseconds)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return -F.timestamp_diff("MICROSECOND", epoch, F.col(ts_col))


def largest_first_nulls_last(num_col: str) -> list:
    """Sort keys that put the largest number first and NULL after every number."""
    return [F.col(num_col).isNull(), -F.col(num_col)]


def pick_first(df: DataFrame, keys: list[str], order: list, carry: list[str],
               count_as: str | None = None) -> DataFrame:
    """Per key, the row that sorts first by ``order``, with its ``carry`` columns.

    A ``min`` over a struct is a partial aggregate: each map task reduces its
    own rows before the shuffle, so a key holding a third of all rows costs no
    more than any other key (a window would sort that key in one task).
    Remaining ties are broken by the carried values, so the pick is
    deterministic.
    """
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in carry],
    )
    aggs = [F.min(packed).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        *[F.col(f"_best.{c}").alias(c) for c in carry],
        *([count_as] if count_as else []),
    )


def latest_opportunity_versions(raw_opportunities: DataFrame) -> DataFrame:
    """The newest version of each deal, with the number of raw rows it had.

    Newest is the greatest ingest_ts; ties go to the larger amount (NULL
    lowest), then the smaller stage name.  Exact repeats collapse to one row.
    """
    cols = ["account_id", "stage_name", "close_date", "amount", "currency",
            "is_closed_won", "ingest_ts"]
    order = [newest_first("ingest_ts"), *largest_first_nulls_last("amount"),
             F.col("stage_name")]
    return pick_first(raw_opportunities, ["oppty_id"], order, cols, "versions")


def dedupe_invoice_lines(raw_invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current row per invoice line key, and the quarantined NULL-key rows.

    Current is the greatest ingest_ts; ties go to the larger amount (NULL
    lowest), then the smaller customer id.  ``copies`` counts the key's raw rows.
    """
    cols = ["customer_external_id", "invoice_date", "amount", "currency", "ingest_ts"]
    keyed = raw_invoices.where(F.col("invoice_line_id").isNotNull())
    order = [newest_first("ingest_ts"), *largest_first_nulls_last("amount"),
             F.col("customer_external_id")]
    current = pick_first(keyed, ["invoice_line_id"], order, cols, "copies")
    quarantine = raw_invoices.where(F.col("invoice_line_id").isNull())
    return current, quarantine


def rep_status_history(raw_employees: DataFrame) -> DataFrame:
    """Effective-dated history of each rep's HR state.

    Rows of a rep are ordered by ingest_ts (ties: employee_id, NULL first);
    consecutive rows with the same state merge into one run.  A rep has a few
    HR rows, so the window per rep is small.
    """
    state = ["employee_id", "active_flag", "hire_date", "termination_date"]
    r = raw_employees.where(F.col("rep_id").isNotNull())
    w = Window.partitionBy("rep_id").orderBy(
        F.col("ingest_ts"), F.col("employee_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in state[1:]],
    )
    prev_same = F.lit(True)
    for c in state:
        prev_same = prev_same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first = F.row_number().over(w) == 1
    starts = (
        r.withColumn("_start", first | ~F.coalesce(prev_same, F.lit(False)))
        .where("_start")
        .select("rep_id", *state, F.col("ingest_ts").alias("valid_from"))
    )
    w2 = Window.partitionBy("rep_id").orderBy("valid_from", F.col("employee_id").asc_nulls_first())
    return starts.withColumn("valid_to", F.lead("valid_from").over(w2)).withColumn(
        "is_current", F.col("valid_to").isNull() & (F.lead(F.lit(1)).over(w2).isNull())
    ).select("rep_id", *state, "valid_from", "valid_to", "is_current")
