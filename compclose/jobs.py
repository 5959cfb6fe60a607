"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

Each job reads the input tables it needs from ``data_dir`` (Parquet,
``<name>.parquet``) with their declared schemas, composes the operators and
returns a lazy DataFrame over every compensation period.  Jobs whose report
includes writing (curated facts, snapshots, logs) write under the session's
shared output root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compclose.operators import calendar, checks, credit, curation, recon
from compclose.sources.tables import Tables

CREDIT = "decimal(38,6)"


def _curated(t: Tables):
    """Curated deals, curated splits and credit rows of every period."""
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    splits = curation.curate_splits(t.raw_splits, opps)
    return opps, splits, credit.credit_from_raw_splits(t.raw_splits, opps)


# ---------------------------------------------------------------- curation

def load_comp_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated period dimension with ``is_locked``; fails on a bad calendar."""
    return calendar.load_comp_periods(Tables(spark, data_dir).comp_periods)


def curate_opportunities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated deals, written partitioned by period and read back."""
    from compclose.sources.schemas import CURATED_SCHEMAS
    from compclose.sources.sinks import new_output_dir, read_back, write_parquet

    t = Tables(spark, data_dir)
    out = new_output_dir(spark, "opportunities")
    write_parquet(curation.curate_opportunities(t.raw_opportunities, t.comp_periods), out,
                  ["comp_period_id"])
    return read_back(spark, out, CURATED_SCHEMAS["opportunities"], curation.OPPORTUNITY_COLUMNS)


def curate_splits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated splits (after the deals they belong to), written partitioned by period."""
    from compclose.sources.schemas import CURATED_SCHEMAS
    from compclose.sources.sinks import new_output_dir, read_back, write_parquet

    t = Tables(spark, data_dir)
    out = new_output_dir(spark, "splits")
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    write_parquet(opps, f"{out}/opportunities", ["comp_period_id"])
    opps = read_back(spark, f"{out}/opportunities", CURATED_SCHEMAS["opportunities"],
                     curation.OPPORTUNITY_COLUMNS)
    write_parquet(curation.curate_splits(t.raw_splits, opps), f"{out}/splits", ["comp_period_id"])
    return read_back(spark, f"{out}/splits", CURATED_SCHEMAS["splits"], curation.SPLIT_COLUMNS)


def curate_reps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rep dimension, written as a new version and read back."""
    from compclose.sources.schemas import CURATED_SCHEMAS
    from compclose.sources.sinks import new_output_dir, read_back, write_parquet

    out = new_output_dir(spark, "reps")
    write_parquet(curation.curate_reps(Tables(spark, data_dir).raw_employees), out)
    return read_back(spark, out, CURATED_SCHEMAS["reps"], curation.REP_COLUMNS)


def latest_opportunity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal: the latest extracted version of each CRM deal, repeats and re-extractions resolved."""
    return curation.latest_opportunity_versions(Tables(spark, data_dir).raw_opportunities)


def rep_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-dated employment status per rep, built from repeated HR extract rows."""
    return curation.rep_status_history(Tables(spark, data_dir).raw_employees)


# ---------------------------------------------------------------- credit

def allocate_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows: each curated deal's amount times each split's percentage, per rep and period."""
    _, _, c = _curated(Tables(spark, data_dir))
    return credit.allocation(c)


def rep_credit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credit and number of credited deals per rep and period."""
    _, _, c = _curated(Tables(spark, data_dir))
    return credit.rep_credit_by_period(c)


def top_reps_by_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reps with the most Revenue credit in every period."""
    _, _, c = _curated(Tables(spark, data_dir))
    return credit.top_reps_by_credit(credit.rep_credit_by_period(c))


def credit_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per territory and period, by the rep's territory in force on the close date."""
    t = Tables(spark, data_dir)
    _, _, c = _curated(t)
    return credit.credit_by_territory(c, t.rep_assignments)


def credit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit by period, split type and rep with rollup subtotals, for variance drill-down."""
    _, _, c = _curated(Tables(spark, data_dir))
    return credit.credit_rollup(c)


def credit_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit to reps who left after the period began but before the deal closed."""
    t = Tables(spark, data_dir)
    _, _, c = _curated(t)
    return credit.credit_after_termination(c, t.raw_employees, t.comp_periods)


def rep_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's territory, role and plan by date range, overlaps resolved."""
    from compclose.operators import assignments

    return assignments.rep_territory_history(Tables(spark, data_dir).rep_assignments)


def plan_assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited reps with no compensation plan in force at the end of the period."""
    t = Tables(spark, data_dir)
    _, s, _ = _curated(t)
    return credit.plan_assignment_coverage(s, t.rep_assignments, t.comp_periods)


def eligible_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows marked eligible or excluded, with the exclusion reason."""
    t = Tables(spark, data_dir)
    _, _, c = _curated(t)
    from compclose.sources.sinks import new_output_dir, write_parquet

    e = credit.eligible_credit(c, t.raw_employees, t.comp_periods).select(
        "comp_period_id", "oppty_id", "rep_id", "split_type",
        F.col("credit").cast(CREDIT).alias("credit"), "eligible", "reason",
    )
    out = new_output_dir(spark, "eligible_credit")
    write_parquet(e, out, ["eligible"])
    written = spark.read.schema(e.schema).parquet(out).select(*e.columns)
    # The excluded rows, with their reason, are the exclusion log.
    write_parquet(written.where(~F.col("eligible")), f"{out}_excluded_log")
    return written


def trace_deals(spark: SparkSession, data_dir: str, deal_ids=None) -> DataFrame:
    """Dispute trace of ``deal_ids`` (a list or a one-column DataFrame); all deals if None."""
    from compclose.operators.trace import trace_deals as trace

    t = Tables(spark, data_dir)
    opps, splits, c = _curated(t)
    return trace(opps, c, t.raw_employees, deal_ids)


# ---------------------------------------------------------------- checks

def deal_credit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted row of every deal: its version, curated period, splits and credit."""
    from compclose.operators.trace import deal_credit_lineage as lineage

    t = Tables(spark, data_dir)
    return lineage(t.raw_opportunities, t.raw_splits, t.comp_periods)


def check_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: deals whose split percentages over all types miss 100 by more than 0.01."""
    _, s, _ = _curated(Tables(spark, data_dir))
    return checks.check_split_totals(s)


def check_split_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: split percentages per deal and split type that miss 100 by more than 0.01."""
    _, s, _ = _curated(Tables(spark, data_dir))
    return checks.check_split_totals_by_type(s)


def check_inactive_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: split credit to reps unmapped in HR, inactive, or gone before the period began."""
    t = Tables(spark, data_dir)
    _, s, _ = _curated(t)
    return checks.check_inactive_reps(s, t.raw_employees, t.comp_periods)


def check_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: invoice line keys seen more than once, with copy count and summed amount."""
    return checks.check_duplicate_invoices(Tables(spark, data_dir).raw_invoices)


def readiness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure count of each of the three blocking checks; the close may go on when all are zero."""
    t = Tables(spark, data_dir)
    _, s, _ = _curated(t)
    return checks.readiness_summary(
        checks.check_split_totals(s),
        checks.check_inactive_reps(s, t.raw_employees, t.comp_periods),
        checks.check_duplicate_invoices(t.raw_invoices),
    )


def check_duplicate_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal ids repeated in the CRM extract, with how many distinct versions each carries."""
    return checks.check_duplicate_opportunities(Tables(spark, data_dir).raw_opportunities)


def check_duplicate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows repeated at the grain of deal, rep and split type."""
    return checks.check_duplicate_splits(Tables(spark, data_dir).raw_splits)


def check_duplicate_payout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines repeated for one period and employee (a double-payment risk)."""
    return checks.check_duplicate_payout_lines(Tables(spark, data_dir).payouts)


def orphan_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows whose deal is absent from the CRM extract."""
    t = Tables(spark, data_dir)
    return checks.orphan_splits(t.raw_splits, t.raw_opportunities)


def check_missing_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: curated won deals without split rows or without product lines."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return checks.check_missing_children(opps, t.raw_splits, t.opportunity_lines)


def quarantine_opportunities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated deals split into held (incomplete) and clean deals."""
    t = Tables(spark, data_dir)
    from compclose.sources.sinks import new_output_dir, write_parquet

    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    q = checks.quarantine_opportunities(opps, t.raw_splits, t.opportunity_lines)
    out = new_output_dir(spark, "quarantine_opportunities")
    write_parquet(q, out, ["held"])
    written = spark.read.schema(q.schema).parquet(out).select(*q.columns)
    # Held deals (the quarantine) and clean deals live in separate partitions.
    return written


def check_effective_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: one rep's assignments of one kind overlapping within a period."""
    t = Tables(spark, data_dir)
    return checks.check_effective_overlaps(t.rep_assignments, t.comp_periods)


def hr_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of credited reps per period that map to an active HR employee."""
    t = Tables(spark, data_dir)
    _, s, _ = _curated(t)
    return checks.hr_mapping_coverage(s, t.raw_employees, t.comp_periods)


def check_unmapped_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage events whose customer has no account mapping."""
    t = Tables(spark, data_dir)
    return checks.check_unmapped_usage(t.raw_usage, t.account_map)


def stage_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM rows whose stage text and closed-won flag disagree."""
    return checks.stage_name_mismatch(Tables(spark, data_dir).raw_opportunities)


def currency_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal and billing rows with a missing or unclean currency code."""
    t = Tables(spark, data_dir)
    return checks.currency_code_anomalies(t.raw_opportunities, t.raw_invoices)


def check_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated deals whose product lines do not add up to the deal amount within a cent."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return checks.check_line_totals(opps, t.opportunity_lines)


def map_crm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM users credited on splits matched with HR records; who is on one side only."""
    t = Tables(spark, data_dir)
    return checks.map_crm_users(t.raw_splits, t.raw_employees)


# ---------------------------------------------------------------- reconciliation

def bookings_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine stage one: raw closed-won bookings per period."""
    t = Tables(spark, data_dir)
    return recon.bookings_total(t.raw_opportunities, t.comp_periods)


def curated_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine stage two: curated opportunity facts per period."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return recon.curated_total(opps, t.comp_periods)


def credited_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine stage three: credit rows and credited amount per period."""
    t = Tables(spark, data_dir)
    _, _, c = _curated(t)
    return recon.credited_total(c, t.comp_periods)


def recon_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-stage reconciliation spine per period, each stage against the one before."""
    t = Tables(spark, data_dir)
    opps, _, c = _curated(t)
    return recon.recon_spine(t.raw_opportunities, opps, c, t.comp_periods)


def recon_spine_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation spine per period and deal currency."""
    t = Tables(spark, data_dir)
    opps, _, c = _curated(t)
    return recon.recon_spine_by_currency(t.raw_opportunities, opps, c, t.comp_periods)


def recon_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated-to-credited variance broken down by deal."""
    opps, _, c = _curated(Tables(spark, data_dir))
    return recon.recon_drilldown(opps, c)


def bookings_period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated bookings per period with the change from the previous period."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return recon.bookings_period_over_period(opps, t.comp_periods)


def top_accounts_by_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts with the largest curated bookings in every period."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return recon.top_accounts_by_bookings(opps)


def bookings_vs_billing_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated bookings against invoiced amounts per CRM account and period."""
    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return recon.bookings_vs_billing_recon(opps, t.raw_invoices, t.account_map, t.comp_periods)


def billing_vs_usage_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced amounts against metered usage per customer and period."""
    t = Tables(spark, data_dir)
    return recon.billing_vs_usage_recon(t.raw_invoices, t.raw_usage, t.comp_periods)


# ---------------------------------------------------------------- usage and billing arrival

def flag_late_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late usage rows, also appended to the non-blocking exception log."""
    from compclose.operators.usage import flag_late_usage as late

    out = late(Tables(spark, data_dir).raw_usage)
    return _logged(spark, out, "late_usage", "usage_event_id", "flag_late_usage")


def flag_late_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late billing lines, also appended to the non-blocking exception log."""
    from compclose.operators.usage import flag_late_invoices as late

    out = late(Tables(spark, data_dir).raw_invoices)
    return _logged(spark, out, "late_invoice", "invoice_line_id", "flag_late_invoices")


def _logged(spark: SparkSession, rows: DataFrame, check: str, entity: str, job: str) -> DataFrame:
    """Write the flagged rows once and log them as non-blocking exceptions; return them."""
    from compclose.sources.sinks import new_output_dir, write_parquet

    out = new_output_dir(spark, job)
    write_parquet(rows, f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows").select(*rows.columns)
    log = written.select(
        F.lit(check).alias("check_name"), F.lit(None).cast("string").alias("comp_period_id"),
        F.col(entity).alias("entity_id"), F.lit(False).alias("blocking"),
        F.lit("Adjustment").alias("action"), F.lit("ICM").alias("owner"),
    )
    write_parquet(log, f"{out}/exception_log")
    return written


def usage_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount of usage per period and arrival-lag bucket."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.usage_lag_histogram(t.raw_usage, t.comp_periods)


def usage_by_account_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage totals per CRM account and period via the customer mapping."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.usage_by_account_period(t.raw_usage, t.account_map, t.comp_periods)


def usage_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage per customer, written partitioned by usage month and read back."""
    from compclose.operators import usage
    from compclose.sources.sinks import new_output_dir, write_parquet

    rollup = usage.usage_daily_rollup(Tables(spark, data_dir).raw_usage)
    out = new_output_dir(spark, "usage_daily_rollup")
    write_parquet(rollup.withColumn("usage_month", F.date_format("usage_date", "yyyy-MM")),
                  out, ["usage_month"])
    from pyspark.sql import types as T

    schema = T.StructType([*rollup.schema.fields, T.StructField("usage_month", T.StringType())])
    return spark.read.schema(schema).parquet(out).select(*rollup.columns)


def top_usage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most usage amount in every period."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.top_usage_customers(t.raw_usage, t.comp_periods)


def missing_usage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage that arrived after each period's lock against the period's paid earnings."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.missing_usage_exposure(t.raw_usage, t.payouts, t.comp_periods)


def approx_distinct_usage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct usage customers per period (HyperLogLog++)."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.approx_distinct_usage_customers(t.raw_usage, t.comp_periods)


def approx_usage_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usage amounts per period."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.approx_usage_amount_quantiles(t.raw_usage, t.comp_periods)


def estimate_missing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the usage still to arrive after lock against 1% of period earnings."""
    from compclose.operators import usage

    t = Tables(spark, data_dir)
    return usage.estimate_missing_usage(t.raw_usage, t.payouts, t.comp_periods)


# ---------------------------------------------------------------- earnings and payroll

def _eligible(t: Tables) -> DataFrame:
    _, _, c = _curated(t)
    return credit.eligible_credit(credit.credit_by_rep(c), t.raw_employees, t.comp_periods)


def _earnings(t: Tables) -> DataFrame:
    from compclose.operators import earnings

    return earnings.compute_earnings(_eligible(t), t.rep_assignments, t.comp_plans, t.comp_periods)


def compute_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission per rep and period from eligible credit and the rep's plan tiers."""
    return _earnings(Tables(spark, data_dir))


def build_payout_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout lines written as CSV (one folder per period) plus the unmapped-rep exceptions."""
    from compclose.operators import earnings
    from compclose.sources.sinks import new_output_dir, workspace_root

    t = Tables(spark, data_dir)
    # Both outputs derive from the earnings; keep them (one row per period and
    # rep) in the shared checkpoint folder so the credit pipeline runs once.
    workspace_root(spark)
    lines, unmapped = earnings.payout_lines(_earnings(t).checkpoint(), t.adjustments,
                                            t.raw_employees)
    out = new_output_dir(spark, "payout_file")
    lines.write.mode("errorifexists").partitionBy("comp_period_id").option("header", True).csv(
        f"{out}/payouts")
    unmapped.write.mode("errorifexists").parquet(f"{out}/unmapped_reps")
    schema = "employee_id string, earned_amount decimal(38,2), adjustment_amount decimal(38,2), " \
             "payout_amount decimal(38,2), comp_period_id string"
    return spark.read.schema(schema).option("header", True).csv(f"{out}/payouts").select(
        *lines.columns)


def rep_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and rep: credit, earnings, approved adjustments and payout in one statement."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    return earnings.rep_commission_statement(_earnings(t), t.adjustments, t.raw_employees)


def payout_variance_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per locked period and employee: computed earned and adjustments against the payroll file."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    lines, _ = earnings.payout_lines(_earnings(t), t.adjustments, t.raw_employees)
    return earnings.payout_variance_by_employee(lines, t.payouts, t.comp_periods)


def commission_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open period: credited reps, credit so far and the commission to accrue on it."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    return earnings.commission_accrual(_earnings(t), t.comp_periods)


def check_earned_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking check: recomputed earnings that differ from the payroll file per period and employee."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    return earnings.check_earned_vs_paid(_earnings(t), t.raw_employees, t.payouts, t.comp_periods)


def check_earnings_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported earnings that disagree with earnings recomputed from the plan tables."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    return earnings.check_earnings_vs_plan(_earnings(t), t.reported_earnings, t.comp_periods)


def propose_true_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """What locked periods still owe each rep, also written as adjustments awaiting approval."""
    from compclose.operators import earnings
    from compclose.sources.schemas import SCHEMAS
    from compclose.sources.sinks import new_output_dir, write_parquet

    t = Tables(spark, data_dir)
    out = new_output_dir(spark, "true_ups")
    found = earnings.propose_true_ups(_earnings(t), t.reported_earnings, t.adjustments, t.comp_periods)
    write_parquet(found, f"{out}/proposals")
    written = spark.read.schema(found.schema).parquet(f"{out}/proposals")
    values = {
        # What was adjusted before is part of the id: a second true-up of the same amount is another one.
        "adjustment_id": F.xxhash64(*found.columns),
        "comp_period_id": F.col("landing_period_id"), "rep_id": F.col("rep_id"), "reason_code": F.lit("TRUE_UP"),
        "amount": F.col("true_up"), "approved": F.lit(False), "created_ts": F.localtimestamp(),
    }
    write_parquet(written.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in SCHEMAS["adjustments"]]), f"{out}/adjustments")
    return written


def retro_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings with HR as known at each period's lock against earnings with today's HR."""
    from compclose.operators import earnings

    t = Tables(spark, data_dir)
    _, _, c = _curated(t)
    locks = t.comp_periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id", "lock_ts")
    c_locked = credit.credit_by_rep(c).join(locks, "comp_period_id")
    # HR as of the lock: eligibility of each credit row judged on HR rows ingested by then.
    hr_rows = t.raw_employees
    before_parts = credit.eligible_credit_as_of(c_locked, hr_rows, t.comp_periods)
    after_parts = credit.eligible_credit(c_locked.drop("lock_ts"), hr_rows, t.comp_periods)
    before = earnings.compute_earnings(before_parts, t.rep_assignments, t.comp_plans,
                                       t.comp_periods)
    after = earnings.compute_earnings(after_parts, t.rep_assignments, t.comp_plans, t.comp_periods)
    return earnings.retro_change_impact(before, after)


def validate_plan_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rate tables whose tiers do not start at zero, leave gaps or overlap."""
    from compclose.operators import earnings

    return earnings.validate_plan_tiers(Tables(spark, data_dir).comp_plans)


# ---------------------------------------------------------------- adjustments

def validate_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjustments lacking a reason code, a named Finance approver, a target period or an amount."""
    from compclose.operators import adjustments

    return adjustments.validate_adjustments(Tables(spark, data_dir).adjustments)


def roll_forward_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved post-close adjustments landed in the next open period, totalled per rep."""
    from compclose.operators import adjustments

    t = Tables(spark, data_dir)
    return adjustments.roll_forward_adjustments(t.adjustments, t.comp_periods)


def adjustment_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of approved adjustments per rep across target periods."""
    from compclose.operators import adjustments

    return adjustments.adjustment_running_balance(Tables(spark, data_dir).adjustments)


def classify_materiality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged adjustment classified by the materiality rule."""
    from compclose.operators import adjustments

    t = Tables(spark, data_dir)
    return adjustments.classify_materiality(t.adjustments, t.payouts, t.rep_assignments,
                                            t.comp_plans, t.comp_periods)


# ---------------------------------------------------------------- versions, snapshots and audit

def dedupe_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per invoice key; NULL-key rows are written to a quarantine."""
    from compclose.sources.sinks import new_output_dir, write_parquet

    current, quarantine = curation.dedupe_invoice_lines(Tables(spark, data_dir).raw_invoices)
    out = new_output_dir(spark, "dedupe_invoice_lines")
    write_parquet(quarantine, f"{out}/quarantine")
    cols = ["invoice_line_id", "customer_external_id", "invoice_date", "amount", "currency",
            "ingest_ts", "copies"]
    return current.select(*cols)


def detect_lock_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals that reached a locked period after its lock, as new or changed deals."""
    from compclose.operators import audit

    t = Tables(spark, data_dir)
    return audit.detect_lock_violations(t.raw_opportunities, t.comp_periods)


def _freeze(t: Tables, names, folder: str) -> dict[str, DataFrame]:
    """Add the snapshots of newly locked periods to ``folder`` and read all of them back.

    Each row is written under the first lock that includes it.  Periods that the folder
    holds stay as they are; if it holds all locked periods, nothing may be written again.
    """
    from compclose.operators import audit
    from compclose.sources.sinks import BatchTable, OutputExistsError

    log = BatchTable(t.spark, f"{folder}/locks")
    locks = t.comp_periods.where(F.col("lock_ts").isNotNull()).select("comp_period_id")
    held = log.read()
    new = [r[0] for r in (locks if held is None else locks.join(held, "comp_period_id", "left_anti")).collect()]
    if held is not None and not new:
        raise OutputExistsError(f"{folder} holds a snapshot of every locked period")
    batch = "-".join((min(new), max(new))) if new else "none"
    frozen = {}
    for name in names:
        rows = audit.first_snapshot(getattr(t, name), t.comp_periods).where(F.col("snapshot_period").isin(new))
        table = BatchTable(t.spark, f"{folder}/{name}", rows.schema)
        table.write(rows.hint("rebalance", "snapshot_period"), batch, ["snapshot_period"])
        frozen[name] = table.read().drop("batch")
    log.write(t.spark.createDataFrame([(p,) for p in new], "comp_period_id string"), batch)
    return frozen


def recon_locked_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The reconciliation spine of locked periods on their frozen inputs.

    ``snapshot_dir``: a folder that ``snapshot_inputs`` wrote; by default the
    inputs are frozen first.  The totals are kept, a partition per period.
    """
    from compclose.operators import locked
    from compclose.sources.sinks import BatchTable, new_output_dir, write_parquet

    t = Tables(spark, data_dir)
    names = ("raw_opportunities", "raw_splits")
    if snapshot_dir is None:
        snapshot_dir = new_output_dir(spark, "snapshots")
        _freeze(t, names, snapshot_dir)
    deals, splits = (BatchTable(spark, f"{snapshot_dir}/{n}", getattr(t, n).schema).read() for n in names)
    totals = locked.recon_at_lock(deals, splits, t.comp_periods)
    out = new_output_dir(spark, "locked_control_totals")
    write_parquet(totals.hint("rebalance", "comp_period_id"), out, ["comp_period_id"])
    return spark.read.schema(totals.schema).parquet(out).select(*totals.columns)


def followup_quarantined_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with missing or wrong splits at their period's lock, and what became of them."""
    from compclose.operators import locked

    t = Tables(spark, data_dir)
    return locked.followup_quarantined_deals(t.raw_opportunities, t.raw_splits, t.comp_periods)


def snapshot_inputs(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Freeze each locked period's inputs at its cutoff and report the snapshot sizes.

    Each raw row is written once, under the first lock that includes it; the
    snapshot of a locked period is every partition whose lock is at or before
    its own.  ``snapshot_dir`` (by default a new folder) keeps the snapshots of all
    calls that name it: newly locked periods are added, and none is ever overwritten.
    """
    from compclose.operators import audit
    from compclose.sources.schemas import RAW_TABLES
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    frozen = _freeze(t, RAW_TABLES, snapshot_dir or new_output_dir(spark, "snapshots"))
    return audit.snapshot_counts(frozen, t.comp_periods)


def run_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None,
                 run_ts=None, model_version: str = "compclose-1", store: str | None = None) -> DataFrame:
    """Write the curated tables of a run, then append their manifest rows.

    ``store`` keeps the runs of all calls that name it (by default a new folder);
    a run id recorded there is refused before anything is written.

    ``run_ts`` defaults to the data cutoff (latest ingest time of the inputs),
    so the manifest of the same input is reproducible.
    """
    import uuid

    from compclose.operators import audit
    from compclose.plans.facts import write_curated_facts
    from compclose.sources.sinks import OutputExistsError, append_run, new_output_dir, path_exists

    t = Tables(spark, data_dir)
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    if run_ts is None:
        run_ts = t.raw_opportunities.agg(F.max("ingest_ts")).first()[0]
    root = store or new_output_dir(spark, "manifest")
    if path_exists(spark, f"{root}/outputs/{run_id}"):
        raise OutputExistsError(f"run {run_id!r} is already recorded in {root}")
    facts = write_curated_facts(t.raw_opportunities, t.raw_splits, t.raw_employees,
                                t.comp_periods, f"{root}/outputs/{run_id}")
    m = audit.table_manifest(
        {
            "reps": (facts["reps"], None),
            "opportunities": (facts["opportunities"], F.col("amount")),
            "splits": (facts["splits"], F.col("split_pct")),
        },
        run_id, run_ts, model_version,
    )
    path = f"{root}/manifest"
    append_run(spark, m.drop("run_id"), path, run_id, ["run_id"], m.schema)
    return spark.read.schema(m.schema).parquet(path).where(F.col("run_id") == run_id).select(
        *m.columns)


def control_total_history(spark: SparkSession, data_dir: str,
                          run_ids: tuple[str, ...] = ("r1", "r2"), store: str | None = None) -> DataFrame:
    """Append the spine of each run to the history in ``store`` (by default a new folder) and return it all.

    A run id that the history holds is refused.
    """
    from compclose.sources.sinks import append_run, new_output_dir

    path = f"{store or new_output_dir(spark, 'control_totals')}/history"
    spine = recon_spine(spark, data_dir).drop("stage_order")
    cols = ["run_id", "comp_period_id", "stage", "row_count", "total_amount", "variance_to_prev"]
    schema = spine.withColumn("run_id", F.lit("")).select(*cols).schema
    for rid in run_ids:
        append_run(spark, spine, path, rid, ["comp_period_id", "run_id"], schema)
    return spark.read.schema(schema).parquet(path).select(*cols)


def audit_sample_deals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of curated won deals per period for audit."""
    from compclose.operators import audit

    t = Tables(spark, data_dir)
    opps = curation.curate_opportunities(t.raw_opportunities, t.comp_periods)
    return audit.audit_sample_deals(opps, seed)


def customer_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of billing customers and CRM accounts linked through the mapping."""
    from compclose.operators.graph import customer_account_clusters as clusters

    return clusters(Tables(spark, data_dir).account_map)


# ---------------------------------------------------------------- staging and whole runs

def stage_raw_extracts(spark: SparkSession, data_dir: str, load_ts=None) -> DataFrame:
    """Stage the five raw extracts into a new load; rows written per table.

    ``load_ts`` (for rows delivered without an ingest time) defaults to the
    latest ingest time of the delivered deals, so reloading the same delivery
    yields the same rows.
    """
    from compclose.sources import staging

    if load_ts is None:
        load_ts = Tables(spark, data_dir).raw_opportunities.agg(F.max("ingest_ts")).first()[0]
    _, staged = staging.stage_raw_extracts(spark, data_dir, load_ts)
    return staging.staged_counts(staged)


def curate_period_facts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild reps, opportunities and splits as the current version in ``store``; rows per fact and period."""
    from compclose.plans.facts import current_curated_facts, fact_counts, publish_curated_facts
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    store = store or new_output_dir(spark, "curated")
    publish_curated_facts(t.raw_opportunities, t.raw_splits, t.raw_employees, t.comp_periods, store)
    return fact_counts(current_curated_facts(spark, store))


def refresh_curated_tables(spark: SparkSession, data_dir: str, store: str | None = None,
                           load_ends: tuple[str, ...] = ("2025-01-01 00:00:00", "2026-01-01 00:00:00")
                           ) -> DataFrame:
    """Rebuild and publish the curated tables after each raw load; rows and amounts per version.

    Load n holds the rows ingested before the nth of ``load_ends``, a last one all.
    """
    from compclose.plans.facts import publish_curated_facts, version_totals
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    store = store or new_output_dir(spark, "curated_tables")
    for end in (*load_ends, None):
        seen = F.lit(True) if end is None else F.col("ingest_ts") < F.lit(end).cast("timestamp_ntz")
        publish_curated_facts(t.raw_opportunities.where(seen), t.raw_splits.where(seen),
                              t.raw_employees.where(seen), t.comp_periods, store)
    return version_totals(spark, store)


def upsert_opportunity_fact(spark: SparkSession, data_dir: str, log_dir: str | None = None
                            ) -> DataFrame:
    """Merge the CRM extract into the deal fact, one load per ingest day.

    With the ``log_dir`` of an earlier call, only loads it has not seen are taken.
    """
    from compclose.plans.facts import current_fact, deal_log, upsert_loads
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    log = deal_log(spark, log_dir or new_output_dir(spark, "opportunity_fact"))
    return current_fact(upsert_loads(log, t.raw_opportunities), t.comp_periods)


def _close_load_ts(t: Tables):
    return t.raw_opportunities.agg(F.max("ingest_ts")).first()[0]


def run_close(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """Run the whole close (all periods, or one) and summarize every written output."""
    from compclose.plans.close import CloseRun
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    run = CloseRun(spark, data_dir, new_output_dir(spark, "close"), _close_load_ts(t), period)
    return run.run().summary()


def resume_close_run(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop a close after ``stop_after`` steps, resume it, and compare with an uninterrupted run.

    The summary lists every output with its row count and content hash,
    whether the resumed run wrote it, and whether it equals the output of one
    uninterrupted run.
    """
    from compclose.plans.close import CloseRun
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    load_ts = _close_load_ts(t)
    run_dir = new_output_dir(spark, "close_resumed")
    CloseRun(spark, data_dir, run_dir, load_ts).run(stop_after=stop_after)
    resumed = CloseRun(spark, data_dir, run_dir, load_ts).run()
    whole = CloseRun(spark, data_dir, new_output_dir(spark, "close_whole"), load_ts).run()
    a = resumed.summary()
    b = whole.summary().select("output", F.col("row_count").alias("_n"),
                               F.col("content_hash").alias("_h"))
    ran = resumed.ran
    return a.join(b, "output", "full_outer").select(
        "step", "output", "row_count", "content_hash",
        F.col("step").isin(ran).alias("written_on_resume"),
        (F.col("row_count").eqNullSafe(F.col("_n")) & F.col("content_hash").eqNullSafe(F.col("_h")))
        .alias("matches_uninterrupted"),
    )


# ---------------------------------------------------------------- decisions

def _failures(t: Tables) -> dict[str, DataFrame]:
    from compclose.operators.usage import flag_late_usage as late

    _, s, _ = _curated(t)
    return {
        "split_totals_100": checks.check_split_totals_by_type(s).select(
            "comp_period_id", F.col("oppty_id").alias("entity_id")),
        "effective_overlap": checks.check_effective_overlaps(t.rep_assignments, t.comp_periods)
        .select("comp_period_id", F.col("rep_id").alias("entity_id")),
        "inactive_rep_credited": checks.check_inactive_reps(s, t.raw_employees, t.comp_periods)
        .select("comp_period_id", F.col("rep_id").alias("entity_id")),
        "late_usage": late(t.raw_usage).select(
            F.lit(None).cast("string").alias("comp_period_id"),
            F.col("usage_event_id").alias("entity_id")),
        "duplicate_invoice_line_id": checks.check_duplicate_invoices(t.raw_invoices).select(
            F.lit(None).cast("string").alias("comp_period_id"),
            F.col("invoice_line_id").alias("entity_id")),
    }


def exception_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One routed log of check failures, appended to the log in ``store`` (by default a new folder)."""
    from compclose.operators import decisions
    from compclose.sources.sinks import new_output_dir

    t = Tables(spark, data_dir)
    log = decisions.exception_log(_failures(t), decisions.routing_table(spark))
    path = f"{store or new_output_dir(spark, 'exception_log')}/log"
    log.write.mode("append").parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*log.columns)


def go_no_go(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: go only when blocking checks pass, no material issue is open and Finance knows the rest."""
    from compclose.operators import decisions, register

    t = Tables(spark, data_dir)
    _, s, _ = _curated(t)
    dups = checks.check_duplicate_invoices(t.raw_invoices).select(F.col("invoice_line_id").alias("_key"))
    # A repeated missing key blocks the close like any other.
    dup_rows = t.raw_invoices.join(dups, F.col("invoice_line_id").eqNullSafe(F.col("_key")), "left_semi")
    return decisions.go_no_go(
        t.comp_periods, checks.check_split_totals(s),
        checks.check_inactive_reps(s, t.raw_employees, t.comp_periods), dup_rows,
        register.open_issues(t.issue_log, t.payouts, t.rep_assignments, t.comp_plans, t.comp_periods),
    )


def signoff_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: whether sign-off is complete (stages present, variances explained, accrual approved)."""
    from compclose.operators import decisions, register

    t = Tables(spark, data_dir)
    variances = recon_drilldown(spark, data_dir).select(
        "comp_period_id", F.lit("Credited").alias("stage"), F.col("oppty_id").alias("entity_id"), "variance")
    return decisions.signoff_status(
        recon_spine(spark, data_dir), t.comp_periods, variances, register.latest_explanations(t.variance_explanations),
        register.missing_accruals(t.comp_periods, t.variance_explanations))


def classify_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reconciliation variance classified as acceptable, investigate or blocking."""
    from compclose.operators import decisions

    t = Tables(spark, data_dir)
    return decisions.classify_variances(recon_spine(spark, data_dir), t.payouts)


def recon_spine_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, Staged, Credited (eligible), Earned and Paid per period."""
    from compclose.operators import decisions, earnings
    from compclose.sources.sinks import workspace_root

    t = Tables(spark, data_dir)
    opps, _, c = _curated(t)
    p = t.comp_periods

    def totals(df: DataFrame, value) -> DataFrame:
        return df.groupBy("comp_period_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(value).alias("total_amount"))

    bookings = recon.bookings_total(t.raw_opportunities, p)
    staged = totals(opps, F.col("amount"))
    # Credited and Earned both start from eligible credit per period and rep:
    # reduce the credit rows once and keep that (small) table in the shared
    # checkpoint folder, so neither stage recomputes the credit pipeline.
    workspace_root(spark)
    summary = earnings.rep_credit_summary(
        credit.eligible_credit(credit.credit_by_rep(c), t.raw_employees, p)).checkpoint()
    credited = summary.groupBy("comp_period_id").agg(
        F.sum("credit_rows").alias("row_count"), F.sum("credit").alias("total_amount"))
    earn = earnings.earnings_from_credit(
        earnings.component_credit(summary), t.rep_assignments, t.comp_plans, p)
    earned = totals(earn, F.coalesce(F.col("earned"), F.lit(0)))
    paid = totals(t.payouts, F.coalesce(F.col("earned_paid"), F.lit(0.0)).cast("decimal(38,2)")
                  + F.coalesce(F.col("adjustment_paid"), F.lit(0.0)).cast("decimal(38,2)"))
    adj = earnings.approved_adjustments(t.adjustments)
    adj_totals = totals(adj, F.col("amount").cast("decimal(38,2)"))
    reported = totals(earnings.reported_by_rep(t.reported_earnings, p), F.col("reported"))
    return decisions.recon_spine_full(bookings, staged, credited, earned, reported, paid,
                                      adj_totals, p)


def bookings_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals in US dollars, told apart from their product lines by rounding or by more."""
    from compclose.operators import fx

    t = Tables(spark, data_dir)
    return fx.bookings_in_usd(t.raw_opportunities, t.opportunity_lines, t.fx_rates, t.comp_periods)


def fx_rounding_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose converted amount differs from their lines' by currency rounding only."""
    from compclose.operators import fx

    return fx.fx_rounding_variance(bookings_in_usd(spark, data_dir))


def variance_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit and pay variance as acceptable, to investigate or blocking."""
    from compclose.operators import register
    from compclose.sources.sinks import workspace_root

    t = Tables(spark, data_dir)
    workspace_root(spark)
    found = register.variances(recon_drilldown(spark, data_dir), check_earned_vs_paid(spark, data_dir)).checkpoint()
    return register.variance_register(found, t.raw_splits, t.raw_employees, t.rep_assignments, t.comp_plans,
                                      t.comp_periods, t.payouts, t.variance_explanations)


def close_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that still stands between a period and its sign-off."""
    from compclose.operators import decisions, register

    t = Tables(spark, data_dir)
    blocking = {name for name, blocks, _, _ in decisions.ROUTING if blocks}
    return register.close_blockers(
        {name: rows for name, rows in _failures(t).items() if name in blocking},
        check_missing_children(spark, data_dir),
        register.open_issues(t.issue_log, t.payouts, t.rep_assignments, t.comp_plans, t.comp_periods),
        variance_register(spark, data_dir), register.missing_accruals(t.comp_periods, t.variance_explanations))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    from compclose.sources.sinks import new_output_dir

    root = new_output_dir(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_invoice_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: first arrival of each invoice line key; later copies dropped."""
    from compclose.streaming import streams

    sink, ckpt = _stream_dirs(spark, "stream_invoice_first_seen")
    streams.stream_invoice_first_seen(spark, data_dir, sink, ckpt)
    return streams.read_first_seen(spark, sink)


def stream_opportunity_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: CRM batches merged into the current won-deal fact by deal id."""
    from compclose.streaming import streams

    sink, ckpt = _stream_dirs(spark, "stream_opportunity_upserts")
    streams.stream_opportunity_upserts(spark, data_dir, sink, ckpt)
    return streams.read_upserted_fact(spark, sink, Tables(spark, data_dir).comp_periods)


def stream_usage_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: tumbling-hour usage totals by arrival time."""
    from compclose.streaming import streams

    sink, ckpt = _stream_dirs(spark, "stream_usage_hourly_totals")
    streams.stream_usage_hourly_totals(spark, data_dir, sink, ckpt)
    return streams.read_latest_updates(spark, sink, ["window_start"])


def stream_usage_late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming: per period, usage events received and events later than 48 hours."""
    from compclose.streaming import streams

    sink, ckpt = _stream_dirs(spark, "stream_usage_late_flags")
    streams.stream_usage_late_flags(spark, data_dir,
                                    Tables(spark, data_dir).comp_periods, sink, ckpt)
    return streams.read_latest_updates(spark, sink, ["comp_period_id"])
