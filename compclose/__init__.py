"""Spark-native engine for auditing the monthly close of sales commissions.

The package stages CRM, HR, billing and usage extracts, curates them into
period-stamped facts, allocates deal credit to reps, runs the data checks that
block a close, reconciles totals from bookings through to payout and traces
disputed deals.  Every operator is a function from DataFrames to a lazy
DataFrame, so one call covers all compensation periods at once and Catalyst
plans the whole job.

Layout:

* ``sources``   - declared schemas, typed readers, staging and sinks
* ``functions`` - reusable column expressions (money, time, fingerprints)
* ``operators`` - the close operators (curation, checks, recon, earnings...)
* ``plans``     - multi-step close runs that write and resume
* ``streaming`` - Structured Streaming monitors and upserts
* ``jobs``      - one ``(spark, data_dir)`` entry point per report
"""

from compclose.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
