"""Data quality queries over the tables in a data directory. Quarantine output goes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.quality import bridge, curated, headlines, ledger, raw_files
from viewmill.schemas import DIM_TABLE, FACT_TABLE
from viewmill.sources.scratch import new_scratch_path
from viewmill.sources.tables import (
    read_curated,
    read_repartitioned,
    read_table,
    read_ledger_messages,
)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw files with invalid paths, content or field types, recording each rejection reason."""
    return raw_files.quarantine_files(
        read_repartitioned(spark, data_dir, "raw_files"),
        new_scratch_path(spark, "quarantine"),
    )


def schema_drift_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw files to show what the declared schema would drop."""
    return raw_files.profile_fields(read_repartitioned(spark, data_dir, "raw_files"))


def run_ledger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily ingest runs, failures, silent errors, delays, durations and throughput."""
    return ledger.summarise_daily_health(read_table(spark, data_dir, "run_ledger"))


def run_ledger_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the run ledger's error messages by pattern and report how often and when each occurred."""
    return ledger.group_error_patterns(
        read_table(spark, data_dir, "run_ledger"), read_ledger_messages(spark, data_dir)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run ledger with the raw zone and fact table to find dates to curate or re-ingest."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("run_ledger", "raw_envelopes", FACT_TABLE)
    )
    return ledger.reconcile_ledger(*tables)


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the curated tables for missing or partially written snapshots, duplicate keys and unmatched ids."""
    return curated.integrity_audit(*read_curated(spark, data_dir))


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fact rows that fail a validation rule and return violation counts per day and rule."""
    fact = read_table(spark, data_dir, FACT_TABLE)
    curated.quarantine_facts(fact, new_scratch_path(spark, "quarantine"))
    return curated.count_violations(fact)


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in cumulative totals, which indicate resets, corrections or relabelled backfills."""
    return curated.find_decreasing_totals(read_table(spark, data_dir, FACT_TABLE))


def dim_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dimension table's text columns per day to help detect bad loads."""
    return curated.profile_text_columns(read_table(spark, data_dir, DIM_TABLE))


def stats_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogued media with no play count and the resulting undercount of total plays, per date."""
    return headlines.compute_stats_coverage(*read_curated(spark, data_dir))


def engagement_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report media with engagement on a 0 to 100 scale and their effect on the mean, per date."""
    return headlines.classify_engagement_scales(*read_curated(spark, data_dir))


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backfilled dates in the raw zone and how far their totals exceed the curated history."""
    return headlines.audit_backfills(
        read_table(spark, data_dir, "raw_envelopes"),
        read_table(spark, data_dir, FACT_TABLE),
    )


def total_plays_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each change in total plays into viewing, corrections, new and delisted media, and failed lookups."""
    return bridge.build_plays_bridge(*read_curated(spark, data_dir))
