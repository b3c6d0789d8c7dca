"""Audits exposed as named queries with the signature (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.audits import layers, log, star
from kerbside.sources.lake import DataFolder, Lake


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every message that can never reach silver to a quarantine table, with the rejection reason."""
    quarantine = log.get_quarantine_table(Lake.scratch(spark))
    quarantine.append_new(
        log.get_rejected_messages(DataFolder(spark, data_dir).messages())
    )
    return quarantine.read()


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, including those the fixed schemas drop."""
    return log.detect_schema_drift(DataFolder(spark, data_dir).messages())


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, gaps and timestamp regressions per partition, to validate the log before a replay."""
    return log.audit_offsets(DataFolder(spark, data_dir).messages())


def log_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between booking and message arrival per hour, to help tune the allowed lateness."""
    return log.compute_arrival_delay(DataFolder(spark, data_dir).messages())


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how streaming and batch parse the six measures, to explain differing totals from the same log."""
    return log.check_parsing_parity(DataFolder(spark, data_dir).messages())


def bronze_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each bronze field that are null, blank, padded or rejected by silver."""
    return layers.profile_field_quality(DataFolder(spark, data_dir).bronze())


def bronze_booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings with conflicting duplicate records, and list the fields that differ."""
    return layers.find_booking_conflicts(DataFolder(spark, data_dir).bronze())


def ride_status_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver bookings with inconsistent status, flags, fare or ratings."""
    return layers.find_status_inconsistencies(DataFolder(spark, data_dir).silver())


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location spelling variants in silver, which the star schema treats as separate locations."""
    return layers.find_location_name_variants(DataFolder(spark, data_dir).silver())


def silver_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between silver and the stored facts, as a check before loading gold."""
    data = DataFolder(spark, data_dir)
    return layers.compute_distribution_drift(data.silver(), data.facts())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booking ids across the log, bronze, silver and gold to show what each layer is missing."""
    data = DataFolder(spark, data_dir)
    return layers.reconcile_layers(
        data.messages(), data.bronze(), data.silver(), data.facts()
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and ambiguous foreign keys in the stored star schema."""
    return star.check_referential_integrity(DataFolder(spark, data_dir).star())
