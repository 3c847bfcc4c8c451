"""Data quality queries for the archived CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import exports
from fleetgauge.plans import streamer
from fleetgauge.session import checkpointed, new_scratch_path
from fleetgauge.sources.archive import read_exports


def export_header_check(
    spark: SparkSession, archive: str, strict: bool = False
) -> DataFrame:
    """Validate export headers against the nine required columns. If ``strict``, any rejected file fails the run."""
    return streamer.check_exports(read_exports(spark, archive).files, strict).drop(
        "path"
    )


def export_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine malformed and incomplete records with their source location, rejection reason and raw text."""
    rejects = streamer.quarantine_rejects(
        read_exports(spark, archive), new_scratch_path(spark, "rejects")
    )
    return rejects.select("file_id", "record_no", "path", "reason", "record_text")


def export_bad_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Count valid and invalid records per accepted export, and the runs that reach the consecutive-error limit."""
    archived_exports = read_exports(spark, archive)
    runs = checkpointed(exports.record_runs(exports.parse_records(archived_exports)))
    report = exports.with_good_after_stop(
        exports.file_report(archived_exports.files, runs), runs
    )
    return report.filter(F.col("status") == "ok").drop("path", "status", "missing")


def hostname_resolution(spark: SparkSession, archive: str) -> DataFrame:
    """Count records and GPUs per resolved hostname, indicating whether the hostname is a fallback."""
    return exports.summarize_hostname_sources(
        exports.parse_records(read_exports(spark, archive))
    )


def stamp_losses(spark: SparkSession, archive: str) -> DataFrame:
    """Count each export's readings lost to key collisions when read timestamps are truncated to seconds."""
    return exports.count_timestamp_collisions(
        exports.parse_records(read_exports(spark, archive))
    )


def duplicate_exports(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate exports, whose readings would be stored again under new read timestamps."""
    return exports.find_duplicate_files(read_exports(spark, archive))
