"""GPU fleet telemetry on Spark: strict ingestion, a keyed store, lookups and message delivery tracking."""

__version__ = "0.1.0"
