"""Estimate series cardinality over long periods from small, stored daily sketches."""

from pyspark.sql import DataFrame

from fleetgauge.operators import summaries
from fleetgauge.storage.table import Table


def update_cardinality(readings: DataFrame, location: str) -> DataFrame:
    """Upsert the daily sketches for ``readings``, then estimate cardinality from all stored sketches.

    ``readings`` must contain complete days. Earlier days can be omitted, as their readings are never reprocessed.
    """
    sketch_table = Table(readings.sparkSession, location)
    sketch_table.upsert(summaries.daily_sketches(readings), ["day"])
    return summaries.series_cardinality(sketch_table.read())
