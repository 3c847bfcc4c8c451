"""A lookup table of GPUs and their placements, updated incrementally from the store regardless of which job loads it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.lookups import GPU_COLUMNS, distinct_gpus
from fleetgauge.session import cached
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table


def refresh_gpu_list(
    spark: SparkSession, store_location: str, location: str
) -> DataFrame:
    """Insert new GPU entries, reading only the rows added to the store since the last refresh.

    Returns the GPU list, where ``store_version`` is the store's version when each entry was inserted.
    The entries and version are committed atomically, so a failed refresh leaves the list unchanged.
    """
    gpu_list = Table(spark, location)
    new_readings, batch = ReadingStore(spark, store_location).table.unseen_by(
        gpu_list.version()
    )
    with cached(
        distinct_gpus(new_readings).withColumn(
            "store_version", F.lit(batch.number).cast("bigint")
        )
    ) as entries:
        gpu_list.insert_absent(entries, GPU_COLUMNS, batch=batch)
    return gpu_list.read()


def stored_gpus(spark: SparkSession, store_location: str, location: str) -> DataFrame:
    """Return the GPU list plus the entries a refresh would add, without writing. May contain duplicates."""
    gpu_list = Table(spark, location)
    list_version = gpu_list.version()
    entries = distinct_gpus(
        ReadingStore(spark, store_location).table.unseen_by(list_version)[0]
    )
    return entries.union(gpu_list.scan(list_version.folders, entries.schema))
