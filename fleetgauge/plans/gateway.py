"""Read-only jobs that serve queries from the store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.defaults import RESPONSE_LIMIT
from fleetgauge.operators import lookups
from fleetgauge.operators.lookups import TimeWindow
from fleetgauge.plans.gpu_list import stored_gpus
from fleetgauge.session import checkpointed
from fleetgauge.storage.json_lines import write_json_lines
from fleetgauge.storage.store import TimeRange, read_readings


class UnknownGpu(LookupError):
    """Raised when the store has no readings for a GPU in any time range."""


@dataclass(frozen=True)
class Gateway:
    """Serves queries from the store or plain Parquet at ``store_location``, with up to ``cap`` readings per response.

    Listing GPUs requires a full table scan, unless ``gpu_list`` points to the lookup table maintained by
    ``plans.gpu_list.refresh_gpu_list``. In that case, only readings added since its last refresh are scanned.
    Every ``output`` must be a new folder.
    """

    spark: SparkSession
    store_location: str
    gpu_list: str | None = None
    cap: int = RESPONSE_LIMIT

    def gpus(self) -> DataFrame:
        """Return the list of GPUs, numbered in host and slot order."""
        return lookups.list_gpus(self._cards())

    def export_gpus(self, output: str) -> DataFrame:
        """Write the GPU list as JSON Lines, preserving its order across files, and return it."""
        gpus = self.gpus()
        write_json_lines(gpus.drop("position"), output)
        return gpus

    def telemetry(
        self,
        uuid: str,
        start: str | None = None,
        end: str | None = None,
        now: datetime | None = None,
    ) -> DataFrame:
        """Return a GPU's earliest readings from ``start`` to ``end``, defaulting to the hour ending at ``now``.

        Raises ``ValueError`` for an empty ID, a timestamp that is not RFC 3339 or a start after the end, and
        ``UnknownGpu`` for an unknown GPU. Returns no rows for a known GPU with no readings in the window.
        """
        if not uuid:
            raise ValueError("the GPU id is empty")
        window = TimeWindow.resolve(start, end, now or datetime.now(UTC))
        readings = self._readings([(window.start, window.end)])
        if not lookups.gpu_exists(readings, uuid) and not lookups.gpu_exists(
            self._cards(), uuid
        ):
            raise UnknownGpu(uuid)
        return lookups.telemetry_window(readings, uuid, window, self.cap)

    def serve(self, requests: DataFrame, output: str) -> DataFrame:
        """Write one JSON response per telemetry request and return the responses."""
        readings = self._readings(lookups.requested_spans(requests))
        responses = checkpointed(
            lookups.responses(requests, self._cards(), readings, self.cap)
        )
        write_json_lines(responses, output)
        return responses

    def export_recent(self, output: str, now: datetime) -> DataFrame:
        """Write and return each GPU's response for the default window ending at ``now``."""
        window = TimeWindow.resolve(None, None, now)
        readings = self._readings([(window.start, window.end)])
        responses = checkpointed(
            lookups.fleet_envelopes(self._cards(), readings, window, self.cap)
        )
        write_json_lines(responses, output)
        return responses

    def export_history(self, output: str) -> DataFrame:
        """Write all readings as JSON pages to ``<output>/pages``. Returns the page index, saved to ``<output>/index``."""
        readings = self._readings()
        index = lookups.page_index(readings, self.cap)
        write_json_lines(
            lookups.history_pages(readings, self.cap).withColumnRenamed("uuid", "id"),
            f"{output}/pages",
        )
        index.write.parquet(f"{output}/index")
        return self.spark.read.schema(index.schema).parquet(f"{output}/index")

    def _readings(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        return read_readings(self.spark, self.store_location, time_ranges)

    def _cards(self) -> DataFrame:
        if self.gpu_list is None:
            return self._readings()
        return stored_gpus(
            self.spark, self.store_location, self.gpu_list
        ).withColumnRenamed("id", "uuid")
