"""Gateway read queries: list GPUs and fetch a GPU's readings in an inclusive time window.

A range join of requests to readings on ``uuid`` and time would pair every request for a high-volume GPU
with all of its readings. Instead, readings are first counted per time bucket. Only buckets that can
contribute to a response are fetched and numbered, each window is mapped to a range of row numbers, and
each request is joined only to the readings in its response.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.defaults import DEFAULT_WINDOW, RESPONSE_LIMIT
from fleetgauge.functions.text import null_to_empty
from fleetgauge.functions.times import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    MINUTE,
    floor_to,
    from_micros,
    instant,
    parse_instant,
    parse_rfc3339,
    shift_timestamp,
    to_utc_date,
)
from fleetgauge.operators import ordered
from fleetgauge.operators.rows import join_skewed, with_computed
from fleetgauge.storage.folders import Scratch

GPU_COLUMNS = ("id", "hostname", "gpu_id", "model_name")
GPU_ORDER = ("hostname", "gpu_id", "id", "model_name")
ENTRY_COLUMNS = (
    "timestamp",
    "metric_name",
    "value",
    "hostname",
    "gpu_id",
    "model_name",
)
# Oldest first. The remaining store key columns break ties, so truncation is deterministic.
ENTRY_ORDER = ("timestamp", "metric_name", "hostname", "gpu_id")

# Width of the time buckets used to count readings per GPU.
_BUCKET_WIDTH = 10 * MINUTE
# Requests are joined to a GPU's readings in blocks of this many consecutive rows.
_BLOCK_SIZE = 64


@dataclass(frozen=True)
class TimeWindow:
    """A time range with inclusive bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError("the window starts after it ends")

    @classmethod
    def resolve(cls, start: str | None, end: str | None, now: datetime) -> "TimeWindow":
        """Parse optional RFC 3339 bounds. ``start`` defaults to one hour before ``now``, and ``end`` to ``now``."""
        return cls(
            parse_instant(start) if start else now - DEFAULT_WINDOW,
            parse_instant(end) if end else now,
        )

    def holds(self, ts_col: str) -> Column:
        """Check whether the timestamp column ``ts_col`` is within the window."""
        return F.col(ts_col).between(instant(self.start), instant(self.end))


ALL_TIME = TimeWindow(MIN_TIMESTAMP, MAX_TIMESTAMP)


def distinct_gpus(readings: DataFrame) -> DataFrame:
    """Return the distinct combinations of GPU, host, slot and model name."""
    return readings.withColumnRenamed("uuid", "id").select(*GPU_COLUMNS).distinct()


def list_gpus(readings: DataFrame) -> DataFrame:
    """Return ``distinct_gpus`` with a ``position`` ordered by host and slot. Slots sort lexicographically."""
    return ordered.with_position(distinct_gpus(readings), GPU_ORDER, "position")


def gpu_exists(readings: DataFrame, uuid: str) -> bool:
    """Check whether the GPU has any readings. The scan stops at the first match."""
    return not readings.filter(F.col("uuid") == uuid).isEmpty()


def _select_entries(readings: DataFrame) -> DataFrame:
    return readings.withColumnRenamed("ts", "timestamp").select("uuid", *ENTRY_COLUMNS)


def _collect_sorted_entries(order_col: str) -> Column:
    """Collect a group's entries into a sorted array. Callers must first limit each group to one response."""
    entries = F.collect_list(
        F.struct(order_col, F.struct(*ENTRY_COLUMNS).alias("entry"))
    )
    return F.sort_array(entries)["entry"]


def _envelope_columns() -> dict[str, Column]:
    data = F.coalesce("data", F.array())
    return {"id": F.col("uuid"), "count": F.size(data).cast("bigint"), "data": data}


def telemetry_window(
    readings: DataFrame, uuid: str, window: TimeWindow, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Return one GPU's oldest ``cap`` readings in ``window``, with a 1-based ``position``."""
    entries = _select_entries(
        readings.filter((F.col("uuid") == uuid) & window.holds("ts"))
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("uuid").orderBy(*ENTRY_ORDER))
        .cast("bigint")
    )
    return (
        entries.orderBy(*ENTRY_ORDER)
        .limit(cap)
        .select(position.alias("position"), *ENTRY_COLUMNS)
    )


def oldest_in_window(
    readings: DataFrame, window: TimeWindow, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Compute ``telemetry_window`` for all GPUs at once."""
    entries = _select_entries(readings.filter(window.holds("ts")))
    numbered = ordered.scan(
        entries, ["uuid"], ENTRY_ORDER, position=ordered.row_number()
    )
    return numbered.filter(F.col("position") <= cap)


def fleet_envelopes(
    gpus: DataFrame, readings: DataFrame, window: TimeWindow, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Build the ``(id, count, data)`` response over ``window`` for each UUID in ``gpus``; ``data`` may be empty."""
    payloads = (
        oldest_in_window(readings, window, cap)
        .groupBy("uuid")
        .agg(_collect_sorted_entries("position").alias("data"))
    )
    all_gpus = gpus.select("uuid").distinct().join(payloads, "uuid", "left")
    return all_gpus.select(
        *(column.alias(name) for name, column in _envelope_columns().items())
    )


def history_pages(readings: DataFrame, page_size: int = RESPONSE_LIMIT) -> DataFrame:
    """Paginate each GPU's full history into numbered pages of ``page_size`` readings."""
    numbered = ordered.scan(
        _select_entries(readings), ["uuid"], ENTRY_ORDER, number=ordered.row_number()
    )
    return numbered.groupBy("uuid", _page_number(page_size)).agg(
        F.count("*").alias("count"), _collect_sorted_entries("number").alias("data")
    )


def page_index(readings: DataFrame, page_size: int = RESPONSE_LIMIT) -> DataFrame:
    """Return the row count and time range of each page in ``history_pages``, using only ``uuid`` and ``ts``."""
    timestamps = readings.select("uuid", "ts")
    numbered = ordered.scan(
        timestamps,
        ["uuid"],
        ["ts"],
        number=ordered.row_number(),
        more=ordered.has_next(),
    )
    return numbered.groupBy("uuid", _page_number(page_size)).agg(
        F.count("*").alias("count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bool_or(F.col("more").isNull()).alias("is_last"),
    )


def _page_number(page_size: int) -> Column:
    return (F.floor((F.col("number") - 1) / page_size) + 1).alias("page")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Validate telemetry requests, adding ``window_start`` and ``window_end``, or an ``error`` if invalid."""

    def parse_bound(name: str, default: Column) -> Column:
        return F.when(null_to_empty(name) == "", default).otherwise(
            parse_rfc3339(F.col(name))
        )

    resolved = with_computed(
        requests.filter(F.col("route") == "telemetry"),
        window_start=parse_bound(
            "start_time", shift_timestamp("requested_at", -DEFAULT_WINDOW)
        ),
        window_end=parse_bound("end_time", F.col("requested_at")),
    )
    start = F.col("window_start")
    end = F.col("window_end")
    error = (
        F.when(null_to_empty("uuid") == "", "missing_id")
        .when(start.isNull(), "invalid_start_time")
        .when(end.isNull(), "invalid_end_time")
        .when(start > end, "start_after_end")
    )
    return resolved.withColumns(
        {
            "error": error,
            "window_start": F.when(error.isNull(), start),
            "window_end": F.when(error.isNull(), end),
        }
    )


def requested_spans(requests: DataFrame) -> list[tuple[datetime, datetime]]:
    """Return one time range per window start date, together overlapping exactly the days valid requests query."""
    windows = resolve_requests(requests).filter(F.col("error").isNull())
    spans = windows.groupBy(to_utc_date("window_start")).agg(
        F.unix_micros(F.min("window_start")).alias("start"),
        F.unix_micros(F.max("window_end")).alias("end"),
    )
    return [
        (from_micros(start), from_micros(end))
        for start, end in spans.select("start", "end").collect()
    ]


def request_statuses(requests: DataFrame, gpus: DataFrame) -> DataFrame:
    """Return ``resolve_requests`` with a ``status``: 400 if invalid, 404 if the UUID is not in ``gpus``, else 200."""
    known_gpus = gpus.select("uuid").distinct().withColumn("known", F.lit(True))
    is_invalid = F.col("error").isNotNull()
    is_unknown = F.col("known").isNull()
    return (
        join_skewed(resolve_requests(requests), known_gpus, ["uuid"], "left")
        .withColumns(
            {
                "status": F.when(is_invalid, 400).when(is_unknown, 404).otherwise(200),
                "error": F.coalesce("error", F.when(is_unknown, "not_found")),
            }
        )
        .drop("known")
    )


def gateway_counters(requests: DataFrame, gpus: DataFrame) -> DataFrame:
    """Count requests by status for each gateway. List requests always succeed, and probes are not counted."""
    other_requests = requests.filter(F.col("route") != "telemetry").select(
        "gateway_id", F.when(F.col("route") == "list", 200).alias("status")
    )
    statuses = (
        request_statuses(requests, gpus)
        .select("gateway_id", "status")
        .unionByName(other_requests)
    )
    status = F.col("status")
    return statuses.groupBy("gateway_id").agg(
        F.count(status).alias("requests_total"),
        F.count_if(status == 200).alias("requests_success_total"),
        F.count_if(status != 200).alias("requests_error_total"),
        F.count_if(status == 400).alias("bad_requests"),
        F.count_if(status == 404).alias("not_found"),
    )


def _requested_buckets(windows: DataFrame, entries: DataFrame, cap: int) -> DataFrame:
    """Return ``uuid``, ``bucket`` and ``weight`` (entry count) for each time bucket overlapping a request window.

    A bucket is ``needed`` if it contains a window bound or is within ``cap`` entries after a window start. The
    window function processes one row per bucket, regardless of a GPU's reading or request volume.
    """
    start = floor_to("window_start", _BUCKET_WIDTH)
    end = floor_to("window_end", _BUCKET_WIDTH)
    bounds = F.stack(F.lit(2), start, end, F.lit(True), end, end, F.lit(False)).alias(
        "bucket", "until", "starts"
    )
    buckets = (
        entries.select("uuid", floor_to("timestamp", _BUCKET_WIDTH).alias("bucket"))
        .unionByName(windows.select("uuid", bounds), allowMissingColumns=True)
        .groupBy("uuid", "bucket")
        .agg(
            F.count_if(F.isnull("until")).alias("weight"),
            *(F.max(name).alias(name) for name in ("until", "starts")),
        )
    )
    running_window = Window.partitionBy("uuid").orderBy("bucket")
    running_count = F.col("through")
    weight = F.col("weight")
    within_cap = (
        running_count - weight
        <= F.max(F.when(F.col("starts"), running_count)).over(running_window) + cap
    )
    return (
        buckets.withColumn("through", F.sum(weight).over(running_window))
        .withColumns(
            {
                "needed": F.isnotnull("until") | within_cap,
                "until": F.max("until").over(running_window),
            }
        )
        .filter((F.col("bucket") <= F.col("until")) & (weight > 0))
        .select("uuid", "bucket", "weight", "needed")
    )


def _resolve_entry_ranges(
    requests: DataFrame, entries: DataFrame, cap: int
) -> tuple[DataFrame, DataFrame]:
    """Number the candidate response entries and map each request's window to a range of row numbers.

    Returns those entries with a ``number``, and ``(request_id, uuid, skipped, matched)``: a window contains
    ``matched`` entries starting at offset ``skipped``. Window bounds are sorted together with the entries,
    so one running count produces both results. Each unneeded bucket is collapsed into one weighted row.
    """
    windows = resolve_requests(requests).filter(F.col("error").isNull())
    buckets = _requested_buckets(windows, entries, cap)
    needed = buckets.filter("needed").select("uuid", "bucket")
    candidates = join_skewed(
        entries.withColumn("bucket", floor_to("timestamp", _BUCKET_WIDTH)),
        needed,
        needed.columns,
    )
    pruned_buckets = buckets.filter(~F.col("needed")).select(
        "uuid", F.col("bucket").alias("timestamp"), "weight"
    )

    # On timestamp ties, window starts sort before the entries (side 0) and window ends after them.
    sides = F.stack(F.lit(2), "window_start", F.lit(-1), "window_end", F.lit(1))
    bounds = windows.select(
        "request_id", "uuid", sides.alias("timestamp", "side"), F.lit(0).alias("weight")
    )
    timeline = (
        candidates.select(
            *entries.columns, F.lit(0).alias("side"), F.lit(1).alias("weight")
        )
        .unionByName(bounds, allowMissingColumns=True)
        .unionByName(pruned_buckets, allowMissingColumns=True)
    )
    order = [
        "timestamp",
        "side",
        *(name for name in ENTRY_ORDER[1:] if name in entries.columns),
    ]
    with Scratch(entries.sparkSession) as scratch:
        numbered = ordered.scan(
            scratch.save(timeline),
            ["uuid"],
            order,
            number=ordered.total(F.col("weight")),
        )
        numbered = Scratch(entries.sparkSession).save(numbered)

    ranges = (
        numbered.filter(F.col("side") != 0)
        .groupBy("request_id", "uuid")
        .agg(
            F.min("number").alias("skipped"),
            (F.max("number") - F.min("number")).alias("matched"),
        )
    )
    return (
        numbered.filter(F.col("side") == 0).select(*entries.columns, "number"),
        ranges,
    )


def lookup_rows(
    requests: DataFrame, readings: DataFrame, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Compute ``telemetry_window`` for every valid telemetry request, with one row per request and reading."""
    numbered, ranges = _resolve_entry_ranges(requests, _select_entries(readings), cap)
    offset = F.col("skipped")
    limit = F.least("matched", F.lit(cap))
    blocks = F.sequence(
        F.floor((offset + 1) / _BLOCK_SIZE), F.floor((offset + limit) / _BLOCK_SIZE)
    )
    position = F.col("number") - offset
    return (
        ranges.filter(limit > 0)
        .withColumn("block", F.explode(blocks))
        .join(
            numbered.withColumn("block", F.floor(F.col("number") / _BLOCK_SIZE)),
            ["uuid", "block"],
        )
        .filter(position.between(1, limit))
        .select("request_id", position.alias("position"), *ENTRY_COLUMNS)
    )


def responses(
    requests: DataFrame, gpus: DataFrame, readings: DataFrame, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Build the response to each telemetry request: a ``status`` with either ``id, count, data`` or an ``error``."""
    payloads = (
        lookup_rows(requests, readings, cap)
        .groupBy("request_id")
        .agg(_collect_sorted_entries("position").alias("data"))
    )
    succeeded = F.col("status") == 200
    return (
        request_statuses(requests, gpus)
        .join(payloads, "request_id", "left")
        .select(
            "request_id",
            "status",
            *(
                F.when(succeeded, column).alias(name)
                for name, column in _envelope_columns().items()
            ),
            "error",
        )
    )


def truncated_lookups(
    requests: DataFrame, readings: DataFrame, cap: int = RESPONSE_LIMIT
) -> DataFrame:
    """Return requests that match more than ``cap`` readings, with the timestamp to resume from."""
    numbered, ranges = _resolve_entry_ranges(
        requests, _select_entries(readings).select("uuid", "timestamp"), cap
    )
    last_row_number = F.col("skipped") + cap
    return (
        ranges.filter(F.col("matched") > cap)
        .withColumn("number", F.explode(F.array(last_row_number, last_row_number + 1)))
        .join(numbered, ["uuid", "number"])
        .groupBy(
            "request_id", "uuid", "matched", (F.col("matched") - cap).alias("omitted")
        )
        .agg(
            F.max("timestamp").alias("resume_at"),
            (F.min("timestamp") == F.max("timestamp")).alias("splits_instant"),
        )
    )
