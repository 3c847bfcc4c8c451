"""Command-line interface. Each command is a function whose signature and docstring define its arguments and help."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import parse_instant
from fleetgauge.operators.exports import TimeSource
from fleetgauge.operators.leases import QueueRules
from fleetgauge.plans import collector, compaction, queue, retention, streamer, training
from fleetgauge.plans.gateway import Gateway, UnknownGpu
from fleetgauge.plans.gpu_list import refresh_gpu_list
from fleetgauge.plans.rollup import refresh_rollup
from fleetgauge.queries.catalog import REPORTS
from fleetgauge.schema import MetricNames
from fleetgauge.session import build_session
from fleetgauge.sources.archive import read_log, read_queue_logs
from fleetgauge.sources.csv_files import single_reader_provenance, read_csv_files
from fleetgauge.sources.lines import (
    lines_to_requests,
    lines_with_file_metadata,
    read_text,
)
from fleetgauge.sources.streams import (
    FILES_PER_BATCH,
    read_line_stream,
    read_log_stream,
)
from fleetgauge.storage.database import Database
from fleetgauge.storage.folders import Scratch
from fleetgauge.storage.json_lines import row_to_json
from fleetgauge.storage.store import ReadingStore, read_readings
from fleetgauge.storage.table import Table
from fleetgauge.streaming import fleet as live_fleet
from fleetgauge.streaming import ingest as live_ingest
from fleetgauge.streaming import queue as live_queue
from fleetgauge.streaming import streamers as live_streamers

ModelKind = Literal["faults", "temperature"]

COMMANDS: list[Callable[..., None]] = []

# Maps a parameter's annotated type to the function that parses its argument string.
_ARGUMENT_PARSERS = {
    datetime: parse_instant,
    date: date.fromisoformat,
    MetricNames: MetricNames.parse,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a command. Keyword-only parameters become options; durations are given in seconds."""
    COMMANDS.append(function)
    return function


@command
def check_exports(spark: SparkSession, folder: str, *, strict: bool = False) -> None:
    """Print the CSV exports with invalid headers; with --strict, fail if there are any."""
    with Scratch(spark) as scratch:
        files = single_reader_provenance()(read_csv_files(spark, folder, scratch)).files
        _print_rows(
            streamer.check_exports(files, strict).filter(F.col("status") != "ok")
        )


@command
def send_exports(
    spark: SparkSession,
    folder: str,
    *,
    output: str,
    bad_limit: int = defaults.BAD_RECORD_LIMIT,
    reader_host: str | None = None,
    read_at: datetime | None = None,
    read_interval: timedelta = defaults.READ_INTERVAL,
) -> None:
    """Convert new CSV exports to JSON messages."""
    provenance = single_reader_provenance(reader_host, read_at, read_interval)
    with Scratch(spark) as scratch:
        messages = streamer.send_exports(
            spark, folder, output, scratch, bad_limit, provenance
        )
        print(json.dumps(messages.counts()))


@command
def load_exports(
    spark: SparkSession,
    folder: str,
    *,
    store: str,
    output: str,
    time: Literal["read", "source"] = "read",
    bad_limit: int = defaults.BAD_RECORD_LIMIT,
    reader_host: str | None = None,
    read_at: datetime | None = None,
    read_interval: timedelta = defaults.READ_INTERVAL,
) -> None:
    """Load CSV exports into the store, using the read time or, for a backfill, the source timestamp."""
    provenance = single_reader_provenance(reader_host, read_at, read_interval)
    ingested = streamer.load_exports(
        spark, folder, store, output, TimeSource(time), bad_limit, provenance
    )
    print(json.dumps(ingested.counts()))


@command
def load_sent(
    spark: SparkSession,
    folder: str,
    *,
    store: str,
    output: str,
    max_bytes: int = defaults.MAX_BODY_BYTES,
) -> None:
    """Load the JSON messages that send-exports wrote into the store, in the order in which they were sent."""
    print(
        json.dumps(
            streamer.load_sent(
                spark, folder, ReadingStore(spark, store), output, max_bytes
            ).counts()
        )
    )


@command
def accept_requests(
    spark: SparkSession,
    requests: str,
    *,
    output: str,
    max_bytes: int = defaults.MAX_BODY_BYTES,
) -> None:
    """Split a log of publish requests into accepted messages and quarantined requests."""
    accepted, rejected = queue.accept_requests(
        read_log(spark, requests, "publish_requests"), output, max_bytes
    )
    print(json.dumps({"accepted": accepted.count(), "rejected": rejected.count()}))


@command
def load_json_lines(
    spark: SparkSession,
    folder: str,
    *,
    store: str,
    output: str,
    max_bytes: int = defaults.MAX_BODY_BYTES,
) -> None:
    """Load files with one JSON message per line into the store."""
    requests = lines_to_requests(lines_with_file_metadata(read_text(spark, folder)))
    print(
        json.dumps(
            queue.ingest_requests(
                requests, ReadingStore(spark, store), output, max_bytes
            ).counts()
        )
    )


@command
def load_polls(
    spark: SparkSession, polls: str, *, store: str, output: str, writers: int = 1
) -> None:
    """Load a log of poll responses into the store, with one or more concurrent writers."""
    for ingested in collector.collect_in_parallel(
        read_log(spark, polls, "consume_responses"), store, output, writers
    ):
        print(json.dumps(ingested.counts()))


@command
def acknowledge_polls(
    spark: SparkSession, polls: str, *, store: str, output: str
) -> None:
    """Load a log of poll responses into the store, then write the pending ack requests."""
    requests = collector.collect_and_acknowledge(
        read_log(spark, polls, "consume_responses"), store, output
    )
    print(json.dumps({"ack_requests": requests.count()}))


@command
def load_messages(spark: SparkSession, messages: str, *, store: str) -> None:
    """Load a log of queued messages into the store."""
    added = queue.merge_messages(
        read_log(spark, messages, "queue_messages"), ReadingStore(spark, store)
    )
    print(json.dumps({"added": added.count}))


@command
def load_database(spark: SparkSession, messages: str, *, database: str) -> None:
    """Load a log of queued messages into the readings table at a postgresql:// URL or in a SQLite file."""
    queue.load_database(
        read_log(spark, messages, "queue_messages"), Database.at(database)
    )


@command
def load_readings(spark: SparkSession, parquet: str, *, store: str) -> None:
    """Validate typed readings, such as a database dump, and load them into the store."""
    print(
        json.dumps(
            {
                "added": ReadingStore(spark, store)
                .load(read_log(spark, parquet, "gpu_metrics"))
                .count
            }
        )
    )


@command
def watch(
    spark: SparkSession,
    kind: Literal["exports", "json-lines", "requests", "polls"],
    folder: str,
    *,
    store: str,
    output: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    idle_wait: timedelta | None = None,
    time: Literal["read", "source"] = "read",
    bad_limit: int = defaults.BAD_RECORD_LIMIT,
    reader_host: str | None = None,
    read_at: datetime | None = None,
    read_interval: timedelta = defaults.READ_INTERVAL,
    max_bytes: int = defaults.MAX_BODY_BYTES,
) -> None:
    """Stream new files from a directory into the store. Without --idle-wait, stop after all available files."""
    provenance = single_reader_provenance(reader_host, read_at, read_interval)
    start_exports = partial(
        live_ingest.load_exports,
        time_source=TimeSource(time),
        bad_limit=bad_limit,
        provenance=provenance,
    )
    start_query, log = {
        "exports": (start_exports, None),
        "json-lines": (partial(live_ingest.load_json_lines, max_bytes=max_bytes), None),
        "requests": (
            partial(live_ingest.load_requests, max_bytes=max_bytes),
            "publish_requests",
        ),
        "polls": (live_ingest.collect_polls, "consume_responses"),
    }[kind]
    stream = (
        read_log_stream(spark, folder, log, files_per_batch)
        if log
        else read_line_stream(spark, folder, files_per_batch)
    )
    start_query(stream, store, output, progress, idle_wait).awaitTermination()


@command
def keep(
    spark: SparkSession,
    kind: Literal[
        "gpu-list",
        "latest",
        "host-load",
        "sessions",
        "rates",
        "messages",
        "ack-matches",
        "ledger",
    ],
    landing: str,
    *,
    table: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    idle_wait: timedelta | None = None,
    period: timedelta = defaults.LIVE_PERIOD,
    gap: timedelta = defaults.REPORTING_GAP,
    reaper_interval: timedelta = defaults.REAPER_INTERVAL,
    max_attempts: int = defaults.MAX_ATTEMPTS,
    metrics: MetricNames = MetricNames(),
) -> None:
    """Maintain a streaming table from the Parquet files that arrive in LANDING/<log name>."""
    queue_config = QueueRules(reaper_interval, max_attempts)

    def start_ledger(
        messages: DataFrame,
        deliveries: DataFrame,
        acks: DataFrame,
        location: str,
        *args: object,
    ):
        return live_queue.MessageStateTable(
            spark, location, queue_config, period
        ).follow(messages, deliveries, acks, *args)

    start_query, *logs = {
        "gpu-list": (live_fleet.keep_gpu_list, "gpu_metrics"),
        "latest": (live_fleet.keep_latest_readings, "gpu_metrics"),
        "host-load": (
            partial(live_fleet.keep_host_load, period=period, metrics=metrics),
            "gpu_metrics",
        ),
        "sessions": (
            partial(live_fleet.keep_sessions, gap=gap, metrics=metrics),
            "gpu_metrics",
        ),
        "rates": (partial(live_streamers.keep_rates, period=period), "streamer_events"),
        "messages": (live_queue.deduplicate_messages, "queue_messages"),
        "ack-matches": (
            partial(live_queue.match_acks, rules=queue_config, period=period),
            "deliveries",
            "ack_requests",
        ),
        "ledger": (start_ledger, "queue_messages", "deliveries", "ack_requests"),
    }[kind]
    streams = (
        read_log_stream(spark, f"{landing}/{log}", log, files_per_batch) for log in logs
    )
    start_query(*streams, table, progress, idle_wait).awaitTermination()


@command
def live_states(
    spark: SparkSession,
    table: str,
    *,
    tidy: bool = False,
    period: timedelta = defaults.LIVE_PERIOD,
    max_attempts: int = defaults.MAX_ATTEMPTS,
) -> None:
    """Count messages by state in a table written by "keep ledger"; with --tidy, merge its late events first."""
    state_table = live_queue.MessageStateTable(
        spark, table, QueueRules(max_attempts=max_attempts), period
    )
    if tidy:
        state_table.tidy()
    _print_rows(state_table.states().groupBy("state").count().orderBy("state"))


@command
def compact(
    spark: SparkSession,
    *,
    store: str,
    before: date,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> None:
    """Compact the store's daily partitions before a date into files of a target size."""
    _print_rows(compaction.compact(spark, store, before, target_bytes).orderBy("day"))


@command
def compact_table(
    spark: SparkSession, table: str, *, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> None:
    """Compact the small files of an append-only table, such as a quarantine table or a stream's log."""
    print(json.dumps(compaction.compact_table(spark, table, target_bytes)))


@command
def rollup(spark: SparkSession, *, store: str, table: str) -> None:
    """Refresh an hourly rollup table from the store."""
    refresh_rollup(spark, store, table)


@command
def refresh_gpus(spark: SparkSession, *, store: str, gpu_list: str) -> None:
    """Incrementally refresh a GPU list, reading only the rows stored since the last refresh."""
    refresh_gpu_list(spark, store, gpu_list)


@command
def expire(spark: SparkSession, *, store: str, summaries: str, cut: datetime) -> None:
    """Replace readings before a cutoff with hourly summaries, and print the directories that can then be deleted."""
    for folder in retention.expire_readings(spark, store, summaries, cut):
        print(folder)


@command
def daily_history(
    spark: SparkSession, *, store: str, summaries: str, output: str
) -> None:
    """Write daily statistics per GPU and metric as Parquet, from the store and the summaries of expired readings."""
    retention.daily_history(spark, store, summaries).write.parquet(output)


@command
def show(spark: SparkSession, table: str) -> None:
    """Print the rows of a table maintained by a job, such as a quarantine table."""
    _print_rows(Table(spark, table).read())


@command
def retired(spark: SparkSession, table: str) -> None:
    """Print the directories that a table or store no longer references. Delete them only while no job is using it."""
    for folder in Table(spark, table).retired_folders():
        print(folder)


@command
def gpus(
    spark: SparkSession,
    *,
    store: str,
    gpu_list: str | None = None,
    output: str | None = None,
) -> None:
    """List the GPUs ordered by host and slot, to stdout or to a new directory."""
    gateway = Gateway(spark, store, gpu_list)
    if output:
        gateway.export_gpus(output)
    else:
        _print_in_order(gateway.gpus())


@command
def telemetry(
    spark: SparkSession,
    uuid: str,
    *,
    store: str,
    start: str | None = None,
    end: str | None = None,
    now: datetime | None = None,
    gpu_list: str | None = None,
    cap: int = defaults.RESPONSE_LIMIT,
) -> None:
    """Print one GPU's readings in an inclusive time range, by default the last hour."""
    _print_in_order(
        Gateway(spark, store, gpu_list, cap).telemetry(uuid, start, end, now)
    )


@command
def serve(
    spark: SparkSession,
    requests: str,
    *,
    store: str,
    output: str,
    gpu_list: str | None = None,
    cap: int = defaults.RESPONSE_LIMIT,
) -> None:
    """Write one JSON response for each request in a log of gateway requests."""
    Gateway(spark, store, gpu_list, cap).serve(
        read_log(spark, requests, "api_requests"), output
    )


@command
def recent(
    spark: SparkSession,
    *,
    store: str,
    output: str,
    now: datetime | None = None,
    gpu_list: str | None = None,
) -> None:
    """Write every GPU's response for the last hour."""
    Gateway(spark, store, gpu_list).export_recent(output, now or datetime.now(UTC))


@command
def history(
    spark: SparkSession,
    *,
    store: str,
    output: str,
    page_size: int = defaults.RESPONSE_LIMIT,
) -> None:
    """Write every GPU's full history as paginated JSON, with an index."""
    Gateway(spark, store, cap=page_size).export_history(output)


@command
def ledger(
    spark: SparkSession,
    archive: str,
    *,
    table: str,
    now: datetime,
    reaper_interval: timedelta = defaults.REAPER_INTERVAL,
    max_attempts: int = defaults.MAX_ATTEMPTS,
) -> None:
    """Write the state of every message as of a given time, from the queue's archived logs."""
    states = queue.write_ledger(
        read_queue_logs(spark, archive, QueueRules(reaper_interval, max_attempts)),
        now,
        table,
    )
    _print_rows(states.groupBy("state").count().orderBy("state"))


@command
def train(
    spark: SparkSession,
    kind: ModelKind,
    *,
    store: str,
    cut: datetime,
    model: str,
    metrics: MetricNames = MetricNames(),
) -> None:
    """Train a model on the readings before a cutoff, and save it."""
    job = training.train_fault_risk if kind == "faults" else training.train_forecast
    job(read_readings(spark, store), cut, model, metrics)


@command
def predict(
    spark: SparkSession,
    kind: ModelKind,
    *,
    store: str,
    model: str,
    output: str,
    metrics: MetricNames = MetricNames(),
) -> None:
    """Score each GPU's latest readings with a saved model, and write the predictions as Parquet."""
    job = training.score_fault_risk if kind == "faults" else training.score_forecast
    job(read_readings(spark, store), model, metrics).write.parquet(output)


@command
def report(
    spark: SparkSession,
    name: str,
    archive: str,
    *,
    now: datetime | None = None,
    metrics: MetricNames = MetricNames(),
    label: str = "namespace",
    output: str | None = None,
) -> None:
    """Run a built-in report over an archive, and print it or write it as Parquet."""
    if name not in REPORTS:
        raise ValueError(f"no report {name!r}; choose from {', '.join(REPORTS)}")
    settings = {"now": now or datetime.now(UTC), "metrics": metrics, "label": label}
    supported_keys = settings.keys() & inspect.signature(REPORTS[name]).parameters
    result = REPORTS[name](
        spark, archive, **{key: settings[key] for key in supported_keys}
    )
    if output:
        result.write.parquet(output)
    else:
        _print_rows(result)


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(row_to_json()).toLocalIterator():
        print(line)


def _print_in_order(df: DataFrame) -> None:
    _print_rows(df.orderBy("position").drop("position"))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    else:
        arg_type, *_ = get_args(annotation) or [annotation]
        kwargs = {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}

    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True, **kwargs)
    else:
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(option, default=parameter.default, help=help_text, **kwargs)


def build_parser(
    program: str, description: str, functions: Sequence[Callable[..., None]]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(program, description=description)
    parser.add_argument(
        "--master", help="Spark master URL, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command. The exit code is 2 for invalid arguments or input, and 3 for an unknown GPU."""
    parser = parser or build_parser(
        "fleetgauge", "GPU fleet telemetry on Spark.", COMMANDS
    )
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    function = arguments.pop("function")
    spark = build_session(arguments.pop("master"))
    try:
        function(spark, **arguments)
    except UnknownGpu as error:
        print(f"unknown GPU: {error}", file=sys.stderr)
        return 3
    except (ValueError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
