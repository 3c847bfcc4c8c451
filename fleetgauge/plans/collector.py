"""Jobs that ingest collector poll responses into the store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import polls as rules
from fleetgauge.operators.convert import filter_invalid
from fleetgauge.operators.polls import ITEM_KEY, POISON_KEY, POLL_ORDER
from fleetgauge.operators.rows import join_skewed
from fleetgauge.plans.ingest import (
    IngestResult,
    SourceSpec,
    daily_table,
    ingest,
    insert_new_rows,
    quarantine,
)
from fleetgauge.schema import WIRE_FIELDS
from fleetgauge.session import cached, checkpointed, run_concurrently
from fleetgauge.storage.folders import Folder, OwnedFolder
from fleetgauge.storage.json_lines import write_json_lines
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch, Table

POLL = SourceSpec(("poll_id",), "polled_at", ())
POLLED_ITEM = SourceSpec(
    ITEM_KEY, "polled_at", ("consumer_id", "delivery_id", *WIRE_FIELDS)
)


def collect(
    polls: DataFrame, store_location: str, output: str, seed: DataFrame | None = None
) -> IngestResult:
    """Ingest polled messages into a store, initialising it from ``seed`` if it does not exist.

    Items that fail conversion go to ``<output>/quarantine``; valid items in the same poll are still ingested.
    """
    return ingest_polls(
        polls, ReadingStore(polls.sparkSession, store_location).create(seed), output
    )


def ingest_polls(
    polls: DataFrame, store: ReadingStore, output: str, batch: MicroBatch | None = None
) -> IngestResult:
    """Ingest polled messages into an already open store. See ``collect``."""
    return ingest(
        rules.converted_items(polls), POLLED_ITEM, POLL_ORDER, store, output, batch
    )


def collect_in_parallel(
    polls: DataFrame,
    store_location: str,
    output: str,
    writers: int = 2,
    seed: DataFrame | None = None,
) -> list[IngestResult]:
    """Hash-partition the polls across several collectors and run them concurrently.

    They coordinate only through the store, exactly as separate applications would.
    """
    spark = polls.sparkSession
    ReadingStore(spark, store_location).create(seed)
    writer_id = F.pmod(F.xxhash64("poll_id"), F.lit(writers))
    shards = (polls.filter(writer_id == index) for index in range(writers))
    return run_concurrently(
        spark, *(partial(collect, shard, store_location, output) for shard in shards)
    )


def collect_and_acknowledge(
    polls: DataFrame, store_location: str, output: str
) -> DataFrame:
    """Ingest polls as in ``collect`` and, only on success, publish and return the unpublished ack requests.

    The table ``<output>/acked`` stores one request per poll. Its new rows are then published as JSON Lines
    in ``<output>/acks/version=<n>``, so a failure between the two steps only delays the acks.
    """
    spark = polls.sparkSession
    ack_table = daily_table(spark, output, "acked")
    ack_folder = Folder(spark, f"{output}/acks")
    with cached(rules.converted_items(polls)) as items:
        ingest(
            items, POLLED_ITEM, POLL_ORDER, ReadingStore(spark, store_location), output
        )
        insert_new_rows(rules.ack_requests(items), POLL, ack_table)

    current_version = ack_table.version()
    last_published = max(
        (int(name.removeprefix("version=")) for name in ack_folder.names()), default=0
    )
    requests = ack_table.appended(after=last_published, until=current_version).drop(
        "polled_at", "day"
    )
    if last_published < current_version.number:
        staging_folder = OwnedFolder(ack_folder, "_draft-")
        write_json_lines(
            requests.select("consumer_id", "delivery_ids"), staging_folder.path
        )
        staging_folder.publish(f"version={current_version.number}")
    return requests


def unpack_polls(polls: DataFrame) -> tuple[DataFrame, int]:
    """Return all polled items and the number of successful polls whose body could not be decoded."""
    decoded = checkpointed(rules.decode(polls).drop("body"))
    return rules.explode_poll_items(decoded), decoded.filter("undecodable").count()


def report_poison_messages(polls: DataFrame, output: str) -> DataFrame:
    """Upsert messages that can never be converted into ``<output>/poison`` and return that table.

    Counts come from the deduplicated ``<output>/quarantine``, so they accumulate across runs and reruns are idempotent.
    """
    poison_table = Table(polls.sparkSession, f"{output}/poison")
    with cached(filter_invalid(rules.converted_items(polls))) as invalid_items:
        quarantine(invalid_items, POLLED_ITEM, output)
        quarantined = daily_table(polls.sparkSession, output, "quarantine").read()
        matching_items = join_skewed(
            quarantined,
            invalid_items.select(*POISON_KEY).distinct(),
            POISON_KEY,
            "left_semi",
        )
        poison_table.upsert(rules.poison_messages(matching_items), POISON_KEY)
    return poison_table.read()
