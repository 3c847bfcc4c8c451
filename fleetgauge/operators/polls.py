"""Parse collector poll responses and derive ack requests, poison messages and counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.json_members import CORRUPT_RECORD_FIELD, parse_object
from fleetgauge.functions.text import null_to_empty, trimmed
from fleetgauge.functions.times import epoch_seconds, parse_rfc3339
from fleetgauge.operators.convert import convert_message_fields, filter_invalid
from fleetgauge.operators.rows import with_computed
from fleetgauge.schema import WIRE_FIELDS

# The order in which polled items are ingested into the store.
POLL_ORDER = ("polled_at", "poll_id", "position")
ITEM_KEY = ("poll_id", "position")
POISON_KEY = ("message_id", "timestamp", "value")

_MESSAGE_SCHEMA = ", ".join(f"{field}: string" for field in WIRE_FIELDS)
_ITEM_SCHEMA = (
    f"delivery_id: string, lease_expires: string, message: struct<{_MESSAGE_SCHEMA}>"
)
_RESPONSES_SCHEMA = f"responses array<struct<messages: array<struct<{_ITEM_SCHEMA}>>>>"


def decode(polls: DataFrame) -> DataFrame:
    """Parse each body into ``items``, flagging successful polls with a malformed body as ``undecodable``.

    Spark's parser ignores content after the first JSON value, so the body is wrapped in an array to detect it.
    """
    is_success = F.col("http_status").eqNullSafe(200)
    wrapped_body = F.when(
        is_success, F.concat(F.lit('{"responses":['), "body", F.lit("]}"))
    )
    parsed = with_computed(polls, _parsed=parse_object(wrapped_body, _RESPONSES_SCHEMA))
    is_well_formed = (
        F.col("_parsed")[CORRUPT_RECORD_FIELD].isNull()
        & F.array_size("_parsed.responses").eqNullSafe(1)
        & trimmed("body").endswith("}")
    )
    return parsed.select(
        *polls.columns,
        F.when(is_well_formed, F.get("_parsed.responses", 0)["messages"]).alias(
            "items"
        ),
        (is_success & ~is_well_formed).alias("undecodable"),
    )


def explode_poll_items(decoded: DataFrame) -> DataFrame:
    """Explode the output of ``decode`` into one row per item, with its lease and raw message fields."""
    poll_columns = ("poll_id", "polled_at", "consumer_id")
    return decoded.select(
        *poll_columns, F.posexplode("items").alias("index", "item")
    ).select(
        *poll_columns,
        (F.col("index") + 1).cast("bigint").alias("position"),
        null_to_empty("item.delivery_id").alias("delivery_id"),
        parse_rfc3339(F.col("item.lease_expires")).alias("lease_expires"),
        *(null_to_empty(f"item.message.{field}").alias(field) for field in WIRE_FIELDS),
    )


def converted_items(polls: DataFrame) -> DataFrame:
    """Decode and convert all polled items, setting ``reason`` on those that fail conversion."""
    return convert_message_fields(explode_poll_items(decode(polls)))


def ack_requests(items: DataFrame) -> DataFrame:
    """Return the deliveries to acknowledge per poll once its readings are stored. Invalid items are never acked."""
    valid_delivery = F.when(
        F.col("reason").isNull(), F.struct("position", "delivery_id")
    )
    return (
        items.groupBy("poll_id", "polled_at", "consumer_id")
        .agg(
            F.sort_array(F.collect_list(valid_delivery))["delivery_id"].alias(
                "delivery_ids"
            ),
            F.count("reason").alias("skipped"),
        )
        .filter(F.size("delivery_ids") > 0)
    )


def poison_messages(items: DataFrame) -> DataFrame:
    """Return one row per message that can never be converted, with its full payload and delivery statistics."""
    ordered_message = F.struct(*POLL_ORDER, F.struct(*WIRE_FIELDS).alias("message"))
    return (
        filter_invalid(items)
        .groupBy(*POISON_KEY, "reason")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("consumer_id").alias("consumers"),
            F.min("polled_at").alias("first_polled"),
            F.max("polled_at").alias("last_polled"),
            F.min(ordered_message)["message"].alias("message"),
        )
    )


def collector_counters(polls: DataFrame) -> DataFrame:
    """Compute each collector's status page counters. A poll with any valid items counts as one write."""
    poll_key = ("consumer_id", "poll_id", "polled_at")
    per_poll = (
        converted_items(polls)
        .groupBy(*poll_key)
        .agg(F.count("*").alias("items"), F.count("reason").alias("bad"))
    )
    zero_counts = polls.select(
        "consumer_id", F.lit(0).alias("items"), F.lit(0).alias("bad")
    )
    has_valid_items = F.col("items") > F.col("bad")
    return (
        per_poll.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("consumer_id")
        .agg(
            F.sum("items").alias("messages_consumed_total"),
            F.sum("bad").alias("validation_errors_total"),
            F.count_if(has_valid_items).alias("db_writes_success_total"),
            epoch_seconds(F.max(F.when(has_valid_items, F.col("polled_at")))).alias(
                "last_db_write_timestamp_seconds"
            ),
        )
    )
