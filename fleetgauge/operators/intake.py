"""The queue's validation rules for raw publish request bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import MAX_BODY_BYTES
from fleetgauge.functions import ids
from fleetgauge.functions.json_members import CORRUPT_RECORD_FIELD, parse_string_members
from fleetgauge.functions.text import missing_field_reason, null_to_empty
from fleetgauge.functions.times import to_utc_date
from fleetgauge.operators.rows import with_computed
from fleetgauge.schema import MESSAGE_FIELDS, REQUIRED_FIELDS, WIRE_FIELDS

# The order in which publish requests reach the store.
REQUEST_ORDER = ("received_at", "request_id")


def validate_requests(
    requests: DataFrame, max_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Parse each ``body`` and add a ``message_id`` and the nine message fields, or a rejection ``reason``.

    The reasons, in validation order, are ``too_large``, ``bad_json`` and ``missing_<field>``.
    """
    is_too_large = F.octet_length("body") > max_bytes
    message = parse_string_members(F.when(~is_too_large, F.col("body")), MESSAGE_FIELDS)
    decoded = with_computed(requests, message=message).select(
        *requests.columns, "message.*"
    )
    reason = (
        F.when(is_too_large, "too_large")
        .when(F.col(CORRUPT_RECORD_FIELD).isNotNull(), "bad_json")
        .otherwise(missing_field_reason(REQUIRED_FIELDS))
    )
    validated = decoded.withColumns(
        {"reason": reason, "message_id": ids.message_id("request", "request_id")}
    )
    is_accepted = F.col("reason").isNull()
    return validated.select(
        *requests.columns,
        "reason",
        *(
            F.when(is_accepted, null_to_empty(field)).alias(field)
            for field in WIRE_FIELDS
        )
    )


def publisher_quality(validated: DataFrame) -> DataFrame:
    """Count ``validate_requests`` outcomes and resent requests per streamer and day.

    Bodies are compared by SHA-256 digest to avoid shuffling the full payloads.
    """
    reason = F.col("reason")
    accepted_count = F.count_if(reason.isNull())
    digest = F.when(reason.isNull(), F.unhex(F.sha2("body", 256)))
    return validated.groupBy(
        null_to_empty("streamer_id").alias("streamer_id"),
        to_utc_date("received_at").alias("day"),
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(reason == "too_large").alias("too_large"),
        F.count_if(reason == "bad_json").alias("bad_json"),
        F.count_if(reason.startswith("missing_")).alias("incomplete"),
        accepted_count.alias("accepted"),
        (accepted_count - F.count_distinct(digest)).alias("resent"),
        F.max(F.octet_length(null_to_empty("body"))).cast("bigint").alias("max_bytes"),
    )
