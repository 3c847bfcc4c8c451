"""Builders for small test inputs. All ids, hosts and readings in the tests are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import to_arrow_table

START = datetime(2026, 3, 8, tzinfo=UTC)
HEADER = "timestamp,metric_name,gpu_id,device,uuid,modelName,Hostname,value,labels_raw"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named archive table's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    collected = [
        tuple(row.values())
        for row in rows.select(*columns).sort(*columns).toArrow().to_pylist()
    ]
    return collected if len(columns) > 1 else [value for (value,) in collected]


def reading(
    seconds,
    value=1.0,
    uuid="GPU-a",
    metric="core_temp_c",
    host="node-1",
    slot="0",
    labels="",
) -> tuple:
    """Build a row for the reading store."""
    return (
        at(seconds),
        host,
        slot,
        metric,
        value,
        "accel0",
        uuid,
        "M1",
        labels,
        f"m{seconds}",
    )


def message(seconds: float = 0, **overrides: object) -> dict:
    """Build the nine fields of a valid message, then apply any overrides."""
    fields = {
        "timestamp": at(seconds).isoformat(),
        "metric_name": "core_temp_c",
        "gpu_id": "0",
        "device": "accel0",
    }
    fields |= {
        "uuid": "GPU-a",
        "model_name": "M1",
        "hostname": "node-1",
        "value": "1",
        "labels_raw": "",
    }
    return fields | overrides


def queued_message(
    message_id: str, published_seconds: float, seconds: float = 0, **overrides: object
) -> tuple:
    """Build a row for the queue's message log."""
    return message_id, at(published_seconds), *message(seconds, **overrides).values()


def poll(poll_id: int, *messages: dict) -> tuple:
    """Build a successful poll response with delivery ids of the form ``d<poll>.<position>``."""
    items = [
        {"delivery_id": f"d{poll_id}.{index}", "message": body}
        for index, body in enumerate(messages, 1)
    ]
    return poll_id, at(poll_id), "c1", 200, json.dumps({"messages": items})


def lease(
    delivery_id: str,
    message_id: str,
    seconds: float,
    consumer: str = "c1",
    length: float = 30,
) -> tuple:
    """Build a row for the queue's delivery log."""
    return delivery_id, message_id, consumer, at(seconds), at(seconds + length)


def ack(
    ack_id: int, seconds: float, *delivery_ids: str | None, consumer: str | None = "c1"
) -> tuple:
    """Build an ack request row."""
    return ack_id, at(seconds), consumer, list(delivery_ids)


def record(seconds: float = 0, **overrides: str) -> str:
    """Build a CSV record matching ``HEADER``."""
    return ",".join(message(seconds, **overrides).values())


def write_export(path: Path, *lines: str, line_end: str = "\n") -> None:
    """Write a text file with the latest modification time in its folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    _set_latest_mtime(path)


def write_landing_file(folder: Path, name: str, rows: list[tuple]) -> None:
    """Add one Parquet file to the landing folder ``folder / name``."""
    (folder / name).mkdir(parents=True, exist_ok=True)
    path = folder / name / f"{len(os.listdir(folder / name))}.parquet"
    pq.write_table(to_arrow_table(name, rows), path)
    _set_latest_mtime(path)


def _set_latest_mtime(path: Path) -> None:
    mtime = at(len(os.listdir(path.parent))).timestamp()
    os.utime(path, (mtime, mtime))
