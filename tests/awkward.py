"""Generate a small edge-case archive with many ties, boundary values, skewed keys and malformed strings.

All data is synthetic, including the corrupted records and bodies.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.queries import REPORT_TIME
from fleetgauge.queries.gateway import BURN_IN_GPU
from fleetgauge.schema import EXPORT_HEADERS, MESSAGE_FIELDS
from fleetgauge.sources.archive import SCHEMAS, table_path

GPU_UUIDS = [BURN_IN_GPU] * 5 + [
    "GPU-a",
    "GPU-A",
    "GPU-a ",
    "GPU-é",
    "GPU-😀",
    "GPU-～",
    "",
]
HOSTS = ["node-1", "node-1", "node-1 ", "NODE-1", "node-2", "", "unknown-host"]
GPU_IDS = ["0", "2", "10", ""]
METRICS = [
    "core_util_pct",
    "mem_util_pct",
    "core_temp_c",
    "power_draw_w",
    "energy_total_j",
    "fault_code",
]
LABELS = [
    'a="1"',
    'a="1", b="x,y=z"',
    'a="1",a="2"',
    'a="q\\"q",B=""',
    'a="two\nlines"',
    'a="1",',
    'a="cut',
    "a=1",
    "",
]
LABELS += ['a="\N{LINE SEPARATOR}\N{NEXT LINE}\0"']
VALUES = [
    "1",
    "1.0",
    "2",
    "-0",
    "0",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "-inf",
    "1e-999",
    "1e999",
    "+nan",
    " 1",
    "1\n",
    "x",
]
INVALID_TIMESTAMPS = [
    "2026-03-08",
    "2026-02-30T00:00:00Z",
    "2026-03-08T24:00:00Z",
    "2026-03-08T23:00:00z",
    " ",
    "soon",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named archive table's schema."""
    types = {
        column: _ARROW_TYPES[type_name]
        for column, type_name in map(str.split, SCHEMAS[name].split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def write_archive(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as a Parquet archive. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


class EdgeCaseGenerator(random.Random):
    """Seeded random generator for the archive tables."""

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of every table, keyed by table name."""
        files, records = self._exports()
        deliveries = self._deliveries()
        return {
            "gpu_metrics": self._readings(),
            "export_files": files,
            "export_records": records,
            "publish_requests": [
                (n, self._moment(), self.choice(["s1", "", None]), self._body())
                for n in range(400)
            ],
            "queue_messages": self._queue_messages(),
            "deliveries": deliveries,
            "ack_requests": [self._ack(n, deliveries) for n in range(500)],
            "consume_responses": [self._poll(n) for n in range(200)],
            "api_requests": [self._request(n) for n in range(120)],
            "streamer_events": self._streamer_events(),
            "counter_scrapes": self._scrapes(),
            "deployment_scrapes": self._scrapes(),
            "service_links": [
                (1, "i1", None),
                (2, "i1", "i2"),
                (3, "i2", ""),
                (4, "never-scraped", "i1"),
            ],
        }

    def _moment(self) -> datetime:
        """Return a timestamp near the report time on a five-second boundary, sometimes off by one microsecond."""
        hours_ago = self.choice([0, 0, 0, 1, 1, 2, 17, 49, 72])
        offset = timedelta(
            hours=-hours_ago,
            seconds=5 * self.randint(-70, 4),
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )
        return REPORT_TIME + offset

    def _time_text(self, timestamp: datetime) -> str:
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS)
        utc_time = timestamp.astimezone(UTC).replace(tzinfo=None)
        local_time = utc_time + timedelta(hours=5, minutes=30)
        return self.choice(
            [
                f"{utc_time.isoformat()}Z",
                f"{local_time.isoformat()}+05:30",
                f"{utc_time:%Y-%m-%dT%X,%f}999Z",
            ]
        )

    def _message(self) -> dict[str, str]:
        timestamp = REPORT_TIME - timedelta(
            seconds=self.choice([0, 5, 10, 3600, 40 * 86400])
        )
        choices = (
            [self._time_text(timestamp)],
            METRICS[:3],
            GPU_IDS[:2],
            ["d", ""],
            [*GPU_UUIDS, "GPU-new"],
            ["M1", ""],
        )
        return dict(
            zip(MESSAGE_FIELDS, map(self.choice, (*choices, HOSTS, VALUES, LABELS)))
        )

    def _readings(self) -> list[tuple]:
        rows = {}
        for index in range(5000):
            uuid = self.choice(GPU_UUIDS)
            host = self.choice(HOSTS)
            timestamp = self._moment()
            if index % 25 == 0:
                chain_index = self.randrange(40)
                uuid = f"GPU-old-{chain_index * 7 % 40}"
                host = f"rack-{chain_index + self.randrange(2)}"
                timestamp -= timedelta(hours=self.choice([0, 1, 1, 1]))
            outlier = self.choice(
                [0.0, 0.0, -0.0, 255.0, 4000.0, math.nan, math.inf, -math.inf]
            )
            value = outlier if self.random() < 0.08 else float(self.randint(78, 86))
            key = (timestamp, host, self.choice(GPU_IDS), self.choice(METRICS))
            rows[key] = (
                *key,
                value,
                "d",
                uuid,
                self.choice(["M1", "M2", ""]),
                self.choice(LABELS),
                f"m{index % 20}",
            )
        return list(rows.values())

    def _cell(self, text: str) -> str:
        padded = (
            self.choice(["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\r\n", "\n\n"])
            + text
        )
        needs_quotes = (
            any(character in padded for character in ',"\r\n') or self.random() < 0.2
        )
        return '"' + padded.replace('"', '""') + '"' if needs_quotes else padded

    def _exports(self) -> tuple[list[tuple], list[tuple]]:
        files, records = [], []
        for file_id in range(-2, 18):
            column_names = self.sample(
                [*EXPORT_HEADERS.values(), "pod", "value", ""], 12
            )
            header = ",".join(map(self._cell, column_names))
            invalid_headers = {
                0: None,
                1: "",
                2: header.lower(),
                3: 'a"b,' + header,
                4: " ",
            }
            invalid_headers[5] = "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(
                EXPORT_HEADERS.values()
            )
            files.append(
                (
                    file_id,
                    "in.csv",
                    self.choice(["r1", " r2 ", " ", None]),
                    invalid_headers.get(file_id, header),
                )
            )
            raw_records = []
            while file_id != 6 and len(raw_records) < 40:
                fields = {
                    EXPORT_HEADERS[name]: text for name, text in self._message().items()
                }
                fields[self.choice(["pod"] * 12 + ["timestamp", "value"])] = ""
                well_formed = ",".join(
                    self._cell(fields.get(name, "x")) for name in column_names
                )
                malformed = [
                    "only,two",
                    " ",
                    well_formed + ",more",
                    '19" rack,x',
                    '"a"b,c',
                ]
                raw_records += [well_formed] * self.choice([1, 1, 2]) + self.choices(
                    ["", None], k=self.choice([0, 0, 1])
                )
                raw_records += self.choices(
                    malformed, k=self.choice([0] * 20 + [1, 2, 9, 10, 11])
                )
            for index, text in enumerate(raw_records):
                read_at = REPORT_TIME - timedelta(milliseconds=250 * self.randrange(30))
                records.append((file_id, 900 * index - 1000, read_at, text))
        duplicate_records = [(30, *record[1:]) for record in records if record[0] == 7]
        return [*files, (30, *files[9][1:])], [
            *records,
            *duplicate_records,
            (99, 1, REPORT_TIME, "of,no,file"),
        ]

    def _body(self) -> str | None:
        message = self._message()
        field = self.choice(MESSAGE_FIELDS)
        compact = json.dumps(message, separators=(",", ":"))
        padding = 65_536 - len(json.dumps(message | {"pad": ""})) + self.choice([0, 1])
        edge_cases = [
            json.dumps(
                {key.upper(): text for key, text in message.items()},
                indent=1,
                ensure_ascii=False,
            ),
            json.dumps(
                message | {field: self.choice([None, "", 3, 1.5, True, [], {"a": "b"}])}
            ),
            json.dumps(message | {"other": {"uuid": 1}, "corrupt": "no"}),
            json.dumps(message | {"corrupt": "no"}, separators=(",", ":")),
            json.dumps(
                {key: text for key, text in message.items() if key != field},
                separators=(",", ":"),
            ),
            json.dumps(message | {"pad": "x" * padding}),
            compact.replace('"uuid"', '"' + "\\" + 'u0055uid"'),
            compact[:-1] + self.choice(["", ",}", ',"n":NaN}']),
            self.choice([compact.replace('"', "'"), f"[{compact}]"]),
            self.choice([None, "", " ", "null", "{}", '"text"', "7"]),
        ]
        return self.choice([compact, self.choice(edge_cases)])

    def _queue_messages(self) -> list[tuple]:
        messages = []
        for index in range(300):
            message = self._message() | {
                self.choice(["gpu_id", "hostname", "labels_raw", *["device"] * 5]): None
            }
            messages.append((f"m{index}", self._moment(), *message.values()))
        return messages + self.choices(messages, k=30) + [messages[0]] * 150

    def _deliveries(self) -> list[tuple]:
        rows = []
        for index in range(600):
            message_index = self.choice([1, self.randrange(320), self.randrange(320)])
            leased_at = self._moment()
            lease_duration = timedelta(
                seconds=self.choice([30, 30, 30, 28, 0, -10, 7200])
            )
            consumer = self.choice(["c1", "c1", "c1", "C1", "c2", ""])
            rows.append(
                (
                    f"d{index}",
                    f"m{message_index}",
                    consumer,
                    leased_at,
                    leased_at + lease_duration,
                )
            )
        return rows

    def _ack(self, index: int, deliveries: list[tuple]) -> tuple:
        delivery_id, _, consumer, leased_at, _ = self.choice(
            [deliveries[0], *self.choices(deliveries[:400], k=4)]
        )
        delay = timedelta(seconds=self.choice([-1, 0, 5, 5, 29, 30, 31, 35, 4000]))
        extra_ids = self.choices(
            [delivery_id, None, "", "unknown", self.choice(deliveries)[0]],
            k=self.randrange(4),
        )
        delivery_ids = self.choice([[*extra_ids, delivery_id]] * 12 + [[], None])
        return (
            1000 - index,
            leased_at + delay,
            self.choice([consumer] * 8 + ["c2", "", None]),
            delivery_ids,
        )

    def _poll(self, index: int) -> tuple:
        def make_delivery() -> dict | None:
            message = self._message() | {
                "message_id": f"m{self.randrange(8)}",
                self.choice(["device", "x"]): None,
            }
            envelope = {
                "delivery_id": f"d{self.randrange(9)}",
                "lease_expires": self._time_text(self._moment()),
            }
            return self.choice(
                [envelope | {"message": message}] * 9
                + [{"message": message}, envelope, None]
            )

        body = json.dumps(
            {"messages": [make_delivery() for _ in range(self.randrange(6))]},
            indent=self.choice([None, 1]),
        )
        edge_cases = [
            None,
            "",
            "{}",
            '{"messages":null}',
            body[:-1],
            body[:-20],
            body + " x",
            body + body,
            body + "\n",
        ]
        status = self.choice([200] * 9 + [204, 500, None])
        consumer = self.choice(["c1", "c2"]) if status else "idle"
        return (
            1000 - index,
            self._moment(),
            consumer,
            status,
            self.choice([body] * 4 + [self.choice(edge_cases)]),
        )

    def _request(self, request_id: int) -> tuple:
        start, end = sorted(
            [self._moment(), self._moment()], reverse=self.random() < 0.1
        )
        end = self.choice([end, start])
        bounds = (
            self.choice([self._time_text(bound)] * 4 + ["", None])
            for bound in (start, end)
        )
        route = self.choice(["telemetry"] * 8 + ["list", "health"])
        gateway = "probed" if route == "health" else self.choice(["g1", "g2"])
        return (
            request_id,
            self._moment(),
            gateway,
            route,
            self.choice([*GPU_UUIDS, None, "GPU-unknown"]),
            *bounds,
        )

    def _streamer_events(self) -> list[tuple]:
        events = []
        for streamer in ("s1", "s1", "s2", "s3", "s4", "mute"):
            timestamp = REPORT_TIME + timedelta(seconds=self.choice([-60, -10, 0, 5]))
            for _ in range(120):
                kind = self.choice(
                    [
                        "sent",
                        "sent",
                        "read",
                        "read",
                        "send_failed",
                        "started",
                        "end_of_file",
                        "Sent",
                    ]
                )
                error_kinds = self.choices(
                    ["malformed", "invalid"], k=self.choice([0] * 9 + [1, 9, 10, 21])
                )
                for kind in [*error_kinds, "read" if streamer == "mute" else kind]:
                    events.append((len(events), timestamp, streamer, kind))
                    timestamp -= timedelta(seconds=self.choice([0, 0, 10, 30, 60]))
        return events + self.choices(events, k=100)

    def _scrapes(self) -> list[tuple]:
        rows = []
        for service, instance in (
            ("queue", "i1"),
            ("collector", "i1"),
            ("queue", "i2"),
        ):
            timestamp = REPORT_TIME - timedelta(hours=5)
            total = 0
            for _ in range(150):
                timestamp += timedelta(seconds=self.choice([0, 60, 60, 60, 900]))
                total = self.choice([total + 1] * 8 + [total, 0])
                metrics = dict.fromkeys(
                    [
                        "total_dropped",
                        "db_writes_error_total",
                        "uptime_seconds",
                        "in_flight",
                    ],
                    total,
                )
                metrics |= {
                    "queue_depth": self.randrange(9),
                    "subtotal": self.randrange(9),
                }
                metrics[self.choice([*metrics, *["other"] * 12])] = self.choice(
                    [None, "7", 2.5, 3.0, -1, 10**15, 10**15 - 1]
                )
                text = json.dumps(metrics)
                body = self.choice(
                    [text] * 30
                    + [None, text[:-1], text + " x", text + text, "[1]", "{}"]
                )
                rows.append((len(rows), timestamp, service, instance, body))
        return rows
