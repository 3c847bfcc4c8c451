"""Schemas for readings in CSV exports, wire messages and the store."""

from dataclasses import dataclass, fields

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Message fields in wire order. All are strings, including the timestamp and value.
MESSAGE_FIELDS = (
    "timestamp",
    "metric_name",
    "gpu_id",
    "device",
    "uuid",
    "model_name",
    "hostname",
    "value",
    "labels_raw",
)
WIRE_FIELDS = ("message_id", *MESSAGE_FIELDS)

# Fields that must be non-empty, in validation order.
REQUIRED_FIELDS = ("timestamp", "metric_name", "uuid", "value")

# Maps each message field to its CSV header. Two fields are named differently in exports.
EXPORT_HEADERS = {name: name for name in MESSAGE_FIELDS} | {
    "model_name": "modelName",
    "hostname": "Hostname",
}

READING_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("hostname", StringType()),
        StructField("gpu_id", StringType()),
        StructField("metric_name", StringType()),
        StructField("value", DoubleType()),
        StructField("device", StringType()),
        StructField("uuid", StringType()),
        StructField("model_name", StringType()),
        StructField("labels_raw", StringType()),
        StructField("message_id", StringType()),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

# Unique key of a reading in the store. It does not include the GPU's uuid.
STORE_KEY = ("ts", "hostname", "gpu_id", "metric_name")


@dataclass(frozen=True)
class MetricNames:
    """Exporter-specific names of the metrics used by reports and models."""

    core_util: str = "core_util_pct"
    mem_util: str = "mem_util_pct"
    core_temp: str = "core_temp_c"
    power_draw: str = "power_draw_w"
    energy_total: str = "energy_total_j"
    fault_code: str = "fault_code"
    joules_per_energy_unit: float = 1.0

    @classmethod
    def parse(cls, spec: str) -> "MetricNames":
        """Parse the ``dcgm`` preset or overrides such as ``core_util=gpu_busy,core_temp=gpu_heat``."""
        if spec == "dcgm":
            return DCGM_NAMES
        settings = dict(setting.split("=", 1) for setting in spec.split(","))
        field_types = {field.name: field.type for field in fields(cls)}
        if unknown_roles := settings.keys() - field_types.keys():
            raise ValueError(
                f"unknown metric roles: {', '.join(sorted(unknown_roles))}"
            )
        return cls(
            **{role: field_types[role](value) for role, value in settings.items()}
        )


# Field names used by NVIDIA's DCGM exporter, which reports energy in millijoules.
DCGM_NAMES = MetricNames(
    core_util="DCGM_FI_DEV_GPU_UTIL",
    mem_util="DCGM_FI_DEV_MEM_COPY_UTIL",
    core_temp="DCGM_FI_DEV_GPU_TEMP",
    power_draw="DCGM_FI_DEV_POWER_USAGE",
    energy_total="DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION",
    fault_code="DCGM_FI_DEV_XID_ERRORS",
    joules_per_energy_unit=0.001,
)
