"""Default limits for the telemetry services. Jobs accept each limit they use as an argument."""

from datetime import timedelta

# Streamer
BAD_RECORD_LIMIT = 10
UNKNOWN_HOST = "unknown-host"
# Timestamps have second precision, so this interval prevents store key collisions within a file.
READ_INTERVAL = timedelta(seconds=1)
STALL_TIMEOUT = timedelta(seconds=60)
READ_FRESHNESS_THRESHOLD = timedelta(seconds=10)

# Queue
MAX_BODY_BYTES = 65_536
QUEUE_CAPACITY = 10_000
REAPER_INTERVAL = timedelta(seconds=5)
MAX_ATTEMPTS = 3

# Gateway
RESPONSE_LIMIT = 1_000
DEFAULT_WINDOW = timedelta(hours=1)

# Maximum gap between readings for a GPU or host to count as reporting continuously.
REPORTING_GAP = timedelta(seconds=300)

# Partition interval for streaming tables. A micro-batch rewrites or scans only the affected partitions.
LIVE_PERIOD = timedelta(hours=1)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
