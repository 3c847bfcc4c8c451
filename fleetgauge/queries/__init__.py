"""Built-in reports and jobs that run on an archive (see ``fleetgauge.sources.archive``).

Each takes ``(spark, archive)`` and returns a DataFrame. Any output is written to a new scratch folder
in ``spark.checkpoint.dir``; call the jobs in ``fleetgauge.plans`` to choose the locations. The ``*_sql``
modules are independent reference implementations in DuckDB SQL, which the tests compare against.
"""

from datetime import UTC, datetime

# Default as-of time for point-in-time reports: the end of the archived week.
REPORT_TIME = datetime(2026, 3, 9, tzinfo=UTC)
# Models are trained on readings before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2026, 3, 7, tzinfo=UTC)
# Readings before this timestamp expire.
RETENTION_CUTOFF = datetime(2026, 3, 6, tzinfo=UTC)
