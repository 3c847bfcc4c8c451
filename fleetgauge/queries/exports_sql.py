"""DuckDB SQL equivalents of the ``exports`` queries."""

from fleetgauge.queries.shared_sql import FIELDS, try_parse_double

_REQUIRED_HEADERS = [
    "timestamp",
    "metric_name",
    "gpu_id",
    "device",
    "uuid",
    "modelName",
    "Hostname",
    "value",
    "labels_raw",
]
_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\p{{Z}}]+|[\t-\r\x{{85}}\p{{Z}}]+$', '', 'g')"


def _split_csv_fields(expr: str) -> str:
    unquoted = """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"""CASE WHEN regexp_full_match({expr}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
        THEN [{_trim(unquoted)} FOR f IN regexp_extract_all({expr} || ',', '{_FIELD_PATTERN},', 1)] END"""


_FIELDS_BY_HEADER = ", ".join(
    f"cells[len(names) + 1 - list_position(list_reverse(names), '{header}')] AS \"{field}\""
    for field, header in zip(FIELDS, _REQUIRED_HEADERS)
)

RECORD_CTES = f"""
headers AS (SELECT *, {_split_csv_fields("nullif(header_text, '')")} AS names FROM export_files),
cut AS (
    SELECT *, {_split_csv_fields("record_text")} AS cells
    FROM export_records JOIN headers USING (file_id)
    WHERE list_has_all(names, {_REQUIRED_HEADERS}) AND record_text <> ''
),
picked AS (SELECT *, len(cells) IS DISTINCT FROM len(names) AS broken, {_FIELDS_BY_HEADER} FROM cut),
records AS (
    SELECT *,
        coalesce(nullif(hostname, ''), nullif({_trim("reader_host")}, ''), 'unknown-host') AS host,
        CASE WHEN hostname <> '' THEN 'record' WHEN {_trim("reader_host")} <> '' THEN 'reader'
            ELSE 'default' END AS origin,
        CASE WHEN broken THEN 'malformed' WHEN metric_name = '' THEN 'missing_metric_name'
            WHEN uuid = '' THEN 'missing_uuid' WHEN value = '' THEN 'missing_value' END AS fault
    FROM picked
)"""


def streaks_cte(bad_record_predicate: str = "fault IS NOT NULL") -> str:
    """Build the ``streaks`` CTE: ``records`` with a consecutive bad-record count and each file's ``stop`` position."""
    return f"""
flagged AS (
    SELECT *, {bad_record_predicate} AS bad, count_if(NOT bad) OVER (PARTITION BY file_id ORDER BY record_no) AS run FROM records
),
counted AS (SELECT *, count_if(bad) OVER (PARTITION BY file_id, run ORDER BY record_no) AS streak FROM flagged),
streaks AS (SELECT *, min(record_no) FILTER (streak = 10) OVER (PARTITION BY file_id) AS stop FROM counted)"""


EXPORT_HEADER_CHECK = f"""
WITH {RECORD_CTES}
SELECT file_id,
    CASE WHEN coalesce(header_text, '') = '' THEN 'empty' WHEN names IS NULL THEN 'malformed'
        WHEN list_has_all(names, {_REQUIRED_HEADERS}) THEN 'ok' ELSE 'missing_columns' END AS status,
    len(names) AS column_count,
    CASE WHEN names IS NOT NULL THEN [n FOR n IN {_REQUIRED_HEADERS} IF NOT list_contains(names, n)] END AS missing,
    list_sort(list_distinct([n FOR n IN names IF NOT list_contains({_REQUIRED_HEADERS}, n)])) AS extra
FROM headers"""

EXPORT_REJECTS = f"""
WITH {RECORD_CTES}
SELECT file_id, record_no, path, fault AS reason, record_text FROM records WHERE fault IS NOT NULL"""

EXPORT_BAD_RUNS = f"""
WITH {RECORD_CTES}, {streaks_cte()}
SELECT file_id,
    count(*) FILTER (NOT bad) AS good,
    count(*) FILTER (broken) AS malformed,
    count(*) FILTER (bad AND NOT broken) AS invalid,
    coalesce(max(streak), 0)::BIGINT AS longest_run,
    count(*) FILTER (streak = 10) AS runs_at_limit,
    min(stop) AS stop_record_no,
    count(*) FILTER (NOT bad AND record_no > stop) AS good_after_stop
FROM (SELECT file_id FROM headers WHERE list_has_all(names, {_REQUIRED_HEADERS})) LEFT JOIN streaks USING (file_id)
GROUP BY file_id"""

HOSTNAME_RESOLUTION = f"""
WITH {RECORD_CTES}
SELECT host AS hostname, origin, count(*) AS records, count(DISTINCT file_id) AS files,
    count(DISTINCT nullif(uuid, '')) AS gpus
FROM records WHERE NOT broken GROUP BY host, origin"""

STAMP_LOSSES = f"""
WITH {RECORD_CTES},
fates AS (
    SELECT file_id,
        CASE WHEN row_number() OVER w = 1 THEN 'kept' WHEN uuid <> first(uuid) OVER w THEN 'gpu'
            WHEN ["timestamp", value] <> first(["timestamp", value]) OVER w THEN 'reading' ELSE 'repeat' END AS fate
    FROM records WHERE fault IS NULL AND {try_parse_double("value")} IS NOT NULL
    WINDOW w AS (
        PARTITION BY date_trunc('second', read_at), host, gpu_id, metric_name ORDER BY read_at, file_id, record_no
    )
)
SELECT file_id, count(*) AS records, count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'gpu') AS lost_other_gpu, count(*) FILTER (fate = 'reading') AS lost_other_reading,
    count(*) FILTER (fate = 'repeat') AS lost_repeat
FROM fates GROUP BY file_id"""

DUPLICATE_EXPORTS = """
WITH contents AS (
    SELECT file_id, count(*) AS records, list((record_no, record_text) ORDER BY record_no) AS content
    FROM export_records WHERE record_text <> '' GROUP BY file_id
)
SELECT file_id, path, min(file_id) OVER (PARTITION BY coalesce(header_text, ''), content) AS original_id, records
FROM export_files JOIN contents USING (file_id) QUALIFY file_id <> original_id"""
