"""Fixed schemas of the source, archive, staging and control tables.

The source is read with these types rather than inferred ones, so every
daily load writes files with the same Parquet schema (a zero-row day
included) and the archive can always be read back as one table.
"""

from pyspark.sql import types as T

# The ten columns of one proxied request, as the proxy writes them.
RAW_COLUMNS = [
    "id",
    "method",
    "path",
    "status_code",
    "duration_ms",
    "response_size",
    "upstream",
    "client_ip",
    "user_agent",
    "created_at",
]

# The seven columns shown by dry runs and samples (no size, address or agent).
PREVIEW_COLUMNS = ["id", "method", "path", "status_code", "duration_ms", "upstream", "created_at"]

PARTITION_COLUMNS = ["year", "month", "day"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("duration_ms", T.LongType(), True),
        T.StructField("response_size", T.LongType(), True),
        T.StructField("upstream", T.StringType(), True),
        T.StructField("client_ip", T.StringType(), True),
        T.StructField("user_agent", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

# Staging renames four raw columns; the rest keep their names.
STAGING_RENAMES = {
    "id": "request_id",
    "method": "http_method",
    "path": "request_path",
    "created_at": "requested_at",
}

STAGING_COLUMNS = [STAGING_RENAMES.get(c, c) for c in RAW_COLUMNS]

STAGING_SCHEMA = T.StructType(
    [T.StructField(STAGING_RENAMES.get(f.name, f.name), f.dataType, True) for f in RAW_SCHEMA.fields]
)

CHECK_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("check_name", T.StringType(), True),
        T.StructField("accepted_values", T.ArrayType(T.StringType(), True), True),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("run_type", T.StringType(), True),
        T.StructField("interval_start", T.TimestampNTZType(), True),
        T.StructField("interval_end", T.TimestampNTZType(), True),
        T.StructField("queued_at", T.TimestampNTZType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

# HTTP methods the staging check accepts, exactly as declared (case-sensitive).
ACCEPTED_METHODS = ["GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS", "CONNECT"]

# A response is an error when its status is at least this value.
ERROR_STATUS_MIN = 400

MART_NAMES = [
    "mart_traffic_by_hour",
    "mart_latency_percentiles",
    "mart_error_rate",
    "mart_traffic_by_upstream",
]
