"""Fixed values of the transaction domain: schema, error codes and rule parameters."""

from pyspark.sql import types as T

# Payload schema applied on read; every field is nullable and unknown fields are ignored.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)
PAYLOAD_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Columns of a classified record, in output order.
CLASSIFIED_COLUMNS = [
    "user_id",
    "amount",
    "timestamp",
    "source",
    "kafka_timestamp",
    "kafka_offset",
    "kafka_partition",
    "raw_json",
    "event_time",
    "error_reason",
    "is_valid",
]

CLASSIFIED_SCHEMA = T.StructType(
    list(TRANSACTION_SCHEMA.fields)
    + [
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("raw_json", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("error_reason", T.StringType(), True),
        T.StructField("is_valid", T.BooleanType(), True),
    ]
)

# Error codes, in the order the rules are applied.
MALFORMED_PAYLOAD = "MALFORMED_PAYLOAD"
MISSING_USER_ID = "MISSING_USER_ID"
MISSING_AMOUNT = "MISSING_AMOUNT"
MISSING_TIMESTAMP = "MISSING_TIMESTAMP"
INVALID_TIMESTAMP_FORMAT = "INVALID_TIMESTAMP_FORMAT"
INVALID_AMOUNT_RANGE = "INVALID_AMOUNT_RANGE"
INVALID_SOURCE = "INVALID_SOURCE"
LATE_EVENT = "LATE_EVENT"
DUPLICATE_EVENT = "DUPLICATE_EVENT"

# Accepted amount range, both ends inclusive.
AMOUNT_MIN = 1
AMOUNT_MAX = 10_000_000

# Accepted payment channels, compared exactly (case and spaces count).
ALLOWED_SOURCES = ("mobile", "web", "pos")

# Event time layout: yyyy-MM-ddTHH:mm:ssZ, 'T' and 'Z' in either case, read as UTC.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][Zz]$"
EVENT_TIME_LENGTH = 20
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# How far an event may trail its clock before it is late, in seconds.
LATE_TOLERANCE_SECONDS = 180
# Length of one replayed micro-batch of the log, in seconds of broker time.
BATCH_SECONDS = 10
# Tumbling window used by the per-minute totals.
WINDOW_DURATION = "1 minute"
# Records per trigger of the streaming job.
MAX_RECORDS_PER_TRIGGER = 200
# Trigger interval of the streaming job.
TRIGGER_INTERVAL = "10 seconds"

# Fault-injection value sets: unknown channels, and the bad time layouts.
BAD_SOURCES = ("atm", "telegram-bot", "unknown", "api-v1")
NOT_A_TIMESTAMP = "not-a-timestamp"
