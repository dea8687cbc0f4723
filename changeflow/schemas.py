"""Fixed reader schemas, sink layouts and naming conventions.

Readers never infer schemas: the change messages carry a long schema header
that is ignored, and fields a reader does not know are dropped.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "binary": T.BinaryType(), "date": T.DateType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def table_schema(columns: str) -> T.StructType:
    """A schema from "name type, name type, ...", also where no session runs yet."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


# Default topic names: <server prefix>.<database>.<table>.
USER_TOPIC = "fitcdc.workouts.user"
ACTIVITY_TOPIC = "fitcdc.workouts.activity"

# Row-image fields the decoders read, as (name, Spark SQL type).
USER_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("birth_year", "int"),
    ("location", "string"),
    ("gender", "string"),
]
ACTIVITY_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("user_id", "bigint"),
    ("activity_type", "string"),
    ("intensity", "int"),
    ("duration", "int"),
]
# The change log also carries the workout time, sent as epoch milliseconds of
# a zone-less wall-clock time and read as timestamp_ntz.
ACTIVITY_LOG_FIELDS: list[tuple[str, str]] = ACTIVITY_FIELDS + [("datetime", "epoch_ms_ntz")]

# Columns of the joined user_activity table, in order.
USER_ACTIVITY_COLUMNS = [
    "user_id", "activity_id", "birth_year", "location", "gender",
    "activity_type", "intensity", "duration",
]
USER_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
])

# Limits the user_activity sink table declares: NOT NULL columns and
# VARCHAR lengths in code points.
USER_ACTIVITY_NOT_NULL = ["user_id", "activity_id", "birth_year", "location", "gender", "activity_type"]
USER_ACTIVITY_MAX_LENGTH = {"location": 100, "gender": 10, "activity_type": 100}

# Source table VARCHAR limits (user.location, user.gender, activity.activity_type).
USER_SOURCE_MAX_LENGTH = {"location": 100, "gender": 10}
ACTIVITY_SOURCE_MAX_LENGTH = {"activity_type": 50}

CITY_STATS_COLUMNS = [
    "city", "popular_sport", "popular_sport_count",
    "most_active_user", "most_active_user_activity_count",
]
CITY_STATS_SCHEMA = T.StructType([
    T.StructField("city", T.StringType(), False),
    T.StructField("popular_sport", T.StringType(), False),
    T.StructField("popular_sport_count", T.LongType()),
    T.StructField("most_active_user", T.LongType()),
    T.StructField("most_active_user_activity_count", T.LongType()),
])

# Layout of a topic record as a Kafka source (or its landed copy) delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

USER_EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("gender", T.StringType()),
])
ACTIVITY_EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("intensity", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("datetime", T.TimestampNTZType()),
])

# The source block of a change envelope, typed.
SOURCE_DDL = (
    "struct<version: string, connector: string, name: string, ts_ms: bigint, "
    "snapshot: string, db: string, sequence: string, table: string, server_id: bigint, "
    "gtid: string, file: string, pos: bigint, row: int, thread: bigint, query: string>"
)
KEY_DDL = "struct<payload: struct<id: variant>>"

CHANGE_OPS = ["r", "c", "u", "d"]
