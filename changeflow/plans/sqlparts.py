"""Building blocks of the DuckDB reference SQL that tests compare the plans with.

The reference queries restate each result in plain SQL over the raw tables,
with DuckDB's JSON functions applying the same typing rules as the decoder:
an integer field takes a JSON integer in range, a string field a string,
number or boolean, anything else is null.
"""

from __future__ import annotations

from changeflow.schemas import ACTIVITY_FIELDS, ACTIVITY_LOG_FIELDS, USER_FIELDS

_INT_TYPES = "('BIGINT', 'UBIGINT')"
_STRING_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"


def typed(j: str, path: str, kind: str) -> str:
    """SQL for one JSON value typed by the decoder's rules."""
    t = f"json_type({j}, '{path}')"
    s = f"json_extract_string({j}, '{path}')"
    if kind == "bigint":
        return f"(CASE WHEN {t} IN {_INT_TYPES} THEN TRY_CAST({s} AS BIGINT) END)"
    if kind == "int":
        return f"(CASE WHEN {t} IN {_INT_TYPES} THEN TRY_CAST({s} AS INTEGER) END)"
    if kind == "string":
        return f"(CASE WHEN {t} IN {_STRING_TYPES} THEN {s} END)"
    if kind == "epoch_ms_ntz":
        return f"(CASE WHEN {t} IN {_INT_TYPES} THEN epoch_ms(TRY_CAST({s} AS BIGINT)) END)"
    raise ValueError(kind)


def instant(ms_sql: str) -> str:
    """Epoch milliseconds as a UTC instant."""
    return f"timezone('UTC', make_timestamp(({ms_sql}) * 1000))"


def parsed(table: str) -> str:
    """Records of a message table with ``j``: the value as JSON when it is a JSON object."""
    return (
        f"SELECT topic, \"partition\", \"offset\", \"timestamp\", key, value, "
        f"CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j "
        f"FROM (SELECT *, try(decode(value)) AS t FROM {table})"
    )


def image_columns(j: str, image: str, fields, prefix: str = "") -> str:
    """SQL columns of one image's typed fields."""
    obj = f"json_type({j}, '$.payload.{image}') = 'OBJECT'"
    return ", ".join(
        f"CASE WHEN {obj} THEN {typed(j, f'$.payload.{image}.{n}', k)} END AS {prefix}{n}" for n, k in fields
    )


def images(table: str, fields, keep: str = "") -> str:
    """Decoded after-images of a message table."""
    keep_sql = f"{keep}, " if keep else ""
    return (
        f"SELECT {keep_sql}{image_columns('j', 'after', fields)} FROM ({parsed(table)}) "
        f"WHERE json_type(j, '$.payload.after') = 'OBJECT'"
    )


def log(table: str, fields, extra: str = "") -> str:
    """Typed change log of a message table."""
    extra_sql = f", {extra}" if extra else ""
    return (
        f"SELECT topic, \"partition\", \"offset\", json_extract_string(j, '$.payload.op') AS op, "
        f"{image_columns('j', 'before', fields, 'before_')}, {image_columns('j', 'after', fields, 'after_')}, "
        f"{instant(typed('j', '$.payload.source.ts_ms', 'bigint'))} AS source_ts, "
        f"{instant(typed('j', '$.payload.ts_ms', 'bigint'))} AS capture_ts, "
        f"{typed('j', '$.payload.source.snapshot', 'string')} AS snapshot, "
        f"{typed('j', '$.payload.source.server_id', 'bigint')} AS server_id, "
        f"{typed('j', '$.payload.source.file', 'string')} AS source_file, "
        f"{typed('j', '$.payload.source.pos', 'bigint')} AS source_pos, "
        f"{typed('j', '$.payload.source.row', 'int')} AS source_row, "
        f"{typed('j', '$.payload.source.table', 'string')} AS source_table, "
        f"{typed('j', '$.payload.source.ts_ms', 'bigint')} AS source_ms, "
        f"{typed('j', '$.payload.ts_ms', 'bigint')} AS capture_ms, "
        f"json_type(j, '$.payload.after') = 'OBJECT' AS after_is_obj, "
        f"\"timestamp\", key{extra_sql} "
        f"FROM ({parsed(table)}) WHERE json_type(j, '$.payload') = 'OBJECT'"
    )


USER_IMAGES = images("user_messages", USER_FIELDS)
ACTIVITY_IMAGES = images("activity_messages", ACTIVITY_FIELDS)
USER_LOG = log("user_messages", USER_FIELDS)
ACTIVITY_LOG = log("activity_messages", ACTIVITY_LOG_FIELDS)

PAIRS = (
    f"SELECT a.user_id, a.id AS activity_id, u.birth_year, u.location, u.gender, "
    f"a.activity_type, a.intensity, a.duration "
    f"FROM ({USER_IMAGES}) u JOIN ({ACTIVITY_IMAGES}) a ON u.id = a.user_id"
)


def accepted(pairs: str) -> str:
    """SQL: the pairs within the limits of the user_activity table."""
    return (
        f"SELECT * FROM ({pairs}) WHERE user_id IS NOT NULL AND activity_id IS NOT NULL "
        f"AND birth_year IS NOT NULL AND location IS NOT NULL AND gender IS NOT NULL "
        f"AND activity_type IS NOT NULL AND length(location) <= 100 AND length(gender) <= 10 "
        f"AND length(activity_type) <= 100"
    )


STORED = accepted(PAIRS)


def last_images(log_sql: str) -> str:
    """SQL: the after-image of each id's last change in log order; none if that is a delete."""
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC NULLS LAST, "
        f"source_pos DESC NULLS LAST, source_row DESC NULLS LAST) AS n FROM (SELECT *, CASE WHEN op = 'd' THEN before_id "
        f"ELSE after_id END AS id FROM ({log_sql}) WHERE op IN ('r', 'c', 'u', 'd')) WHERE id IS NOT NULL) WHERE n = 1 AND op <> 'd'"
    )


def first_changes(log_sql: str) -> str:
    """SQL: one change per identity (smallest partition, then offset) with op r, c, u or d."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id, "
        f"row_number() OVER (PARTITION BY source_table, CASE WHEN op = 'd' THEN before_id ELSE after_id END, "
        f"source_file, source_pos, source_row ORDER BY \"partition\", \"offset\") AS rn "
        f"FROM ({log_sql}) WHERE op IN ('r', 'c', 'u', 'd')) WHERE rn = 1"
    )


def first_images(log_sql: str) -> str:
    """After-images of a change log, one per change identity (smallest partition, then offset)."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_table, after_id, "
        f"source_file, source_pos, source_row ORDER BY \"partition\", \"offset\") AS rn "
        f"FROM ({log_sql}) WHERE after_is_obj) WHERE rn = 1"
    )
