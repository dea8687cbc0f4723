"""Topic records -> decoded row images and typed change logs.

Both operators parse each record's JSON once and select rows with a generator
(see :func:`changeflow.functions.envelope.keep_rows`), so they run as one
narrow stage on batch and stream inputs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions import envelope as E
from changeflow.functions.clock import utc_date
from changeflow.schemas import table_schema

RECORD_COLUMNS = ["topic", "partition", "offset"]


def _env() -> Column:
    return F.col(E.ENVELOPE_COLUMN)


def decode_images(messages: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """One typed row per record whose payload.after is a JSON object.

    Snapshot reads, inserts, updates and redelivered copies each give a row;
    deletes, tombstones and unreadable records give none. ``keep`` names record
    columns (topic, partition, offset, timestamp, ...) to carry along.
    """
    keep = keep or []
    env = E.with_envelope(messages, fields, ("after",))
    cols = [F.col(c) for c in keep] + E.image_struct("after", fields)
    return E.keep_rows(env, E.decoded_after(_env()), cols)


def _log_exprs(fields: list[tuple[str, str]], extra: list[str], parts: tuple[str, ...] = E.ALL_PARTS) -> list[Column]:
    """Change-log columns; columns of payload parts not parsed are typed nulls."""
    p = E.payload(_env())
    src = p.getField("source")

    def part(name: str, value: Column, spark_type: str) -> Column:
        return value if name in parts else F.lit(None).cast(spark_type)

    def image(name: str, prefix: str) -> list[Column]:
        if name in parts:
            return E.image_struct(name, fields, prefix)
        return [F.lit(None).cast(E.spark_type(k)).alias(prefix + n) for n, k in fields]

    derived = {
        "source_table": part("source", src.getField("table"), "string"),
        "source_ms": part("source", src.getField("ts_ms"), "bigint"),
        "capture_ms": part("ts_ms", p.getField("ts_ms"), "bigint"),
        "timestamp": F.col("timestamp"),
        "key": F.col("key"),
        "value": F.col("value"),
        "capture_date": utc_date(F.col("timestamp")),
        "_after_is_obj": part("after", E.image_present(p.getField("after")), "boolean"),
    }
    return (
        [F.col(c) for c in RECORD_COLUMNS]
        + [part("op", p.getField("op"), "string").alias("op")]
        + image("before", "before_")
        + image("after", "after_")
        + [
            part("source", E.epoch_ms_to_instant(src.getField("ts_ms")), "timestamp").alias("source_ts"),
            part("ts_ms", E.epoch_ms_to_instant(p.getField("ts_ms")), "timestamp").alias("capture_ts"),
            part("source", src.getField("snapshot"), "string").alias("snapshot"),
            part("source", src.getField("server_id"), "bigint").alias("server_id"),
            part("source", src.getField("file"), "string").alias("source_file"),
            part("source", src.getField("pos"), "bigint").alias("source_pos"),
            part("source", src.getField("row"), "int").alias("source_row"),
        ]
        + [derived[c].alias(c) for c in extra]
    )


def change_log(messages: DataFrame, fields: list[tuple[str, str]], extra: list[str] | None = None,
               parts: tuple[str, ...] = E.ALL_PARTS) -> DataFrame:
    """Typed change log: one row per record whose value is a JSON object with a payload object.

    Columns: topic, partition, offset, op, before_*, after_*, source_ts,
    capture_ts (UTC instants), snapshot, server_id, source_file, source_pos,
    source_row, plus derived columns named in ``extra``: source_table,
    source_ms / capture_ms (epoch milliseconds), timestamp, key, value,
    capture_date and _after_is_obj. Only the payload ``parts`` named are
    parsed (the rest come out null), which jobs reading a few fields use to
    parse less.
    """
    env = E.with_envelope(messages, fields, parts)
    return E.keep_rows(env, E.has_payload(_env()), _log_exprs(fields, extra or [], parts))


def classified_records(messages: DataFrame, fields: list[tuple[str, str]], extra: list[str] | None = None) -> DataFrame:
    """Every record, parsed once, with its change-log columns (null unless landed),
    ``landed`` (it is a change-log row), ``kind`` (the op, 'tombstone' or
    'unreadable'), ``reason`` (why it is rejected, or null) and ``raw`` bytes."""
    env = E.with_envelope(messages, fields)
    e = _env()
    kind = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(E.has_payload(e), E.payload(e).getField("op"))
        .otherwise(F.lit("unreadable"))
    )
    return env.select(
        *_log_exprs(fields, extra or []),
        E.has_payload(e).alias("landed"),
        kind.alias("kind"),
        E.reject_reason(F.col("value"), e, fields).alias("reason"),
        F.col("value").alias("raw"),
    )


def log_columns(fields: list[tuple[str, str]]) -> list[str]:
    """Column order of a change log over the given image fields."""
    return (
        RECORD_COLUMNS
        + ["op"]
        + [f"before_{n}" for n, _ in fields]
        + [f"after_{n}" for n, _ in fields]
        + ["source_ts", "capture_ts", "snapshot", "server_id", "source_file", "source_pos", "source_row"]
    )


def log_schema(fields: list[tuple[str, str]], *more: str) -> StructType:
    """The columns of a stored change log, and ``more`` of them given as "name type"."""
    images = [f"{image}_{name} {E.spark_type(kind)}" for image in ("before", "after") for name, kind in fields]
    source = ["source_ts timestamp", "capture_ts timestamp", "snapshot string", "server_id bigint", "source_file string", "source_pos bigint", "source_row int"]
    return table_schema(", ".join(["topic string", "partition int", "offset bigint", "op string", *images, *source, *more]))


def change_id(log: DataFrame) -> Column:
    """Id of the row a change touches: before_id for a delete, else after_id."""
    return F.when(log["op"] == "d", log["before_id"]).otherwise(log["after_id"])


IDENTITY = ["source_table", "id", "source_file", "source_pos", "source_row"]


def with_identity(log: DataFrame) -> DataFrame:
    """Add ``id`` (the changed row's id); with source_table, file, pos and row it
    identifies a change, so redelivered copies share it."""
    return log.withColumn("id", change_id(log))


def first_copies(log: DataFrame) -> DataFrame:
    """Keep one record per change identity: the smallest (partition, offset).

    Redelivered copies carry the same source position, so they collapse here.
    One shuffle on the identity; partial aggregation keeps a replayed run of
    changes from concentrating before the exchange.
    """
    logged = with_identity(log)
    rest = [c for c in logged.columns if c not in IDENTITY]
    order = ["partition", "offset"]
    picked = logged.groupBy(*IDENTITY).agg(
        F.min(F.struct(*[F.col(c) for c in order + [c for c in rest if c not in order]])).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return picked.select(*IDENTITY, "_first.*", "copies")


def record_kinds(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every record with its kind: ``payload.op`` for change-log rows, 'tombstone'
    for a null value, 'unreadable' otherwise. Only the op is parsed."""
    env = E.with_envelope(messages, None, ("op",))
    e = _env()
    kind = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(E.has_payload(e), E.payload(e).getField("op"))
        .otherwise(F.lit("unreadable"))
    )
    return env.select("topic", "partition", "offset", *(extra or []), kind.alias("kind"))
