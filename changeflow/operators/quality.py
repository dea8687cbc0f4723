"""Data-quality reports over topic records, change logs and table exports.

Every report is a grouped aggregate or an anti/semi join, so it runs as
partial aggregation plus one shuffle on its grouping key; none collects a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import envelope as E
from changeflow.functions.text import normalize_location


def rejected_records(messages: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Records that carry no usable change, with the reason; tombstones are not rejects.

    Columns: topic, partition, offset, reason, raw (the value bytes unchanged).
    """
    env = E.with_envelope(messages, fields, ("before", "after", "op"))
    reason = E.reject_reason(F.col("value"), F.col(E.ENVELOPE_COLUMN), fields)
    return E.keep_rows(
        env.withColumn("_reason", reason),
        F.col("_reason").isNotNull(),
        [F.col("topic"), F.col("partition"), F.col("offset"), F.col("_reason").alias("reason"), F.col("value").alias("raw")],
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets, broker time range."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        "first_ts", "last_ts",
    )


def key_partition_check(messages: DataFrame) -> DataFrame:
    """Record keys found in more than one partition of a topic."""
    keyed = messages.select("topic", "partition", E.key_id(F.col("key")).alias("id")).where(F.col("id").isNotNull())
    per_key = keyed.groupBy("topic", "id").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_key.where(F.col("partitions") >= 2)


def key_image_mismatch(log: DataFrame) -> DataFrame:
    """Change records whose key id differs from their image id (after, else before).

    ``log`` is a change log with the ``key`` column carried along.
    """
    image_id = F.when(F.col("_after_is_obj"), F.col("after_id")).otherwise(F.col("before_id"))
    rows = log.select(
        "topic", "partition", "offset", E.key_id(F.col("key")).alias("key_id"), image_id.alias("image_id")
    ).where(F.col("key_id").isNotNull())
    return rows.where(~F.col("key_id").eqNullSafe(F.col("image_id")))


def snapshot_completeness(log: DataFrame) -> DataFrame:
    """Per topic and source server: snapshot rows, ids and first/last markers."""
    snap = log.where(F.col("op") == "r")
    agg = snap.groupBy("topic", "server_id").agg(
        F.count(F.lit(1)).alias("snapshot_records"),
        F.count_distinct("after_id").alias("snapshot_ids"),
        F.count(F.when(F.col("snapshot") == "first", 1)).alias("first_markers"),
        F.count(F.when(F.col("snapshot") == "last", 1)).alias("last_markers"),
    )
    return agg.withColumn("complete", (F.col("first_markers") >= 1) & (F.col("last_markers") >= 1))


def schema_drift(messages: DataFrame, reader_fields: list[str]) -> DataFrame:
    """Image fields the reader does not know ('unknown') and reader fields images lack ('missing').

    One row per topic, field and kind with the records showing it and the
    first and last capture time among them.
    """
    env = E.with_envelope(messages, None)
    e = F.col(E.ENVELOPE_COLUMN)
    p = E.payload(e)
    known = F.array(*[F.lit(f) for f in reader_fields])

    def keys_of(img):
        return F.when(E.is_object(img), F.map_keys(F.variant_get(img, "$", "map<string,variant>")))

    def findings(img):
        ks = keys_of(img)
        unknown = F.transform(F.array_except(ks, known), lambda f: F.struct(f.alias("field"), F.lit("unknown").alias("kind")))
        missing = F.transform(F.array_except(known, ks), lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind")))
        empty = F.array().cast(T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())])))
        return F.when(ks.isNotNull(), F.concat(unknown, missing)).otherwise(empty)

    per_record = E.keep_rows(
        env,
        E.has_payload(e) & (E.is_object(p.getField("before")) | E.is_object(p.getField("after"))),
        [
            F.col("topic"),
            E.epoch_ms_to_instant(p.getField("ts_ms")).alias("capture_ts"),
            F.array_distinct(F.concat(findings(p.getField("before")), findings(p.getField("after")))).alias("f"),
        ],
    )
    exploded = per_record.select("topic", "capture_ts", F.explode("f").alias("x"))
    return exploded.groupBy("topic", F.col("x.field").alias("field"), F.col("x.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("capture_ts").alias("first_seen"),
        F.max("capture_ts").alias("last_seen"),
    )


def constraint_violations(
    rows: DataFrame, table_name: str, max_length: dict[str, int]
) -> DataFrame:
    """Rows breaking the primary key or a VARCHAR limit, one row per row and rule.

    Duplicate ids are found with a counted aggregate joined back (every copy
    is reported), so a heavily repeated id is pre-aggregated before shuffling.
    """
    dup_ids = rows.groupBy("id").count().where(F.col("count") > 1).select(F.col("id").alias("_dup"))
    dups = rows.join(dup_ids, rows["id"] == dup_ids["_dup"], "left_semi").select(
        F.lit(table_name).alias("table_name"), "id", F.lit("duplicate_id").alias("rule"),
        F.lit(None).cast("string").alias("value"),
    )
    out = dups
    for column, limit in max_length.items():
        longs = rows.where(F.char_length(column) > limit).select(
            F.lit(table_name).alias("table_name"), "id", F.lit(f"long_{column}").alias("rule"),
            F.col(column).alias("value"),
        )
        out = out.unionByName(longs)
    return out


def orphans(children: DataFrame, parents: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key (left anti join)."""
    keys = parents.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return children.where(F.col(fk).isNotNull()).join(keys, children[fk] == keys["_pk"], "left_anti")


def location_variants(values: DataFrame) -> DataFrame:
    """Stored location spellings that collide after NFC, trimming and lower-casing.

    ``values`` has (id, location). Normalisation runs in a vectorised UDF over
    the distinct spellings only, which are few compared to rows.
    """
    pairs = values.where(F.col("location").isNotNull()).select("id", "location")
    per_value = pairs.groupBy("location").agg(F.count_distinct("id").alias("users"))
    normal = per_value.withColumn("normal", normalize_location(F.col("location")))
    variants = normal.groupBy("normal").agg(F.count(F.lit(1)).alias("variants"))
    out = normal.join(variants, "normal").where(F.col("variants") >= 2)
    return out.select("location", "normal", "variants", "users")


def column_profile(df: DataFrame, columns: list[str], text_formats: dict | None = None) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, min and max as text.

    One aggregation pass computes all columns; min and max compare in the
    column's own type and are rendered as text afterwards (``text_formats``
    maps a column to a Column -> Column renderer; the default is a cast).
    """
    text_formats = text_formats or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)

    def as_text(c: str, suffix: str):
        col = F.col(f"{c}__{suffix}")
        if c in text_formats:
            return text_formats[c](col)
        return col.cast("string")

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__distinct").alias("distinct_values"),
            as_text(c, "min").alias("min_value"),
            as_text(c, "max").alias("max_value"),
        )
        for c in columns
    ]
    return one.select(F.inline(F.array(*rows)))
