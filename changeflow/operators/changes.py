"""Apply a change log to table state: current rows, versions, as-of joins, cascades.

Log order is (binlog file as text, position, row). Snapshot reads share one
position that precedes all later changes of their server. Redelivered copies
share a change identity and therefore a log position, so "last change per id"
is the same whether or not copies were removed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.changelog import change_id
from changeflow.operators.enrich import salted, salted_copies
from changeflow.schemas import CHANGE_OPS


def _nulls_last_key(cols: list[str]) -> Column:
    """Sort key ordering rows by ``cols`` ascending with nulls last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def merged_state(export: DataFrame | None, log: DataFrame | None, fields: list[str],
                 state: DataFrame | None = None) -> DataFrame:
    """Per id: ``last``, its last change in log order (null without changes), and
    ``kept``, its export row (the smallest with nulls last among differing repeats).

    All inputs meet in one aggregation by id (a single shuffle): the last
    change is a ``max`` over the log order and the export row a ``min``, both
    partially aggregated before the exchange. ``state`` is an earlier result of
    this function; folding new changes into it gives the same state as
    folding everything at once, which lets a table compact its change history.
    Live rows and deleted ids are both read from the result.
    """
    parts = []
    change_type = row_type = None
    if log is not None:
        changes = log.where(F.col("op").isin(*CHANGE_OPS)).select(
            change_id(log).alias("id"),
            F.struct(
                F.col("source_file").alias("file"),
                F.col("source_pos").alias("pos"),
                F.col("source_row").alias("row"),
                (-F.col("partition")).alias("npart"),
                (-F.col("offset")).alias("noff"),
                F.col("op"),
                *[F.col(f"after_{f}").alias(f) for f in fields],
            ).alias("_change"),
        )
        change_type = changes.schema["_change"].dataType
        parts.append(changes)
    if export is not None:
        rows = export.select(F.col("id"), _nulls_last_key(fields).alias("_row"))
        row_type = rows.schema["_row"].dataType
        parts.append(rows)
    if state is not None:
        parts.append(state.select("id", F.col("last").alias("_change"), F.col("kept").alias("_row")))
        change_type = change_type or state.schema["last"].dataType
        row_type = row_type or state.schema["kept"].dataType
    if change_type is None:
        change_type = T.StructType(
            [T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
             T.StructField("row", T.IntegerType()), T.StructField("npart", T.IntegerType()),
             T.StructField("noff", T.LongType()), T.StructField("op", T.StringType())]
            + [T.StructField(f, export.schema[f].dataType) for f in fields]
        )
    filled = []
    for part in parts:
        cols = [F.col("id")]
        cols.append(F.col("_change") if "_change" in part.columns else F.lit(None).cast(change_type).alias("_change"))
        cols.append(F.col("_row") if "_row" in part.columns else F.lit(None).cast(row_type).alias("_row"))
        filled.append(part.select(*cols))
    union = filled[0]
    for part in filled[1:]:
        union = union.unionByName(part)
    return union.groupBy("id").agg(F.max("_change").alias("last"), F.min("_row").alias("kept"))


def live_rows(merged: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of :func:`merged_state` still alive: the last change's after-image,
    or the export row for ids without changes; a last delete removes the id."""
    alive = merged.where(F.col("last").isNull() | (F.col("last.op") != "d"))
    return alive.select(
        "id",
        *[F.when(F.col("last").isNotNull(), F.col(f"last.{f}")).otherwise(F.col(f"kept.{f}")).alias(f) for f in fields],
    )


def deleted_from(merged: DataFrame) -> DataFrame:
    """Ids of :func:`merged_state` whose last change is a delete."""
    return merged.where((F.col("last.op") == "d") & F.col("id").isNotNull()).select("id")


def current_rows(export: DataFrame, log: DataFrame, fields: list[str]) -> DataFrame:
    """Merge a change log into a table export; one row per live id.

    For an id with changes only its last change in log order counts: an
    insert, snapshot read or update gives its after-image, a delete removes the
    id. An id without changes keeps its export row; identical repeats collapse,
    and of differing repeats the smallest (nulls last) is kept.
    """
    return live_rows(merged_state(export, log, fields), fields)


def remove_referencing(children: DataFrame, parent_keys: DataFrame, fk: str, hot: DataFrame | None = None) -> DataFrame:
    """Drop child rows whose foreign key is one of ``parent_keys.id`` (a cascade).

    A null key, or a key no parent ever had, stays. The keys are joined with a
    left anti join; AQE broadcasts them at run time when they are few, and
    splits a parent with many children. It can't do so where the keys come
    grouped by id: pass ``hot`` (see ``hot_keys``) there to spread such parents.
    """
    keys = parent_keys.select(F.col("id").alias("_key"))
    if hot is None:
        return children.join(keys, children[fk] == keys["_key"], "left_anti")
    spread, copies = salted(children, fk, "id", hot), salted_copies(keys, "_key", hot)
    return spread.join(copies, (spread[fk] == copies["_key"]) & (spread["_salt"] == copies["_key_salt"]), "left_anti").drop("_salt")


def versions(log: DataFrame, fields: list[str], bucket_bytes: int = 64 << 20) -> DataFrame:
    """Version history per id with validity intervals in source time.

    Input: one log row per change identity. Each insert, snapshot read or
    update opens version 1, 2, ... of its id in log order; a change's
    ``valid_to`` is the source time of the id's next change of any kind, so a
    delete closes the last version without adding one. The result also carries
    the log coordinates of the opening and the next change, which the as-of
    join uses to order changes that share a source second.

    The scan over an id's changes runs in two levels so that an id with a huge
    number of changes is never one task: changes are cut into segments of
    (id, binlog file, ``bucket_bytes`` of binlog positions), whose size the
    byte span bounds; ``lead`` and running counts run within segments, and a
    window over one summary row per segment links each segment to the next.
    """
    changes = (
        log.where(F.col("op").isin(*CHANGE_OPS))
        .withColumn("id", change_id(log))
        .withColumn("_seg", F.floor(F.col("source_pos") / F.lit(bucket_bytes)))
    )
    seg = ["id", "source_file", "_seg"]
    order = [F.col("source_file"), F.col("source_pos"), F.col("source_row")]
    point = F.struct(
        F.col("source_ts").alias("ts"),
        F.col("server_id").alias("server"),
        F.col("source_file").alias("file"),
        F.col("source_pos").alias("pos"),
        F.col("source_row").alias("row"),
    )
    not_delete = F.when(F.col("op") != "d", 1).otherwise(0)
    w = Window.partitionBy(*seg).orderBy(*order)
    local = changes.select(
        *seg,
        "op",
        *[F.col(f"after_{f}").alias(f) for f in fields],
        point.alias("opened_at"),
        F.lead(point).over(w).alias("_next_here"),
        F.sum(not_delete).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_here"),
    )
    summary = changes.groupBy(*seg).agg(
        F.min(F.struct(*order, point.alias("p"))).getField("p").alias("_first"),
        F.sum(not_delete).alias("_n"),
    )
    ws = Window.partitionBy("id").orderBy("source_file", "_seg")
    linked = summary.select(
        *[F.col(c).alias(f"_s_{c}") for c in seg],
        F.lead("_first").over(ws).alias("_next_seg"),
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    cond = None
    for c in seg:
        term = local[c].eqNullSafe(linked[f"_s_{c}"])
        cond = term if cond is None else cond & term
    joined = local.join(linked, cond, "inner")
    closed = F.coalesce(F.col("_next_here"), F.col("_next_seg"))
    return joined.where(F.col("op") != "d").select(
        "id",
        *fields,
        F.col("opened_at.ts").alias("valid_from"),
        closed.getField("ts").alias("valid_to"),
        "opened_at",
        closed.alias("closed_at"),
        (F.col("_before") + F.col("_here")).cast("int").alias("version"),
        closed.isNull().alias("is_current"),
    )


def _precedes(change: Column, event: Column) -> Column:
    """True when a change takes effect before an event.

    Earlier source time first; at equal source time, log order decides when
    both come from the same server, and otherwise the change counts first.
    """
    same_server = change.getField("server") == event.getField("server")
    log_before = F.struct(change.getField("file"), change.getField("pos"), change.getField("row")) < F.struct(
        event.getField("file"), event.getField("pos"), event.getField("row")
    )
    return (change.getField("ts") < event.getField("ts")) | (
        (change.getField("ts") == event.getField("ts")) & (~F.coalesce(same_server, F.lit(False)) | log_before)
    )


def as_of_join(events: DataFrame, vers: DataFrame, key: str, at: str, fields: list[str]) -> DataFrame:
    """Pair each event with the version of its key in effect at the event.

    ``events`` carries ``key`` and a point struct ``at`` (ts, server, file, pos,
    row); ``vers`` comes from :func:`versions`. Version intervals of one id do
    not overlap, so an equi-join on the id with the interval test as a join
    condition gives at most one row per event: no candidate pairs are kept.
    AQE splits a key with many events across tasks.
    """
    v = vers.select(
        F.col("id").alias("_vid"), "version", "opened_at", "closed_at", *[F.col(f).alias(f"_v_{f}") for f in fields]
    )
    cond = (
        (events[key] == v["_vid"])
        & _precedes(v["opened_at"], events[at])
        & (v["closed_at"].isNull() | ~_precedes(v["closed_at"], events[at]))
    )
    joined = events.join(v, cond, "inner")
    return joined.drop("_vid", "opened_at", "closed_at").select(
        *[c for c in joined.columns if c not in ("_vid", "opened_at", "closed_at")]
    )
