"""Mixing sources to target weights without repeating any of them too often.

Each source gets a share of the mix by its weight, as water runs into vessels:
one that is full (its size times the highest number of epochs) takes no more,
and what it can't take runs on to the others by their weights, until all fits.
A source's whole epochs then repeat all of its documents; the fraction left
over is taken from its documents in a seeded random order, and only the last
of these is cut.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changeflow.functions.ids import dense_ids
from changeflow.llm.work import ROW_KEY, fresh_names, stored, sum_before, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
ROWS_PER_GROUP = 1_000


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """The words per unit of weight at which the sources together take ``budget``.

    ``sources`` has a row for each source, with weight and source_size. Each
    round sums the full sources and shares what is left among the others; only
    the sums reach the driver. Infinite if all sources are full.
    """
    level, full_before = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("source_size") * F.lit(max_epochs)
        taken, open_weight, n_full = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("source_size") * F.lit(max_epochs))), F.lit(0.0)).cast("double"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).cast("double"), F.count_if(full)).first()
        if not open_weight:
            return float("inf")
        if n_full == full_before:
            return level
        level, full_before = (budget - taken) / open_weight, n_full


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    The sources, by code point and null last, get ``weights`` in turn; together
    they take ``share`` times all words. Returns doc_id, row key, size,
    source_size, target (the source's) and taken (repeats counted). Texts that
    are null or have no word have the size 0 and are not taken. The same rows
    and seed give the same mix, wherever they are stored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = stored(with_row_key(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_id") - 1) % len(weights) + 1).cast("int"))
    sources = stored(dense_ids(sizes, [F.col("source").asc_nulls_last()], 0, "source_id").withColumn("weight", turn), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources, budget, max_epochs)
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level))
    goals = sources.withColumn("target", F.when(F.col("source_size") == 0, 0.0).otherwise(target)).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))

    r, g = rows.alias("r"), goals.alias("g")
    joined = r.join(g, F.col("r.source").eqNullSafe(F.col("g.source"))).select("r.doc_id", *ROW_KEY, "size", "text_hash", "source_id", "source_rows", "source_size", "target", "epochs")
    dealt = joined.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) / F.lit(float(1 << 53)))
    group = F.floor(F.col("draw") * F.ceil(F.col("source_rows") / ROWS_PER_GROUP))
    ordered = sum_before(dealt, ["source_id"], group, ["draw", "doc_id", *ROW_KEY], F.col("size"), "before")
    rest = F.round("target").cast("long") - F.col("epochs") * F.col("source_size") - F.col("before")
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ordered.select("doc_id", *ROW_KEY, "size", "source_size", "target", taken.cast("long").alias("taken"))


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The start of each text up to the end of its ``counts``-th word."""
    return pd.Series([text[: next(islice(re.finditer(WORD, text), n - 1, None)).end()] for text, n in zip(texts, counts)])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes as often as the mix repeats it; where it takes a part, a
    further row has the start of the text.
    """
    taken, size, copy, *key = fresh_names(docs, "taken", "size", "copy", *ROW_KEY)
    plan = mix(docs, **options).where("taken > 0").select(*[F.col(a).alias(b) for a, b in zip(["taken", "size", *ROW_KEY], [taken, size, *key])])
    texts = with_row_key(docs, *[F.col(f"`{c}`") for c in docs.columns]).toDF(*docs.columns, *key).join(plan, key)
    whole = texts.where(F.col(taken) >= F.col(size)).withColumn(copy, F.explode(F.sequence(F.lit(1), F.floor(F.col(taken) / F.col(size)))))
    part = texts.where(F.col(taken) % F.col(size) > 0).withColumn("text", first_words("text", F.col(taken) % F.col(size)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return whole.select(*columns).unionByName(part.select(*columns))
