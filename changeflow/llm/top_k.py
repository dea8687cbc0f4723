"""Exact search for the highest inner products of sparse rows, term at a time.

Every candidate is compared with every query: no index that could miss one. A
block of candidates is turned into postings, for each term the rows that have it
and their weights. A query then adds, for each of its terms, the weighted
postings to an array with a score for each row of the block, and a partition
selection picks its highest. Spark merges the few rows per query and block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.work import buckets_for, stored

QUERIES_PER_BLOCK = 4096
BLOCK_ROWS = 8192
HITS = "query_id long, vec_id long, score long"


def scaled_terms(vector: Column, scale: int) -> Column:
    """A vector as its non-zero terms: their places, and floor(scale * x) as whole numbers.

    Null if the vector is null or holds a null, an infinity or NaN.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x, i: F.struct(i.alias("term"), F.floor(x.cast("double") * scale).alias("weight")))
    return F.when(finite, F.filter(whole, lambda t: t["weight"] != 0))


def _postings(lists: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows of ``lists`` that have it and their weights."""
    flat = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    terms, weights = (np.asarray(flat.field(name)) for name in ("term", "weight"))
    order = np.argsort(terms, kind="stable")
    terms, rows, weights = terms[order], rows[order], weights[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    return {int(terms[a]): (rows[a:b], weights[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])}


def _best(query_ids: np.ndarray, queries: list[list[tuple[int, int]]], ids: np.ndarray, lists: pa.Array, k: int) -> pa.RecordBatch:
    """The ``k`` highest rows of a block for each query; its own id takes no part."""
    postings, n = _postings(lists), len(ids)
    found_query, found_row, found_score = [], [], []
    for q, query_id in enumerate(query_ids):
        scores = np.zeros(n, np.int64)
        for term, weight in queries[q]:
            if term in postings:
                rows, weights = postings[term]
                if len(rows) == n:
                    scores += weight * weights
                else:
                    scores[rows] += weight * weights
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:  # all rows that reach the k-th score, so that ties are settled by id
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found_query.append(np.full(len(best), query_id))
        found_row.append(ids[best])
        found_score.append(scores[best])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (found_query, found_row, found_score)], ["query_id", "vec_id", "score"])


def top_k(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``rows`` has vec_id and terms (see :func:`scaled_terms`); rows where either
    is null take no part. Ties go to the smaller vec_id. Rows with the query's
    own id are no candidates for it; if several query rows share an id, the one
    with the smallest terms stands for them. Returns query_id, rank (from 1),
    vec_id and score; sums must fit into 64 bits.

    The queries are collected and broadcast in blocks of bounded size, each of
    which is run against all candidates.
    """
    spark = rows.sparkSession
    rows = stored(rows.where("vec_id IS NOT NULL AND terms IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "terms"), "vectors")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("terms").alias("terms"))
    blocks = buckets_for(queries.count(), QUERIES_PER_BLOCK)
    hits = None
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in mine], np.int64), [[(t["term"], t["weight"]) for t in r["terms"]] for r in mine]))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, terms = sent.value
            for batch in batches:
                for start in range(0, batch.num_rows if len(query_ids) else 0, BLOCK_ROWS):
                    part = batch.slice(start, BLOCK_ROWS)
                    yield _best(query_ids, terms, np.asarray(part["vec_id"]), part["terms"], k)

        found = stored(rows.mapInArrow(search, HITS), "hits")
        sent.unpersist()
        hits = found if hits is None else hits.unionByName(found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
