"""From raw documents to packed training sequences, in stages that are stored one by one.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

reads ``documents.parquet`` in DATA_DIR and writes the last stage's result to
OUT_DIR. Each stage works on all that the one before kept. Documents with the
same text or nearly so leave one behind; the mix repeats or thins sources to
their target weights; packing turns what is left into sequences.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import exact_dedup, language, mixing, near_dedup, packing
from changeflow.llm.tokens import tokenizer_path
from changeflow.llm.work import ROW_KEY, fresh_names, stored, with_row_key
from changeflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; texts that are null or without letters go.

    If no document has a label, nothing can be told and all with a text stay.
    """
    models = language.train(docs.select("doc_id", "text", "lang"))
    if models is None:
        return docs.where("text IS NOT NULL")
    names = ["lang_pred", "score", "rejected"]
    safe = [f"column_{i}" if c != "text" else c for i, c in enumerate(docs.columns)]
    found = language.identify(docs.toDF(*safe), models).where("NOT rejected").drop(*names)
    return found.toDF(*docs.columns)


def _kept_rows(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that an operator's result keeps, by their row key."""
    key = fresh_names(docs, *ROW_KEY)
    kept = marked.where("kept").select(*[F.col(a).alias(b) for a, b in zip(ROW_KEY, key)])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = with_row_key(docs, *columns).toDF(*docs.columns, *key)
    return keyed.join(kept, key, "left_semi").select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest doc_id; white space makes no difference."""
    return _kept_rows(docs, exact_dedup.mark_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 80 % of their five-word shingles in common."""
    return _kept_rows(docs, near_dedup.near_copies(docs, width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, none more than twice.

    The last one taken of a source may be cut; n_chars is counted anew.
    """
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens, with the ids of the documents in them."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
