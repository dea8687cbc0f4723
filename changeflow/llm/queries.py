"""Queries that apply each corpus operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import clustering, exact_dedup, kd_shards, language, line_dedup, mixing, near_dedup, packing, passages, personal_data, token_planes, top_k
from changeflow.llm.tokens import tokenizer_path
from changeflow.llm.work import ROW_KEY, stored, with_row_key
from changeflow.session import work_dir
from changeflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SHARDS = 24


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal when they agree after each run of ASCII white space became
    one space; of equal texts, the smallest doc_id stays. Null counts as empty.
    """
    marked = exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token table, read back from its files.

    The texts are encoded, written as compressed planes in ascending doc_id
    order, each document ending with id 2, and decoded again.
    """
    path = work_dir(spark, "tokens")
    token_planes.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER), end_id=2)
    return token_planes.checksums(token_planes.read_tokens(spark, path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.cut_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS)
    summed = stored(pieces.select("doc_id", *ROW_KEY, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    placed = packing.place_pieces(summed, SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source takes, no source more than twice."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes, near by source, language, size and id.

    A document's size is its text in UTF-8 and 8 bytes for its id. Copies of a text
    share a shard unless there are too many of them for even shards.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = stored(with_row_key(
        read_table(spark, data_dir, "documents"), "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"), "source", "lang"), "sizes")
    total = docs.agg(F.sum("size")).first()[0] or 0
    # Copies of a text stand where the first of them does.
    first = docs.groupBy("same_text").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "source", "lang")).alias("first")).where("n > 1")
    docs = docs.join(stored(first.drop("n"), "copies"), "same_text", "left")
    at = {c: F.when(F.col("first").isNotNull(), F.col(f"first.{c}")).otherwise(F.col(c)).alias(f"at_{c}") for c in ("doc_id", "source", "lang")}
    docs = stored(docs.select("doc_id", *ROW_KEY, "size", "text_crc32", "same_text", *at.values()), "placed")
    docs = kd_shards.with_rank(kd_shards.with_rank(docs, "at_source", "by_source"), "at_lang", "by_lang")
    dimensions = [F.col("by_source"), F.col("by_lang"), F.log2("size"), F.coalesce("at_doc_id", F.lit(0))]
    placed = kd_shards.with_slots(kd_shards.kd_shards(docs, dimensions, "size", max(1, -(-total // SHARDS)), F.col("same_text")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.scaled_terms(F.col("embedding"), 256).alias("terms"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of texts that share 85 % of their three-word shingles."""
    found = near_dedup.near_copies(read_table(spark, data_dir, "documents"), width=3, percent=85, rows=6, bands=32)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by models that learn from two thirds of the labelled ones.

    The split is by a hash of the id; ``held_out`` marks the third that the
    models never saw, on which their accuracy can be measured.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts and a digest for the usual forms, and all spans.

    Spans read kind:start:end. The counts and the digest are of the patterns'
    spans; ``spans`` and ``n_added`` also have what the sequence model found.
    """
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    joined = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS], F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("all_spans").alias("spans"),
        (F.size("all_spans") - F.size("pattern_spans")).cast("long").alias("n_added"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of 64 finite components with its cluster among 16, after three rounds."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", clustering.scaled_point(F.col("embedding"), 64, 64).alias("point"))
    return clustering.cluster(vectors, k=16, rounds=3, seed=1)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has, how many go because an earlier one has them, and a digest of the rest."""
    left = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
