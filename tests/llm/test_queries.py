"""The queries over the test tables: their columns, and a row for each document."""

import numpy as np
import pytest

from changeflow.llm import queries
from tests.helpers import sf_dir

COLUMNS = {
    "personal_data_spans": "doc_id n_email n_ip n_card n_phone base_sha256 spans n_added",
    "predicted_languages": "doc_id held_out lang_pred score rejected",
    "mixed_words": "doc_id size source_size target taken",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "token_files": "doc_id start n_tokens ids_crc32",
    "exact_copies": "doc_id keep_id group_size kept text_sha256",
    "near_copies": "doc_id n_shingles component_id kept",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_document(spark, name):
    d = sf_dir("sf0.001")
    found = getattr(queries, name)(spark, d)
    assert found.columns == COLUMNS[name].split()
    ids = [r.doc_id for r in spark.read.parquet(f"{d}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in found.collect()) == sorted(ids)


def test_pieces_fill_their_sequences(spark):
    rows = queries.packed_pieces(spark, sf_dir("sf0.001")).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all()
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // queries.SEQUENCE_TOKENS)


def test_languages_hold_on_unseen_documents(spark):
    d = sf_dir("sf0.01")
    true = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = queries.predicted_languages(spark, d).where("held_out AND lang_pred <> 'und'").join(true, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_nearest_vectors(spark):
    d = sf_dir("sf0.001")
    rows = queries.nearest_vectors(spark, d).collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in spark.read.parquet(f"{d}/embeddings.parquet").collect()}
    assert len(rows) == 5 * sum(i % 50 == 0 for i in vectors)
    for r in rows:
        better = sorted((-int(vectors[r.query_id] @ v), i) for i, v in vectors.items() if i != r.query_id)
        assert better[r.rank - 1] == (-r.score, r.vec_id)
