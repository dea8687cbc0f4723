import corpus_pipeline
from changeflow.llm.work import stored


def test_stages_keep_the_columns_and_the_clean_documents(spark, table, odd):
    rows = [(i, f"text number {i} about the weather and the sea " * (1 + i % 5), "en", "ab"[i % 2]) for i in range(40)] + [(100, "text number 1 about the weather and the sea " * 2, "en", "a")]
    for docs, docs_are_plain in ((table(rows), True), (odd, False)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, ""), "stage")
            assert docs.columns == columns, name
            if docs_are_plain and name == "exact deduplication":  # the copy of document 1 goes, nothing else
                assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(40))
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        assert {d for r in packed for d in r.doc_ids} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_run_on_an_empty_table(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
