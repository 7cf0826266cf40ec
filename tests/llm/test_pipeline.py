from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import odd_texts

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], KIND)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.collect()} == {r.doc_id for r in left.collect()}
