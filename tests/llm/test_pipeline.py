"""The corpus pipeline from documents to token ids."""

import corpus_pipeline
import pyspark.sql.functions as F


def test_stages_keep_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    assert result.count() == result.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < result.count() < docs.count()
    assert result.join(docs, "doc_id", "left_anti").count() == 0


def test_every_stage_takes_odd_documents(spark, small, documents):
    docs = documents([(1, None), (2, ""), (2, ""), (None, "a b c d"), (3, "a b c d")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.count() >= 2
        assert stage(spark, docs.where(F.lit(False)), small).count() == 0
