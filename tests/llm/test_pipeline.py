"""All stages of the corpus pipeline over a small corpus."""

import corpus_pipeline
from flowlens.llm import near_duplicates


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    given, kept = {r.doc_id for r in docs.select("doc_id").collect()}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = spark.createDataFrame(stage(spark, before, sf0001).collect(), docs.schema)
        assert before.count() * 0.6 <= kept.count() <= before.count(), name
        if name == "near duplicates":
            groups = near_duplicates.near_duplicates(kept).filter("group_id is not null")
            assert groups.count() == groups.select("group_id").distinct().count()
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {r.doc_id for r in kept.select("doc_id").collect()} <= given
