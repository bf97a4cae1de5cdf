from collections import Counter

import corpus_pipeline


def test_stages_keep_documents_whole(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema.names == documents.columns
        docs = kept.checkpoint()
        assert 500 < docs.count() <= 1000, name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.collect()} and all(1 <= r.copies <= 3 for r in mixed)
    assert sorted((r.doc_id, r.copies) for r in corpus_pipeline.run(spark, sf001).collect()) == sorted((r.doc_id, r.copies) for r in mixed)


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_mix_repeats_documents(spark, sf001):
    mixed = corpus_pipeline.mix(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001).select("doc_id", "copies", "copy").collect()
    rows = Counter(r.doc_id for r in mixed)
    assert max(rows.values()) > 1 and all(rows[r.doc_id] == r.copies for r in mixed)
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)
