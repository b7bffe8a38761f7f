import corpus_pipeline


def test_stages_narrow_the_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept and kept <= ids
        if name == "quality":
            assert all((i in kept) == bool(labels[i]) for i in ids & labels.keys())
        ids = kept
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert not any(item in r.text for r in docs.collect() for item in items)


def test_whole_run_over_odd_rows(spark, odd_dir):
    mixed = corpus_pipeline.run(spark, odd_dir)
    assert mixed.columns == [*spark.read.parquet(f"{odd_dir}/documents.parquet").columns, "sampling_probability"]
    assert mixed.count() > 100 and mixed.where("sampling_probability <= 0 or sampling_probability > 1").count() == 0
