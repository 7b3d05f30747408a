import corpus_pipeline
from matchcast.sources.tables import read_table


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = read_table(spark, folder, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, folder), docs
        assert docs.columns == before.columns and docs.dtypes == before.dtypes
        docs = spark.createDataFrame(docs.toPandas(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = {p["doc_id"] for r in corpus_pipeline.run(spark, folder).collect() for p in r["pieces"]}
    assert packed == {r["doc_id"] for r in docs.collect()}


def test_odd_and_empty_tables_pass_every_stage(spark, folder, odd, empty):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, folder).columns == odd.columns
        assert stage(spark, odd, folder).count() <= odd.count()
        assert stage(spark, empty, folder).isEmpty()
    assert corpus_pipeline.pack_sequences(spark, empty, folder).isEmpty()
