"""The stages one after the other, as the pipeline runs them."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_adds_shards(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "n_bytes", "shard", "shard_bits"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


def test_sharding_keeps_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "some text", "mine", 3), (2, None, None, None)], "doc_id long, text string, Shard string, n_bytes int")
    found = dict(corpus_pipeline.STAGES)["shards"](spark, docs, "")
    assert found.columns == [*docs.columns, "new_n_bytes", "new_shard", "new_shard_bits"]
    assert {(r.doc_id, r.Shard, r.n_bytes, r.new_n_bytes) for r in found.collect()} == {(1, "mine", 3, 9), (2, None, None, 0)}
