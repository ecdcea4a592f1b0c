import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = given = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.dtypes == given.dtypes
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_empty_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).collect() == []
