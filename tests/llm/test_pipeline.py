"""The whole corpus pipeline on the smallest tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < left.count() < docs.count()
    assert packed.select("doc_id").distinct().count() == left.count()
