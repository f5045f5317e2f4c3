"""The corpus pipeline on tables with nulls and repeated rows, and on an empty table."""

import corpus_pipeline


def test_stages(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs, columns = docs.union(docs.where("doc_id < 5")), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, empty = docs.count(), stage(spark, docs.where("false"), folder)
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert empty.count() == 0 and 0 < docs.count() <= before
        assert name == "tokens" or docs.columns == columns
    assert docs.where("not exact").count() == 0
    assert docs.select("doc_id").distinct().count() == docs.count()
