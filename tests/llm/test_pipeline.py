import os

import corpus_pipeline
from tests.llm.rows import SCHEMA, corpus


def test_stages_keep_the_columns_and_work_on_what_is_left(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    spark.createDataFrame(corpus(8, 200), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{folder}/{len(counts)}")
        docs = spark.read.parquet(f"{folder}/{len(counts)}")
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0
    packed = corpus_pipeline.run(spark, folder).groupBy("sequence_id").sum("length").collect()
    assert packed and all(r[1] <= 2048 for r in packed)


def test_empty_tables(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
