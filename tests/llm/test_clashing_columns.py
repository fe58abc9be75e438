"""Operators that return whole documents leave columns alone that are named like their own."""

import pytest
from pyspark.sql import functions as F

from deskpulse.llm.jaccard_join import drop_similar_documents
from deskpulse.llm.mixing import mix_documents
from deskpulse.llm.quality_rules import keep_good_documents
from tests.llm.rows import SCHEMA, corpus

NAMES = ["_id", "_hash", "_copy", "_row", "_drop", "_uses", "_lines", "row", "own", "copy", "blank", "kept", "n_words",
         "stratum", "a.b"]


@pytest.mark.parametrize("operator", [mix_documents, drop_similar_documents, "quality"])
def test_columns_come_back_unchanged(spark, operator):
    docs = spark.createDataFrame(corpus(12, 60), SCHEMA).dropDuplicates(["doc_id"])
    docs = docs.select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in NAMES])
    if operator == "quality":
        labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
        out = keep_good_documents(docs, labels)
    else:
        out = operator(docs)
    assert out.columns == docs.columns
    found = out.where("doc_id is not null").collect()
    assert found and all(r[n] == f"{n} {r.doc_id}" for r in found for n in NAMES)
