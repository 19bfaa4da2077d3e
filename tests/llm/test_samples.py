"""Labelled samples: the smallest hashes of each label, whatever the share of the labels."""
from pyspark.sql import functions as F

from ledgerflow.llm.samples import held_out, labelled_sample


def test_sample_holds_the_smallest_hashes_of_each_label(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, 1).otherwise(0).alias("good"))
    odd = spark.createDataFrame([(None, 1), (3, None), (100, 1), (100, 1)], "doc_id long, good int")
    labels = labels.union(odd)
    rows = labels.where(~held_out(F.col("doc_id"))).dropna().select("good", F.xxhash64("doc_id"), "doc_id").collect()
    for count in (1, 90, 5000):
        expected = [(r[2], label) for label in (0, 1) for r in sorted(r for r in rows if r[0] == label)[:count]]
        assert sorted(map(tuple, labelled_sample(labels, "good", count).collect())) == sorted(expected)
    assert labelled_sample(labels.limit(0), "good", 5).count() == 0
