"""Bounded samples per label."""

from collections import Counter

from pyspark.sql import functions as F

from touchline.llm.samples import sample_per_label


def test_sample_is_bounded_repeatable_and_whole_for_rare_labels(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 3 > 0, "common").alias("label"))
    found = [(r.label, r.id) for r in sample_per_label(rows, "label", 100, "id").collect()]
    assert Counter(label for label, _ in found) == {"rare": 20, "common": 100}
    assert sorted(found) == sorted((r.label, r.id) for r in sample_per_label(rows.repartition(7), "label", 100, "id").collect())
    assert sample_per_label(rows.where("label IS NULL"), "label", 100, "id").count() == 0
