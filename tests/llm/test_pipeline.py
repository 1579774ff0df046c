"""Stages of the corpus pipeline on tables with repeated and missing ids."""

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose


def test_one_row_stays_of_each_group_of_near_copies(spark):
    first, second, third, fourth = ("".join(f"{name}{i} " for i in range(60)) for name in ("oak", "elm", "fir", "ash"))
    rows = [
        (1, first), (2, first), (2, second),  # id 2 names a copy and a text of its own
        (3, third), (3, third), (3, third),
        (None, fourth), (None, fourth),
        (None, first), (5, prose(4, 50)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, first), (2, second), (3, third), (None, fourth), (5, prose(4, 50))])


def test_stages_keep_columns_of_any_name_and_odd_rows(spark, tmp_path):
    texts = [prose(i, 30 + i) for i in range(40)] + ["BUY NOW $$$ " * 9] * 20 + [None, "", prose(3, 33)]
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["_worth", "_mix", "_text", "_key", "score", "mix", "copy", "row", "_row"]
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), *range(len(names))) for i, text in enumerate(texts)]
    kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{name} int" for name in names)
    for docs in (spark.createDataFrame(rows, kinds), spark.createDataFrame([], kinds)):
        columns, some = docs.columns, not docs.isEmpty()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == columns
            kept = docs.collect()
            assert bool(kept) == some and all(tuple(r)[5:] == tuple(range(len(names))) for r in kept)
