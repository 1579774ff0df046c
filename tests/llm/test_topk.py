import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import topk


def brute_force(rows, most):
    """Answers by plain whole numbers, for rows that take part and whose id is divisible by 5."""
    whole = {}
    for vec_id, vector in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = [math.floor(1024 * x) for x in vector]
    answers = []
    for query in (i for i in whole if i % 5 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        answers += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(answers)


def answers(spark, rows, most):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, score string").repartition(4)
    found = topk.top_scores(table, F.col("vec_id") % 5 == 0, most)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("size", [1, 300, 500_000])
def test_against_all_products(spark, size, monkeypatch):
    """Components of all sizes: products fit single precision, double precision, or whole numbers only."""
    monkeypatch.setattr(topk, "QUERIES", 20)
    monkeypatch.setattr(topk, "TILE", 500)
    rng = np.random.default_rng(3)
    rows = [(i, (v / np.linalg.norm(v) * size).tolist()) for i, v in enumerate(rng.normal(size=(230, 6)))]
    rows += [(300 + i, rows[7][1]) for i in range(60)]  # copies tie at the last score
    rows += [(400, [0.0] * 6), (401, None), (405, [None] * 6), (410, [math.nan] * 6), (415, [math.inf] + [0.0] * 5), (420, [1.0, 2.0]), (425, [1.0, -2.0]), (430, [])]
    assert answers(spark, rows, 7) == brute_force(rows, 7)


def test_fewer_rows_than_wanted_and_none(spark):
    rows = [(i, [float(i), -1.0]) for i in range(6)]
    assert answers(spark, rows, 10) == brute_force(rows, 10)
    assert answers(spark, [], 10) == answers(spark, [(1, [1.0])], 10) == answers(spark, [(5, [1.0])], 10) == []


def test_rows_that_repeat_an_id_answer_each_other(spark):
    assert answers(spark, [(5, [1.0]), (5, [1.0]), (None, [9.0])], 3) == [(5, 1, 5, 1024**2)] * 2
