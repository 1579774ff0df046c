import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import nearest, vector_links


@pytest.fixture(scope="module")
def vectors():
    """Clusters tight and loose, exact copies, scaled copies and single vectors."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    close = [centres[i % 12] + rng.normal(size=20) * (0.02 + 0.05 * (i % 9)) for i in range(400)]
    rows = np.array([*close, close[3], close[3], close[3] * 7, *rng.normal(size=(200, 20))])
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [0.0] * 20, [math.nan] + [1.0] * 19, [None] + [1.0] * 19, [math.inf] * 20, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, links string").repartition(4)


@pytest.mark.parametrize("chunk", [vector_links.CHUNK, 50])
def test_links_against_all_pairs(table, vectors, chunk, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    monkeypatch.setattr(vector_links, "TILE", 64)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(units))
    for _ in units:
        root = np.minimum(root, np.where(near, root[None, :], len(root)).min(1))
    got = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert len(got) == len(vectors) + 7
    for i, links in enumerate(near.sum(1)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (links, root[i], root[i] == i)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1000, 1007))


@pytest.mark.parametrize("chunk", [vector_links.CHUNK, 700, 90])
def test_links_of_equal_directions_count_once(spark, chunk, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    vectors = np.random.default_rng(6).normal(size=(1500, 24))
    rows = [(i + 1500 * k, (v * scale).tolist()) for k, scale in enumerate((1, 3, 0.7)) for i, v in enumerate(vectors)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>").repartition(5)).collect()
    assert all((r.n_links, r.component_id) == (2, r.vec_id % 1500) for r in found) and len(found) == 4500


def test_neighbours_against_all_products(table, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 150)
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 5 == 0, 8).collect()
    products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(products, -np.inf)
    for i in range(0, len(vectors), 5):
        rows = sorted((r for r in got if r.query_id == i), key=lambda r: r["rank"])
        want = sorted(range(len(vectors)), key=lambda j: (-products[i, j], j))[:8]
        assert [r["rank"] for r in rows] == list(range(1, 9))
        assert [r.score for r in rows] == pytest.approx(products[i, want])


def test_recall_when_most_candidates_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAST_RERANKED", 20)
    vectors = np.random.default_rng(1).normal(size=(4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0, 10).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    want = {(i, j) for i in range(0, 4000, 100) for j in np.argsort(-products[i])[:10].tolist()}
    assert len(found & want) / len(want) >= 0.9


@pytest.mark.parametrize("spread", [0, 0.2, 0.5])
def test_recall_in_a_full_shard_of_unequal_lengths(spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(200, 32))
    vectors = centres[rng.integers(200, size=nearest.SHARD)] + rng.normal(size=(nearest.SHARD, 32))
    vectors *= np.exp(rng.normal(size=len(vectors)) * spread)[:, None] / np.linalg.norm(vectors, axis=1)[:, None]
    index = nearest.PermutationIndex(vectors[:: len(vectors) // nearest.PIVOTS], vectors)
    found = 0
    for row, standing in enumerate(index.standings(vectors[:50])):
        products = vectors @ vectors[row]
        products[row] = -np.inf
        found += len(set(index.search(vectors[row], standing, row, 20)[0]) & set(np.argsort(-products)[:20]))
    assert found / 1000 >= 0.9


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_links.link_vectors(empty).count() == nearest.nearest_neighbours(empty, F.lit(True)).count() == 0
