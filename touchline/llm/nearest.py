"""Approximate nearest neighbours with a permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.vectors import matrix, packed_vectors
from touchline.sources.storage import cut_lineage

PIVOTS = 128
# Each vector is posted to this many of its nearest pivots.
POSTED = 64
# Share of an index shard whose exact products are computed, and the least number.
RERANKED = 0.1
LEAST_RERANKED = 1_000
# Vectors in a shard of the index, and queries that a task answers over it.
SHARD = 16_384
QUERIES = 4_096


class PermutationIndex:
    """A shard of vectors posted under their nearest pivots.

    ``posts[p]`` has, for each vector, how far up pivot p stands in the vector's
    order of nearest pivots (POSTED for the nearest, 0 if it isn't posted there).
    With equal numbers of postings, the footrule distance of two orders is a
    constant less twice the sum of the smaller of both standings.
    """

    def __init__(self, pivots: np.ndarray, vectors: np.ndarray):
        self.pivots, self.vectors = pivots, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.posts = np.ascontiguousarray(self.standings(vectors).T)

    def standings(self, vectors: np.ndarray) -> np.ndarray:
        posted = min(POSTED, len(self.pivots))
        scale = np.linalg.norm(self.pivots, axis=1)
        order = np.argsort(-(vectors @ self.pivots.T) / scale, axis=1, kind="stable")[:, :posted]
        found = np.zeros((len(vectors), len(self.pivots)), np.uint8)
        np.put_along_axis(found, order, np.arange(posted, 0, -1, dtype=np.uint8)[None, :], 1)
        return found

    def search(self, query: np.ndarray, standing: np.ndarray, skip: int | None, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``most`` best candidates; ties go to the first row.

        How far a vector's shared standings are above the average grows with the
        cosine to the query; times its length, it stands for the inner product.
        """
        rows = len(self.vectors)
        shared = np.zeros(rows, np.uint16)
        for pivot in np.flatnonzero(standing):
            shared += np.minimum(self.posts[pivot], standing[pivot])
        rank = (shared - shared.mean()) * self.lengths
        wanted = max(LEAST_RERANKED, int(rows * RERANKED))
        near = np.sort(np.argpartition(-rank, wanted)[:wanted]) if wanted < rows else np.arange(rows)
        if skip is not None:
            near = near[near != skip]
        products = self.vectors[near] @ query
        best = np.lexsort((near, -products))[:most]
        return near[best], products[best]


def _answer(table: pa.Table, pivots: dict[int, np.ndarray], most: int) -> pa.Table:
    table = table.sort_by("id")
    sides = table.column("query").to_numpy()
    stored, asked = table.filter(pa.array(~sides)), table.filter(pa.array(sides))
    ids, wanted = stored.column("id").to_pylist(), asked.column("id").to_pylist()
    found = {"query_id": [], "vec_id": [], "score": []}
    if ids and wanted:
        index = PermutationIndex(pivots[table.column("dimensions")[0].as_py()], matrix(stored.column("vector")))
        place = {vec_id: row for row, vec_id in enumerate(ids)}
        queries = matrix(asked.column("vector"))
        for query_id, query, standing in zip(wanted, queries, index.standings(queries)):
            rows, scores = index.search(query, standing, place.get(query_id), most)
            found["query_id"] += [query_id] * len(rows)
            found["vec_id"] += [ids[row] for row in rows]
            found["score"] += scores.tolist()
    kind = table.schema.field("id").type
    return pa.table([pa.array(found["query_id"], kind), pa.array(found["vec_id"], kind), pa.array(found["score"], pa.float64())], names=list(found))


def nearest_neighbours(
    rows: DataFrame, queries: Column, most: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The rows with the largest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product in double precision); ties go to the smaller id. A row is never its
    own neighbour.

    Pivots are a sample of ``PIVOTS`` vectors. Every row is posted under its
    nearest pivots, in shards of about ``SHARD`` rows. For each query, a shard's
    rows are ranked by the footrule distance of their pivot orders and by their
    length, and the best ``RERANKED`` of them by exact products.

    A vector that is NULL, empty, zero or has a NULL or non-finite component takes
    no part, nor does a row with a NULL id. Vectors are compared with those of the
    same length. Ids must be unique. Other columns are ignored.
    """
    ids = rows.where(F.col(id_column).isNotNull())
    vectors = packed_vectors(ids.withColumn("_id", F.struct(F.col(id_column).alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"))), "_id", vector_column)
    vectors = cut_lineage(
        vectors.where("vector IS NOT NULL").select("id.id", "id.asks", "vector", (F.octet_length("vector") / 8).cast("int").alias("dimensions"))
    )
    pivots, shards = {}, {}
    for row in vectors.groupBy("dimensions").agg(F.count("*").alias("rows"), F.count_if("asks").alias("asked")).collect():
        alike = vectors.where(F.col("dimensions") == row.dimensions)
        pivots[row.dimensions] = matrix([s.vector for s in alike.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()])
        shards[row.dimensions] = (-(-row.rows // SHARD), max(1, -(-row.asked // QUERIES)))
    kind = dict(vectors.dtypes)["id"]
    if not shards:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    count = lambda k: F.element_at(F.create_map(*[x for d, n in shards.items() for x in (F.lit(d), F.lit(n[k]))]), F.col("dimensions"))
    part = lambda k: F.pmod(F.xxhash64(F.lit(k), "id"), count(k)).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), count(k) - 1))
    data = ["id", "vector", "dimensions"]
    stored = vectors.select(*data, part(0).alias("shard"), every(1).alias("group"), F.lit(False).alias("query"))
    asked = vectors.where("asks").select(*data, every(0).alias("shard"), part(1).alias("group"), F.lit(True).alias("query"))
    answers = stored.union(asked).groupBy("dimensions", "shard", "group").applyInArrow(lambda table: _answer(table, pivots, most), f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
