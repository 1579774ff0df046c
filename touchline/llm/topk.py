"""Exact top-k search by inner product, with histograms of the scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage, job_folder, new_run_id

# Queries that are answered together: their vectors and histograms are all that a task holds besides a tile of scores.
QUERIES = 2_048
# A histogram has 2 to the power of this many buckets.
BUCKET_BITS = 11
# Scores that a task computes at a time.
TILE = 2_000_000
# Components are multiplied by this and rounded down.
SCALE = 1_024
# Longer vectors (after scaling) take no part: their products may not fit a bigint.
LONGEST = 2.0**30
# A query's score for itself.
OWN = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, queries: Column, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id``, ``asks``, ``vector`` (whole numbers as doubles in bytes) and ``norm`` of every usable row."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            lists = table.column("vector")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            values = np.floor(pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype("<f8") * scale)
            vectors = np.split(values, ends[:-1]) if len(ends) else []
            norms = np.array([np.linalg.norm(v) for v in vectors], float)
            usable = lists.is_valid().to_numpy(zero_copy_only=False) & (norms < LONGEST)
            packed = pa.array([v.tobytes() if ok else None for v, ok in zip(vectors, usable)], pa.binary())
            yield pa.RecordBatch.from_arrays([table.column("id"), table.column("asks"), packed, pa.array(norms)], names=["id", "asks", "vector", "norm"])

    source = rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    packed = source.mapInArrow(batches, f"id {dict(source.dtypes)['id']}, asks boolean, vector binary, norm double")
    return packed.where(F.col("vector").isNotNull())


@dataclass(frozen=True)
class QueryBlock:
    """Queries in order of their row keys, by the size of their vectors in bytes: places among the queries, and a matrix."""

    keys: np.ndarray
    ids: list
    vectors: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list, kind: type) -> QueryBlock:
        rows = sorted(rows, key=lambda row: row.key)
        sizes = np.array([len(row.vector) for row in rows])
        vectors = {}
        for size in np.unique(sizes).tolist():
            places = np.flatnonzero(sizes == size)
            vectors[size] = places, np.frombuffer(b"".join(rows[p].vector for p in places), "<f8").reshape(len(places), -1 if size else 0).astype(kind)
        return cls(np.array([row.key for row in rows]), [row.id for row in rows], vectors)

    def scores(self, tables: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tiles of scores: vectors in order of id, places of queries, and vectors x queries; a query scores itself lowest."""
        for table in tables:
            sizes = pc.binary_length(table.column("vector"))
            for size, (places, queries) in self.vectors.items():
                alike = table.filter(pc.equal(sizes, size)).sort_by("id")
                step = max(1, TILE // len(places))
                for start in range(0, len(alike), step):
                    part = alike.slice(start, step)
                    values = np.frombuffer(b"".join(part.column("vector").to_pylist()), "<f8").reshape(len(part), queries.shape[1])
                    scores = (values.astype(queries.dtype) @ queries.T).astype(np.int64)
                    keys = part.column("key").to_numpy()
                    at = np.minimum(np.searchsorted(self.keys[places], keys), len(places) - 1)
                    own = np.flatnonzero(self.keys[places][at] == keys)
                    scores[own, at[own]] = OWN
                    yield part, places, scores


def _kth_scores(vectors: DataFrame, shared: Broadcast[QueryBlock], most: int, bits: int) -> np.ndarray:
    """Each query's ``most``-th highest score, or a lower bound of all scores if there are fewer.

    A histogram covers all possible scores first, and then the one bucket that
    holds the wanted score, until buckets are one wide. A task reports its buckets
    from the top, as far as its own ``most``-th score: no lower one can matter.
    """
    count, bottom = len(shared.value.ids), -(1 << bits)
    low, wanted = np.full(count, bottom), np.full(count, most)
    enough = np.ones(count, bool)
    shift = bits + 1
    while shift:
        buckets = 1 << min(shift, BUCKET_BITS)
        shift = max(0, shift - BUCKET_BITS)

        def histograms(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(count * buckets, np.int64)
            for _, places, scores in shared.value.scores(tables):
                bucket = np.where(scores == OWN, -1, (scores - low[places]) >> shift)
                inside = (bucket >= 0) & (bucket < buckets)
                total += np.bincount((bucket + places * buckets)[inside], minlength=len(total))
            total = total.reshape(count, buckets)
            higher = total[:, ::-1].cumsum(1)[:, ::-1] - total
            query, bucket = np.nonzero((total > 0) & (higher < wanted[:, None]))
            columns = [query, bucket, total[query, bucket], wanted[query]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "bucket", "rows", "wanted"])

        counts = vectors.mapInArrow(histograms, "query bigint, bucket bigint, rows bigint, wanted bigint")
        counts = counts.groupBy("query", "bucket", "wanted").agg(F.sum("rows").alias("rows"))
        downwards = Window.partitionBy("query").orderBy(F.col("bucket").desc())
        reached = counts.withColumn("reached", F.sum("rows").over(downwards)).where("reached >= wanted AND reached - rows < wanted")
        located = np.zeros(count, bool)
        for row in reached.collect():
            located[row.query] = True
            low[row.query] += row.bucket << shift
            wanted[row.query] -= row.reached - row.rows
        enough &= located
    return np.where(enough, low, bottom)


def _reaching(vectors: DataFrame, shared: Broadcast[QueryBlock], least: np.ndarray, most: int) -> DataFrame:
    """The rows whose score is at least each query's ``least``; of equal ones, a tile keeps the smallest ids."""

    def reach(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, places, scores in shared.value.scores(tables):
            ties = scores == least[places]
            row, query = np.nonzero((scores != OWN) & ((scores > least[places]) | ties & (ties.cumsum(0) <= most)))
            at, ids = places[query], part.column("id")
            asked = pa.array(shared.value.ids, ids.type).take(pa.array(at))
            columns = [pa.array(shared.value.keys[at]), asked, ids.take(pa.array(row)), pa.array(scores[row, query])]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "query_id", "vec_id", "score"])

    kind = dict(vectors.dtypes)["id"]
    return vectors.mapInArrow(reach, f"key bigint, query_id {kind}, vec_id {kind}, score bigint")


def top_scores(
    rows: DataFrame, queries: Column, most: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """The rows with the ``most`` highest scores for each row where ``queries`` holds; exact.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id. A row is never its own answer.

    Queries are answered in blocks of about ``QUERIES``. For each block, all rows
    are scored where they lie, and histograms of the scores narrow down each query's
    last wanted score. Then the rows that reach it are picked. No vector is copied
    or shuffled for that, and ties at the last score are cut by id in each task.

    A vector that is NULL, has a NULL or non-finite component or is longer than
    ``LONGEST`` takes no part, nor does a row with a NULL id. A vector of zeros does.
    Vectors are compared with those of the same number of components. Rows that
    repeat an id are vectors of their own, each with its own answers. Other columns
    are ignored.
    """
    spark = rows.sparkSession
    vectors = cut_lineage(whole_vectors(rows, queries, id_column, vector_column, scale).withColumn("key", F.monotonically_increasing_id()))
    kind = dict(vectors.dtypes)["id"]
    answer = f"query_id {kind}, rank int, vec_id {kind}, score bigint"
    known = vectors.agg(F.count_if("asks").alias("asked"), F.max("norm").alias("norm")).first()
    if not known.asked:
        return spark.createDataFrame([], answer)
    # No score, nor any sum of some of its terms, is larger than the longest vector's product with itself.
    largest = int(known.norm**2) + 1
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    blocks = -(-known.asked // QUERIES)
    path = f"{job_folder(spark, 'scores', new_run_id())}/answers"
    for block in range(blocks):
        asked = vectors.where(F.col("asks") & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)).select("key", "id", "vector").collect()
        if not asked:
            continue
        shared = spark.sparkContext.broadcast(QueryBlock.of(asked, exact))
        least = _kth_scores(vectors, shared, most, largest.bit_length())
        order = Window.partitionBy("key").orderBy(F.col("score").desc(), "vec_id")
        best = _reaching(vectors, shared, least, most).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        shared.unpersist()
    return spark.read.schema(answer).parquet(path)
