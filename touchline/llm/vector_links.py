"""Near-duplicate embeddings by a subspace pigeonhole join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.vectors import matrix, packed_vectors
from touchline.sources.storage import cut_lineage

BLOCKS = 4
# The rotation is fitted on this many vectors. Any rotation gives the same links; a good one prunes more.
ROTATION_SAMPLE = 4_000
# Vectors of one cell that a task compares with as many others.
CHUNK = 32_768
# Rows and columns of the distance table that a task holds at a time, and links it checks at a time.
TILE = 1_024
LINKS_AT_ONCE = 65_536
UNIT = ["dimensions", "block", "cell", "chunk", "other_cell", "other_chunk"]


class Subspaces:
    """Rotated unit vectors split into blocks, each with its part of the squared distance allowed.

    Unit vectors of cosine c are a squared distance of 2 - 2c apart. If that is
    within the whole budget, then in some block the distance is within the share
    of the budget that the block's dimensions have in all.
    """

    def __init__(self, sample: np.ndarray, least_cosine: float):
        dimensions = sample.shape[1]
        axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
        blocks = [np.arange(b, dimensions, BLOCKS) for b in range(min(BLOCKS, dimensions))]
        self.rotation = axes[:, np.concatenate(blocks)]
        self.starts = np.cumsum([0, *map(len, blocks)])
        self.budgets = (2 - 2 * least_cosine) * np.array([len(b) for b in blocks]) / dimensions * (1 + 1e-9)
        self.least_cosine = least_cosine

    def cells(self, rotated: np.ndarray) -> np.ndarray:
        """Per vector and block, the cell of the block's leading coordinate; close vectors are at most one cell apart."""
        return np.floor(rotated[:, self.starts[:-1]] / np.sqrt(self.budgets)).astype(np.int32)


def _units(values: np.ndarray) -> np.ndarray:
    scaled = values / np.abs(values).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class _Links:
    """Link counts and groups among the vectors of one task's comparison."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.counts = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.counts += np.bincount(a, self.copies[b], len(self.counts)).astype(np.int64)
        self.counts += np.bincount(b, self.copies[a], len(self.counts)).astype(np.int64)
        while (differ := self.roots[a] != self.roots[b]).any():
            a, b = a[differ], b[differ]
            low, high = np.minimum(self.roots[a], self.roots[b]), np.maximum(self.roots[a], self.roots[b])
            np.minimum.at(self.roots, high, low)
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]


def _compare(table: pa.Table, spaces: dict[int, Subspaces]) -> pa.Table:
    """Links between the two chunks of a comparison, or within one chunk if there is one.

    A link is counted in the block where the two vectors are closest, which is
    always within its budget, and so in one comparison only. All comparisons read the same
    stored coordinates, so that they agree on that block to the last bit.
    """
    table = table.sort_by("node")
    space, block = spaces[table.column("dimensions")[0].as_py()], table.column("block")[0].as_py()
    rotated = matrix(table.column("rotated"))
    part = rotated[:, space.starts[block] : space.starts[block + 1]]
    half = -(part**2).sum(1, keepdims=True) / 2
    one = np.ones_like(half)
    # The product of these two is minus half the squared distance in the block.
    left, right = np.hstack([part, half, one]).astype(np.float32), np.hstack([part, one, half]).astype(np.float32)
    limit = np.float32(-space.budgets[block] / 2 - 1e-5)
    sides = table.column("other").to_numpy()
    alone = not sides.any()
    rows, columns = np.flatnonzero(~sides), np.flatnonzero(sides if not alone else ~sides)
    links = _Links(table.column("copies").to_numpy())
    for r in range(0, len(rows), TILE):
        for c in range(r if alone else 0, len(columns), TILE):
            a, b = rows[r : r + TILE], columns[c : c + TILE]
            near_a, near_b = np.nonzero(left[a] @ right[b].T >= limit)
            near_a, near_b = a[near_a], b[near_b]
            if alone:
                near_a, near_b = near_a[near_a < near_b], near_b[near_a < near_b]
            for k in range(0, len(near_a), LINKS_AT_ONCE):
                x, y = near_a[k : k + LINKS_AT_ONCE], near_b[k : k + LINKS_AT_ONCE]
                linked = np.einsum("ij,ij->i", rotated[x], rotated[y]) >= space.least_cosine
                x, y = x[linked], y[linked]
                shares = np.add.reduceat((rotated[x] - rotated[y]) ** 2, space.starts[:-1], axis=1) if len(x) else np.zeros((0, 1))
                closest = (shares / space.budgets).argmin(1) == block if len(x) else np.zeros(0, bool)
                links.add(x[closest], y[closest])
    nodes = table.column("node").combine_chunks()
    found = np.flatnonzero(links.counts)
    return pa.table({"node": nodes.take(found), "links": links.counts[found], "root": nodes.take(links.roots[found])})


def link_vectors(
    rows: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Every vector with its number of near duplicates and its group.

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least
    ``least_cosine``), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row itself). All links are found.

    Equal vectors are first reduced to one. Vectors are posted per block by the
    cell of their leading coordinate, and only equal and adjacent cells are
    compared; large cells are split into chunks, so no task holds more than two
    chunks. Tasks return counts and groups, never the pairs.

    A vector that is NULL, empty, zero or has a NULL or non-finite component links
    with nothing, and vectors of different lengths don't link. Rows with a NULL
    id are left out. Rows that repeat an id count as linked copies. Other columns
    are ignored.
    """
    vectors = packed_vectors(rows.where(F.col(id_column).isNotNull()), id_column, vector_column)
    usable = vectors.where("vector IS NOT NULL").withColumn("dimensions", (F.octet_length("vector") / 8).cast("int"))
    spaces = {}
    for row in usable.select("dimensions").distinct().collect():
        sample = usable.where(F.col("dimensions") == row.dimensions).orderBy(F.xxhash64("vector")).limit(ROTATION_SAMPLE)
        spaces[row.dimensions] = Subspaces(_units(matrix([s.vector for s in sample.select("vector").collect()])), least_cosine)

    def rotate(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for dimensions in set(table.column("dimensions").to_pylist()):
                part = table.filter(pc.equal(table.column("dimensions"), dimensions))
                space = spaces[dimensions]
                rotated = _units(matrix(part.column("vector"))) @ space.rotation
                cells = pa.array(list(space.cells(rotated)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([row.tobytes() for row in rotated], pa.binary()), cells], names=[*part.schema.names, "rotated", "cells"])

    distinct = usable.groupBy("vector", "dimensions").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    kind = dict(distinct.dtypes)["node"]
    turned = distinct.mapInArrow(rotate, f"vector binary, dimensions int, node {kind}, copies bigint, rotated binary, cells array<int>")
    # From here on a digest stands for the original vector.
    digest = F.unhex(F.sha2("vector", 256)).alias("digest")
    distinct = cut_lineage(turned.select(digest, "dimensions", "node", "copies", "rotated", "cells"))
    posted = distinct.select("node", "copies", "dimensions", "rotated", F.posexplode("cells").alias("block", "cell"))
    # At most a few cells fit between -1 and 1 in each block.
    chunks = {
        (r.dimensions, r.block, r.cell): -(-r["count"] // CHUNK)
        for r in posted.groupBy("dimensions", "block", "cell").count().collect()
    }
    if not chunks:
        return vectors.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sizes = F.create_map(*[x for (d, b, c), n in chunks.items() for x in (F.lit(f"{d},{b},{c}"), F.lit(n))])
    size = lambda cell: F.coalesce(F.try_element_at(sizes, F.concat_ws(",", "dimensions", "block", cell)), F.lit(0))
    chunked = posted.withColumn("chunk", F.pmod(F.xxhash64("node"), size(F.col("cell"))).cast("int"))
    many = lambda first, last, cell: F.when(last >= first, F.transform(F.sequence(first, last), lambda chunk: F.struct(cell.alias("cell"), chunk.cast("int").alias("chunk")))).otherwise(F.array())
    # A chunk meets itself and later chunks of its cell, and all chunks of the next cell.
    ahead = F.concat(
        many(F.col("chunk"), size(F.col("cell")) - 1, F.col("cell")), many(F.lit(0), size(F.col("cell") + 1) - 1, F.col("cell") + 1)
    )
    behind = F.concat(
        many(F.lit(0), F.col("chunk") - 1, F.col("cell")), many(F.lit(0), size(F.col("cell") - 1) - 1, F.col("cell") - 1)
    )
    own, at = [F.col("cell"), F.col("chunk")], [F.col("at.cell"), F.col("at.chunk")]
    data = ["dimensions", "block", "node", "copies", "rotated"]
    named = ["cell", "chunk", "other_cell", "other_chunk"]

    def side(partners, keys, other: bool) -> DataFrame:
        exploded = chunked.withColumn("at", F.explode(partners))
        return exploded.select(*data, *[k.alias(n) for k, n in zip(keys, named)], F.lit(other).alias("other"))

    compared = side(ahead, own + at, False).union(side(behind, at + own, True))
    links = cut_lineage(compared.groupBy(*UNIT).applyInArrow(lambda table: _compare(table, spaces), f"node {kind}, links bigint, root {kind}"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return vectors.select("id", digest).join(groups, "digest", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
