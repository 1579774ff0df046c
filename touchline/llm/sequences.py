"""Numbering, running sums and list ranking of rows that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage

# Neighbouring rows that one window or group may hold.
BLOCK = 100_000
# A list of at most this many rows is ranked in one task.
SHORT_LIST = 100_000


def number_rows(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """A stored copy of ``rows`` with their place in ``order``, from 0 and without gaps, in the column ``name``.

    Rows are sorted in ranges, so equal keys are split as soon as any later column differs.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of these ids number the partitions, the lower 33 the rows in each.
    stored = cut_lineage(ranged.withColumn(name, F.monotonically_increasing_id()))
    part, within = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for row in stored.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    known = F.broadcast(rows.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint"))
    numbered = stored.withColumn("_part", part).join(known, "_part")
    return numbered.withColumn(name, within + F.col("_before")).select(*rows.columns, name)


def look_up_runs(rows: DataFrame, runs: DataFrame, key: str, number: str, first: str, size: str) -> DataFrame:
    """Joins ``runs``, one row per key, to numbered ``rows`` whose keys lie together.

    A run has the number of its key's first row and how many there are. It is copied
    once per ``BLOCK`` of them, so that no join task holds all rows of a frequent key.
    """
    blocks = F.sequence(F.floor(F.col(first) / BLOCK), F.floor((F.col(first) + F.col(size) - 1) / BLOCK))
    return rows.withColumn("_block", F.floor(F.col(number) / BLOCK)).join(runs.withColumn("_block", F.explode(blocks)), [key, "_block"]).drop("_block")


def with_places(rows: DataFrame, group: str, order: list[Column], place: str, size: str) -> DataFrame:
    """Adds each row's ``place`` in its group, from 0, and the group's ``size``; rows without a group go."""
    numbered = number_rows(rows.where(F.col(group).isNotNull()), [F.col(group), *order], "_number")
    runs = numbered.groupBy(group).agg(F.min("_number").alias("_first"), F.count("*").alias(size))
    found = look_up_runs(numbered, runs, group, "_number", "_first", size)
    return found.select(*rows.columns, (F.col("_number") - F.col("_first")).alias(place), size)


def running_sums(rows: DataFrame, groups: list[str], place: str, values: list[str]) -> DataFrame:
    """Replaces ``values`` by their sums up to and including each row, by ``place`` within its group."""
    blocked = rows.withColumn("_block", F.floor(F.col(place) / BLOCK))
    within = Window.partitionBy(*groups, "_block").orderBy(place)
    sums = blocked.groupBy(*groups, "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, "_block", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    inner = blocked.select(*[c for c in blocked.columns if c not in values], *[F.sum(v).over(within).alias(v) for v in values])
    kept = [c for c in rows.columns if c not in values]
    return inner.join(before, [*groups, "_block"]).select(*kept, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])


def _rank_short_list(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [table.to_pydict() for table in tables]
    following = {i: (n, gap) for part in found for i, n, gap in zip(part["id"], part["next"], part["gap"])}
    at, place, ids, places = next(iter(following.keys() - {n for n, _ in following.values()}), None), 0, [], []
    while at is not None:
        ids.append(at)
        places.append(place)
        at, gap = following[at]
        place += gap
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64())], names=["id", "place"])


def rank_list(links: DataFrame) -> DataFrame:
    """``id`` and ``place`` (from 0) of every row of one linked list.

    ``links`` has ``id`` and ``next`` (bigint, NULL in the last row). In each round every row
    draws 0 or 1 from a hash of its id, and a 0 behind a 1 leaves the list: about a
    quarter of all rows. What is left in the end is short and ranked in one task. Then
    the rounds are undone, each giving the rows that left the place behind their
    predecessor. So rounds grow with the logarithm of the list, and the work with its length.
    """
    rows = cut_lineage(links.select("id", "next", F.lit(1).cast("bigint").alias("gap")))
    left = []
    while rows.count() > SHORT_LIST:
        turn = F.lit(len(left))
        drawn = lambda column: F.xxhash64(turn, column).bitwiseAND(1) == 1
        leads = drawn("id") & F.col("next").isNotNull() & ~drawn("next")
        ahead = rows.where(leads).select(F.col("id").alias("before"), F.col("next").alias("id"), F.col("gap").alias("ahead"))
        behind = cut_lineage(rows.where(~drawn("id")).join(ahead, "id", "left"))
        leaves = F.col("before").isNotNull()
        left.append(behind.where(leaves).select("id", "before", "ahead"))
        merged = behind.select(F.coalesce("before", "id").alias("id"), "next", (F.col("gap") + F.coalesce("ahead", F.lit(0))).alias("gap"))
        rows = cut_lineage(rows.where(drawn("id") & ~leads).union(merged))
    places = cut_lineage(rows.coalesce(1).mapInArrow(_rank_short_list, "id bigint, place bigint"))
    for gone in reversed(left):
        known = places.select(F.col("id").alias("before"), "place")
        places = cut_lineage(places.union(gone.join(known, "before").select("id", F.col("place") + F.col("ahead"))))
    return places
