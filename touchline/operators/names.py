"""Pairing names that differ by a few letters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage


def plain_name(name: Column) -> Column:
    """The name lower-cased and without spaces around it."""
    return F.trim(F.lower(name))


def _near_in_length(names: DataFrame, others: DataFrame, share: float) -> DataFrame:
    """The ``names`` whose ``length`` is near that of any of the ``others``; no close pair is lost.

    Lengths fall into few classes, each a little wider than close names can be apart, so
    close names are in one class or in neighbouring ones.
    """
    step = F.floor(F.log(F.greatest("length", F.lit(1))) / math.log(1.01 / (1 - share)))
    near = F.explode(F.array(step - 1, step, step + 1))
    return names.withColumn("step", step).join(others.select(near.alias("step")).distinct(), "step", "left_semi").drop("step")


def _rare_parts(names: DataFrame, share: float) -> DataFrame:
    """The rarest pairs of neighbouring characters of each name: enough of them that any close name has one too.

    One changed, missing or extra character touches two pairs at most. A name of
    n characters and a close one of m <= n / (1 - share) differ in at most share * m
    characters. So of twice that many pairs and one more, one at least is in both names,
    whatever order pairs are taken in. Pairs that few names have keep groups small.
    Rows have the name's ``id`` and ``length`` only, as a long name has many parts.
    """
    marked = F.concat(F.lit("\x02"), plain_name(F.col("name")), F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.col("length") + 1), lambda i: F.substring(marked, i, F.lit(2)))
    listed = names.select("side", "id", "length", F.explode(pairs).alias("part")).groupBy("side", "id", "length", "part").agg(F.count("*").alias("times"))
    # A pair that a name has several times counts as different ones.
    repeat = F.explode(F.sequence(F.lit(1).cast("bigint"), "times"))
    parts = listed.select("side", "id", "length", "part", repeat.alias("repeat")).withColumn("part", F.concat("part", F.col("repeat").cast("string"))).drop("repeat")
    common = parts.groupBy("part").agg(F.count("*").alias("names"))
    rarest = Window.partitionBy("id").orderBy("names", "part")
    needed = 2 * F.floor(F.col("length") * (share / (1 - share)) + 1e-9) + 1
    return parts.join(common, "part").withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= needed).select("side", "id", "length", "part")


def similar_names(left: DataFrame, right: DataFrame, share: float = 0.2) -> DataFrame:
    """All pairs of different names whose plain forms are at most ``share`` of the longer one's length apart.

    ``left`` and ``right`` have one column of names each. Returns ``left_name``,
    ``right_name`` and ``distance``: how many characters must be inserted, deleted or replaced. Names
    on the left that the right has exactly are left out, and so are NULLs. Only
    names of near length that share a rare part are compared, and no pair is missed.
    """
    names = [side.select(F.col(side.columns[0]).alias("name")).where("name IS NOT NULL").distinct() for side in (left, right)]
    sized = [side.withColumn("length", F.length(plain_name(F.col("name")))) for side in (names[0].join(names[1], "name", "left_anti"), names[1])]
    near = [_near_in_length(sized[i], sized[1 - i], share).withColumn("side", F.lit(i == 0)) for i in (0, 1)]
    # Stored, so that a name keeps its id.
    keyed = cut_lineage(near[0].unionByName(near[1]).withColumn("id", F.monotonically_increasing_id()))
    parts = _rare_parts(keyed, share)
    sides = [parts.where(F.col("side") == (s == "left")).select("part", F.col("id").alias(f"{s}_id"), F.col("length").alias(s)) for s in ("left", "right")]
    most = F.floor(F.greatest("left", "right") * share + 1e-9).cast("int")
    pairs = sides[0].join(sides[1], "part").where(F.abs(F.col("left") - F.col("right")) <= most).select("left_id", "right_id", most.alias("most")).distinct()
    for s in ("left", "right"):
        pairs = pairs.join(keyed.select(F.col("id").alias(f"{s}_id"), F.col("name").alias(f"{s}_name")), f"{s}_id")
    distance = F.call_function("levenshtein", plain_name(F.col("left_name")), plain_name(F.col("right_name")), F.col("most"))
    return pairs.select("left_name", "right_name", distance.cast("bigint").alias("distance")).where("distance >= 0")
