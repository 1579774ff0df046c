"""Mixing document sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage, with_row_keys

WORD = r"[^\x20\x09-\x0D]+"
# Rank values are summed in cells this wide, so that a source of any size is cut by
# way of a bounded number of sums. A cell holds at most about 1/4,000 of the documents.
CELLS_PER_UNIT = 1024
# Importance is rounded to so many steps per doubling, so that a source has a bounded number of levels.
IMPORTANCE_STEPS = 8
# After the cut, documents further down that still fit fill what is left; each pass leaves less.
FILL_PASSES = 4
# The table of sources is broadcast up to this many characters of source names.
BROADCAST_CHARACTERS = 8_000_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Target size of each source, from a table with one row per ``source`` and its ``source_size``.

    Sources in code point order (NULL last) take ``weights`` in turn and divide
    ``share`` times the total size by them. A target stops at ``most_copies``
    times the source's size; what is above goes to the others by weight.

    With sources sorted by how soon they reach that limit, the common level of
    all that stay below it is the highest that any suffix of the list could pay.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    listed = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(most_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    reached = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - reached) / remaining
    return (
        listed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def long_texts_first(text: Column) -> Column:
    """An importance that prefers long texts, which hold more connected context: twice the length adds a fixed amount."""
    return F.log2(F.coalesce(F.length(text), F.lit(0)) + 2)


def _rates(levels: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """Expected copies per unit of importance, for each source, so that all of them together meet its target.

    ``levels`` has the ``words`` of each source's documents of equal importance. No
    document expects more than ``most_copies``. If the most important ones get just
    that, the rest must share what is left of the target; the right split is the one
    that asks most of them.
    """
    order = Window.partitionBy("source").orderBy(F.col("importance").desc())
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_copies
    shared = F.sum(F.col("words") * F.col("importance")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    split = _with_source(levels, sources.select("source", "target")).withColumn("full", full).withColumn("shared", shared)
    rate = F.max(F.when(F.col("shared") > 0, (F.col("target") - F.col("full")) / F.col("shared")))
    return split.groupBy("source").agg(F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _small(sources: DataFrame) -> DataFrame:
    characters = sources.agg(F.sum(F.coalesce(F.length("source"), F.lit(0)) + 50)).first()[0] or 0
    return F.broadcast(sources) if characters <= BROADCAST_CHARACTERS else sources


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with the columns of their source; NULL is a source too."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _next_cut(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Takes documents in rank order until the next would exceed what the source has ``left``.

    Only documents ranked above ``after`` that fit into ``left`` count. Adds to
    ``cuts`` which ranks and sizes are taken, and moves ``after`` and ``left`` on.
    """
    fits = _with_source(rows, _small(sources)).where(
        (F.col("rank") > F.col("after")) & F.col("size").between(1, F.col("left"))
    )
    up_to_here = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = fits.groupBy("source", "left", F.floor(F.col("rank") * CELLS_PER_UNIT).alias("cell")).agg(F.sum("size").alias("words"))
    running = cells.withColumn("sum", F.sum("words").over(up_to_here.orderBy("cell")))
    sums = running.groupBy("source").agg(
        F.min(F.when(F.col("sum") > F.col("left"), F.struct("cell", (F.col("sum") - F.col("words")).alias("before")))).alias("edge"),
        F.max("sum").alias("all"),
    )
    edges = cut_lineage(sums)
    in_edge = _with_source(fits, _small(edges)).where(F.floor(F.col("rank") * CELLS_PER_UNIT) == F.col("edge.cell"))
    ranks = in_edge.groupBy("source", "left", "edge", "rank").agg(F.sum("size").alias("words"))
    total = F.col("edge.before") + F.sum("words").over(up_to_here.orderBy("rank"))
    first_over = F.min(F.when(F.col("sum") > F.col("left"), F.struct("rank", (F.col("sum") - F.col("words")).alias("taken"))))
    stops = ranks.withColumn("sum", total).groupBy("source").agg(first_over.alias("stop"))
    joined = _with_source(_with_source_left(sources, edges), _all_sources(sources, stops))
    end = F.coalesce("stop.rank", F.lit(float("inf")))
    taken = F.coalesce("stop.taken", "all", F.lit(0))
    cut = F.struct(F.col("after").alias("above"), end.alias("end"), F.col("left").alias("most"))
    return cut_lineage(
        joined.select(
            "source", "source_size", "target", F.concat("cuts", F.array(cut)).alias("cuts"), end.alias("after"), (F.col("left") - taken).alias("left")
        )
    )


def _all_sources(sources: DataFrame, some: DataFrame) -> DataFrame:
    """``some`` with an empty row for each source that it lacks."""
    return _with_source_left(sources.select("source"), some)


def _with_source_left(sources: DataFrame, some: DataFrame) -> DataFrame:
    named = some.withColumnRenamed("source", "_source")
    return sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _number_repeats(docs: DataFrame, alike: Column, into: str) -> DataFrame:
    """A stored copy of ``docs`` that numbers, from 0 in column ``into``, the rows with the same value of ``alike``.

    Rows are numbered within each stored partition and then moved on by what the
    partitions before hold, so that no task orders all repeats of one row.
    """
    stored = with_row_keys(docs, "_key")
    rows = cut_lineage(stored.select("_key", alike.alias("alike"), F.shiftright("_key", 33).alias("part")))
    earlier = Window.partitionBy("alike").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("alike", "part").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("alike", "part").orderBy("_key")) - 1
    numbers = rows.withColumn("place", place).join(parts, ["alike", "part"]).select("_key", (F.col("place") + F.col("before")).alias(into))
    return stored.join(cut_lineage(numbers.where(F.col(into) > 0)), "_key", "left").drop("_key").withColumn(into, F.coalesce(into, F.lit(0)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    into: str = "mix",
) -> DataFrame:
    """Decides how many whole copies of each document a mix of the sources takes.

    Returns every row of ``docs`` with a struct column ``into``: ``size`` (words of
    the text), ``source_size``, ``target`` (see :func:`source_targets`) and
    ``copies``. A document's expected copies are its source's target over its
    size, times its ``importance`` relative to the others of its source if that column is
    given (rounded, see ``IMPORTANCE_STEPS``), but at most ``most_copies``. A row whose
    importance is NULL or not above 0 is never taken. The whole part is certain. For the rest, a source's documents are
    ranked by the random odds of a hash of the row over the odds of inclusion,
    and taken in this order until the target is reached. The same rows always
    give the same mix.

    NULL and empty texts have size 0 and get the certain copies only. NULL is a
    source of its own. Rows that repeat id and text are numbered and ranked one by
    one, so that some of them can be taken. An existing column named ``into`` is replaced; others stay as they are.
    """
    odds = lambda p: F.log(p / (1 - p))
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    keep = [c for c in docs.columns if c != into]
    worth = (importance if importance is not None else F.lit(1.0)).cast("double")
    worth = F.when((worth > 0) & (worth < float("inf")), F.pow(F.lit(2.0), F.round(F.log2(worth) * IMPORTANCE_STEPS) / IMPORTANCE_STEPS))
    worth = F.coalesce(worth, F.lit(0.0))
    hashed = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))

    def measure(frame: DataFrame, chance: Column) -> DataFrame:
        luck = odds((F.shiftrightunsigned(chance, 11) + 0.5) / float(1 << 53))
        own = F.struct(F.col(source_column).alias("source"), size.alias("size"), luck.alias("luck"), F.col("_worth").alias("importance"))
        return frame.withColumn("_mix", own)

    docs = docs.withColumn("_worth", worth)
    measured = measure(docs, hashed)
    rows = cut_lineage(measured.select("_mix.*"))
    if not rows.groupBy("source", "luck").count().where("count > 1").isEmpty():
        numbered = _number_repeats(docs, F.xxhash64(hashed, F.col(source_column)), "_repeat")
        measured = measure(numbered, F.when(F.col("_repeat") > 0, F.xxhash64(hashed, "_repeat")).otherwise(hashed))
        rows = cut_lineage(measured.select("_mix.*"))
    levels = cut_lineage(rows.groupBy("source", "importance").agg(F.sum("size").alias("words")))
    totals = levels.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = cut_lineage(source_targets(totals, weights, share, most_copies))
    sources = cut_lineage(_with_source(sources, _rates(levels, sources, most_copies)))

    def ranked(frame: DataFrame) -> DataFrame:
        """Adds certain copies and the Pareto rank; a document that has all its copies ranks last."""
        expected = F.least(F.col("rate") * F.col("importance"), F.lit(float(most_copies)))
        part = F.col("expected") - F.col("certain")
        rank = F.when((part > 0) & (F.col("certain") < most_copies), F.col("luck") - odds(F.least(part, F.lit(1 - 1e-12))))
        return (
            frame.withColumn("expected", expected)
            .withColumn("certain", F.floor("expected"))
            .withColumn("rank", F.coalesce(rank, F.lit(float("inf"))))
        )

    rows = cut_lineage(ranked(_with_source(rows, _small(sources))).select("source", "size", "certain", "rank"))
    certain = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("certain")).alias("certain"))
    empty = F.array().cast("array<struct<above:double,end:double,most:bigint>>")
    plan = _with_source(sources.drop("rate"), certain).select(
        "source", "source_size", "target", empty.alias("cuts"), F.lit(float("-inf")).alias("after"),
        (F.round("target").cast("long") - F.col("certain")).alias("left"),
    )
    plan = cut_lineage(plan)
    rankable = rows.where(F.col("rank") < float("inf"))
    for _ in range(FILL_PASSES):
        plan = _next_cut(rankable, plan)
    lookup = _small(cut_lineage(_with_source(plan.drop("after", "left"), sources.select("source", "rate"))))
    packed = measured.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), "_mix.*")
    taken = F.exists("cuts", lambda c: (F.col("rank") > c.above) & (F.col("rank") < c.end) & (F.col("size") <= c.most) & (F.col("size") > 0))
    result = ranked(_with_source(packed, lookup)).withColumn("copies", (F.col("certain") + taken.cast("int")).cast("int"))
    return result.select("_row.*", F.struct("size", "source_size", "target", "copies").alias(into))
