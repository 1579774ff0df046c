"""The trie of conversations' common beginnings, measured along its Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.sequences import BLOCK, look_up_runs, number_rows, rank_list, running_sums, with_places
from touchline.sources.storage import cut_lineage


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with a key of the turns up to it, and one of those before it.

    A key is the number of turns and two sums of 60 bits from a SHA-256 of every
    turn with its place. Sums need no turn order, so a long conversation is keyed by several tasks.
    """
    digest = F.sha2(F.concat_ws(":", "depth", F.length("role"), F.concat("role", "text")), 256)
    bits = lambda start: F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(38,0)")
    drawn = turns.withColumn("digest", digest).select("*", bits(1).alias("own_a"), bits(16).alias("own_b"), bits(1).alias("a"), bits(16).alias("b"))
    keyed = running_sums(drawn.drop("digest", "role", "text"), ["conv_id"], "depth", ["a", "b"])
    key = lambda depth, a, b: F.concat_ws(":", depth, a, b)
    return keyed.select(
        "conv_id", "depth", "turns", "cost", key("depth", "a", "b").alias("key"),
        key(F.col("depth") - 1, F.col("a") - F.col("own_a"), F.col("b") - F.col("own_b")).alias("parent_key"),
    )


ROOT = "0:0:0"


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None,
    id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of conversations, and where each conversation ends in it.

    A node is a distinct sequence of first turns (role and text); the root has none. The
    first table has a row per node: ``node`` (a number), ``conv_id`` (the smallest
    of the conversations that begin so), ``depth`` (number of turns), ``parent_conv_id``
    (that of the parent; NULL for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included) and ``saved``: what sharing
    saves in its subtree, the sum of (n_convs - 1) * ``cost`` of each node's last
    turn; by default that is the text's length in bytes. The second has ``node`` and ``conv_id``.

    The tour enters and leaves every node once. Its arcs are linked from the numbers
    of parents and siblings, brought into order by list ranking, and summed up along it.

    Turns are ordered by ``turn``, NULL first, and then by role and text. A NULL role or
    text is empty. Repeated turns count again. Turns without a conversation are left out.
    ``conversations`` may name further ones (``conv_id``, any repeats) that have no turn.
    Without any conversation there is no node. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    chosen = turns.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"), text.alias("text"),
        (F.octet_length(text) if cost is None else cost).cast("bigint").alias("cost"),
    )
    placed = with_places(chosen, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place", "turns")
    begun = cut_lineage(_beginnings(placed.withColumn("depth", F.col("place") + 1).drop("place", "turn")))

    last = begun.where(F.col("depth") == F.col("turns")).select("conv_id", "key")
    everyone = chosen.select("conv_id") if conversations is None else chosen.select("conv_id").union(conversations.select(F.col(id_column)))
    everyone = everyone.where(F.col("conv_id").isNotNull()).distinct()
    ends = cut_lineage(everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(ROOT)).alias("key")))

    shared = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = begun.groupBy("key", "parent_key", "depth").agg(*shared, F.min("cost").alias("cost"))
    root = ends.agg(*shared).where("n_convs > 0").select(F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent_key"), F.lit(0).cast("bigint").alias("depth"), "*", F.lit(0).cast("bigint").alias("cost"))
    # Children of one parent get consecutive numbers; the root, without a parent, is 0.
    nodes = cut_lineage(number_rows(inner.unionByName(root), [F.col("parent_key").asc_nulls_first(), F.col("conv_id")], "node"))

    families = nodes.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.min("node").alias("first"), F.count("*").alias("n_children"))
    parents = cut_lineage(nodes.join(families, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    above = parents.where("n_children > 0").select(
        F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("first").alias("eldest"), F.col("n_children").alias("siblings")
    )
    placed = look_up_runs(parents, above, "parent_key", "node", "eldest", "siblings")
    tree = cut_lineage(placed.unionByName(parents.where("parent_key IS NULL"), allowMissingColumns=True))

    enters, leaves = lambda node: F.col(node) * 2, lambda node: F.col(node) * 2 + 1
    down = F.when(F.col("n_children") > 0, enters("first")).otherwise(leaves("node"))
    on = F.when(F.col("node") < F.col("eldest") + F.col("siblings") - 1, enters("node") + 2).otherwise(leaves("parent"))
    tour = rank_list(tree.select(enters("node").alias("id"), down.alias("next")).union(tree.select(leaves("node"), on)))

    # What a node adds counts where the tour enters it.
    own = tree.select(enters("node").alias("id"), (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved"))
    sums = running_sums(tour.join(own, "id", "left").fillna(0, ["n_leaves", "saved"]), [], "place", ["n_leaves", "saved"])
    # The sum on leaving less that on entering is that of all nodes below; the node's own is added.
    side = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    below = sums.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(*[F.sum(F.col(c) * side).alias(f"{c}_below") for c in ("n_leaves", "saved")])
    measured = tree.join(below, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves_below") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
        (F.col("saved_below") + (F.col("n_convs") - 1) * F.col("cost")).alias("saved"),
    )
    numbered = number_rows(ends, [F.col("key"), F.col("conv_id")], "at")
    ending = numbered.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("many")).join(nodes.select("key", "node"), "key")
    return measured, look_up_runs(numbered, ending, "key", "at", "first", "many").select("node", "conv_id")


def digests(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and ``sha256``: the lowercase SHA-256 of its values as text, in ascending order and joined by commas.

    Values are joined in blocks. A group's blocks then pass through one task, as the
    hash must see them in order, but it never holds more than one of them.
    """
    numbered = number_rows(rows.select(group, value), [F.col(group), F.col(value)], "_number")
    listed = F.array_sort(F.collect_list(F.struct("_number", F.col(value).cast("string").alias("value"))))
    blocks = numbered.groupBy(group, F.floor(F.col("_number") / BLOCK).alias("block")).agg(F.array_join(F.transform(listed, lambda v: v.value), ",").alias("text"))

    def hashed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for table in tables:
            groups, done = [], []
            for key, text in zip(table.column(0).to_pylist(), table.column(2)):
                if state is None or key != current:
                    if state:
                        groups.append(current)
                        done.append(state.hexdigest())
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(groups, table.column(0).type), pa.array(done, pa.string())], names=[group, "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], table.column(0).type), pa.array([state.hexdigest()])], names=[group, "sha256"])

    return blocks.repartition(group).sortWithinPartitions(group, "block").mapInArrow(hashed, f"{group} {dict(rows.dtypes)[group]}, sha256 string")
