"""Join helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage


def first_per_group(df: DataFrame, keys: Iterable[str], order: Iterable[Column]) -> DataFrame:
    """The first row of each key group under the given order.

    Spark plans ``row_number() = 1`` as a partial top-1 (WindowGroupLimit)
    before the shuffle and a final one after it, so a key holding a large share
    of the rows still sends only one row per map task across the network.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_pick", F.row_number().over(window))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


# A key with more rows than this on the many side of a join is split over
# several join tasks, about this many rows per bucket.
HOT_KEY_ROWS = 1_000_000
# Upper bound on the number of hot keys marked by broadcast.
MAX_HOT_KEYS = 100_000
# Upper bound on the buckets one hot key is split into. A key gets one bucket
# per HOT_KEY_ROWS of its rows, so a key holding a third of 10^12 rows still
# gets buckets of about a million rows; the one-row side is copied once per
# bucket, at most rows / HOT_KEY_ROWS copies over all keys together.
MAX_SPLIT = 1 << 20


def hot_keys(df: DataFrame, key: str, threshold: int = HOT_KEY_ROWS) -> DataFrame | None:
    """Keys holding more than ``threshold`` rows, with how many buckets to split each into.

    Returns None when no key is hot (the usual case), so callers keep their
    plain plan. There are at most rows / threshold hot keys; the list is
    broadcast only when a bounded count confirms it is short.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # Stored, so that the rows are counted once, however often the list is read.
    hot = cut_lineage(
        counts.where(F.col("_rows") > threshold).select(
            key, F.least(F.ceil(F.col("_rows") / F.lit(threshold)), F.lit(MAX_SPLIT)).cast("int").alias("_buckets")
        )
    )
    found = hot.limit(MAX_HOT_KEYS + 1).count()
    if found == 0:
        return None
    return F.broadcast(hot) if found <= MAX_HOT_KEYS else hot


def hot_and_other_rows(df: DataFrame, key: str, threshold: int = HOT_KEY_ROWS) -> tuple[DataFrame | None, DataFrame]:
    """Rows of keys holding more than ``threshold`` rows (None without any), and all other rows."""
    hot = hot_keys(df, key, threshold)
    if hot is None:
        return None, df
    return df.join(hot, key, "left_semi"), df.join(hot, key, "left_anti")


def split_left_join(
    unique_side: DataFrame,
    many_side: DataFrame,
    key: str,
    hot: DataFrame,
    extra_condition=None,
) -> DataFrame:
    """Left join where ``unique_side`` has one row per key and ``many_side`` has hot keys.

    Rows of a hot key on the many side are spread over its buckets by a hash
    of the row, and its single unique-side row is copied into every bucket, so
    the key's rows are joined by several tasks. A copy whose bucket holds no
    match yields a NULL-padded row, as any unmatched key does; the many side
    carries a ``_matched`` flag so callers can tell real matches from padding.
    Output keeps the unique side's key column and the many side's other
    columns, plus ``_hot`` (the key was split) and ``_matched``.
    """
    right_key = f"_{key}_r"
    left = (
        unique_side.join(hot, key, "left")
        .withColumn("_hot", F.col("_buckets").isNotNull())
        .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_buckets")
    )
    right = (
        many_side.join(hot, key, "left")
        .withColumn(
            "_bucket",
            F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in many_side.columns]), F.col("_buckets")).cast("int")
            ),
        )
        .drop("_buckets")
        .withColumnRenamed(key, right_key)
        .withColumnRenamed("_bucket", "_bucket_r")
        .withColumn("_matched", F.lit(True))
    )
    condition = (left[key] == right[right_key]) & (left["_bucket"] == right["_bucket_r"])
    if extra_condition is not None:
        condition = condition & extra_condition(left, right)
    return left.join(right, condition, "left").drop(right_key, "_bucket", "_bucket_r")


def split_inner_join(
    unique_side: DataFrame, many_side: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join on ``key`` where ``unique_side`` has one row per key and ``many_side`` may have hot keys.

    Keys of ``many_side`` with more than ``hot_key_rows`` rows (found by
    :func:`hot_keys`) are spread over several join tasks by
    :func:`split_left_join`; without any, this is the plain join. Output: the
    key, then the other columns of ``unique_side``, then those of ``many_side``.
    """
    columns = [key, *[c for c in unique_side.columns if c != key], *[c for c in many_side.columns if c != key]]
    hot = hot_keys(many_side, key, hot_key_rows)
    if hot is None:
        return unique_side.join(many_side, key, "inner").select(*columns)
    joined = split_left_join(unique_side, many_side, key, hot)
    return joined.where(F.col("_matched").isNotNull()).select(*columns)


def split_lookup_join(
    many_side: DataFrame, unique_side: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join keeping every row of ``many_side``, looking up ``unique_side``'s one row per key.

    Rows of keys with more than ``hot_key_rows`` rows on ``many_side`` find
    their lookup row through a broadcast of just those keys' rows of
    ``unique_side`` (one per hot key, and only when :func:`hot_keys` confirms
    the list is short), so a hot key is never gathered into one join task;
    the other rows take the plain shuffle join. Without hot keys, or with too
    many to broadcast, this is the plain join. Output: ``many_side``'s columns,
    then ``unique_side``'s other columns.
    """
    columns = [*many_side.columns, *[c for c in unique_side.columns if c != key]]
    hot = hot_keys(many_side, key, hot_key_rows)
    if hot is None:
        return many_side.join(unique_side, key, "left").select(*columns)
    found = hot.select(key)
    if found.limit(MAX_HOT_KEYS + 1).count() > MAX_HOT_KEYS:
        return many_side.join(unique_side, key, "left").select(*columns)
    hot_list = F.broadcast(found)
    hot_lookup = F.broadcast(unique_side.join(hot_list, key, "left_semi"))
    hot_rows = many_side.join(hot_list, key, "left_semi").join(hot_lookup, key, "left").select(*columns)
    cold_rows = many_side.join(hot_list, key, "left_anti").join(unique_side, key, "left").select(*columns)
    return hot_rows.unionByName(cold_rows)
