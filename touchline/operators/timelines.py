"""Running sums and previous values along each group's time line, without unbounded windows.

A window over a whole group puts the group in one task, so a visitor with a
large share of all visits would be processed by one task. These helpers split
each group's time line into a hierarchy of time buckets: rows within a
second, seconds within an hour, hours within the group. Each level is a
window over bounded rows (a second holds at most a million distinct
microsecond instants, an hour at most 3600 seconds, a group one row per
active hour), and each level's result is offset by the level above through
small joins.

Rows must be unique under ``order`` within a group, and ``order`` must start
with the time column, so that time buckets never break the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as X

_SECOND, _HOUR = "_tl_second", "_tl_hour"


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys where NULL matches NULL (a NULL group is still a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = part if condition is None else condition & part
    return left.join(renamed, condition, "inner").drop(*[f"_r_{k}" for k in keys])


def _with_buckets(df: DataFrame, time_col: str) -> DataFrame:
    seconds = X.epoch_seconds(time_col)
    return df.withColumn(_SECOND, F.floor(seconds)).withColumn(_HOUR, F.floor(seconds / F.lit(3600)))


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    order: Sequence[Column],
    values: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Add ``cum_<value>``: the inclusive running sum of each value along the group's order.

    With ``backwards`` the sums run from the end of the time line instead, and
    ``order`` must then be the descending order (time first).
    """
    group = list(group)
    rows = _with_buckets(df, time_col)
    in_second = Window.partitionBy(*group, _SECOND).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.sum(v).over(in_second).alias(f"_in_{v}") for v in values])

    def along(c: str) -> Column:
        return F.col(c).desc() if backwards else F.col(c).asc()

    seconds = rows.groupBy(*group, _HOUR, _SECOND).agg(*[F.sum(v).alias(f"_s_{v}") for v in values])
    earlier_seconds = Window.partitionBy(*group, _HOUR).orderBy(along(_SECOND)).rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select(
        *group, _HOUR, _SECOND, *[F.coalesce(F.sum(f"_s_{v}").over(earlier_seconds), F.lit(0)).alias(f"_bs_{v}") for v in values]
    )
    hours = rows.groupBy(*group, _HOUR).agg(*[F.sum(v).alias(f"_h_{v}") for v in values])
    earlier_hours = Window.partitionBy(*group).orderBy(along(_HOUR)).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*group, _HOUR, *[F.coalesce(F.sum(f"_h_{v}").over(earlier_hours), F.lit(0)).alias(f"_bh_{v}") for v in values])
    offsets = _join_on(seconds, hours, [*group, _HOUR]).select(
        *group, _SECOND, *[(F.col(f"_bs_{v}") + F.col(f"_bh_{v}")).alias(f"_off_{v}") for v in values]
    )
    joined = _join_on(rows, offsets, [*group, _SECOND])
    return joined.select(
        *df.columns, *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values]
    )


def previous_values(
    df: DataFrame, group: Sequence[str], time_col: str, order: Sequence[Column], value: str
) -> DataFrame:
    """Add ``prev_<value>``: the value of the previous row along the group's order (NULL for the first)."""
    group = list(group)
    rows = _with_buckets(df, time_col)
    in_second = Window.partitionBy(*group, _SECOND).orderBy(*order)
    whole_second = Window.partitionBy(*group, _SECOND)
    rows = rows.select(
        "*",
        F.lag(value).over(in_second).alias("_lag"),
        F.row_number().over(in_second).alias("_pos"),
        F.count(F.lit(1)).over(whole_second).alias("_size"),
    )
    ends = rows.where((F.col("_pos") == 1) | (F.col("_pos") == F.col("_size"))).groupBy(*group, _HOUR, _SECOND).agg(
        F.max(F.when(F.col("_pos") == F.col("_size"), F.struct(F.lit(True).alias("set"), F.col(value).alias("v")))).alias("_last"),
    )
    by_second = Window.partitionBy(*group, _HOUR).orderBy(_SECOND)
    ends = ends.withColumn("_prev_in_hour", F.lag("_last").over(by_second))
    hour_ends = ends.groupBy(*group, _HOUR).agg(F.max_by("_last", _SECOND).alias("_hlast"))
    by_hour = Window.partitionBy(*group).orderBy(_HOUR)
    hour_ends = hour_ends.select(*group, _HOUR, F.lag("_hlast").over(by_hour).alias("_prev_hour"))
    second_prev = _join_on(ends, hour_ends, [*group, _HOUR]).select(
        *group,
        _SECOND,
        F.coalesce(F.col("_prev_in_hour"), F.col("_prev_hour")).getField("v").alias("_prev_second"),
    )
    joined = _join_on(rows, second_prev, [*group, _SECOND])
    previous = F.when(F.col("_pos") > 1, F.col("_lag")).otherwise(F.col("_prev_second"))
    return joined.select(*df.columns, previous.alias(f"prev_{value}"))
