"""Hierarchical running sums and previous values against plain windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators.timelines import previous_values, running_sums


def test_match_whole_group_windows_across_seconds_and_hours(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # Made-up events: many per second, across seconds, hours and days, for three groups.
    rows = set()
    for _ in range(3000):
        g = rng.choice(["a", "b", None])
        t = base + dt.timedelta(seconds=rng.choice([0, 1, 59, 3599, 3600, 86400 + 7]), microseconds=rng.randrange(0, 1000))
        rows.add((g, t, rng.choice(["x", "y", "z"])))
    df = spark.createDataFrame([(g, t, c, rng.randint(-3, 9)) for g, t, c in rows], "g string, t timestamp_ntz, c string, v long")
    order = [F.col("t").asc(), F.col("c").asc()]
    whole = Window.partitionBy("g").orderBy(*order)
    expected = df.select("*", F.sum("v").over(whole.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_v"),
                         F.lag("c").over(whole).alias("prev_c"))
    sums = running_sums(df, ["g"], "t", order, ["v"])
    assert sorted(map(tuple, sums.collect()), key=str) == sorted(map(tuple, expected.drop("prev_c").collect()), key=str)
    prev = previous_values(df, ["g"], "t", order, "c")
    assert sorted(map(tuple, prev.collect()), key=str) == sorted(map(tuple, expected.drop("cum_v").collect()), key=str)
    back = running_sums(df, ["g"], "t", [F.col("t").desc(), F.col("c").desc()], ["v"], backwards=True)
    rev = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("c").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("v").over(rev).alias("cum_v"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
