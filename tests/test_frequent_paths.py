"""Paths that journeys share, against plain enumeration; and how long ad spend works."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from touchline.plans import carry_over, jobs
from touchline.plans.frequent_paths import distinct_journeys, frequent_paths
from touchline.sources import schemas


def plain_paths(journeys, share):
    """All subsequences of every journey, counted."""
    counts = Counter()
    for journey in journeys:
        sources = [source for source, _ in groupby(journey)]
        counts.update({path for n in range(1, len(sources) + 1) for path in combinations(sources, n)})
    return {path: n for path, n in counts.items() if n >= share * len(journeys) - 1e-9}


def test_paths_equal_enumeration(spark):
    draw = random.Random(5)
    journeys = [[draw.choice(["vk", "ya", "-", "", None]) for _ in range(draw.randint(1, 7))] for _ in range(60)]
    start = dt.datetime(2024, 1, 1)
    rows = [(f"v{i}", n + 1, start + dt.timedelta(hours=n // 2), s) for i, journey in enumerate(journeys) for n, s in enumerate(journey)]
    steps = spark.createDataFrame(rows, "visitor_id string, step bigint, visit_date timestamp_ntz, utm_source string")
    found = {tuple(r.path): r for r in frequent_paths(steps, "0.1").collect()}
    assert {path: r.journeys for path, r in found.items()} == plain_paths(journeys, 0.1)
    assert all(r.share == r.journeys / 60 for r in found.values())
    assert frequent_paths(steps.limit(0)).count() == 0


def holds(journey, path):
    rest = iter(journey)
    return all(any(source == other for other in rest) for source in path)


def test_paths_of_a_whole_table(spark, odd_dir):
    """Every frequent path is there with its count, and none of the others with one source more is frequent."""
    steps = jobs.visitor_journeys(spark, odd_dir).orderBy("visitor_id", "step").collect()
    journeys = [[s for s, _ in groupby(r.utm_source for r in part)] for _, part in groupby(steps, lambda r: r.visitor_id)]
    found = {tuple(r.path): r.journeys for r in jobs.frequent_channel_paths(spark, odd_dir).collect()}
    longer = {(*path, source) for path in [(), *found] for source in {s for journey in journeys for s in journey}}
    counts = {path: sum(holds(journey, path) for journey in journeys) for path in longer}
    assert found == {path: n for path, n in counts.items() if n >= 0.05 * len(journeys)}


def test_a_known_rate_is_recovered(spark):
    """Made up: 20 visitors a day, and 3 more per 1,000 of effect, of which 60% lasts to the next day."""
    draw, start, effect = random.Random(2), dt.datetime(2024, 1, 1), 0
    visits, spend = [], []
    for day in range(40):
        spent = draw.choice([0, 0, 10_000, 30_000])
        effect = spent + 0.6 * effect
        date = start + dt.timedelta(days=day)
        visits += [(f"v{i}", date, "VK", "cpc", None) for i in range(round(20 + 0.003 * effect))] * 2
        spend += [(date.date(), "vk", "cpc", None, spent), (date.date(), "flat", "cpc", None, 5), (date.date(), "vk", "organic", None, 7)]
    sessions, feed = spark.createDataFrame(visits, schemas.SESSIONS), spark.createDataFrame(spend, schemas.AD_SPEND)
    found = {r.utm_source: r for r in carry_over.spend_carry_over(sessions, [feed]).collect()}
    assert found.keys() == {"vk", "flat"} and found["flat"][1:] == (None,) * 4
    vk = found["vk"]
    assert vk.carry_over == pytest.approx(0.6, abs=0.011) and vk.half_life_days == pytest.approx(np.log(0.5) / np.log(vk.carry_over))
    assert vk.base_visitors == pytest.approx(20, abs=1) and vk.visitors_per_1000 == pytest.approx(3, abs=0.1)
    assert {r[1] for r in carry_over.spend_carry_over(sessions.limit(0), [feed]).collect()} == {None}


def test_fit_against_least_squares():
    draw = np.random.default_rng(4)
    spent, visitors = draw.integers(0, 900, 50).astype(float), draw.integers(0, 90, 50).astype(float)
    errors = []
    for rate in carry_over.RATES:
        effect = [0.0]
        for s in spent:
            effect.append(s + rate * effect[-1])
        design = np.column_stack([np.ones(50), effect[1:]])
        best = np.linalg.lstsq(design, visitors, rcond=None)[0]
        errors.append((((visitors - design @ best) ** 2).sum(), rate, *best))
    assert carry_over.fit_carry_over(spent, visitors) == pytest.approx(min(errors)[1:])


def test_journeys_are_read_once(spark):
    """Made-up steps that count how often they are read."""
    reads = spark.sparkContext.accumulator(0)

    def counted(step):
        reads.add(1)
        return step

    start = dt.datetime(2024, 1, 1)
    steps = [(f"v{i % 7}", i // 7 + 1, start + dt.timedelta(hours=i), "vk" if i % 3 else "yandex") for i in range(70)]
    rows = spark.sparkContext.parallelize(steps, 2).map(counted)
    frame = spark.createDataFrame(rows, "visitor_id string, step long, visit_date timestamp_ntz, utm_source string")
    found = distinct_journeys(frame)
    assert found.agg({"times": "max"}).first()[0] >= 1 and reads.value == len(steps)
