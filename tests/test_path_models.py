"""Path-based attribution against direct computations on small data."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_text
from touchline.plans import path_models as P
from touchline.sources import schemas


@pytest.fixture(scope="module")
def odd_frames(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/sessions.parquet"), spark.read.parquet(f"{odd_dir}/leads.parquet")


def journeys_by_hand(odd_dir):
    s = pd.read_parquet(f"{odd_dir}/sessions.parquet")
    leads = pd.read_parquet(f"{odd_dir}/leads.parquet")
    first = leads.dropna(subset=["visitor_id", "created_at"]).groupby("visitor_id")["created_at"].min()
    s = s.dropna(subset=["visitor_id", "visit_date"]).copy()
    s["channel"] = s["source"].str.lower().fillna("(none)")
    s["first_lead"] = s["visitor_id"].map(first)
    s = s[s["first_lead"].isna() | (s["visit_date"] <= s["first_lead"])]
    s = s.sort_values(["visitor_id", "visit_date", "source", "medium", "campaign", "channel"], na_position="last")
    return s


def test_transition_counts_match_ordered_paths(odd_frames, odd_dir):
    sessions, leads = odd_frames
    got = {(r.from_state, r.to_state): r.n for r in P.transition_counts(sessions, leads).collect()}
    expected = {}
    for _, g in journeys_by_hand(odd_dir).groupby("visitor_id"):
        path = [P.START, *g["channel"], P.CONVERSION if g["first_lead"].notna().any() else P.NULL]
        for a, b in zip(path, path[1:]):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_short_journeys_need_one_shuffle_of_the_visits(spark, odd_frames):
    """Visits and leads are dealt out by visitor once; splitting journeys of over three visits up changes no count."""
    counts = P.transition_counts(*odd_frames)
    assert plan_text(counts).count("hashpartitioning(visitor_id") <= 2
    assert sorted(counts.collect()) == sorted(P.transition_counts(*odd_frames, hot_key_rows=3).collect())


def removal_effects_by_solving(counts):
    """Each channel's removal effect from one linear solve with and one without it."""
    states = [P.START, *sorted({s for s, _ in counts} - {P.START})]
    totals = {s: sum(n for (a, _), n in counts.items() if a == s) for s in states}

    def conversion_probability(removed=None):
        q, r = np.zeros((len(states), len(states))), np.zeros(len(states))
        for (a, b), n in counts.items():
            if b == P.CONVERSION:
                r[states.index(a)] += n / totals[a]
            elif b in states and b != removed:
                q[states.index(a), states.index(b)] += n / totals[a]
        return np.linalg.solve(np.eye(len(states)) - q, r)[0]

    base = conversion_probability()
    return {c: 1 - conversion_probability(c) / base for c in states[1:]}


def check_removal_effects(spark, counts):
    table = spark.createDataFrame([(a, b, n) for (a, b), n in counts.items()], "from_state string, to_state string, n bigint")
    got = {r.channel: r for r in P.removal_effects(table).collect()}
    expected = removal_effects_by_solving(counts)
    assert got.keys() == expected.keys()
    for channel, effect in expected.items():
        assert math.isclose(got[channel].removal_effect, effect, abs_tol=1e-9)
    conversions = sum(n for (_, b), n in counts.items() if b == P.CONVERSION)
    assert math.isclose(sum(r.credited_conversions for r in got.values()), conversions)


def test_removal_effects_match_one_solve_per_channel(spark, odd_frames):
    check_removal_effects(spark, {(r.from_state, r.to_state): r.n for r in P.transition_counts(*odd_frames).collect()})


def test_removal_effects_of_long_journeys(spark):
    """Journeys of thousands of steps, a channel that mostly follows itself, and one that never converts."""
    check_removal_effects(spark, {
        (P.START, "a"): 8, (P.START, "b"): 2, ("a", "a"): 90_000, ("a", "b"): 30_000, ("b", "a"): 29_995, ("b", "c"): 4,
        ("a", P.CONVERSION): 3, ("b", P.NULL): 3, ("c", P.NULL): 4,
    })


def test_removal_effects_without_conversions(spark, odd_frames):
    sessions, leads = odd_frames
    rows = P.markov_channel_attribution(sessions, leads.limit(0)).collect()
    assert rows and all(r.removal_effect == 0 and r.credited_conversions == 0 for r in rows)
    assert P.markov_channel_attribution(sessions.limit(0), leads).count() == 0


def test_a_visitor_with_a_third_of_all_visits_is_not_gathered(spark):
    """The visits of a hot visitor stay in the tasks that read them."""
    t = dt.datetime(2024, 1, 1, 9)
    # Made-up visits: every third one is by the same visitor.
    visits = [("hot" if i % 3 == 0 else f"v{i}", t + dt.timedelta(minutes=i), "vk", "cpc", None) for i in range(600)]
    sessions = spark.createDataFrame(visits, schemas.SESSIONS).repartition(4)
    leads = spark.createDataFrame([("hot", "1", t + dt.timedelta(minutes=300), 1, None, 142)], schemas.LEADS)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        hot = P.journeys(sessions, leads, hot_key_rows=50).where("visitor_id = 'hot'")
        per_task = hot.groupBy(F.spark_partition_id()).count().collect()
        steps = {(r.visitor_id, r.step) for r in P.visitor_journeys(sessions, leads, hot_key_rows=50).collect()}
    finally:
        spark.conf.set(key, before)
    assert sum(r["count"] for r in per_task) == 101 and len(per_task) > 1
    assert steps == {("hot", step) for step in range(1, 102)}


def shapley_by_permutations(sets):
    """Exact Shapley values of v(T) = #sets inside T, by enumerating all orders."""
    players = sorted(set().union(*sets))
    value = {p: 0.0 for p in players}
    orders = list(itertools.permutations(players))
    for order in orders:
        seen = set()
        for p in order:
            before = sum(1 for s in sets if s <= seen)
            seen.add(p)
            value[p] += sum(1 for s in sets if s <= seen) - before
    return {p: v / len(orders) for p, v in value.items()}


def test_shapley_matches_permutation_enumeration(spark):
    t = dt.datetime(2024, 1, 1, 9)
    # Made-up visitors: a converts after vk and yandex, b after vk only, c after three channels, d never.
    visits = [("a", t, "vk", "cpc", None), ("a", t, "Yandex", "cpc", None), ("b", t, "vk", "cpc", None),
              ("c", t, "vk", "cpc", None), ("c", t, "google", "organic", None), ("c", t, "yandex", "cpm", None),
              ("d", t, "google", "organic", None)]
    leads = [(v, v + "1", t + dt.timedelta(hours=1), 1, None, 142) for v in "abc"]
    got = {r.channel: r.shapley_conversions for r in P.shapley_channel_attribution(
        spark.createDataFrame(visits, schemas.SESSIONS), spark.createDataFrame(leads, schemas.LEADS)).collect()}
    expected = shapley_by_permutations([{"vk", "yandex"}, {"vk"}, {"vk", "google", "yandex"}])
    assert got.keys() == expected.keys()
    for channel, value in expected.items():
        assert math.isclose(got[channel], value)
