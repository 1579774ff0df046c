import random
import re
from collections import defaultdict

import pytest

from touchline.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares by weight, again and again, until none is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    budget, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left, total = budget - sum(fixed.values()), sum(weight[s] for s in free)
        targets = fixed | {s: left * weight[s] / total for s in free}
        over = [s for s in free if targets[s] > most * sizes[s]]
        if not over:
            return targets
        fixed |= {s: most * sizes[s] for s in over}


def sizes_by_source(rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    return sizes


def test_odd_rows(documents):
    sizes = sizes_by_source(documents.collect())
    targets = plain_targets(sizes)
    got = mixing.mix_sources(documents).collect()
    assert len(got) == documents.count()
    for r in got:
        assert r.mix.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert (r.mix.source_size, r.mix.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        assert 0 <= r.mix.copies <= 2
    assert [c for c in documents.columns if c not in got[0].asDict()] == []


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    draw = random.Random(1)
    rows = [(i, "w " * int(draw.paretovariate(1) * 20), "abcdefg"[min(6, int(draw.expovariate(1)))]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "mix.copies").collect()
    assert {r.doc_id: r.copies for r in mixed} == {r.doc_id: r.copies for r in again}
    taken = defaultdict(int)
    for r in mixed:
        taken[r.source] += r.size * r.copies
    for r in mixed:
        assert taken[r.source] == pytest.approx(r.target, rel=0.01, abs=20)


def test_repeated_rows_can_be_taken_in_part(spark):
    rows = [(7, "same words here", "a")] * 600 + [(None, "no id here", "b")] * 500 + [(i, "one two three", "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for parts in (1, 6):
        mixed = mixing.mix_sources(docs.repartition(parts), weights=(1.0,), share=0.4).select("source", "mix.*").collect()
        assert len(mixed) == len(rows)
        for source in "ab":
            mine = [r for r in mixed if r.source == source]
            assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, abs=3)


def test_importance_raises_inclusion(spark):
    rows = [(i, "one two three", "a" if i % 2 else "b", 1.0 + 3 * (i % 4 < 2)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, worth double")
    mixed = mixing.mix_sources(docs, weights=(1.0,), share=0.4, importance=docs.worth).select("worth", "mix.copies").collect()
    rate = lambda worth: sum(r.copies for r in mixed if r.worth == worth) / 2000
    assert rate(4.0) == pytest.approx(0.64, abs=0.06)
    assert rate(1.0) == pytest.approx(0.16, abs=0.06)


def test_unequal_odds_still_meet_the_targets(spark):
    """Source b is wanted twice over, so all its rows are taken twice, however unimportant."""
    draw = random.Random(4)
    rows = [(i, "w " * draw.choice([1, 5, 30, 200]), "b" if i % 10 == 0 else "a") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1.0, 5.0), share=0.7, importance=mixing.long_texts_first(docs.text))
    found = mixed.select("source", "mix.*").collect()
    for source in "ab":
        mine = [r for r in found if r.source == source]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, rel=0.01)
    assert {r.copies for r in found if r.source == "b"} == {2}
    # Expected copies go with the importance: log2 of the length and 2, in steps of an eighth of a doubling.
    mean = {size: sum(r.copies for r in found if r.source == "a" and r.size == size) for size in (1, 5, 30, 200)}
    count = {size: sum(r.source == "a" and r.size == size for r in found) for size in mean}
    rate = {size: mean[size] / count[size] for size in mean}
    assert rate[200] / rate[5] == pytest.approx(8.65 / 3.58, rel=0.2) and rate[30] / rate[1] == pytest.approx(5.95 / 2, rel=0.25)


def test_rows_without_importance_are_not_taken(spark):
    rows = [(i, "one two", "a", [None, 0.0, -1.0, float("nan"), 2.0][i % 5]) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, worth double")
    found = mixing.mix_sources(docs, share=0.1, importance=docs.worth).select("worth", "mix.copies").collect()
    assert sum(r.copies for r in found) == 5 and {r.worth for r in found if r.copies} == {2.0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.mix_sources(docs).count() == 0
