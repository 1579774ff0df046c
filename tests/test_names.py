"""Similar names against comparing all pairs."""

import random

from touchline.operators.names import _near_in_length, _rare_parts, similar_names
from touchline.plans import jobs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def all_pairs(left, right):
    plain = lambda name: name.lower().strip(" ")
    left, right = set(left) - {None}, set(right) - {None}
    pairs = ((a, b, distance(plain(a), plain(b))) for a in left - right for b in right if abs(len(plain(a)) - len(plain(b))) <= 0.2 * max(len(plain(a)), len(plain(b))))
    return {(a, b, d) for a, b, d in pairs if 5 * d <= max(len(plain(a)), len(plain(b)))}


def test_against_all_pairs(spark):
    """Made-up names with up to a few changed characters, and short, empty, long and repeated ones."""
    rng = random.Random(1)
    names = ["".join(rng.choice("ab-_é") for _ in range(rng.choice([1, 2, 4, 5, 6, 9, 10, 15, 24, 60]))) for _ in range(150)]
    names += ["aaaaaaaaaa", "abababababababababab", "", " ", "spring sale", "Summer_2023", None, "x" * 400]
    typed = []
    for name in names[:-2] + ["x" * 400]:
        letters = list(name)
        for _ in range(rng.randint(0, 1 + len(name) // 5)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "B"])
        typed.append("".join(letters))
    left = spark.createDataFrame([(n,) for n in [*typed, " SPRING sale ", "spring sale", None]], "typed string")
    right = spark.createDataFrame([(n,) for n in names], "name string")
    got = [tuple(r) for r in similar_names(left, right).collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs([r.typed for r in left.collect()], names)


def test_long_names_are_not_copied_per_part(spark):
    """Made-up names of thousands of characters: their parts hold no text, and names without any near length have no parts."""
    rng = random.Random(2)
    long = ["".join(rng.choices("abcdefgh-_%0123456789", k=3000 + i)) for i in range(40)]
    left = spark.createDataFrame([("spring-sale",), (long[0][:1500] + "?" + long[0][1501:],)], "typed string")
    right = spark.createDataFrame([(n,) for n in [*long, "spring-sales", "x" * 40_000]], "name string")
    assert {(a[:12], b[:12], d) for a, b, d in similar_names(left, right).collect()} == {("spring-sale", "spring-sales", 1), (long[0][:12], long[0][:12], 1)}

    sized = lambda rows: spark.createDataFrame([(i, n, len(n), True) for i, n in enumerate(rows)], "id long, name string, length int, side boolean")
    assert {r.name for r in _near_in_length(sized(["a" * 8, "b" * 10, "c" * 3000]), sized(["d" * 9]), 0.2).collect()} == {"a" * 8, "b" * 10}
    assert max(len(r.part) for r in _rare_parts(sized(long), 0.2).collect()) < 8 and "name" not in _rare_parts(sized(long), 0.2).columns


def test_campaigns_of_spend_and_visits(spark, odd_dir):
    column = lambda table, name: [r[0] for r in spark.read.parquet(f"{odd_dir}/{table}.parquet").select(name).distinct().collect()]
    spent = [name for table in ("vk_ads", "ya_ads", "manual_spend") for name in column(table, "utm_campaign")]
    got = [tuple(r) for r in jobs.campaign_key_matches(spark, odd_dir).collect()]
    short = lambda names: [n for n in names if n is None or len(n) < 200]
    assert len(got) > 20 and {r for r in got if len(r[0]) < 200 and len(r[1]) < 200} == all_pairs(short(spent), short(column("sessions", "campaign")))
