"""Exact half-away-from-zero rounding of ratios."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from touchline.functions.expressions import rounded_ratio


def exact(n, d, scale):
    q = Fraction(n * scale, d)
    return Decimal(q.numerator) / Decimal(q.denominator) if False else (
        Decimal(abs(q.numerator) * 100) / Decimal(abs(q.denominator))
    ).quantize(Decimal(1), rounding=ROUND_HALF_UP) * (1 if q >= 0 else -1) / 100


def test_matches_exact_arithmetic(spark):
    pairs = [(n, d) for n in range(-40, 400, 7) for d in range(-13, 170, 3) if d != 0]
    pairs += [(23, 160), (1, 8), (-1, 8), (5, 2000), (10**15, 3), (-(10**15), 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio("n", "d", 100).alias("r")).collect()
    for row in got:
        assert row.r == exact(row.n, row.d, 100), (row.n, row.d, row.r)


def test_known_values_and_nulls(spark):
    df = spark.createDataFrame([(23, 160), (5, 0), (None, 3), (3, None)], "n long, d long")
    got = [r.r for r in df.select(rounded_ratio("n", "d", 100).alias("r")).collect()]
    assert got == [Decimal("14.38"), None, None, None]
    assert df.select(rounded_ratio("n", "d", 100).alias("r")).schema["r"].dataType.simpleString() == "decimal(38,2)"


def test_literal_divisor(spark):
    df = spark.createDataFrame([(1470,)], "c long")
    assert df.select(rounded_ratio("c", F.lit(1300)).alias("r")).first().r == Decimal("1.13")
