"""Randomised comparisons of the exact helpers with plain Python (one Spark job each)."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from test_history import split_line, split_outside_quotes
from yardstick.functions.csvfields import csv_fields, has_fields
from yardstick.functions.rounding import half_even_ratio


def test_half_even_ratio_matches_decimal(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(3000):
        den = Decimal(rng.randint(1, 10**9)) / 100
        if rng.random() < 0.3:
            # an exact tie at the third decimal
            num = (den * (Decimal(rng.randint(-10**6, 10**6)) + Decimal("0.5")) / 100).quantize(Decimal("0.00001"))
        else:
            num = Decimal(rng.randint(-10**12, 10**12)) / 100000
        cases.append((num, den))
    df = spark.createDataFrame(cases, "num decimal(24,5), den decimal(14,2)")
    got = [r[0] for r in df.select(half_even_ratio(F.col("num"), F.col("den"), 2)).collect()]
    want = [(n / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for n, d in cases]
    assert got == want


def test_field_split_matches_direct_reading(spark):
    rng = random.Random(5)
    # random made-up lines, often with unbalanced quotes on purpose
    alphabet = ['a', 'b', ',', '"', ' ', 'x']
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    lines += ['"' * 5000 + ",x", "," * 9, '"a\nb",c', 'ab"c,d"e']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    for r in df.select("line", has_fields(F.col("line"), 3).alias("ok"), csv_fields(F.col("line")).alias("fields")).collect():
        assert r.fields == split_line(r.line), r.line
        assert r.ok == (len(split_outside_quotes(r.line)) == 3), r.line
