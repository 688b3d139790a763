"""The fare text of the trip fingerprint against Python's shortest round-trip repr."""

import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tripwright.functions.fingerprint import double_text


def expected_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if x == int(x) and abs(x) < 1e15:
        return "-0" if math.copysign(1.0, x) < 0 and x == 0 else str(int(x))
    r = repr(x)
    if "e" in r:
        return format(Decimal(r), "f")
    return r[:-2] if r.endswith(".0") else r


def test_double_text_matches_shortest_repr(spark):
    rnd = random.Random(7)
    # Fares from cents to far beyond any real fare, and tiny non-zero values.
    values = ([rnd.randint(-10**7, 10**7) / 100 for _ in range(2000)]
              + [rnd.uniform(-1e9, 1e9) for _ in range(2000)]
              + [rnd.uniform(-1e-3, 1e-3) for _ in range(2000)]
              + [70.0, 10.8, -12.5, 0.0, -0.0, 1e7, 12345678.5, 12345678.1, 1e-4, 2.5e-7,
                 6.2763832823016e-185, 1.5e20, 123456789012345.6])
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    bad = [(v, t) for v, t in zip(values, got) if t != expected_text(v)]
    assert not bad, bad[:5]
