import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def brute(rows, anchors):
    """All pairs, one by one."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    found = set()
    for a, va, la in rows:
        if a in anchors:
            scores = sorted(((-sum(map(int.__mul__, va, v)), i, label) for i, v, label in rows if i != a))
            for p, positive, _ in [s for s in scores if s[2] == la][:5]:
                negatives = [s for s in scores if s[2] != la and -30 * p <= -100 * s[0] <= -90 * p][:10]
                found |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(negatives)}
    return found


def mined(spark, rows, anchors):
    frame = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(5)
    result = hard_negatives(frame, frame.filter(F.col("vec_id").isin(list(anchors) or [-1])))
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(row) for row in result.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("spread", [0.2, 2.0])
def test_matches_all_pairs(spark, spread):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    labels = draw.integers(0, 4, 900)
    vectors = (centres[draw.integers(0, 6, 900)] + spread * draw.normal(size=(900, 12))) * draw.choice([0.1, 1, 3], (900, 1))
    vectors[::9] = vectors[0]   # one vector in many rows: ties go by the id
    vectors[5] = 0
    rows = [(i * 3, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    anchors = {row[0] for row in rows[::20]} | {15}
    found = mined(spark, rows, anchors)
    assert found and found == brute(rows, anchors)


def test_several_blocks(spark):
    draw = np.random.default_rng(8)
    rows = [(i, v.tolist(), i % 10) for i, v in enumerate(draw.normal(size=(9000, 4)))]
    assert mined(spark, rows, {0, 77, 4000}) == brute(rows, {0, 77, 4000})


def test_odd_rows(spark):
    good = [(1, [1.0, 0.0], 0), (2, [0.9, 0.1], 0), (3, [0.5, 0.5], 1), (4, [0.6, 0.0], 1), (5, [0.7], 2)]
    odd = [(None, [1.0, 0.0], 1), (6, None, 1), (7, [0.5, 0.5], None), (8, [0.5, None], 1), (9, [float("nan"), 0.1], 1),
           (10, [0.5, float("inf")], 1), (4, [0.6, 0.0], 1), (1, [1.0, 0.0], 0)]
    expected = brute([(i, v + [0.0] * (2 - len(v)), label) for i, v, label in good], {1, 3})
    assert expected and mined(spark, good + odd, {1, 3, 6, 8}) == expected
    assert mined(spark, good, set()) == mined(spark, [], {1}) == set()
