"""Hard negatives and packed products against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from verilake.llm.hard_negatives import exact_scores, hard_negatives, least_score

SCHEMA = "vec_id long, embedding array<float>, label int, code string, place int"


@pytest.mark.parametrize("most", [0, 1, 150, 40_000, 10 ** 7, 2 ** 40])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(5)
    a, v = (rng.integers(-most, most + 1, (n, 9)).astype(float) for n in (4, 7))
    v[3] = 2 - v[3] * (most < 1000)
    want = [[max(-2 ** 63 + 1, min(2 ** 63 - 1, sum(int(x) * int(y) for x, y in zip(one, two)))) for two in v] for one in a]
    assert exact_scores(a, v).tolist() == want


def test_negatives_are_those_of_brute_force(spark):
    """Made-up vectors with ties, repeated ids, missing and infinite values, and one far larger than all others."""
    rng = random.Random(3)
    rows = [(n, [round(rng.uniform(-1, 1), 1) for _ in range(6)], rng.randrange(3)) for n in range(120)]
    rows += [(200, rows[5][1], 1), (201, rows[5][1], 2), (202, None, 1), (203, [1.0, None], 1), (204, [math.inf] * 6, 1), (205, [], 0),
             (206, [0.5, 0.5], 1), (207, [1.0] * 6, None), (None, [1.0] * 6, 1), (208, [3e6] * 6, 2), (7, [0.25] * 6, 0)]
    used = [(i, [math.floor(x * 256) for x in np.array(v, dtype=np.float32).astype(float).tolist()] + [0] * (6 - len(v)), label)
            for i, v, label in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, own, label in used:
        if i % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, other)), j, kind) for j, other, kind in used if j != i)
        for score, positive, _ in [row for row in ranked if row[2] == label][:3]:
            near = [row for row in ranked if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:4]
            want += [(i, positive, rank, j, -score, -other) for rank, (other, j, _) in enumerate(near, 1)]
    frame = spark.createDataFrame([(*row, "c", 1) for row in rows], SCHEMA).repartition(3)
    found = hard_negatives(frame, every=10, positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == sorted(want) and want
    assert hard_negatives(frame.limit(0)).count() == 0


def test_least_score_rounds_up():
    assert [least_score(score, 80) for score in (0, 1, 5, 6, -4, 2 ** 62)] == [0, 1, 4, 5, -3, (2 ** 62 * 4 + 4) // 5]
