"""Hard negatives against sorting all rows for every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import hard_negatives
from granary.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string"


def plain(rows, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in rows if i % 5 == 0):
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i) for i, (_, v) in rows.items())
        for p, positive in [s for s in scores if s[1] != a and rows[s[1]][0] == rows[a][0]][:positives]:
            hard = [(-n, i) for n, i in scores if rows[i][0] != rows[a][0] and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(a, positive, k + 1, i, -p, n) for k, (n, i) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("size, tile, scale", [(300, 1 << 17, 1), (300, 64, 1), (60, 64, 1e6), (5, 64, 1), (0, 64, 1)])
def test_every_window(spark, monkeypatch, size, tile, scale):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rng = random.Random(size)
    common = [rng.gauss(0, 0.3) for _ in range(6)]
    rows = [(k, common if k % 3 == 0 else [scale * rng.gauss(0, 0.3) for _ in range(6 if k % 11 else 4)],
             min(3, rng.randrange(6)), "x", "y") for k in range(size)]
    rows = [(i, [float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    rows += [(1000, None, 1, "", ""), (1005, [1.0, None], 1, "", ""), (1010, [math.nan], 1, "", ""), (1015, [math.inf], 1, "", ""),
             (1020, [0.5] * 6, None, "", ""), (None, [0.5] * 6, 1, "", ""), (1025, [], 1, "", ""), *rows[:4]]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)
    assert size < 60 or found.count() > 50
