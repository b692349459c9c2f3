"""Hard negatives against a comparison of all vectors, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import hard_negatives as module
from barflow.llm.hard_negatives import hard_negatives

LAYOUT = "vec_id long, embedding array<float>, label int, id string, size int"


def brute_force(rows, positives=5, negatives=10):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, values) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(values, other)), i) for i, (_, other) in usable.items() if i != a and len(other) == len(values))
        for p, positive in [(s, i) for s, i in scores if usable[i][0] == label][:positives]:
            near = [(s, i) for s, i in scores if usable[i][0] != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


def made_vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 12))
    points = [centres[rng.integers(6)] * rng.uniform(0, 3) + rng.normal(size=12) * rng.choice([0.01, 0.5]) for _ in range(700)]
    points += [points[0]] * 40 + [np.zeros(12)] * 3
    rows = [(i, [float(x) for x in np.float32(p)], int(rng.integers(3)), "x", 7) for i, p in enumerate(points)]
    rows += [(2000, None, 1, "x", 7), (2010, [1.0] * 12, None, "x", 7), (2020, [float("nan")] + [1.0] * 11, 1, "x", 7), (2030, [None] * 12, 1, "x", 7),
             (2040, [float("inf")] * 12, 1, "x", 7), (2050, [], 1, "x", 7), (2060, [1.0, 2.0], 1, "x", 7), (2061, [1.0, 1.0], 1, "x", 7), (2062, [0.5, 0.5], 2, "x", 7)]
    return rows


def test_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_ROWS", 200)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 30)
    rows = made_vectors()
    table = spark.createDataFrame(rows + rows[:5], LAYOUT)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_empty_tables_and_no_anchors(spark):
    rows = spark.createDataFrame(made_vectors()[:20], LAYOUT)
    assert hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0


def test_bounds_enclose_every_score():
    rng = np.random.default_rng(7)
    values, anchors, references = rng.normal(size=(300, 5)) * 50, rng.normal(size=(40, 5)) * 50, rng.normal(size=(4, 5))

    def angles(v):
        return np.arccos(np.clip(v @ references.T / np.linalg.norm(v, axis=1)[:, None] / np.linalg.norm(references, axis=1), -1, 1))

    for start in range(0, 300, 10):
        part = values[start:start + 10]
        least, most = module._score_bounds(angles(anchors), np.linalg.norm(anchors, axis=1), angles(part), np.linalg.norm(part, axis=1))
        scores = anchors @ part.T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()


def test_vectors_beyond_whole_number_scores_are_refused(spark):
    rows = spark.createDataFrame([(0, [1e12] * 3, 1, "x", 1), (1, [1e12] * 3, 1, "x", 1)], LAYOUT)
    with pytest.raises(Exception, match="too large"):
        hard_negatives(rows, F.col("vec_id") % 10 == 0).count()
