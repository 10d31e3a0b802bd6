"""Hard negatives against a scoring of all pairs, on vectors made up for these tests."""

import numpy as np
import pytest

from yardstick.llm import hard_negatives


def _plain(rows, chosen):
    rows = [(i, label, vector) for i, vector, label, _ in rows if None not in (i, label, vector)]
    found = []
    for anchor_id, anchor_label, anchor in (row for row in rows if row[0] % chosen == 0):
        scored = sorted((-sum(a * b for a, b in zip(anchor, vector)), i, label) for i, label, vector in rows if i != anchor_id)
        for score, positive_id, _ in [row for row in scored if row[2] == anchor_label][:5]:
            within = [row for row in scored if row[2] != anchor_label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            found += [(anchor_id, positive_id, rank, i, -score, -own) for rank, (own, i, _) in enumerate(within, 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    made = [(i, np.floor(60 * (centres[i % 12] + 0.3 * rng.normal(size=16))).astype(int).tolist(), int(i % 5), "x") for i in range(600)]
    copies = [(1000 + i, made[5][1], i % 3, "x") for i in range(100)]
    return made + copies + [(2000, [0] * 16, 1, "x"), (2001, [], 1, "x"), (2002, [5] * 7, 2, None), (2003, None, 1, "x"), (2004, [1], None, "x"),
                            (None, [1] * 16, 1, "x"), (2010, [-9] * 16, 1, "x")]


@pytest.mark.parametrize("components", [1 << 19, 2000])
def test_equals_a_scoring_of_all_pairs(spark, rows, monkeypatch, components):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_GROUP", components)
    vectors = spark.createDataFrame([*rows, rows[0], rows[7]], "vec_id long, vector array<int>, label int, norm string")
    found = hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(_plain(rows, 10))


def test_bounds_hold_and_leave_vectors_unscored(rows):
    vectors = np.array([vector for _, vector, _, _ in rows[:600]], float)
    norms = np.linalg.norm(vectors, axis=1)
    directions = vectors[:32] / norms[:32, None]
    stored = hard_negatives.Stored.__new__(hard_negatives.Stored)
    stored.norms, stored.angles = norms, hard_negatives._angles(vectors, norms, directions).T
    kept = 0
    for row in range(0, 600, 50):
        lowest, greatest = stored.bounds(norms[row], stored.angles[:, row], np.arange(600))
        scores = vectors @ vectors[row]
        assert (lowest <= scores).all() and (scores <= greatest).all()
        kept += (greatest >= 0.8 * norms[row]**2).mean() / 12
    assert kept < 0.5


def test_components_too_large_for_doubles_stay_exact(spark):
    large = 2**27 + 1
    rows = [(0, [large, 1], 1, ""), (1, [large, 3], 1, ""), (2, [large, 2], 2, ""), (3, [large, 4], 2, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int, x string")
    assert sorted(map(tuple, hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0").collect())) == _plain(rows, 10)


def test_no_vectors_give_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<int>, label int")
    assert hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0").collect() == []
