"""Hard negatives against a plain version on made-up vectors."""

import numpy as np
import pytest

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import bit_planes, mine, scores

SCHEMA = "id long, label int, vector array<long>"


def plain_version(anchors, rows, positives=5, negatives=3):
    found = []
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, own, other in rows if i != a)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [(i, -s) for s, i, own in scored if own != label and -50 * score <= -100 * s <= -95 * score]
            found += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 300, 2**24, 2**27])
def test_scores_are_inner_products(largest, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LOOKUP_ROWS", 10)
    draw = np.random.default_rng(largest)
    anchors, others = (draw.integers(-largest, largest, (n, 19), endpoint=True) for n in (5, 33))
    assert (scores(anchors, bit_planes(others)) == anchors @ others.T).all()


def test_mining_against_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 60)
    draw = np.random.default_rng(1)
    center = draw.normal(0, 60, (3, 12))
    rows = [(i, int(i % 4), (center[i % 3] + draw.normal(0, 40, 12)).astype(int).tolist()) for i in range(300)]
    rows += [(300 + i, 9, rows[5][2]) for i in range(100)]  # copies of one vector, ties by id
    got = mine(spark.createDataFrame(rows[::20], SCHEMA), spark.createDataFrame(rows, SCHEMA)).collect()
    want = plain_version(rows[::20], rows)
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_no_vectors_pass_through_the_driver(spark):
    table = spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(40)], SCHEMA)
    plan = mine(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_odd_rows(spark):
    rows = [(1, 1, [10, 0]), (2, 1, [10]), (3, 2, [8, 3]), (3, 2, [9, 9]), (4, 2, [8, None]), (5, None, [8, 0]),
            (None, 2, [8, 0]), (6, 2, None), (7, 2, [0, 5]), (8, 3, []), (1, 1, [10, 0])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, mine(table.where("id = 1"), table).collect())) == [(1, 2, 1, 3, 100, 80)]
    assert mine(table.limit(0), table).count() == mine(table, table.limit(0)).count() == 0
