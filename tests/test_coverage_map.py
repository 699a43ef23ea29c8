"""Places, areas and the check of loaded releases against plain versions; all cells are made up."""

import random

import pytest

from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.operators import records
from tidemark.operators.coverage_map import areas_without, current_places
from tidemark.plans.releases import compared_ids

PLACES = "x long, y long, states array<int>, lte boolean"


def plain_areas(places, reach):
    """Areas by comparing every place with every other."""
    left, found = {(x, y) for x, y, _, lte in places if not lte}, []
    states = {(x, y): own for x, y, own, _ in places}
    while left:
        area = [left.pop()]
        for x, y in area:
            near = {p for p in left if abs(p[0] - x) <= reach and abs(p[1] - y) <= reach}
            left -= near
            area += near
        first = min((y, x) for x, y in area)
        found.append((first[1], first[0], len(area), len({s for p in area for s in states[p]}), min(x for x, _ in area),
                      max(x for x, _ in area), max(y for _, y in area)))
    return sorted(found)


@pytest.mark.parametrize("reach", [1, 7, 40])
def test_areas_against_all_pairs(spark, tmp_path, reach):
    draw = random.Random(reach)
    spots = {(draw.randint(-300, 300), draw.randint(-300, 300)) for _ in range(250)}
    spots |= {(1000 + reach * i, reach * (i % 2)) for i in range(40)}  # a chain over many squares
    places = [(x, y, [draw.randint(1, 3)], draw.random() < 0.2 and x < 1000) for x, y in sorted(spots)]
    got = areas_without(spark.createDataFrame(places, PLACES), "lte", reach, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == plain_areas(places, reach)


def test_no_white_places(spark, tmp_path):
    places = spark.createDataFrame([(1, 1, [1], True)], PLACES)
    assert areas_without(places, "lte", 5, str(tmp_path)).count() == 0


def test_place_of_a_cell_without_polygon(spark):
    schema = f"partitioned int, change_from string, id long, geom string, {', '.join(f'{c} double' for c in TRACKED_FLAGS)}"
    rows = [(1, "202401", 1, "POLYGON((5.5 -2.5, 9 3, 5.5 -2.5))", 0), (1, "202404", 1, "POINT(1 1)", 1),
            (1, "202404", 2, None, 1), (1, "202401", 3, "polygon ((0 0, 1 1))", 1), (2, "202401", 1, "POLYGON((5 -3, 6 6))", 0)]
    cells = spark.createDataFrame([(*row[:4], *[float(row[4])] * 7) for row in rows], schema)
    got = [(r.x, r.y, sorted(r.states), r.lte) for r in current_places(cells).collect()]
    assert got == [(5, -3, [1, 2], True)]  # id 2 has no place, id 3 is gone


def test_ids_compare_as_sets_of_rows(spark):
    schema = f"partitioned int, change_from string, id long, {', '.join(f'{c} double' for c in TRACKED_FLAGS)}"

    def table(*rows):
        return spark.createDataFrame([(1, "202401", i, lte, *[None] * 6) for i, lte in rows], schema)

    delivered = table((1, 1.0), (1, 1.0), (2, 0.0), (3, 1.0), (3, 0.0), (4, 1.0), (None, 1.0), (6, None))
    loaded = table((1, 0.9999999), (2, 1.0), (3, 0.0), (5, 1.0), (None, 0.0), (6, 0.0))
    got = {r.id: r.result for r in compared_ids(delivered, loaded).collect()}
    assert got == {1: "equal", 2: "different", 3: "different", 4: "missing", 5: "surplus", 6: "equal"}


def test_changes_pass_from_one_window_to_the_next(spark):
    rows = [(fid, 1, "a" if fid % 3 else None, "NULL") for fid in range(0, 60, 4)] + [(7, 2, "a", "")]
    log = spark.createDataFrame(rows, "fid long, fod_id int, status string, call string")
    whole, parted = (records.record_changes(log, segment=size) for size in (10**6, 10))
    assert whole.count() == 9 and whole.exceptAll(parted).count() == parted.exceptAll(whole).count() == 0
