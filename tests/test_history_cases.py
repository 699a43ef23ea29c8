"""Hand-worked history cases: one state, three releases, only lte varies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.operators.history_steps import historize_stepwise
from tidemark.operators.history_store import HistoryStore

SCHEMA = ("id bigint, partitioned int, change_from string, gsm_out double, lte double, umts double, nr double, "
          "nr_dss double, nr_nsa_sa double, nr_sa double, geom string")

# Made-up cells for the test. id -> lte in 202310, 202401, 202404 ("-" = absent),
# and the expected codes.
CASES = {
    1: (("1", "1", "1"), ("202310", "202310", "202401")),
    2: (("0", "1", "1"), ("202310", "202401", "202401")),
    3: (("0", "0", "1"), ("202310", "202310", "999999")),
    4: ((None, "0", None), ("202310", "202310", "202401")),
    5: (("-", "1", "1"), (None, "888888", "202401")),
    6: (("1", "1", "-"), ("202310", "202310", None)),
    7: (("1", "-", "1"), ("202310", None, "888888")),
    8: (("-", "-", "0"), (None, None, "888888")),
}
RELEASES = ("202310", "202401", "202404")


def _rows():
    rows = []
    for i, (values, _) in CASES.items():
        for rel, v in zip(RELEASES, values):
            if v == "-":
                continue
            lte = None if v is None else float(v)
            rows.append((i, 1, rel, 0.0, lte, 0.0, 0.0, 0.0, 0.0, 0.0, "POLYGON EMPTY"))
    return rows


@pytest.fixture
def cells(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _codes(history):
    return {(r["id"], r["change_from"]): r["change_to"] for r in history.collect()}


def test_change_codes(cells):
    got = _codes(hist.historize_cells(cells))
    for i, (_, expected) in CASES.items():
        for rel, code in zip(RELEASES, expected):
            assert got.get((i, rel)) == code, (i, rel)


def test_actual_and_validity(cells):
    rows = hist.historize_cells(cells).select("change_from", "actual", "valid_from", "valid_to").distinct().collect()
    by_release = {r["change_from"]: r for r in rows}
    assert by_release["202310"]["valid_to"] == dt.date(2023, 12, 31)
    assert by_release["202401"]["valid_from"] == dt.date(2024, 1, 1)
    assert by_release["202401"]["valid_to"] == dt.date(2024, 3, 31)
    assert by_release["202404"]["valid_to"] == dt.date(9999, 4, 30)
    assert [r["change_from"] for r in rows if r["actual"]] == ["202404"]


def test_stale_actual(cells):
    h = hist.historize_cells(cells, keep_stale_actual=True)
    current = {r["id"] for r in h.where("change_from = '202401' and actual").collect()}
    assert current == {1, 3, 4, 6}


def test_quarantine_and_repeats(spark, cells):
    # A NULL id, an exact repeat and an id delivered twice with different values.
    extra = spark.createDataFrame([
        (None, 1, "202404", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, "x"),
        (1, 1, "202404", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, "POLYGON EMPTY"),
        (9, 1, "202404", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, "a"),
        (9, 1, "202404", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "a"),
    ], SCHEMA)
    all_cells = cells.unionByName(extra)
    h = hist.historize_cells(all_cells)
    assert h.where("id is null or id = 9").count() == 0
    assert h.where("id = 1 and change_from = '202404'").count() == 1
    kept, conflicts = hist.keep_distinct_cells(all_cells)
    assert [tuple(r) for r in conflicts.collect()] == [(1, "202404", 9)]
    q = hist.quarantined_cells(all_cells, conflicts)
    assert sorted(r["reason"] for r in q.collect()) == ["conflicting rows", "conflicting rows", "null id"]


def test_single_release_and_two_states(spark):
    rows = [(5, 1, "202401", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
            (5, 2, "202401", 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
            (5, 2, "202404", 1.0, 0.9999999, 0.0, 0.0, 0.0, 0.0, 0.0, None)]
    h = hist.historize_cells(spark.createDataFrame(rows, SCHEMA))
    got = {(r["partitioned"], r["change_from"]): (r["change_to"], r["actual"]) for r in h.collect()}
    assert got == {(1, "202401"): ("202401", True), (2, "202401"): ("202401", False),
                   (2, "202404"): ("202401", True)}


def test_stepwise_equals_full(spark, cells, tmp_path):
    full = hist.historize_cells(cells)
    step, audit = historize_stepwise(spark, cells, str(tmp_path))
    assert step.exceptAll(full).count() == 0 and full.exceptAll(step).count() == 0
    assert audit.where("action = 'new'").agg(F.sum("rows")).first()[0] == 3  # ids 5, 7 and 8


def test_incremental_equals_full_in_any_order(spark, cells, tmp_path):
    full = hist.historize_cells(cells)
    store = HistoryStore(spark, str(tmp_path), cells.schema)
    # The newest release first, then a late older one split over two batches.
    store.add(cells.where("change_from = '202404'"), "b1")
    store.add(cells.where("change_from = '202310'"), "b2")
    store.add(cells.where("change_from = '202401' and id < 4"), "b3")
    store.add(cells.where("change_from = '202401' and id >= 4"), "b4")
    store.add(cells.where("change_from = '202401' and id >= 4"), "b4")  # a replayed batch
    h = store.history()
    assert h.exceptAll(full).count() == 0 and full.exceptAll(h).count() == 0


def test_shared_calendar_marks_outside_releases(spark, cells):
    other = spark.createDataFrame([(1, 2, "202402", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None)], SCHEMA)
    h = hist.historize_with_shared_calendar(cells.unionByName(other), probe=1)
    row = h.where("partitioned = 2").first()
    assert row["change_to"] is None and row["actual"] is False and row["valid_from"] is None


def test_release_windows_general_form(cells):
    cal = hist.release_calendar(cells)
    pairs = [r["window"] for r in hist.release_windows(cal, 2, 1).orderBy("position").collect()]
    assert pairs == [["202310", "202401"], ["202401", "202404"], ["202404"]]
    wide = [(r["position"], r["window"]) for r in hist.release_windows(cal, 3, 2).orderBy("position").collect()]
    assert wide == [(1, ["202310", "202401", "202404"]), (3, ["202404"])]
