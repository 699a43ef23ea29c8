"""The monthly job from archives to history; all releases here are made up."""

import pytest

from test_awkward_input import ingest_input, zipped
from tidemark.operators.history_store import HistoryStore
from tidemark.plans import monthly
from tidemark.plans.monthly import coverage_store, update_coverage

FIRST = {"202401_Versorgung_Ost.zip": zipped("1,1,0,0,0,0,0,0,,,", "2,1,0,0,0,0,0,0,,,")}
SECOND = {"202404_Versorgung_Ost.zip": zipped("1,1,0,0,0,0,0,0,,,", "2,0,0,0,0,0,0,0,,,", "3,1,0,0,0,0,0,0,,,")}
MARKS = [(1, "Ost", ".zip", None)]
BOTH = {("202401", 1, "202401", False), ("202401", 2, "202401", False), ("202404", 1, "202401", True),
        ("202404", 2, "999999", True), ("202404", 3, "888888", True)}


def coded(spark, root):
    rows = coverage_store(spark, root).history().select("change_from", "id", "change_to", "actual").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_each_month_adds_its_releases_once(spark, tmp_path):
    root = str(tmp_path)
    assert update_coverage(spark, *ingest_input(spark, FIRST, MARKS), root, "a") == [(1, "202401")]
    assert coded(spark, root) == {("202401", 1, "202401", True), ("202401", 2, "202401", True)}
    later = ingest_input(spark, FIRST | SECOND, MARKS)
    assert update_coverage(spark, *later, root, "b") == [(1, "202404")]
    assert coded(spark, root) == BOTH
    assert update_coverage(spark, *later, root, "c") == []
    assert coded(spark, root) == BOTH


def test_a_stop_before_the_history_is_made_up_for(spark, tmp_path, monkeypatch):
    root, given = str(tmp_path), ingest_input(spark, SECOND, MARKS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(HistoryStore, "_update", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            update_coverage(spark, *given, root, "a")
    assert update_coverage(spark, *given, root, "b") == [(1, "202404")]
    assert {row[1:] for row in coded(spark, root)} == {(i, "202404", True) for i in (1, 2, 3)}


def test_a_stop_before_the_watermarks_is_made_up_for(spark, tmp_path, monkeypatch):
    root, given = str(tmp_path), ingest_input(spark, FIRST | SECOND, MARKS)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(monthly, "advance_marks", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            update_coverage(spark, *given, root, "a")
    assert coded(spark, root) == BOTH
    assert update_coverage(spark, *given, root, "b") == []  # the history has this delivery
    assert coded(spark, root) == BOTH
    assert monthly.stored_marks(spark, root, given[2]).first().last_upload == "202404"
