"""Withdrawn and repeated deliveries leave the history that the remaining rows give."""

import datetime as dt

from helpers import canon
from pyspark.sql import functions as F

from tidemark.operators.history import HISTORY_COLUMNS, TRACKED_FLAGS, historize_cells
from tidemark.operators.history_store import HistoryStore

SCHEMA = "partitioned int, change_from string, id bigint, " + ", ".join(f"{c} double" for c in TRACKED_FLAGS)


def cells(spark, *rows):
    """Cells of one state: release, id, lte; the other flags are 0."""
    return spark.createDataFrame([(1, release, i, *[float(lte) if c == "lte" else 0.0 for c in TRACKED_FLAGS])
                                  for release, i, lte in rows], SCHEMA)


def same(store, rows):
    expected = historize_cells(rows).select(*HISTORY_COLUMNS)
    return canon(map(tuple, store.history().collect())) == canon(map(tuple, expected.collect()))


def test_withdrawn_releases_leave_the_calendar(spark, tmp_path):
    rows = cells(spark, ("202401", 1, 0), ("202404", 1, 1), ("202407", 1, 0), ("202410", 1, 1))
    store = HistoryStore(spark, str(tmp_path / "store"), rows.schema)
    store.add(rows, "a")
    store.withdraw([(1, "202407")])
    assert same(store, rows.where("change_from != '202407'"))
    store.withdraw([(1, "202410")])  # its neighbour is gone already
    store.withdraw([(1, "202410")])
    assert same(store, rows.where("change_from < '202407'"))
    latest = store.history().where("actual").first()
    assert (latest.change_from, latest.change_to, latest.valid_to) == ("202404", "999999", dt.date(9999, 4, 30))
    again = cells(spark, ("202407", 1, 1))
    store.add(again, "b")
    assert same(store, rows.where("change_from < '202407'").unionByName(again))


def test_conflicting_second_delivery_empties_a_release(spark, tmp_path):
    rows = cells(spark, ("202401", 1, 0), ("202404", 1, 1), ("202407", 1, 1))
    store = HistoryStore(spark, str(tmp_path / "store"), rows.schema)
    store.add(rows, "a")
    second = cells(spark, ("202404", 1, 0))
    store.add(second, "b")
    assert same(store, rows.unionByName(second))
    assert store.history().where(F.col("change_from") == "202407").first().change_to == "888888"
    assert store.quarantine().count() == 2
