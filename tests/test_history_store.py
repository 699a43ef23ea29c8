"""What a stored history writes, merges and keeps when a job stops; all releases here are made up."""

import pytest
from pyspark.sql import functions as F

from helpers import canon
from tidemark.operators import history_store
from tidemark.operators.history import HISTORY_COLUMNS, TRACKED_FLAGS, historize_cells
from tidemark.operators.history_store import HistoryStore

SCHEMA = "partitioned int, change_from string, id bigint, " + ", ".join(f"{c} double" for c in TRACKED_FLAGS)
RELEASES = ["202401", "202404", "202407", "202410"]


def release(spark, label, state=1, step=3):
    """Cells 1 to 20 but one, some without an id or repeated; lte depends on the release."""
    n = int(label) % 7
    rows = [(state, label, i, *[float((i * n) % step == 0)] * 7) for i in range(1, 21) if i != n + 5]
    return spark.createDataFrame([*rows, rows[0], (state, label, None, *[1.0] * 7)], SCHEMA)


def same(store, rows):
    expected = historize_cells(rows).select(*HISTORY_COLUMNS)
    return canon(map(tuple, store.history().collect())) == canon(map(tuple, expected.collect()))


def test_empty_starts(spark, tmp_path):
    rows = release(spark, "202401")
    store = HistoryStore(spark, str(tmp_path), rows.schema)
    assert store.history().count() == 0 and store.history().columns == list(HISTORY_COLUMNS)
    assert store.add(rows.limit(0), "none") == [] and store.history().count() == 0
    assert store.withdraw([(1, "202401")]) == [] and store.compact() == []
    store.add(rows, "a")
    assert same(store, rows)


def test_a_new_latest_release_writes_only_its_own_rows(spark, tmp_path):
    parts = {label: release(spark, label) for label in RELEASES}
    store = HistoryStore(spark, str(tmp_path), parts["202401"].schema)
    assert store.add(parts["202401"], "a") == [(1, "202401")]
    assert store.add(parts["202410"], "b") == [(1, "202410")]
    assert store.add(parts["202404"], "late") == [(1, "202404"), (1, "202410")]
    assert store.add(parts["202407"].unionByName(release(spark, "202401", 2)), "c") == [
        (1, "202407"), (1, "202410"), (2, "202401")]
    assert store.add(parts["202407"], "c") == []  # has been taken in
    assert same(store, parts["202401"].unionByName(parts["202404"]).unionByName(parts["202407"]).unionByName(
        parts["202410"]).unionByName(release(spark, "202401", 2)))


def test_a_delivery_can_replace_a_release(spark, tmp_path):
    old, later, new = release(spark, "202401"), release(spark, "202404"), release(spark, "202401", step=2)
    store = HistoryStore(spark, str(tmp_path), old.schema)
    store.add(old.unionByName(later), "a")
    assert store.add(new, "b", replace=True) == [(1, "202401"), (1, "202404")]
    assert same(store, new.unionByName(later)) and store.deliveries().count() == new.count() + later.count()


def test_compaction_leaves_one_file_set_per_release(spark, tmp_path):
    rows = release(spark, "202401").unionByName(release(spark, "202404")).unionByName(release(spark, "202401", 2))
    store = HistoryStore(spark, str(tmp_path), rows.schema)
    store.add(rows.where("id % 2 = 0 or id is null"), "a")
    store.add(rows.where("id % 2 = 1"), "b")
    assert len(store.compact()) == 3 and same(store, rows) and store.compact() == []
    assert store.deliveries().exceptAll(rows).count() == rows.exceptAll(store.deliveries()).count() == 0
    for table in ("deliveries", "history"):
        folders = [str(p.parent) for p in (tmp_path / table / "merged").rglob("*.parquet")]
        assert len(set(folders)) == len(folders) == 3
    assert len(store.unused_pieces()) == 4
    later = release(spark, "202407")
    assert store.add(later, "c") == [(1, "202407")] and same(store, rows.unionByName(later))
    assert store.compact() == [(1, "202407")] and same(store, rows.unionByName(later))


@pytest.mark.parametrize("job", ["add", "compact", "withdraw"])
def test_a_stop_before_the_new_list_changes_nothing(spark, tmp_path, monkeypatch, job):
    first, second = release(spark, "202401"), release(spark, "202404")
    store = HistoryStore(spark, str(tmp_path), first.schema)
    store.add(first, "a")
    store.add(second, "b")
    third = release(spark, "202407")
    run = {"add": lambda: store.add(third, "c"), "compact": store.compact,
           "withdraw": lambda: store.withdraw([(1, "202401")])}[job]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(history_store, "put_in_force", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert same(store, first.unionByName(second))
    run()
    rest = {"add": first.unionByName(second).unionByName(third), "compact": first.unionByName(second),
            "withdraw": second}[job]
    assert same(store, rest)


def test_other_compared_columns(spark, tmp_path):
    rows = release(spark, "202401").withColumn("nr_extra", F.lit(None).cast("double"))
    later = release(spark, "202404").withColumn("nr_extra", F.lit(1.0))
    store = HistoryStore(spark, str(tmp_path), rows.schema, flags=(*TRACKED_FLAGS, "nr_extra"))
    store.add(rows, "a")
    store.add(later, "b")
    assert store.history().where("change_from = '202404' and change_to = '202401'").count() == 0
    assert "nr_extra" in store.history().columns
