from tidemark.operators import queue as q

SRC = "fod_id int, vs string, uploaded string, antragsteller string"


def test_diff_by_key_and_per_column(spark):
    # Made-up queue keys and upload-list rows for the test.
    target = spark.createDataFrame([(1, "101", "t1"), (2, "210", "t2")], "fod_id int, vs string, uploaded string")
    source = spark.createDataFrame([
        (1, "101", "t1", "a"), (1, "325", "t3", "b"), (3, "101", "t4", "c"), (1, "210", "t2", "d"),
        (4, "140", "t5", "e"), (4, "140", "t5", "f"), (None, None, None, "g"),
    ], SRC)
    by_key = q.new_rows_by_key(source, target)
    assert sorted(r["antragsteller"] for r in by_key.collect()) == ["b", "c", "d", "e", "f", "g"]
    per_col = q.new_rows_per_column(source, target)
    assert sorted(r["antragsteller"] for r in per_col.collect()) == ["e", "f", "g"]
    assert per_col.exceptAll(by_key).count() == 0
    one = q.one_row_per_key(by_key)
    assert one.count() == 5
    assert one.exceptAll(by_key).count() == 0
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, q.one_row_per_key(by_key).collect()),
                                                                  key=repr)


def test_null_key_matches_null(spark):
    target = spark.createDataFrame([(None, "1", None)], "fod_id int, vs string, uploaded string")
    source = spark.createDataFrame([(None, "1", None, "x")], SRC)
    assert q.new_rows_by_key(source, target).count() == 0


def test_sync_twice_appends_nothing(spark, tmp_path):
    from tidemark.operators.uploads import UPLOAD_LIST_COLUMNS
    from tidemark.plans.uploads import sync_upload_queue_job

    cols = ", ".join(f"{c} {'int' if c in ('fod_id', 'lyrcount') else 'string'}" for c in UPLOAD_LIST_COLUMNS)
    row = tuple(1 if c in ("fod_id", "lyrcount") else c for c in UPLOAD_LIST_COLUMNS)
    rows = spark.createDataFrame([row, row], cols)
    bad = rows.limit(0)
    queue = str(tmp_path / "queue")
    first = sync_upload_queue_job(spark, rows, bad, queue, str(tmp_path / "r1"))
    second = sync_upload_queue_job(spark, rows, bad, queue, str(tmp_path / "r2"))
    assert first.count() == 1 and second.count() == 0
    stored = spark.read.parquet(queue)
    assert [r["gid"] for r in stored.collect()] == [1]


def test_sequential_ids_are_dense_across_partitions(spark, tmp_path):
    from tidemark.operators.ids import with_sequential_ids

    path = str(tmp_path / "rows")
    spark.range(0, 1000, 1, 7).write.parquet(path)
    rows = spark.read.parquet(path)
    ids = sorted(r["gid"] for r in with_sequential_ids(rows, 501).collect())
    assert ids == list(range(501, 1501))
