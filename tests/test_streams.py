"""Streams against their batch results on rows built here, in several batches."""

from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.operators import uploads as up
from tidemark.streaming import history as history_stream
from tidemark.streaming import uploads as upload_streams

CELL = ("id bigint, partitioned int, change_from string, gsm_out double, lte double, umts double, nr double, "
        "nr_dss double, nr_nsa_sa double, nr_sa double")


def _cells(spark):
    rows = []
    for rel_no, rel in enumerate(("202310", "202401", "202404")):
        for i in range(1, 30):
            if (i + rel_no) % 7 == 0:
                continue
            rows.append((i, 1 + i % 3, rel, 1.0, float((i * (rel_no + 1)) % 2), None, 0.0, 0.0, 0.0, 0.0))
    rows.append((None, 1, "202401", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    rows.append((5, 3, "202401", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))  # repeats id 5 of state 3 differently
    return spark.createDataFrame(rows, CELL)


def test_history_stream_equals_batch(spark, tmp_path):
    cells = _cells(spark)
    landing = str(tmp_path / "landing")
    # Newest release lands first; each file becomes its own micro-batch.
    for cond in ("change_from = '202404'", "change_from = '202310'", "change_from = '202401'"):
        cells.where(cond).coalesce(1).write.mode("append").parquet(landing)
    q = history_stream.start_history_stream(spark, landing, cells.schema, str(tmp_path / "store"),
                                            str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    streamed = history_stream.history_of(spark, str(tmp_path / "store"), cells.schema)
    batch = hist.historize_cells(cells)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart with nothing new changes nothing.
    q = history_stream.start_history_stream(spark, landing, cells.schema, str(tmp_path / "store"),
                                            str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    again = history_stream.history_of(spark, str(tmp_path / "store"), cells.schema)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_upload_rollup_stream_equals_batch(spark, tmp_path):
    rows = [(i, {"fod_id": str(100 + i % 4), "version": ["101", "531", None][i % 3], "layer": f"l{i % 5}"})
            for i in range(40)]
    # Upload times spread over 45 days before the run, so some fall before the cut-off.
    plan = spark.createDataFrame(rows, "upload_id bigint, properties map<string,string>").withColumn(
        "timestamp", F.expr("timestamp_ntz'2024-12-31 00:00:00' - make_dt_interval(upload_id % 45)"))
    addresses = spark.createDataFrame([(7, "101", None), (7, "101", None), (8, None, None)],
                                      "fod_id int, np_version string, created_at timestamp_ntz")
    folders = {"plan": str(tmp_path / "plan"), "address": str(tmp_path / "address")}
    # Two files per feed, the later uploads first.
    plan.where("upload_id >= 20").coalesce(1).write.parquet(folders["plan"])
    plan.where("upload_id < 20").coalesce(1).write.mode("append").parquet(folders["plan"])
    addresses.coalesce(1).write.parquet(folders["address"])
    state = upload_streams.UploadStreamState(spark, str(tmp_path / "state"), "2025-01-01 00:00:00")
    q = upload_streams.start_upload_streams(spark, folders, {"plan": plan.schema, "address": addresses.schema},
                                            state, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    batch = up.union_feeds([up.rollup_layered(plan, "plan", "2025-01-01 00:00:00", exclude_versions=True),
                            up.rollup_addresses(addresses)])
    streamed = state.rollups()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_many_batches_leave_few_pieces(spark, tmp_path):
    # Made-up uploads: every batch repeats some project versions and layers of the others.
    state = upload_streams.UploadStreamState(spark, str(tmp_path), "2025-01-01 00:00:00", fanout=3)
    one_piece = upload_streams.UploadStreamState(spark, str(tmp_path / "one"), "2025-01-01 00:00:00")
    rows = spark.range(80).selectExpr(
        "'funding' as feed", "id as upload_id", "string(id % 7) as fid", "if(id % 5 = 0, null, '101') as vs",
        "concat('l', id % 6) as layer", "timestamp_ntz'2024-12-31 00:00:00' - make_dt_interval(id % 40) as ts")
    for batch in range(20):
        state.add_batch(rows.where(f"upload_id % 20 = {batch}"), f"{batch:08d}")
        state.add_batch(rows.where(f"upload_id % 20 = {batch}"), f"{batch:08d}")  # a replay counts once
        assert len(state.pieces()) <= 2 * 3
    one_piece.add_batch(rows, "00000000")
    for result in ("rollups", "activity"):
        merged, whole = getattr(state, result)(), getattr(one_piece, result)()
        assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0


def test_upload_activity_stream_restart_counts_once(spark, tmp_path):
    # Made-up address uploads for the test.
    rows = [(1, "101", "2024-12-01 10:00:00"), (1, "101", "2024-12-01 11:00:00"), (2, "210", "2024-12-02 09:00:00")]
    df = spark.createDataFrame(rows, "fod_id int, np_version string, t string").selectExpr(
        "fod_id", "np_version", "cast(t as timestamp_ntz) as created_at")
    folder = str(tmp_path / "address")
    df.coalesce(1).write.parquet(folder)
    state = upload_streams.UploadStreamState(spark, str(tmp_path / "state"), "2025-01-01 00:00:00")

    def run():
        upload_streams.start_upload_streams(spark, {"address": folder}, {"address": df.schema}, state,
                                            str(tmp_path / "ckpt")).awaitTermination()
        return sorted((str(r["day"]), r["uploads"], r["projects"]) for r in state.activity().collect())

    first = run()
    assert first == [("2024-12-01", 2, 1), ("2024-12-02", 1, 1)]
    assert run() == first  # restart with nothing new
    df.where("hour(created_at) = 10").coalesce(1).write.mode("append").parquet(folder)
    assert run() == [("2024-12-01", 3, 1), ("2024-12-02", 1, 1)]
