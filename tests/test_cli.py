import os

from test_site import GOOD, marks
from tidemark.__main__ import main
from tidemark.plans.monthly import coverage_store


def test_command_line_jobs(spark, data_root, tmp_path, capsys):
    tables = os.path.join(data_root, "odd")
    main(["historize", "--tables", tables, "--out", str(tmp_path / "h")])
    main(["sync-queue", "--tables", tables, "--queue", str(tmp_path / "queue"), "--out", str(tmp_path / "s")])
    main(["ingest", "--tables", tables, "--deliveries", str(tmp_path / "d"), "--marks", str(tmp_path / "m"),
          "--out", str(tmp_path / "i")])
    out = capsys.readouterr().out
    assert "history rows:" in out and "appended rows:" in out and "loaded rows:" in out
    assert spark.read.parquet(str(tmp_path / "queue")).count() > 0
    assert spark.read.parquet(str(tmp_path / "m")).count() == spark.read.parquet(
        os.path.join(tables, "state_marks.parquet")).count()


def test_monthly_run_from_files(spark, tmp_path, capsys):
    # A made-up download page whose archive is a local file.
    archive = tmp_path / "202404_Data_Ost.zip"
    archive.write_bytes(GOOD)
    page = tmp_path / "page.html"
    page.write_text(f'<a class="downloadLink Publication FTzip" href="{archive.as_uri()}">x</a>')
    marks(spark).write.parquet(str(tmp_path / "marks"))
    run = ["monthly", "--start", page.as_uri(), "--marks", str(tmp_path / "marks"), "--out", str(tmp_path / "out")]
    main(run)
    main(run)
    assert capsys.readouterr().out.splitlines() == ["releases written: 1", "releases written: 0"]
    assert coverage_store(spark, str(tmp_path / "out")).history().count() == 2
