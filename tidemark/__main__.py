"""Command line: run a job over a folder of input tables.

    python -m tidemark historize --tables /data/tables --out /data/history_run
    python -m tidemark sync-queue --tables /data/tables --queue /data/upload_queue --out /data/sync_run
    python -m tidemark ingest --tables /data/tables --deliveries /data/deliveries \\
        --marks /data/state_marks --out /data/ingest_run
    python -m tidemark update --tables /data/tables --out /data/coverage
    python -m tidemark monthly --start https://site/downloads --marks /data/state_marks --out /data/coverage
"""

from __future__ import annotations

import argparse
import datetime as dt

from tidemark.plans import history, monthly, releases, uploads
from tidemark.session import build_session, read_table
from tidemark.sources.fetch import fetch_urls
from tidemark.sources.tables import path_exists


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="job", required=True)
    h = sub.add_parser("historize", help="code every release and write the history")
    h.add_argument("--tables", required=True)
    h.add_argument("--out", required=True)
    s = sub.add_parser("sync-queue", help="append the upload-list rows the queue lacks")
    s.add_argument("--tables", required=True)
    s.add_argument("--queue", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--as-of", default=None, help="run time; the current time if missing")
    i = sub.add_parser("ingest", help="load new releases and advance the watermarks")
    i.add_argument("--tables", required=True)
    i.add_argument("--deliveries", required=True)
    i.add_argument("--marks", required=True)
    i.add_argument("--out", required=True)
    u = sub.add_parser("update", help="load new releases and update the history with them")
    u.add_argument("--tables", required=True)
    u.add_argument("--out", required=True, help="folder that all monthly runs share")
    m = sub.add_parser("monthly", help="fetch a site, load what is new and update the history with it")
    m.add_argument("--start", required=True, nargs="+", help="addresses of the pages with download links")
    m.add_argument("--marks", required=True, help="watermarks for the first run; later ones use those below --out")
    m.add_argument("--out", required=True, help="folder that all monthly runs share")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "historize":
        out = history.run_historize(spark, read_table(spark, args.tables, history.CELLS), args.out)
        print(f"history rows: {out.count()}")
    elif args.job == "sync-queue":
        rows, bad = uploads.upload_list_and_quarantine(
            spark, args.tables, args.as_of or f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S}")
        added = uploads.sync_upload_queue_job(spark, rows, bad, args.queue, args.out)
        print(f"appended rows: {added.count()}")
    elif args.job == "update":
        written = monthly.update_coverage(spark, *(
            read_table(spark, args.tables, name) for name in ("listing_pages", "release_archives", "state_marks")),
            args.out)
        print(f"releases written: {len(written)}")
    elif args.job == "monthly":
        starts = spark.createDataFrame([(url,) for url in args.start], "url string")
        written = monthly.update_from_site(starts, fetch_urls, spark.read.parquet(args.marks),
                                           monthly.coverage_store(spark, args.out), args.out)
        print(f"releases written: {len(written)}")
    else:
        # A later run goes on from the watermarks that the last one wrote.
        marks = (spark.read.parquet(args.marks) if path_exists(spark, args.marks)
                 else read_table(spark, args.tables, "state_marks"))
        paths = releases.ingest_releases_job(
            spark, read_table(spark, args.tables, "listing_pages"), read_table(spark, args.tables, "release_archives"),
            marks, args.deliveries, args.marks, args.out)
        print(f"loaded rows: {spark.read.parquet(paths['loaded']).count()}")


if __name__ == "__main__":
    main()
