"""Small lists that put written files in force.

A table made of several pieces changes in one step: the new pieces are written
first, then a list that names all pieces that count. Readers take the newest
list, so a stop midway leaves the table as it was. There is one writer at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    path, files = _file_system(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def newest_list(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the list in force; 0 and nothing before the first."""
    names = [name for name in children(spark, folder) if name.endswith(".json") and name[0].isdigit()]
    if not names:
        return 0, {}
    path, files = _file_system(spark, f"{folder}/{names[-1]}")
    stream = files.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].removesuffix(".json")), json.loads(text)


def put_in_force(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Write list ``number``. It appears under its name only once it is complete."""
    draft, files = _file_system(spark, f"{folder}/_{number:08d}.draft")
    final, _ = _file_system(spark, f"{folder}/{number:08d}.json")
    stream = files.create(draft, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not files.rename(draft, final):
        raise RuntimeError(f"list {number} in {folder} exists already: another job writes to this table")
