"""Reads of a table in ranges of a numeric column, one range per connection.

The ranges are cut at quantiles, so that gaps in the column don't leave some
connections with most of the rows. The first range is open below and also takes
NULLs, the last is open above, so every row falls in exactly one range even if the
table changes meanwhile. The same predicates drive ``spark.read.jdbc(...,
predicates=...)`` against a database and ``read_frame_in_ranges`` against a table
already in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cut_predicates(column: str, cuts: list[int], quote: str = '"') -> list[str]:
    """SQL predicates that part ``column`` at the given values and cover every row exactly once."""
    col, cuts = f"{quote}{column}{quote}", sorted(set(cuts))
    if not cuts:
        return ["1 = 1"]
    between = [f"{col} >= {a} AND {col} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{col} < {cuts[0]} OR {col} IS NULL", *between, f"{col} >= {cuts[-1]}"]


def range_predicates(column: str, lo: int | None, hi: int | None, n: int, quote: str = '"') -> list[str]:
    """Up to ``n`` SQL predicates that part ``column`` in equal steps from ``lo`` to ``hi``."""
    if lo is None or hi is None or n <= 1 or hi <= lo:
        return ["1 = 1"]
    n = min(n, hi - lo + 1)
    stride = max(1, (hi - lo + 1) // n)
    return cut_predicates(column, [lo + i * stride for i in range(1, n)], quote)


def quantile_query(table: str, column: str, n: int) -> str:
    """A query for the smallest value in each of ``n`` equally large parts of a table.

    The column is quoted as the table was created by Spark's writer, which keeps the
    case of its names.
    """
    quoted = '"' + column.replace('"', '""') + '"'
    return (f"SELECT MIN(v) AS cut FROM (SELECT {quoted} AS v, NTILE({n}) OVER (ORDER BY {quoted}) AS part FROM {table}"
            f" WHERE {quoted} IS NOT NULL) parts GROUP BY part")


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                   properties: dict | None = None, fetch_size: int = 10_000,
                   bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a database table over ``num_partitions`` connections, one range each.

    The database finds the quantiles in one query over the column, or over its
    index. ``bounds``, the smallest and largest value, cuts a column without gaps in
    equal steps instead.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if bounds:
        preds = range_predicates(column, *bounds, num_partitions)
    else:
        # One number per connection.
        parts = spark.read.format("jdbc").options(**props, url=url, query=quantile_query(table, column, num_partitions))
        preds = cut_predicates(column, sorted(row[0] for row in parts.load().collect())[1:])
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_frame_in_ranges(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """The rows of ``df`` read as ``num_ranges`` separate range scans, unioned.

    Each range is its own filtered read, as each connection would be; the
    filters reach the Parquet scan.
    """
    return reduce(DataFrame.unionByName, [df.where(F.expr(p)) for p in frame_predicates(df, column, num_ranges)])


def frame_predicates(df: DataFrame, column: str, num_ranges: int) -> list[str]:
    """Predicates that part ``df`` at quantiles of ``column``."""
    shares = [i / num_ranges for i in range(1, num_ranges)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * num_ranges)).first()[0] if shares else None
    return cut_predicates(column, cuts or [], quote="`")
