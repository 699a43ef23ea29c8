"""Coverage on the map: places of cells, counts in square tiles, areas without a technology.

A cell's place is the lower left corner of its polygon. Rows at one place count as
one, whatever their state or id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flag
from tidemark.operators.history import ID, RELEASE, STATE, keep_distinct_cells

TILE_SIZES = (1_000, 10_000, 100_000)
COORDINATE = r"([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)\s+([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)"


def corner(geom: Column, axis: int) -> Column:
    """Smallest coordinate of a WKT polygon on an axis (1: x, 2: y), rounded down; NULL for other text."""
    numbers = F.transform(F.regexp_extract_all(geom, F.lit(COORDINATE), F.lit(axis)), lambda n: n.try_cast("double"))
    return F.when(geom.rlike(r"(?i)^\s*POLYGON\b"), F.floor(F.array_min(numbers)).cast("long"))


def current_places(cells: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Places of the cells in each state's latest release: x, y, states and the flags.

    A flag counts if any row at the place has it. A cell without a polygon takes the
    newest older one that its id has in the state; without any it is left out.
    """
    located = cells.withColumns({"_x": corner(F.col("geom"), 1), "_y": corner(F.col("geom"), 2)})
    kept, _ = keep_distinct_cells(located, (*flags, "_x", "_y"))
    place = F.when(F.col("_x").isNotNull() & F.col("_y").isNotNull(), F.struct(RELEASE, "_x", "_y"))
    newest = kept.groupBy(STATE, ID).agg(
        F.max(F.struct(RELEASE, *[normalized_flag(c).alias(c) for c in flags])).alias("row"), F.max(place).alias("place"))
    latest = cells.groupBy(STATE).agg(F.max(RELEASE).alias("latest"))
    current = newest.join(latest, STATE).where((F.col(f"row.{RELEASE}") == F.col("latest")) & F.col("place").isNotNull())
    return current.groupBy(F.col("place._x").alias("x"), F.col("place._y").alias("y")).agg(
        F.collect_set(STATE).alias("states"), *[F.max(F.col(f"row.{c}") == 1).alias(c) for c in flags])


def coverage_tiles(places: DataFrame, sizes=TILE_SIZES, flags=TRACKED_FLAGS) -> DataFrame:
    """Places per square tile of each size, and how many of them have each flag."""
    tiles = places.select("*", F.explode(F.array(*[F.lit(size) for size in sizes])).alias("size"))
    return tiles.groupBy("size", F.floor(F.col("x") / F.col("size")).alias("tile_x"),
                         F.floor(F.col("y") / F.col("size")).alias("tile_y")).agg(
        F.count(F.lit(1)).alias("cells"), *[F.count_if(c).alias(f"{c}_cells") for c in flags])


def close_squares(places: DataFrame, reach: int) -> DataFrame:
    """Pairs of neighbouring squares of width ``reach`` with places that are linked: a, b.

    Two places are linked if neither coordinate differs by more than ``reach``, so all
    in one square are. Squares side by side are linked if their outermost places are.
    For squares that touch at a corner, one place must lie at or beyond another in
    both directions; one pass in order of x finds out, without comparing pairs.
    """
    x, y = F.col("x") - F.col("column") * reach, F.col("y") - F.col("line") * reach
    inner = places.select("column", "line", x.alias("x"), y.alias("y"))
    found = []
    edges = inner.groupBy("column", "line").agg(F.min("x").alias("west"), F.max("x").alias("east"),
                                                F.min("y").alias("south"), F.max("y").alias("north"))
    for right, up, own, other in ((1, 0, "east", "west"), (0, 1, "north", "south")):
        next_to = edges.select((F.col("column") - right).alias("column"), (F.col("line") - up).alias("line"),
                               F.col(other).alias("facing"))
        found.append(edges.join(next_to, ["column", "line"]).where(F.col("facing") <= F.col(own)).select(
            "column", "line", F.lit(right).alias("right"), F.lit(up).alias("up")))
    for up in (1, -1):
        height = F.col("y") if up == 1 else reach - 1 - F.col("y")
        both = inner.select("column", "line", "x", height.alias("y"), F.lit(0).alias("far")).unionByName(
            inner.select((F.col("column") - 1).alias("column"), (F.col("line") - up).alias("line"), "x",
                         height.alias("y"), F.lit(1).alias("far")))
        # From the largest x on: the highest near place so far, near ones first where x is equal.
        seen = Window.partitionBy("column", "line").orderBy(F.desc("x"), "far")
        highest = F.max(F.when(F.col("far") == 0, F.col("y"))).over(seen)
        found.append(both.withColumn("highest", highest).where("far = 1 and y <= highest").select(
            "column", "line", F.lit(1).alias("right"), F.lit(up).alias("up")).distinct())
    links = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    return links.select(F.struct("column", "line").alias("a"),
                        F.struct((F.col("column") + F.col("right")).alias("column"),
                                 (F.col("line") + F.col("up")).alias("line")).alias("b"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Every linked node with one node that stands for all it is connected to: node, root.

    In each round, groups join the smallest neighbouring group, and chains of such
    steps are followed to their end by doubling. Each step is written below ``folder``.
    """
    spark, count = links.sparkSession, 0

    def saved(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        df.write.mode("overwrite").parquet(f"{folder}/{count}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{count}")

    links = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = saved(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
    while not links.isEmpty():
        steps = saved(links.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("to")).where("to < root"))
        while True:
            further = steps.select(F.col("root").alias("to"), F.col("to").alias("end"))
            if steps.join(further, "to", "left_semi").isEmpty():
                break
            steps = saved(steps.join(further, "to", "left").select("root", F.coalesce("end", "to").alias("to")))

        def moved(df: DataFrame, name: str) -> DataFrame:
            own = steps.select(F.col("root").alias(name), "to")
            return df.join(own, name, "left").withColumn(name, F.coalesce("to", name)).drop("to")

        roots = saved(moved(roots, "root"))
        links = saved(moved(moved(links, "a"), "b").where("a != b").distinct())
    return roots


def areas_without(places: DataFrame, flag: str, reach: int, folder: str) -> DataFrame:
    """Connected areas of places without ``flag``, with their size and extent.

    Places within ``reach`` of each other in both directions are linked. An area is
    named by its southernmost place, of several the westernmost.
    """
    white = places.where(~F.col(flag)).select(
        "x", "y", "states", F.floor(F.col("x") / reach).alias("column"), F.floor(F.col("y") / reach).alias("line"))
    white.write.mode("overwrite").parquet(f"{folder}/places")
    white = places.sparkSession.read.schema(white.schema).parquet(f"{folder}/places")
    roots = connected(close_squares(white, reach), f"{folder}/areas")
    squares = white.groupBy("column", "line").agg(
        F.min(F.struct("y", "x")).alias("first"), F.count(F.lit(1)).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("states"))).alias("states"), F.min("x").alias("min_x"),
        F.max("x").alias("max_x"), F.max("y").alias("max_y")).withColumn("node", F.struct("column", "line"))
    areas = squares.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("area")).agg(
        F.min("first").alias("first"), F.sum("places").alias("places"),
        F.size(F.array_distinct(F.flatten(F.collect_set("states")))).alias("states"),
        *[function(name).alias(name) for function, name in ((F.min, "min_x"), (F.max, "max_x"), (F.max, "max_y"))])
    return areas.select(F.col("first.x").alias("first_x"), F.col("first.y").alias("first_y"), "places", "states",
                        "min_x", "max_x", "max_y")
