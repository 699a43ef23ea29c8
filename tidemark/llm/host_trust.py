"""URL verdicts from path rules, and for all other pages from the link graph of hosts.

Trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them, both as personalised PageRank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables

LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
LEAST_SCORE = 1e-300  # of a host that was reached, however long the way


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash sign, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spread(seeds: DataFrame, links: DataFrame, tables: WorkTables, *, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of both kinds at once: kind, host, score.

    ``seeds`` has (kind, host, seed), each kind adding up to 1, and ``links``
    (kind, source, target, weight), each source's weights adding up to 1. Every
    round is written to the shared folder. It ends when no score grows by more
    than the share ``tolerance`` (below 1) of itself. A host reached for the
    first time grows by all of its score, so every chain is followed to its end.

    A walk restarts at the seeds whenever it meets a host without links. That
    only scales all scores of a kind, so it is done once at the end.
    """
    links = links.withColumnRenamed("source", "host")
    started = seeds.select("kind", "host", F.col("seed").alias("score"), F.lit(0.0).alias("old"))
    scores, growing = tables.save(started), True
    while growing:
        passed = scores.join(links, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("weight")).alias("score"),
            F.lit(0.0).alias("old"))
        before = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        moved = tables.save(passed.unionByName(started).unionByName(before).groupBy("kind", "host").agg(
            F.greatest(F.sum("score"), F.lit(LEAST_SCORE)).alias("score"), F.sum("old").alias("old")))
        tables.drop(scores)
        scores = moved
        growing = not scores.where(F.col("score") - F.col("old") > tolerance * F.col("score")).isEmpty()
    totals = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    return scores.join(totals, "kind").select("kind", "host", (F.col("score") / F.col("total")).alias("score"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], *, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html", ratio: float = 2.0, damping: float = 0.85,
                tolerance: float = 0.01) -> DataFrame:
    """Verdict of every page: id, host, path, rule, verdict.

    ``rules`` are (host, path, allow or block). A rule fits its host and all
    domains below it if the URL's path starts with the rule's; the longest wins.
    Pages that no rule fits are blocked if their host has distrust above
    ``ratio`` times its trust. A null URL, or one without ://, has an empty host
    and path and is allowed, as are hosts that no link ties to a seed.
    """
    tables = WorkTables(pages.sparkSession, "host-trust")
    url = F.col(url_col)
    rule_rows = F.array(*[F.struct(F.lit(len(host + path)).alias("size"), F.lit(host).alias("host"),
                                   F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
                          for host, path, verdict in rules]) if rules else F.array().cast(
        "array<struct<size: int, host: string, path: string, verdict: string>>")
    host, path = F.col("host"), F.col("path")
    fits = F.filter(rule_rows, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                    & F.startswith(path, r["path"]))
    judged = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "best", F.array_max(fits))

    seeds = judged.where("best is not null").groupBy("host", "best.verdict").count()
    sums = {row.verdict: row.n for row in seeds.groupBy("verdict").agg(F.sum("count").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for item in (sums or {"allow": 1}).items() for x in item])
    seeds = tables.save(seeds.select(F.col("verdict").alias("kind"), "host",
                                     (F.col("count") / share[F.col("verdict")]).alias("seed")))

    linked = pages.select(url_host(url).alias("a"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1)))).alias("b")).select("a", lower_ascii("b").alias("b"))
    pairs = linked.where("a != b and a != ''").groupBy("a", "b").count()
    both = pairs.select(F.lit("allow").alias("kind"), F.col("a").alias("source"), F.col("b").alias("target"), "count")
    both = both.unionByName(pairs.select(F.lit("block").alias("kind"), F.col("b").alias("source"),
                                         F.col("a").alias("target"), "count"))
    both = tables.save(both)
    out = both.groupBy("kind", "source").agg(F.sum("count").alias("total"))
    links = tables.save(both.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("count") / F.col("total")).alias("weight")))

    scores = spread(seeds, links, tables, damping=damping, tolerance=tolerance)
    distrusted = scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0.0)).alias("distrust"),
        F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)).alias("trust")).where(
        F.col("distrust") > ratio * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    return judged.join(distrusted, "host", "left").select(
        id_col, "host", "path", F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", "by_links", F.lit("allow")).alias("verdict"))
