"""A history that is kept up to date as releases arrive, change or are withdrawn.

What depends on later releases is not stored. A stored row says how its cell
compares with the release before: new, same or changed. The change code, the
current flag and the validity dates come from the release calendar when the
history is read. A new latest release therefore writes its own rows and nothing
else; a late one also those of the release after it, which then has another
predecessor.

Deliveries and history are made of pieces, each written once. A small list names,
per state and release, the pieces in force, the deliveries taken in so far and
thus the calendar. An update writes its pieces and then a new list, so a stop in
between changes nothing, and repeating a delivery that is in the list does nothing.
``compact`` merges pieces into one file set per state and release.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.operators.history import (
    CHANGED_IN_LATEST_CODE,
    HISTORY_COLUMNS,
    ID,
    NEW_ID_CODE,
    RELEASE,
    STATE,
    keep_distinct_cells,
    quarantined_cells,
    validity_columns,
    with_previous_row,
)
from tidemark.sources.tables import write_partitioned
from tidemark.sources.versions import children, newest_list, put_in_force

Pair = tuple[int, str]
DELIVERIES, HISTORY, PIECE = "deliveries", "history", "piece"
# How a piece's name starts: as it arrived, or merged into one folder per state and release.
ARRIVED, MERGED = "arrived", "merged"


def previous_releases(pairs) -> dict[Pair, str | None]:
    """The release before each (state, release) in its state, by label."""
    ordered = sorted(set(pairs))
    return {pair: before[1] if before and before[0] == pair[0] else None
            for before, pair in zip([None, *ordered], ordered)}


class HistoryStore:
    """Deliveries and history below one root folder, for one writer at a time.

    ``flags`` are the compared columns; ``cell_schema`` has the columns delivered.
    """

    def __init__(self, spark: SparkSession, root: str, cell_schema: T.StructType, flags=TRACKED_FLAGS):
        self.spark, self.root, self.cell_schema, self.flags = spark, root.rstrip("/"), cell_schema, tuple(flags)
        stored = [T.StructField(STATE, T.IntegerType()), T.StructField(RELEASE, T.StringType()),
                  T.StructField(ID, T.LongType()), *[T.StructField(c, T.DoubleType()) for c in self.flags],
                  T.StructField("status", T.StringType())]
        self.schemas = {DELIVERIES: cell_schema, HISTORY: T.StructType(stored)}

    # ------------------------------------------------------------------ reading

    def _in_force(self) -> tuple[int, dict]:
        """Number of the list in force, and its parts: taken-in batches and (state, release, piece) per table."""
        number, content = newest_list(self.spark, f"{self.root}/lists")
        return number, {"batches": [], DELIVERIES: [], HISTORY: [], **content}

    def _read(self, table: str, entries: list, pairs=None) -> DataFrame:
        """Rows in force according to ``entries``, of all releases or of ``pairs`` only."""
        schema = self.schemas[table]
        entries = [tuple(e) for e in entries if pairs is None or (e[0], e[1]) in pairs]
        parts = []
        for kind in (ARRIVED, MERGED):
            folder = f"{self.root}/{table}/{kind}"
            paths = sorted({f"{folder}/{PIECE}={e[2]}" for e in entries if e[2].startswith(kind)})
            if paths:
                reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(PIECE, T.StringType())]))
                parts.append(reader.option("basePath", folder).parquet(*paths).select(*schema.fieldNames(), PIECE))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = reduce(DataFrame.unionByName, parts)
        if pairs is not None:  # reaches the scan, which the join below does not
            rows = rows.where(F.col(STATE).isin(sorted({e[0] for e in entries}))
                              & F.col(RELEASE).isin(sorted({e[1] for e in entries})))
        counted = self.spark.createDataFrame(entries, f"{STATE} int, {RELEASE} string, {PIECE} string")
        return rows.join(counted, [STATE, RELEASE, PIECE], "left_semi").select(*schema.fieldNames())

    def releases(self) -> list[Pair]:
        """The (state, release) pairs in the calendar."""
        return sorted({(e[0], e[1]) for e in self._in_force()[1][DELIVERIES]})

    def deliveries(self) -> DataFrame:
        """All delivered rows in force."""
        return self._read(DELIVERIES, self._in_force()[1][DELIVERIES])

    def quarantine(self) -> DataFrame:
        """Delivered rows that the history leaves out, with the reason."""
        cells = self.deliveries()
        return quarantined_cells(cells, keep_distinct_cells(cells, self.flags)[1])

    def history(self) -> DataFrame:
        """The coded history of all releases in force; empty before the first."""
        entries = self._in_force()[1]
        before = previous_releases((e[0], e[1]) for e in entries[DELIVERIES])
        after = {(state, prev): release for (state, release), prev in before.items()}
        calendar = self.spark.createDataFrame([(*pair, prev, after.get(pair)) for pair, prev in before.items()],
                                              f"{STATE} int, {RELEASE} string, prev_release string, next_release string")
        rows = self._read(HISTORY, entries[HISTORY]).join(calendar, [STATE, RELEASE])
        latest, release, prev = F.col("next_release").isNull(), F.col(RELEASE), F.col("prev_release")
        code = (F.when(prev.isNull(), release).when(F.col("status") == "new", NEW_ID_CODE)
                .when(F.col("status") == "same", prev).when(latest, CHANGED_IN_LATEST_CODE).otherwise(release))
        columns = [c for c in HISTORY_COLUMNS if c not in TRACKED_FLAGS]
        columns[3:3] = self.flags
        return rows.withColumns({"change_to": code, "actual": latest, **validity_columns()}).select(*columns)

    # ------------------------------------------------------------------ updating

    def add(self, arrived: DataFrame, batch_id: str, replace: bool = False) -> list[Pair]:
        """Take in a batch of delivered rows, once however often it is repeated.

        With ``replace`` the batch's rows of a release take the place of all
        earlier ones; otherwise they add to them. Returns the (state, release)
        pairs whose history was written.
        """
        number, entries = self._in_force()
        if batch_id in entries["batches"]:
            return []
        piece = self._write(DELIVERIES, arrived.select(*self.cell_schema.fieldNames()), number + 1)
        landed = self.spark.read.schema(self.cell_schema).parquet(f"{self.root}/{DELIVERIES}/{ARRIVED}/{PIECE}={piece}")
        touched = {tuple(row) for row in landed.select(STATE, RELEASE).distinct().collect()}
        kept = [e for e in entries[DELIVERIES] if not replace or (e[0], e[1]) not in touched]
        return self._update(number + 1, entries, [*entries["batches"], batch_id],
                            [*kept, *[[*pair, piece] for pair in sorted(touched)]], touched)

    def withdraw(self, releases: list[Pair]) -> list[Pair]:
        """Take back all rows delivered so far for these (state, release) pairs.

        The release leaves the state's calendar until it is delivered again.
        Returns the pairs whose history was written.
        """
        number, entries = self._in_force()
        kept = [e for e in entries[DELIVERIES] if (e[0], e[1]) not in set(releases)]
        if len(kept) == len(entries[DELIVERIES]):
            return []
        return self._update(number + 1, entries, entries["batches"], kept, set())

    def _write(self, table: str, rows: DataFrame, number: int) -> str:
        """Write an arrived piece, sorted so that readers of one release skip the rest."""
        piece = f"{ARRIVED}-{number:08d}"
        rows.hint("rebalance", STATE, RELEASE).sortWithinPartitions(STATE, RELEASE).write.mode("overwrite").parquet(
            f"{self.root}/{table}/{ARRIVED}/{PIECE}={piece}")
        return piece

    def _update(self, number: int, entries: dict, batches: list, deliveries: list, touched: set[Pair]) -> list[Pair]:
        """Write the history rows that the new deliveries change, then put everything in force."""
        old, new = (previous_releases((e[0], e[1]) for e in part) for part in (entries[DELIVERIES], deliveries))
        stale = {pair for pair, prev in new.items() if pair in touched or prev is not None and (
            prev != old.get(pair) or (pair[0], prev) in touched)}
        history = [e for e in entries[HISTORY] if (e[0], e[1]) in new and (e[0], e[1]) not in stale]
        if stale:
            piece = self._write(HISTORY, self._compared(entries, deliveries, touched, stale, new), number)
            history += [[*pair, piece] for pair in sorted(stale)]
        put_in_force(self.spark, f"{self.root}/lists", number,
                     {"batches": batches, DELIVERIES: deliveries, HISTORY: history})
        return sorted(stale)

    def _compared(self, entries: dict, deliveries: list, touched: set[Pair], stale: set[Pair],
                  before: dict[Pair, str | None]) -> DataFrame:
        """History rows of the stale releases, compared with the release before.

        Only touched releases are reduced from their deliveries; the others' rows
        are in the history already.
        """
        needed = stale | {(state, before[state, release]) for state, release in stale} - {(s, None) for s, _ in stale}
        columns = (STATE, RELEASE, ID, *self.flags)
        rows = keep_distinct_cells(self._read(DELIVERIES, deliveries, touched), self.flags)[0].select(*columns)
        if needed - touched:
            rows = rows.unionByName(self._read(HISTORY, entries[HISTORY], needed - touched).select(*columns))
        goals = self.spark.createDataFrame([(*pair, before[pair]) for pair in sorted(stale)],
                                           f"{STATE} int, {RELEASE} string, prev_release string")
        rows = with_previous_row(rows, self.flags).join(goals, [STATE, RELEASE])
        known = F.col("_seen_release") == F.col("prev_release")
        status = F.when(~F.coalesce(known, F.lit(False)), "new").when(F.col("_norm") == F.col("_seen_norm"), "same")
        return rows.select(*columns, status.otherwise("changed").alias("status"))

    # ------------------------------------------------------------------ compaction

    def compact(self) -> list[Pair]:
        """Merge pieces into one file set per state and release, of deliveries and history alike.

        Rows stay as they are, repeated ones and those without an id included.
        Releases that have their own file set already are left alone. Returns the
        pairs that were merged.
        """
        number, entries = self._in_force()
        piece, merged = f"{MERGED}-{number + 1:08d}", set()
        for table in (DELIVERIES, HISTORY):
            pieces: dict[Pair, list[str]] = {}
            for state, release, name in entries[table]:
                pieces.setdefault((state, release), []).append(name)
            loose = {pair for pair, names in pieces.items() if len(names) > 1 or names[0].startswith(ARRIVED)}
            if loose:
                write_partitioned(self._read(table, entries[table], loose),
                                  f"{self.root}/{table}/{MERGED}/{PIECE}={piece}", [STATE, RELEASE])
                entries[table] = [e for e in entries[table] if (e[0], e[1]) not in loose] + [
                    [*pair, piece] for pair in sorted(loose)]
                merged |= loose
        if merged:
            put_in_force(self.spark, f"{self.root}/lists", number + 1, entries)
        return sorted(merged)

    def unused_pieces(self) -> list[str]:
        """Folders that the list in force no longer names.

        They can be deleted once no job reads from an older list; the store itself
        deletes nothing.
        """
        entries = self._in_force()[1]
        return [f"{self.root}/{table}/{kind}/{name}" for table in (DELIVERIES, HISTORY) for kind in (ARRIVED, MERGED)
                for name in children(self.spark, f"{self.root}/{table}/{kind}")
                if name.removeprefix(f"{PIECE}=") not in {e[2] for e in entries[table]}]
