"""Zipped CSV releases: member lines, field parsing, typed rows, schema inference.

Archives arrive as rows ``(path, content)``, the shape of Spark's
``binaryFile`` source. The members of an archive are listed first, each with its
compressed bytes, so that every CSV is unpacked by a task of its own, which emits
its lines in bounded chunks. From there on everything is DataFrame code: Spark's
own CSV parser (``from_csv``) splits the fields, and headers are matched to data
lines by a join on the member.
"""

from __future__ import annotations

import sys
import bz2
import codecs
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.session import broadcast_if_small

# The functions below run in executors' Python workers; shipping them by value
# means the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "path string, member string, line_no bigint, line string"
# Lines emitted per pandas batch while unpacking one archive.
LINES_PER_BATCH = 50_000
CSV_SUFFIX = ".csv"
# line_no of the row that stands for an archive that cannot be opened.
UNREADABLE_LINE_NO = -1
# A value no delivery contains, so that Spark keeps a quoted empty field as an
# empty string while an unquoted empty field stays NULL.
UNUSED_NULL_TOKEN = "\u0000"

# Columns a release CSV may carry, and their types.
RELEASE_CSV_TYPES = {"id": "bigint", **{c: "double" for c in TRACKED_FLAGS}, "geom": "string",
                     "nr_gesamt": "double", "nr_alle": "double"}


INTEGER = r"^[+-]?[0-9]+$"
# A decimal number; a cast alone would also take codes such as 12d.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

READ_BYTES = 1 << 20


def _is_top_level_csv(name: str) -> bool:
    return "/" not in name and name.endswith(CSV_SUFFIX)


MEMBERS_SCHEMA = "path string, member string, method int, crc long, data binary, error string"
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError, struct.error)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per top-level CSV with its compressed bytes, or one with the error."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            try:
                for info in zipfile.ZipFile(io.BytesIO(content)).infolist():
                    if _is_top_level_csv(info.filename):
                        if info.flag_bits & 1:
                            raise RuntimeError(f"{info.filename} is encrypted")
                        # The bytes follow a header of 30 bytes, the name and extra fields.
                        name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
                        begin = info.header_offset + 30 + name + extra
                        rows.append((path, info.filename, info.compress_type, info.CRC,
                                     content[begin:begin + info.compress_size], None))
            except DAMAGE as exc:
                rows = [(path, None, None, None, None, f"unreadable archive: {exc}")]
            for row in rows:
                yield pd.DataFrame([row], columns=["path", "member", "method", "crc", "data", "error"])


def _parts(method: int, data: bytes) -> Iterator[bytes]:
    """A member's bytes, unpacked in parts."""
    if method == zipfile.ZIP_STORED:
        yield from (data[i:i + READ_BYTES] for i in range(0, len(data), READ_BYTES))
    elif method == zipfile.ZIP_DEFLATED:
        unpack = zlib.decompressobj(-15)
        while data and not unpack.eof:
            yield unpack.decompress(data, READ_BYTES)
            data = unpack.unconsumed_tail
        if not unpack.eof:
            yield unpack.flush()
    elif method == zipfile.ZIP_BZIP2:
        unpack = bz2.BZ2Decompressor()
        while not unpack.eof:
            yield unpack.decompress(data, READ_BYTES)
            data = b""
    else:
        raise zipfile.BadZipFile(f"compression method {method} is not supported")


def _encoding(method: int, data: bytes, crc: int) -> str:
    """UTF-8 (with or without byte order mark), else Latin-1, which reads any byte.

    Reads the member to its end, so a damaged one raises here, before any of its
    lines is used.
    """
    decoder, encoding, found = codecs.getincrementaldecoder("utf-8")(), "utf-8-sig", 0
    try:
        for part in _parts(method, data):
            found = zlib.crc32(part, found)
            if encoding != "latin-1":
                decoder.decode(part)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        encoding = "latin-1"
        found = 0
        for part in _parts(method, data):
            found = zlib.crc32(part, found)
    if found != crc:
        raise zipfile.BadZipFile("the checksum does not fit")
    return encoding


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each member, in batches; an empty member has an empty header."""
    cols = ["path", "member", "line_no", "line"]
    for pdf in batches:
        for path, member, method, crc, data, error in pdf.itertuples(index=False):
            try:
                if member is None:
                    raise zipfile.BadZipFile(error)
                encoding = _encoding(int(method), data, int(crc))
            except DAMAGE as exc:
                yield pd.DataFrame([(path, None, UNREADABLE_LINE_NO, str(exc))], columns=cols)
                continue
            buf, rest, count = [], "", 0
            for text in codecs.iterdecode(_parts(int(method), data), encoding):
                *whole, rest = (rest + text).split("\n")
                for line in whole:
                    buf.append((path, member, count, line.removesuffix("\r")))
                    count += 1
                    if len(buf) >= LINES_PER_BATCH:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
            if rest or not count:
                buf.append((path, member, count, rest.removesuffix("\r")))
            if buf:
                yield pd.DataFrame(buf, columns=cols)


def member_lines(archives: DataFrame) -> DataFrame:
    """Every line of every top-level ``*.csv`` member; the header is line 0.

    Members in sub-folders and other files are skipped. An archive that cannot be
    opened, or a member that cannot be read to its end, gives one row with
    ``line_no`` -1 and the error as ``line``. Every member is read by a task of its own.
    """
    members = archives.select("path", "content").repartition(F.col("path")).mapInPandas(_list_members, MEMBERS_SCHEMA)
    return members.repartition(F.col("path"), F.col("member")).mapInPandas(_member_lines, LINES_SCHEMA)


def saved_lines(archives: DataFrame, folder: str) -> DataFrame:
    """``member_lines``, written once below ``folder`` and read back."""
    member_lines(archives).write.mode("overwrite").parquet(f"{folder}/lines")
    return archives.sparkSession.read.schema(LINES_SCHEMA).parquet(f"{folder}/lines")


def csv_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as an array of text.

    Double quotes delimit fields; an unquoted empty field is NULL and a
    quoted empty one an empty string. Missing trailing fields are NULL.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"', "nullValue": UNUSED_NULL_TOKEN,
                                       "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def header_width(headers: DataFrame) -> int:
    """Widest header line, in fields (one number from a small aggregate)."""
    widest = headers.agg(F.max(F.size(F.split("line", ",", -1)))).first()[0]
    return int(widest or 0)


def split_members(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Header rows ``(path, member, header array)`` and data rows with fields."""
    headers = lines.where(F.col("line_no") == 0)
    width = header_width(headers)
    header_tbl = headers.select("path", "member", csv_fields(F.col("line"), width).alias("header"))
    data = lines.where(F.col("line_no") > 0).select(
        "path", "member", "line_no", csv_fields(F.col("line"), width).alias("fields"))
    return header_tbl, data, width


def as_number(text: Column, typ: str) -> Column:
    """A field as a number; NULL if it is none. A plain cast would take ``12d`` for 12."""
    return F.when(text.rlike(INTEGER if typ == "bigint" else NUMBER), text.try_cast(typ))


def typed_rows(data: DataFrame, headers: DataFrame, types: dict[str, str] = RELEASE_CSV_TYPES) -> DataFrame:
    """Data lines as typed columns, found by header name.

    An empty or malformed number is missing; ``malformed`` names the first column
    of the line with a malformed one. Text keeps a quoted empty string. Header
    columns not in ``types`` are not returned.
    """
    x = data.join(broadcast_if_small(headers), ["path", "member"])
    cols, malformed = [], [F.lit(None).cast("string")]
    for name, typ in types.items():
        raw = F.element_at(F.col("fields"), F.array_position(F.col("header"), name).cast("int"))
        raw = F.when(F.array_position(F.col("header"), name) > 0, raw)
        if typ != "string":
            text = F.nullif(raw, F.lit(""))
            raw = as_number(text, typ)
            malformed.append(F.when(text.isNotNull() & raw.isNull(), F.lit(name)))
        cols.append(raw.alias(name))
    return x.select("path", "member", "line_no", *cols, F.coalesce(*malformed).alias("malformed"))


def unexpected_columns(headers: DataFrame, allowed=tuple(RELEASE_CSV_TYPES)) -> DataFrame:
    """Archives whose CSV header names a column outside ``allowed``."""
    names = headers.select("path", "member", F.posexplode("header").alias("pos", "name")).where(
        F.col("name").isNotNull())
    extra = names.where(~F.col("name").isin(*allowed))
    return extra.groupBy("path").agg(F.sort_array(F.collect_set("name")).alias("extra_columns"))


def unreadable_archives(lines: DataFrame) -> DataFrame:
    """Archives that could not be opened, with the error."""
    return lines.where(F.col("line_no") == UNREADABLE_LINE_NO).select("path", F.col("line").alias("error"))


def infer_types(data: DataFrame, headers: DataFrame) -> DataFrame:
    """One type per header column of each member, from all its data fields.

    ``bigint`` when no field is missing and all are integers; ``double`` when
    every present field is a number; ``boolean`` when none is missing and all
    are true/false in any case; else ``string``. Empty fields, quoted or not,
    are missing. The counts are aggregated per column, so a member of any
    size is one pass over its fields.
    """
    cols = headers.select("path", "member", F.posexplode("header").alias("pos", "column_name")).where(
        F.col("column_name").isNotNull())
    fields = data.select("path", "member", F.posexplode("fields").alias("pos", "v"))
    v = F.nullif(F.col("v"), F.lit(""))
    stats = fields.groupBy("path", "member", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("present"),
        F.count(F.when(v.rlike(INTEGER) & v.try_cast("bigint").isNotNull(), True)).alias("ints"),
        F.count(F.when(v.rlike(NUMBER), True)).alias("numbers"),
        F.count(F.when(F.lower(v).isin("true", "false"), True)).alias("bools"),
    )
    x = cols.join(stats, ["path", "member", "pos"], "left").na.fill(0, ["n", "present", "ints", "numbers", "bools"])
    full = F.col("present") == F.col("n")
    typ = (
        F.when(full & (F.col("ints") == F.col("n")), "bigint")
        .when(F.col("numbers") == F.col("present"), "double")
        .when(full & (F.col("bools") == F.col("n")), "boolean")
        .otherwise("string")
    )
    return x.select("path", "member", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
                    typ.alias("type"))


# What the history takes from a release CSV.
LOADED_TYPES = {"id": "bigint", **{c: "double" for c in TRACKED_FLAGS}}


def judged_archives(archives: DataFrame, folder: str, types: dict[str, str] = LOADED_TYPES,
                    allowed=tuple(RELEASE_CSV_TYPES), required=()) -> tuple[DataFrame, DataFrame]:
    """One outcome per archive, and the typed rows of those that are accepted.

    An archive loads whole or not at all. ``reason`` is NULL if it is accepted,
    else the first of: ``damaged``, ``no csv``, ``columns`` (a header names a column
    outside ``allowed`` or lacks one of ``required``), ``value`` (a malformed number in
    a column of ``types``). ``error`` says more, ``extra_columns`` lists the columns
    too many, and ``rows`` counts data lines. Lines and rows are written once below
    ``folder``, and every rule is checked in that pass.
    """
    lines = saved_lines(archives, folder)
    headers, data, _ = split_members(lines)
    rows = typed_rows(data, headers, types)
    rows.write.mode("overwrite").parquet(f"{folder}/rows")
    rows = archives.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")

    names = F.filter("header", lambda name: name.isNotNull())
    required = F.array(*[F.lit(c) for c in required]).cast("array<string>")
    heads = headers.select("path", F.array_except(names, F.array(*[F.lit(c) for c in allowed])).alias("extra"),
                           F.array_except(required, names).alias("missing")).groupBy("path").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("extra")))).alias("extra_columns"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("missing")))).alias("missing"))
    damage = unreadable_archives(lines).groupBy("path").agg(F.min("error").alias("damage"))
    values = rows.groupBy("path").agg(F.count(F.lit(1)).alias("found"), F.min("malformed").alias("malformed"))
    x = archives.select("path").distinct().join(damage, "path", "left").join(heads, "path", "left").join(
        values, "path", "left")

    unknown, missing = F.size("extra_columns") > 0, F.size("missing") > 0
    x = x.withColumn("reason", F.when(F.col("damage").isNotNull(), "damaged")
                     .when(F.col("extra_columns").isNull(), "no csv")
                     .when(unknown | missing, "columns").when(F.col("malformed").isNotNull(), "value"))
    error = (F.when(F.col("reason") == "damaged", F.col("damage"))
             .when(F.col("reason") == "no csv", "no CSV at the top level")
             .when(unknown, F.concat(F.lit("unknown columns: "), F.array_join("extra_columns", ", ")))
             .when(missing, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
             .when(F.col("reason") == "value", F.concat(F.lit("malformed number in column "), "malformed")))
    accepted = F.col("reason").isNull()
    outcomes = x.select("path", "reason", error.alias("error"),
                        F.coalesce("extra_columns", F.array().cast("array<string>")).alias("extra_columns"),
                        F.when(accepted, F.coalesce("found", F.lit(0))).otherwise(0).cast("long").alias("rows"))
    return outcomes, rows.join(outcomes.where(accepted).select("path"), "path", "left_semi").drop("malformed")
