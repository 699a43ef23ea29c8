"""From raw documents to packed training sequences, one written stage after the other.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``, further
ones as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, packing, queries, repeats, secret_scan, simhash, tokens
from tidemark.llm.tables import WorkTables, free_name
from tidemark.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language; texts without a recognisable one go.

    If no labelled document teaches a language, all texts with a letter stay, as
    ``language.UNKNOWN``.
    """
    model = queries.language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(language.UNKNOWN)).select(docs.columns)
    name = free_name(docs, "found")
    found = docs.withColumn(name, language.predict(F.col("text"), model))
    kept = found.where(F.col(f"{name}.language") != language.UNKNOWN)
    return kept.withColumn("lang", F.col(f"{name}.language")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Every row is a document of its own, also if its id is null or repeated: a
    written row number decides between equal ids, and rows without an id come last.
    """
    row = free_name(docs, "row")
    rows = WorkTables(spark, "numbered").save(docs.withColumn(row, F.monotonically_increasing_id()))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), "place", shingle=4, distance=4)
    kept = groups.where("place = component_id").select(F.col("place.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; texts left empty go.

    Null texts and rows without an id stay as they are. Rows that share an id keep
    passages that only they have in common.
    """
    name = free_name(docs, "repeats")
    left = repeats.remove_repeats(docs, window=50, result=name)
    removed = F.col(f"{name}.n_removed")
    left = left.where((removed == 0) | (removed < F.col(f"{name}.n_words")))
    changed = left.withColumn("text", F.col(f"{name}.text")).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every row stays, and null texts stay null.

    Ids play no part, so rows may share one or have none.
    """
    name = free_name(docs, "secrets")
    found = secret_scan.find_secrets(docs, result=name)
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col(f"{name}.all")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over table ``documents``; each result is written and read by the next."""
    tables, docs = WorkTables(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, tables_dir))
    return docs
