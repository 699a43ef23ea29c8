"""The operators of this package over a folder of input tables.

Every query takes (spark, tables_dir) and covers its whole table. Long texts
and id lists are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    exact_search,
    hard_negatives,
    hash_forest,
    host_trust,
    importance,
    language,
    lexicon,
    license_scan,
    packing,
    repeated_lines,
    repeats,
    secret_scan,
    simhash,
    tokens,
)
from tidemark.llm.tables import WorkTables
from tidemark.session import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document over 4-word shingles, and its group at 4 bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("repeats.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(docs, window=50).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokens.tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    pieces = WorkTables(spark, "packing").save(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.place_pieces(pieces, "doc_id", "piece", "ids_crc32", capacity=2048)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no classifier may learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def language_model(docs: DataFrame) -> language.Model:
    """Classifier trained on the labelled documents that are not held out."""
    return language.train(docs.where(~held_out()).select("text", F.col("lang").alias("label"),
                                                         F.col("doc_id").alias("key")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document with its probability."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"),
                        language.predict(F.col("text"), language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(secret_scan.span_text(F.col("secrets.known")), 256).alias("base_sha256"),
                       secret_scan.span_text(F.col("secrets.all")).alias("spans"))


def _vectors(spark: SparkSession, tables_dir: str, component=None) -> tuple[DataFrame, DataFrame]:
    """Every twentieth vector as a query, and all vectors as candidates: id, vector."""
    rows = read_table(spark, tables_dir, "embeddings")
    vector = F.col("embedding").cast("array<double>")
    rows = rows.select(F.col("vec_id").alias("id"), (F.transform(vector, component) if component else vector)
                       .alias("vector"))
    return rows.where("id % 20 = 0"), rows.where("id is not null")


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of each query over components scaled to whole numbers."""
    return exact_search.top_products(*_vectors(spark, tables_dir, whole_component), k=20)


def whole_component(x):
    """A component in 64ths, rounded down; null or non-finite ones stay so."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors that the hash forest finds for each query."""
    return hash_forest.nearest(*_vectors(spark, tables_dir), k=20)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    docs, content = read_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json")
    words = lexicon.frequent_lexicon(docs.select("text"), content)
    coded = docs.select("doc_id", lexicon.encode_decode(F.col("text"), content, words).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


# Rules of the page filter: host, path, verdict.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by path rules and the trust of its host."""
    return host_trust.judge_pages(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
                        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark's texts most, drawn with noise."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                               sizes=range(1, 2), buckets=10_000, percent=10, fewest_words=20, seed=2024)


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that two others have as well."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_shared_lines(docs, fewest_docs=3, fewest_chars=20).select(
        "doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"))


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of the labelled vectors, with components in 256ths."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x * 256)))
    rows = rows.select(F.col("vec_id").alias("id"), "label", vector.alias("vector"))
    return hard_negatives.mine(rows.where("id % 50 = 0"), rows)
