"""Resampling towards a target against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tidemark.llm import importance, queries

WORDS = ["tide", "Moon", "42", "ÄRGER", "no-break space", "wave", "shore", "Sand", "日本"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choice(WORDS) + draw.choice([" ", ", ", "\n", "--", "\x00"]) for _ in range(draw.randint(0, 60)))
            for _ in range(60)]
    return [*made, made[0], made[0], None, "", " ,;", "one", "wave " * 30_000]


def plain_version(rows, target, sizes, percent=10):
    """Every document's features, weight, score and rank, one document at a time."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = {i: features(text) for i, text in rows}
    s = Counter(b for _, own in found.values() for b in own)
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    result = {}
    for i, (_, own) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        result[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-result[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        result[i][3] = rank
    return {i: tuple(row) for i, row in result.items()}


def tables(spark, texts, folder):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "sand and WAVE"), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_words_against_plain_version(spark, texts, tmp_path):
    got = queries.resampled_documents(spark, tables(spark, texts, tmp_path)).collect()
    assert {row.doc_id: tuple(row[1:]) for row in got} == plain_version(enumerate(texts), ["sand and WAVE"], [1])


def test_pairs_of_words_against_plain_version(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    target = spark.createDataFrame([("wave Sand wave",)], "text string")
    got = importance.resample(docs, target, "id", sizes=range(1, 3), percent=50).collect()
    assert {row.id: tuple(row[1:]) for row in got} == plain_version(enumerate(texts), ["wave Sand wave"], [1, 2], 50)


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = [(i, ("reef coral fish " if i % 10 == 0 else "tax law court ") * 20) for i in range(400)]
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([("fish of the coral reef",)], "text string"))
    drawn = [row.doc_id for row in got.where("rank is not null").collect()]
    assert len(drawn) == 40
    assert sum(i % 10 == 0 for i in drawn) >= 16  # four times their share of the corpus


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, None), *[(i, "b " * 30) for i in range(10)]],
                                 "doc_id long, text string")
    got = importance.resample(docs, docs.limit(0)).collect()
    assert len(got) == 12 and [row.score for row in got if row.doc_id is None] == [None, None]
    assert sum(row.rank == 1 for row in got) == 1
    assert importance.resample(docs.limit(0), docs).count() == 0
