"""Digest columns of the corpus queries against plain versions; all rows are made up for the tests."""

import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tidemark.llm import host_trust, queries, tokens


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    words = ["Tide", "tide", "ÄRGER", "1", "--", "日本", "\x0bx", "moon\x85", "a"]
    made = ["".join(draw.choice(words) + draw.choice([" ", "\t", "\n  "]) for _ in range(draw.randint(0, 40)))
            for _ in range(80)]
    return [*made, None, "", " ", "one two three", "long " * 6_000]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_fingerprints(spark, texts, folder):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    got = {row.doc_id: row.fingerprint for row in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: f"{fingerprint(text):016x}" for i, text in enumerate(texts)}


def test_checksums_of_packed_pieces(spark, texts, folder):
    plain = Tokenizer.from_str(tokens.tokenizer_file("byte_bpe_50k.json"))
    ids = [np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for text in texts]
    got = queries.packed_sequences(spark, folder).collect()
    assert all(row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes()) for row in got)
    assert sum(row.length for row in got) == sum(map(len, ids))


def test_products_of_scaled_vectors(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = draw.normal(0, 0.2, (90, 8)).astype(np.float32)
    vectors[40:60] = vectors[3]  # copies, so that ties go by id
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(100, None), (120, [math.inf] * 8), (140, [None] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole, want = np.floor(vectors.astype(float) * 64).astype(int), set()
    for query in range(0, 90, 20):
        scores = whole @ whole[query]
        order = sorted((-scores[i], i) for i in range(90) if i != query)[:20]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert set(map(tuple, queries.exact_neighbours(spark, str(tmp_path)).collect())) == want


def test_page_rules(spark):
    draw = random.Random(2)
    parts = ["http", "://", "example.org", "EXAMPLE.org", "a.", "com", "/es/", "/en/1", "/fr/", "/de/", "?", "#", "/", "x"]
    urls = ["".join(draw.choices(parts, k=draw.randint(0, 8))) for _ in range(300)]
    urls += [f"http://{host}{path}" for host in ("example.org", "b.example.org", "bexample.org", "x.com", "COM")
             for path in ("", "/", "/es/1", "/en/12?q", "/fr/", "/de/#a")]
    want = {}
    for i, url in enumerate(urls):
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [(len(own) + len(start), own + start, verdict) for own, start, verdict in queries.PAGE_RULES
                if (host == own or host.endswith(f".{own}")) and path.startswith(start)]
        want[i] = (host, path, *(max(fits)[1:] if fits else (None, None)))
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = host_trust.judge_pages(pages, queries.PAGE_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got} == want
