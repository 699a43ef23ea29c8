"""Operators on small made-up tables against plain brute-force versions."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import (
    exact_search,
    hash_forest,
    host_trust,
    language,
    lexicon,
    license_scan,
    packing,
    queries,
    repeats,
    secret_scan,
    simhash,
    tokens,
    vectors,
)
from tidemark.llm.components import connected_components
from tidemark.llm.tables import WorkTables

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, langs=None):
    rows = [(i, text, (langs or {}).get(i), "s", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    passage = " ".join(draw.choices(WORDS, k=70))
    made = [" ".join(draw.choices(WORDS, k=draw.randint(0, 200))) for _ in range(30)]
    made += [f"{a}\n{passage}\t{b}" for a, b in zip(made[:6], made[6:12])]
    return [*made, made[3], made[3], None, "", " \t\n", "one", "The Tea", passage[:-4], "x" * 200_000]


def test_passages_against_brute_force(spark, texts, tmp_path):
    size, first, want = 50, {}, {}
    split = [(text or "").encode().split() for text in texts]
    for i, words in enumerate(split):
        runs = [tuple(words[p:p + size]) for p in range(len(words) - size + 1)]
        gone = set()
        for p, run in enumerate(runs):
            if first.setdefault(run, i) < i:
                gone.update(range(p, p + size))
        kept = b" ".join(word for p, word in enumerate(words) if p not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = queries.texts_without_repeats(spark, write(table(spark, texts), tmp_path, "documents"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_clean_text_is_left_as_it_is(spark, texts):
    got = repeats.remove_repeats(table(spark, texts), window=50).where("repeats.n_removed = 0")
    assert all(r.text == r.repeats.text for r in got.collect())


def test_near_duplicates_against_all_pairs(spark, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: r.fingerprint % 2**64 for i, r in rows.items()}
    low = dict.fromkeys(rows)
    for i in sorted(rows):
        if low[i] is None:
            reached = [i]
            for a in reached:
                low[a] = i
                reached += [b for b in rows if b not in reached and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in rows.items()} == low
    assert prints[texts.index(None)] == prints[texts.index("")] == 0


@pytest.mark.parametrize(("distance", "crowded"), [(4, 5), (3, 5), (4, 10_000), (3, 10_000)])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for center in sorted(prints)[:4]:  # groups whose members all differ
        prints |= {center ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 7))) for _ in range(40)}
    prints = sorted(value - 2**64 if value >= 2**63 else value for value in prints)
    want = {}
    for low in prints:
        reached = [] if low in want else [low]
        for a in reached:
            want[a] = low
            reached += [b for b in prints if b not in reached and ((a ^ b) % 2**64).bit_count() <= distance]
    tables = WorkTables(spark, "links")
    made = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.close_links(made, distance, tables, crowded)
    roots = {r.a: r.b for r in connected_components(links, tables).collect()}
    assert {p: roots.get(p, p) for p in prints} == want


def test_packing_covers_every_token(spark, texts, tmp_path):
    got = queries.packed_sequences(spark, write(table(spark, texts), tmp_path, "documents")).collect()
    plain = Tokenizer.from_str(tokens.tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 2048 for r in own[1:])
        assert sum(r.length for r in own) == len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    for number in {r.sequence_id for r in got}:
        own = sorted((r.offset, r.length) for r in got if r.sequence_id == number)
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 2048


def test_plan_is_best_fit_decreasing():
    draw = random.Random(5)
    for _ in range(50):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 80))]
        rooms, bins = [], 0
        for length in sorted(lengths, reverse=True):
            fit = min((room for room in rooms if room >= length), default=None)
            if fit is None:
                bins, fit = bins + 1, 30
            else:
                rooms.remove(fit)
            rooms.append(fit - length)
        assert packing.plan_bins({n: lengths.count(n) for n in set(lengths)}, 30)[1] == bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    draw, content = random.Random(1), tokens.tokenizer_file(name)
    letters = "ab é'stmdlrev  \n\t.,!?12½²\x1c\x85\xa0日本𝒳ǅ<|>ΣİÍ\0_"
    made = ["".join(draw.choices(letters, k=draw.randint(0, 50))) for _ in range(1500)] + ["a<|endoftext|> b", None, ""]
    plain = Tokenizer.from_str(content)
    words = name.startswith("word")
    encoder = lexicon.WordEncoder(content) if words else tokens.Encoder(content)
    ids, counts = encoder.encode(made)
    want = [plain.encode(text or "", add_special_tokens=False).ids for text in made]
    assert counts.tolist() == [len(own) for own in want] and ids.tolist() == [i for own in want for i in own]
    if words:
        assert encoder.decoded(made) == [plain.decode(own, skip_special_tokens=False) for own in want]


def test_characters_newer_than_python_and_words_of_the_lexicon(spark):
    draw, content = random.Random(4), tokens.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_str(content)
    made = [f"{chr(code)}Tide {chr(code)}" for code in (0x1C89, 0xA7CB, 0xA7DA, 0x10D4A, 0x0378, 0x10FFFF)]
    made += [" ".join(draw.choices(["Tide", "tide's", "MOON", "é", "12", "naïve,", "unheardofword"], k=20)) for _ in range(30)]
    docs = table(spark, [*made, None, ""])
    words = lexicon.frequent_lexicon(docs.select("text"), content, size=5)
    assert len(words[0]) > 8  # the most frequent words are looked up, the others merged
    got = docs.select("doc_id", lexicon.encode_decode(F.col("text"), content, words).alias("c")).orderBy("doc_id").collect()
    for row, text in zip(got, [*made, "", ""]):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.c.ids, np.uint32).tolist() == ids
        assert row.c.decoded == plain.decode(ids, skip_special_tokens=False)


def test_automaton_numbers_words_in_order():
    words = sorted({"".join(random.Random(i).choices("abc", k=1 + i % 6)).encode() for i in range(300)})
    found = lexicon.Lexicon(*lexicon.pack_arrays(lexicon.build_automaton(words)))
    assert found.numbers(words).tolist() == list(range(len(words)))
    assert found.numbers([b"", b"abd", b"cccccccc"]).tolist() == [-1, -1, -1]


def test_vector_searches(spark):
    draw = np.random.default_rng(0)
    base = draw.integers(-3, 4, (300, 16)).astype(float)
    base[50:120] = base[7]  # many equal vectors, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16)]
    every = spark.createDataFrame(rows, "id long, vector array<double>")
    asked = every.where("id % 20 = 0")
    for search in (exact_search.top_products, hash_forest.nearest):
        got = search(asked, every, 20).collect()
        for i in range(0, 300, 20):
            scores = base @ base[i]
            want = sorted((-scores[j], j) for j in range(300) if j != i)[:20]
            own = sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == i)
            assert [tuple(r[1:]) for r in own] == want
        assert {r.query_id for r in got} == set(range(0, 300, 20))
        assert search(asked.limit(0), every.limit(0), 20).count() == 0


def test_search_over_many_tiles(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 10), ("QUERY_ROWS", 7), ("MERGE_WIDTH", 2)):
        monkeypatch.setattr(vectors, name, size)
    base = np.random.default_rng(6).integers(-3, 4, (300, 8))
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(base)]
    every = spark.createDataFrame(rows, "id long, vector array<double>")
    for search in (exact_search.top_products, hash_forest.nearest):
        found = search(every.where("id % 20 = 0"), every, 5)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan and "Broadcast" not in plan  # no vectors pass through the driver
        want = {(i, rank, j, -score) for i in range(0, 300, 20) for rank, (score, j) in enumerate(
            sorted((-int(base[i] @ base[j]), j) for j in range(300) if j != i)[:5], 1)}
        got = found.collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_forest_recall(spark):
    vectors = np.random.default_rng(4).standard_normal((8192, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    every = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = hash_forest.nearest(every.where("id < 40"), every, 20).collect()
    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, -9)
    best = [set(row) for row in np.argsort(-scores, axis=1)[:, :20].tolist()]
    assert sum(r.vec_id in best[r.query_id] for r in got) / 800 >= 0.9


def test_forest_recall_with_vectors_of_any_length(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((8192, 64)) * draw.lognormal(0, 0.5, (8192, 1))
    every = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = hash_forest.nearest(every.where("id < 40"), every, 20).collect()
    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = [set(row) for row in np.argsort(-scores, axis=1)[:, :20].tolist()]
    assert sum(r.vec_id in best[r.query_id] for r in got) / 800 >= 0.9


def test_language_on_held_out_texts(spark):
    draw = random.Random(2)
    kinds = {"aa": "banana saga tall hat", "bb": "über öl grün schön", "cc": "пять слов или шесть"}
    langs = {i: [*kinds][i % 3] for i in range(150)}
    made = [" ".join(draw.choices(kinds[langs[i]].split(), k=12)) for i in range(150)]
    labelled = [F.col("text"), F.col("lang").alias("label"), F.col("doc_id").alias("key")]
    model = language.train(table(spark, made[:120], langs).select(*labelled))
    asked = table(spark, [*made[120:], None, "", "12 34 !"])
    got = asked.select("doc_id", language.predict(F.col("text"), model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.language for r in got] == [*(langs[i] for i in range(120, 150)), "und", "und", "und"]
    assert all(0 <= r.p.score <= 1 for r in got)
    none = language.train(table(spark, ["a"]).select(*labelled))
    assert asked.limit(1).select(language.predict(F.col("text"), none).alias("p")).first().p.language == "und"


def test_secrets_and_redaction(spark):
    # All credentials here are made up for the test.
    made = ['ä token = "abcdefgh1" x', "password: short", "AKIA" + "Z9" * 8, "0123456789abcdef" * 2 + " end", None, ""]
    found = secret_scan.find_secrets(table(spark, made))
    got = found.select("doc_id", secret_scan.span_text(F.col("secrets.known")).alias("spans"),
                       secret_scan.redact(F.col("text"), F.col("secrets.known"), "*").alias("clean"))
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == [
        ("assign:2:20", 'ä *" x'), ("", "password: short"), ("access:0:20", "*"), ("hex:0:32", "* end"), ("", None),
        ("", "")]


def test_copies_of_a_string_do_not_move_the_limits(spark):
    # All strings here are made up for the test; they stand for keys and for prose without spaces.
    draw, letters = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["7" + "".join(draw.choices(letters + "0123456789+/", k=39)) for _ in range(40)]
    prose = ["".join(draw.choices(letters, k=70)) for _ in range(20)]
    made = [*keys, "".join(draw.choices(letters, k=40)), *prose, "7" + "".join(draw.choices(letters + "0123456789", k=69))]
    once = secret_scan.score_limits(table(spark, made), 0.05)
    copied = secret_scan.score_limits(table(spark, [*made, *[made[40]] * 500, *[made[-1]] * 500]), 0.05)
    assert once and copied == once


def test_licenses(spark):
    made = ["Released under the MIT  License.", "x " * 30 + license_scan.TEMPLATES[3][1] + " y", "no license", None,
            "mit license, Apache-License; general public license mit license", "Licensed under CC BY 4.0. " * 30]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, made)).collect()}
    assert [got[i].labels for i in range(6)] == [["mit"], ["bsd"], [], [], ["apache", "gpl", "mit"], ["cc-by"]]
    assert len(got[5].notices) == 30
    assert (got[4].n_named, got[4].first_word, got[4].last_word, got[3].n_words) == (4, 0, 7, 0)


def test_licence_names_against_plain_version(spark):
    draw, phrases = random.Random(9), {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    parts = ["MIT", "license", "Apache", "general", "public", "licenseé", "2", "mit"]
    made = ["".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randint(0, 60)))
            for _ in range(200)]
    want = {}
    for i, text in enumerate(made):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        want[i] = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                   sorted({label for _, label in places}))
    got = license_scan.scan_licenses(table(spark, made), phrases=phrases).collect()
    assert {r.doc_id: (r.n_words, r.n_named, r.first_word, r.last_word, r.named) for r in got} == want


def test_distrust_spreads_against_links(spark):
    def link(host):
        return f'<a href="https://{host}/x">x</a>'

    pages = spark.createDataFrame([
        (1, "http://bad.test/spam/1", link("bad.test")), (2, "http://near.test/a", link("bad.test")),
        (3, "http://good.test/ok/", link("fine.test") + link("bad.test")), (4, "http://FINE.test/a?q#f", None),
        (5, None, None), (6, "nothing", "")], "page_id long, url string, html string")
    got = host_trust.judge_pages(pages, [("bad.test", "/spam/", "block"), ("test", "/ok/", "allow")])
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        1: ("bad.test", "/spam/1", "bad.test/spam/", "block"), 2: ("near.test", "/a", None, "block"),
        3: ("good.test", "/ok/", "test/ok/", "allow"), 4: ("fine.test", "/a", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_distrust_follows_a_chain_in_a_large_table(spark):
    chain = [(i, f"http://h{i}.test/", f'<a href="http://h{i - 1}.test/">x</a>') for i in range(1, 4)]
    others = [(i, "http://alone.test/spam/", None) for i in range(100, 1100)]
    pages = spark.createDataFrame([(0, "http://h0.test/spam/", None), *chain, *others],
                                  "page_id long, url string, html string")
    got = host_trust.judge_pages(pages, [("test", "/spam/", "block")])
    assert {r.verdict for r in got.collect()} == {"block"}


def test_pipeline(spark, texts, tmp_path):
    langs = {i: "aa" for i in range(len(texts))}
    got = corpus_pipeline.run(spark, write(table(spark, texts, langs), tmp_path, "documents"))
    kept = {r.doc_id for r in got.collect()}
    assert {texts.index(None), texts.index("")}.isdisjoint(kept) and texts.index("The Tea") in kept


def test_unlabelled_documents_stay(spark):
    got = corpus_pipeline.identify_language(spark, table(spark, ["The Tea", "é", "12 !", "", None]), "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(0, "und"), (1, "und")]


def test_near_copies_among_rows_without_or_with_repeated_ids(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join(draw.choices(WORDS, k=60)) for _ in range(4))
    rows = [(None, a), (None, b), (1, b), (1, b), (2, c), (2, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(0, a), (1, b), (2, c), (2, d)])


def test_empty_documents(spark, tmp_path):
    folder = write(table(spark, []), tmp_path, "documents")
    for query in (queries.document_languages, queries.near_duplicate_groups, queries.texts_without_repeats,
                  queries.document_secrets, queries.packed_sequences, queries.encoded_documents,
                  queries.document_licenses):
        assert query(spark, folder).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    notice = "Licensed under CC BY 4.0"
    docs = spark.createDataFrame([(None, notice), (None, "a b"), (1, notice), (2, "a b"), (2, "a b")],
                                 "doc_id long, text string")
    found = license_scan.scan_licenses(docs).select("doc_id", "labels").collect()
    assert sorted((r.doc_id or 0, r.labels) for r in found) == [
        (0, []), (0, ["cc-by"]), (1, ["cc-by"]), (2, []), (2, [])]
    packed = packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 1, 2, 2]
    places = sorted((r.offset, r.length) for r in packed)
    assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(5)]
    assert all(len(r.ids) == 4 * r.length for r in packed)
    vectors = spark.createDataFrame([(None, [9.0]), (1, [2.0]), (2, [3.0])], "id long, vector array<double>")
    for search in (exact_search.top_products, hash_forest.nearest):
        assert {(r.query_id, r.vec_id, r.score) for r in search(vectors, vectors).collect()} == {(1, 2, 6), (2, 1, 6)}


def test_a_random_key_is_found_and_prose_is_not(spark):
    # All keys and words here are made up for the test.
    draw, symbols = random.Random(3), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["9" + "".join(draw.choices(symbols, k=39)) for _ in range(40)]
    prose = ["-".join(draw.choices(["state", "of", "the", "art", "well", "known", "2024"], k=9)) for _ in range(40)]
    made = [f"ä key {key} and {words} end" for key, words in zip(keys, prose)] + [f"token={keys[0]} {keys[1]}"]
    found = secret_scan.find_secrets(table(spark, made))
    got = [row[0] for row in found.orderBy("doc_id").select(secret_scan.span_text(F.col("secrets.all"))).collect()]
    right = sum(spans == "random:6:46" for spans in got[:-1])
    assert right >= 32 and all(spans in ("random:6:46", "") for spans in got[:-1])
    assert got[-1].split(",")[0] == "assign:0:46"  # the key within a known span isn't found twice
    assert got[-1] in ("assign:0:46", "assign:0:46,random:47:87")


def test_secrets_against_plain_version(spark):
    # Made-up texts full of near misses of the known formats.
    draw, want = random.Random(11), {}
    parts = ["token", "PassWord", "api_key", '"', "'", " ", ":", "=", "abc12345", "AKIA", "Z9" * 6, "0123456789abcdef" * 2,
             "\n", "ä", "secret=", "-.-"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)]
    for i, text in enumerate(made):
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(secret_scan.KNOWN)
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        clean, at = "", 0
        for start, _, end, _ in sorted(spans):
            clean += text[at:start] + "*" if start >= at else ""
            at = max(at, end)
        want[i] = (",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)), clean + text[at:])
    found = secret_scan.find_secrets(table(spark, made))
    got = found.select("doc_id", secret_scan.span_text(F.col("secrets.known")),
                       secret_scan.redact(F.col("text"), F.col("secrets.known"), "*"))
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == want


def test_time_for_secrets_grows_with_the_text(spark):
    # Made-up lists of checksums, as manifests have them.
    def seconds(lines):
        text = "".join(f"{hashlib.md5(str(i).encode()).hexdigest()}  file{i}\n" for i in range(lines))
        docs = table(spark, [text]).cache()
        docs.count()
        begin = time.perf_counter()
        found = secret_scan.find_secrets(docs)
        found.select(secret_scan.redact(F.col("text"), F.col("secrets.all"))).collect()
        return time.perf_counter() - begin

    seconds(100)
    short, long = seconds(4_000), seconds(8_000)
    assert long < max(2.5 * short, 5)


def test_stages_keep_columns_with_clashing_names(spark):
    # The credential is made up for the test.
    names = ["found", "_found", "row", "_row", "place", "repeats", "secrets", "Secrets_", "hits", "id", "text_key", "gone"]
    passage = " ".join(WORDS[:80])
    made = [(None, None), (None, "token = abcdefgh1"), (1, passage), (2, f"{passage} more words {' '.join(WORDS[90:300])}"),
            (2, f"again {passage} {' '.join(WORDS[200:])}"), (3, "")]
    rows = [(i, text, "aa", "s", len(text or ""), *[f"{n} {name}" for name in names]) for n, (i, text) in enumerate(made)]
    docs = spark.createDataFrame(rows, f"{DOCS}, {', '.join(f'{name} string' for name in names)}")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        left[name] = {int(row[5].split()[0]): row for row in got.collect()}
        assert all(list(row[5:]) == [f"{n} {name}" for name in names] for n, row in left[name].items())
    assert set(left["language"]) == {1, 2, 3, 4} and set(left["near-duplicates"]) == {1, 2, 3, 4, 5}
    assert set(left["repeated-passages"]) == set(left["secrets"]) == set(range(6))
    assert left["repeated-passages"][0].text is None and passage not in left["repeated-passages"][4].text
    assert left["secrets"][1].text == "[removed]" and left["secrets"][0].text is None
