"""Shared lines against a plain version; all texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm import queries
from tidemark.llm.repeated_lines import LineRuns, drop_shared_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_version(rows):
    """What is left of each (id, text), and how many lines it had and lost."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    left = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or len(key(line)) < 20 or len(holders[key(line)]) < 3
                or i == max(holders[key(line)])]
        left.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return left


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    lines = [draw.choice(["", "Ä", "x"]) * draw.randint(0, 4) + f"this line has the number {n}"[:draw.randint(15, 30)]
             for n in range(40)]
    lines += ["ä" * 19, "ä" * 20, "日本語" * 6, "日本語" * 7, "", " "]
    made = ["\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str, str.upper])(draw.choice(lines)) + draw.choice(["", "\r"])
                      for _ in range(draw.randint(0, 12))) for _ in range(150)]
    return [*made, made[1], made[1], None, "", "\n", "\n\n", "\n".join(lines) * 300, "y" * 300_000]


def test_query_against_plain_version(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = queries.texts_without_shared_lines(spark, str(tmp_path)).collect()
    assert {tuple(row) for row in got} == {
        (i, n, dropped, hashlib.sha256((text or "").encode()).hexdigest())
        for i, text, n, dropped in plain_version(list(enumerate(texts)))}


def test_repeated_and_missing_ids_and_clashing_names(spark, texts):
    ids = [None if i % 11 == 0 else i // 2 for i in range(len(texts))]
    rows = list(zip(ids, texts, range(len(texts))))
    docs = spark.createDataFrame(rows, "id long, text string, hash int").withColumnRenamed("hash", "gone")
    got = drop_shared_lines(docs, "id").collect()
    want = plain_version([row[:2] for row in rows])
    assert {row.gone: tuple(row.lines) for row in got} == {n: row[1:] for n, row in enumerate(want)}
    assert drop_shared_lines(docs.limit(0), "id").count() == 0


def test_runs_are_compacted_and_leave_out_what_is_known(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), fewest_docs=3, fanout=2)
    for batch in range(5):  # line 0 is in every document, the others in one each
        ids = range(10 * (5 - batch), 10 * (5 - batch) + 4)
        runs.add(spark.createDataFrame([(line, i) for i in ids for line in (0, i)], "hash long, id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert spark.table(runs.levels[0][0]).where("hash = 0").count() == 0  # settled by earlier, larger ids
    assert [tuple(row) for row in runs.shared().collect()] == [(0, 53)]
    runs.close()
