"""Periodic runs against a comparison of all lags.  Texts are made up for the tests."""

import random

from playmetrics.llm import periodic_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def text_with_runs(pick):
    words = []
    for _ in range(pick.randrange(8)):
        phrase = [f"w{pick.randrange(pick.choice([2, 4, 90]))}" for _ in range(pick.randrange(1, 9))]
        words += phrase * pick.choice([1, 1, 3, 4, 7]) + phrase[:pick.randrange(4)]
    return words


def test_runs_match_a_comparison_of_all_lags(spark):
    pick = random.Random(6)
    texts = [text_with_runs(pick) for _ in range(1500)]
    rows = [(i, pick.choice([" ", "\t\n "]).join(w), "x") for i, w in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    hits = 0
    for r in periodic_runs.periodic_runs(docs).collect():
        words, runs = texts[r.doc_id], all_runs(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        hits += len(runs)
    assert hits > 500


def test_odd_texts(spark):
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "x y " * 6, "é é " * 100_000, "a b " * 100_000 + "c"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "b " * 9), (5, texts[5])], "doc_id long, text string")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[3] == ([], "a a a a a") and found[4] == ([(0, 6, 1)], "a")
    assert found[5] == ([(0, 6, 1)], "x y") and found[6] == ([(0, 100_000, 1)], "é é")
    assert found[7] == ([(0, 200_000, 2)], "a b c") and found[None] == ([(0, 9, 1)], "b")
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
