"""Packing against the tokenizer library and the best packing that a search finds.  Texts are made up for the tests."""

import os
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from playmetrics.llm import packing

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """Number of sequences of the best packing, by trying all."""
    @lru_cache(None)
    def best(left, room):
        if not left:
            return 0
        tries = [best(left[:i] + left[i + 1:], room - x) for i, x in enumerate(left) if x <= room and x not in left[:i]]
        return min(tries) if tries else 1 + best(left, capacity)
    return 1 + best(tuple(sorted(lengths)), capacity) if lengths else 0


def test_plans_are_close_to_the_best():
    pick = random.Random(3)
    extra = 0
    for _ in range(150):
        lengths = [pick.randrange(1, 21) for _ in range(pick.randrange(9))]
        plan = packing.plan_sequences(Counter(lengths), 20)
        assert Counter(x for held, n in plan for x in held * n) == Counter(lengths)
        assert all(sum(held) <= 20 and n > 0 for held, n in plan)
        extra += sum(n for _, n in plan) - fewest(lengths, 20)
    assert 0 <= extra <= 2


def test_exact_fillings():
    stock = packing.Stock({10: 1, 4: 2, 3: 1, 2: 1}, 20)
    assert stock.filling(10, 3) == (10,)
    assert stock.filling(8, 3) == (4, 4) and stock.filling(8, 1) is None
    assert stock.filling(9, 3) == (4, 3, 2) and stock.filling(9, 2) is None
    assert stock.filling(12, 3) == (10, 2) and stock.filling(20, 3) is None


def test_documents_fill_sequences(spark):
    texts = [None, "", "one", "one", "many words " * 900, "<|endoftext|>x", " " * 1_500_000 + "x",
             *(f"text {'of words ' * n}" for n in range(40))]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7), (1, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    cut = packing.cut_documents(docs, BYTES, end_id=2, capacity=64)
    packed = packing.pack(cut.withColumn("tag", F.lit("x")), capacity=64).collect()
    library = tokenizers.Tokenizer.from_file(BYTES)
    whole = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t, _ in rows)
    pieces = {}
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.tag == "x"
        assert r.length == 64 or r.piece == 0
        pieces.setdefault((r.doc_id, r.piece, r.start), []).append(ids)
    for (doc, ids), n in whole.items():
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            assert pieces.pop((doc, i, a)) == [list(ids[a:b])] * n
    assert not pieces
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (s, offset, length), after in zip(places, places[1:]):
        assert after[:2] in [(s, offset + length), (s + 1, 0)]
    assert places[-1][0] + 1 <= -(-sum(r.length for r in packed) // 64) + 1
    assert places[0][:2] == (0, 0) and max(a + n for _, a, n in places) <= 64


def test_empty_tables_and_lengths_out_of_range(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_documents(docs, BYTES, end_id=2)).count() == 0
    for length in (0, 9):
        with pytest.raises(Exception, match="1 to 8 tokens"):
            packing.pack(spark.createDataFrame([(length,)], "length long"), capacity=8)
