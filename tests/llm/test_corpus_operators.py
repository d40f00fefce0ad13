"""The corpus operators against brute force, the tokenizer libraries, round trips and held-out labels.

All texts are made up for the tests.
"""

import gzip
import hashlib
import io
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from playmetrics.llm import (bpe, decontamination, exact_dedup, language_model, line_dedup, near_dedup,
                             quality, token_counts, toxicity, warc)

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = [None, "", " ", "  \n x  ", "a  b ", " a", "word", "Word\tword\nword", "日本語 テスト½ ²", "a\x00b ▁c",
       "<|endoftext|>x <s>", "it's WE'LL\r\n\r\n y\x1cz\x85", "x" * 20_000, "many words " * 3_000]


def documents(spark, texts):
    """Rows with a repeated row, a NULL id and columns named like results."""
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, n_tokens int")


def words_of(seed, n, kinds=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(kinds)}" for _ in range(n)]


def test_exact_duplicates(spark):
    texts = [*ODD, "a b c", "abc", "a  bc", "ab c "]
    rows = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    by_id = {r.doc_id: r for r in rows}
    groups = {}
    for i, t in [*enumerate(texts), (len(texts) - 1, texts[-1])]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            r = by_id[i]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), i == keep)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_trie_gives_the_same_owners_when_it_spills():
    pick = random.Random(1)
    texts = [bytes(pick.choices(b"ab", k=pick.randrange(12))) for _ in range(3000)]
    small, large = exact_dedup.PatriciaTrie(20_000), exact_dedup.PatriciaTrie(1 << 40)
    for i, t in enumerate(texts):
        for trie in (small, large):
            trie.add(t, ((i % 7, False, i), t, 1))
    assert small.spilled
    found = dict(small.items())
    assert found == dict(large.items())
    assert {t: n for t, (_, _, n) in found.items()} == Counter(texts)


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(2)
    texts = [*ODD, "one two three", "ONE  two three", "one two four"]
    for g in range(12):
        base = words_of(g, 60 + 25 * g, 5000)
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(len(base) // 18)):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_token_counts_match_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in token_counts.count_tokens(documents(spark, ODD), PIECES, frequent=3, cached=5).collect():
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))


def test_frequent_pre_tokens_may_hold_any_character(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    text = "a\0b incomprehensibilities x"
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string").coalesce(1)
    assert {r.n_tokens for r in token_counts.count_tokens(docs, PIECES).collect()} == {len(model.encode(text))}


def test_encoding_matches_the_library_and_decodes_to_the_text(spark):
    library = tokenizers.Tokenizer.from_file(BYTES)
    encoded = bpe.encode(documents(spark, ODD), BYTES, frequent=5, cached=4)
    rows = bpe.decode(encoded.withColumn("ids", F.col("token_ids")), BYTES, keep=["doc_id", "ids"]).collect()
    for r in rows:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_lexicon_holds_exactly_its_words():
    words = {w.encode(): [len(w), i] for i, w in enumerate(["", "a", "ab", "tested", "rested", "resting", "é"])}
    lexicon = bpe.Lexicon(bpe.Lexicon.compile(words))
    assert {w: list(memoryview(lexicon[w]).cast("i")) for w in words} == words
    assert all(lexicon[w] is None for w in (b"t", b"teste", b"testing", b"abc", b"\xc3"))


def labelled(spark, make, n=400):
    docs = spark.createDataFrame([(i, make(i, i % 4 == 0)) for i in range(n)] + [(n, None), (n + 1, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 != 0)) for i in range(n)] + [(None, 1, 1), (n, None, None)],
                                   "doc_id long, toxic int, quality int")
    return docs, labels


@pytest.mark.parametrize("classify,make,label", [
    (toxicity.toxicity, lambda i, bad: " ".join(words_of(i, 60, 900) + ["blorptastic", "zurgle"] * bad), 1),
    (quality.quality, lambda i, bad: " | ".join(words_of(i, 60)) if bad else " ".join(words_of(i, 60)) + ".", 0)])
def test_classifiers_on_held_out_rows(spark, classify, make, label):
    docs, labels = labelled(spark, make)
    rows = classify(docs, labels, training=F.col("id") % 5 != 0).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 400]
    assert sum(r.predicted == (label if r.doc_id % 4 == 0 else 1 - label) for r in held) >= 0.95 * len(held)
    assert classify(docs, labels.limit(0), training=F.lit(True)).count() == 402


def test_benchmark_matches(spark):
    item = words_of(5, 30)
    docs = documents(spark, [*ODD, " ".join(words_of(6, 50) + item[3:20] + words_of(7, 5)),
                             ", ".join(item[:9]).upper(), "Short, item!", " ".join(item)])
    bench = spark.createDataFrame([("b", " ".join(item)), ("a", "short item"), ("c", None), ("d", "…"), (None, "word"),
                                   ("b", " ".join(item))], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(docs, bench).collect()}
    n = len(ODD)
    assert (found[n].n_words, found[n].hits, found[n].items, found[n].longest_match) == (72, [(50, 67)], ["b"], 17)
    assert found[n + 1].hits == [] and found[n + 2].items == ["a"]
    assert found[n + 3].hits == [(0, 30)] and found[n + 3].longest_match == 30
    assert found[0].n_words == found[1].n_words == 0
    assert decontamination.benchmark_matches(docs, bench.limit(0)).filter("size(hits) > 0").count() == 0


def test_archives_give_back_every_page(spark):
    pages = ["", None, "short", "long " * 100, "long " * 100, "é\r\n\r\nWARC/1.1\r\n" * 50, "z" * 5000]
    table = spark.createDataFrame([(i, f"http://a.example/ü?{i}\r\n", p) for i, p in enumerate(pages)],
                                  "page_id long, url string, html string")
    archives = warc.write_archives(table, chunk=256)
    chunks = warc.read_archives(archives, chunk=100).collect()
    for i, page in enumerate(pages):
        page = (page or "").encode()
        mine = sorted((c for c in chunks if c.record_id == str(i)), key=lambda c: c.chunk)
        last = mine[-1]
        assert [c.last for c in mine] == [False] * (len(mine) - 1) + [True]
        assert (last.bytes_so_far, last.digest_so_far) == (len(page), hashlib.sha256(page).hexdigest())
        assert (last.record_type, last.refers_to) == (("revisit", "3") if i == 4 else ("response", None))
        if i != 4:
            assert b"".join(c.content for c in mine) == page and max(len(c.content) for c in mine) <= 100


def test_a_cut_archive_is_refused():
    out = io.BytesIO()
    warc.write_record(out, "1", None, memoryview(b"payload"), "0", None, False, "2026-01-01T00:00:00Z", 100)
    cut = gzip.decompress(out.getvalue())[:-8]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BufferedReader(io.BytesIO(cut))))


def test_lattice_sums_over_all_segmentations():
    weights = language_model.normalised({"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5, "<0xC3>": 1, "<0xA9>": 1})
    p = {k: math.exp(v) for k, v in weights.items()}
    ways = p["▁"] * p["a"] * p["b"] + p["▁a"] * p["b"] + p["▁"] * p["ab"]
    lattice = language_model.Lattice(weights)
    assert math.isclose(math.exp(lattice.log_probabilities(["ab"])[0]), ways)
    assert math.isclose(math.exp(lattice.log_probabilities(["é"])[0]), p["▁"] * p["<0xC3>"] * p["<0xA9>"])


def test_lattice_agrees_with_cutting_each_word_in_every_way():
    rng = random.Random(5)
    parts = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)} - {"c"}
    pieces = {"▁", "▁a", "▁ab", *parts, *(f"<0x{b:02X}>" for b in (0, 0x63, 0xC3, 0xA9))}
    weights = language_model.normalised({p: rng.randint(1, 9) for p in sorted(pieces)})
    found = ["", "\0", "c", "é", *("".join(rng.choices("abcé\0", [5, 5, 3, 1, 1], k=n % 9)) for n in range(200))]

    def cuts(text):  # every way to cut it, as lists of pieces
        if not text:
            return [[]]
        heads = [text[:i] for i in range(1, len(text) + 1) if text[:i] in weights]
        ways = [[h, *rest] for h in heads for rest in cuts(text[len(h):])]
        if text[0] not in weights:
            ways += [[*(f"<0x{b:02X}>" for b in text[0].encode()), *rest] for rest in cuts(text[1:])]
        return ways

    lattice, expected = language_model.Lattice(weights), Counter()
    for word, score in zip(found, lattice.log_probabilities(found), strict=True):
        chances = [(math.exp(sum(weights[p] for p in way)), way) for way in cuts("▁" + word)]
        total = sum(c for c, _ in chances)
        assert math.isclose(score, math.log(total), rel_tol=1e-9)
        for chance, way in chances:
            for piece in way:
                expected[piece] += chance / total
    used = lattice.expected(found)
    assert used.keys() == expected.keys()
    assert all(math.isclose(used[p], expected[p], rel_tol=1e-9) for p in used)


def test_pieces_are_counted_in_words_of_any_length():
    weights = language_model.normalised({"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5, "<0xC3>": 1, "<0xA9>": 1})
    p = {k: math.exp(v) for k, v in weights.items()}
    lattice = language_model.Lattice(weights)
    short, long = lattice.expected(["ab"]), lattice.expected(["abé" * 5000])
    ways = p["▁"] * p["a"] * p["b"] + p["▁a"] * p["b"] + p["▁"] * p["ab"]
    assert math.isclose(short["ab"], p["▁"] * p["ab"] / ways)
    assert math.isclose(short["b"], 1 - short["ab"])
    assert math.isclose(long["b"] + long["ab"], 5000, rel_tol=1e-6)
    assert math.isclose(long["<0xA9>"], 5000, rel_tol=1e-6)


def test_text_likelihood(spark):
    texts = [*ODD, *(" ".join(words_of(i, 80)) for i in range(60))]
    docs = documents(spark, texts)
    rows = language_model.text_likelihood(docs, PIECES, training=F.col("id") % 3 != 0, frequent=20).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})), None]
              for t in texts]
    counts = Counter(w for i, t in [*enumerate(tokens), (len(tokens) - 1, tokens[-1])] if i % 3 for w in t)
    n = sum(counts.values())
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            t = tokens[r.doc_id]
            base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in t)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), n)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\nshared by all\n\nshared by {i % 2}", f"site{i}") for i in range(12)]
    rows += [rows[0], (None, None, None), (99, "shared by all ", None), (100, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("removed", F.lit(1))
    found = line_dedup.remove_boilerplate_lines(docs, min_sites=7).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None and r.doc_id < 12:
            assert (r.text, r.n_lines, r.n_removed) == (f"own {r.doc_id}\n\nshared by {r.doc_id % 2}", 4, 1)
    assert {(r.text, r.n_removed) for r in found if r.doc_id in (None, 99, 100)} == {(None, 0), ("", 1), ("", 0)}


def test_copied_texts_keep_their_lines(spark):
    story = [(f"s{i}", "once\nupon a time" + " \n" * (i % 2)) for i in range(12)]
    story += [("s0", f"once\nversion {i}") for i in range(12)]
    mirrored = [(site, f"menu\npage {i}") for i in range(12) for site in ("a", "b")]
    footers = [(f"s{(i + j) % 12}", f"about {i}\nfooter") for i in range(12) for j in range(3)]
    rows = [(i, *r) for i, r in enumerate(story + mirrored + footers)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_boilerplate_lines(docs).collect()}
    for i, _, text in rows:
        assert found[i] == ((text.split("\n")[0], 1) if text.endswith("footer") else (text, 0))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert near_dedup.near_duplicates(docs).count() == 0
    assert token_counts.count_tokens(docs, PIECES).count() == 0
    assert bpe.encode(docs, BYTES).count() == 0
    assert decontamination.benchmark_matches(docs, bench).count() == 0
    assert language_model.text_likelihood(docs, PIECES, training=F.lit(True)).count() == 0
    assert line_dedup.remove_boilerplate_lines(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0


def test_latin_texts_are_split_as_all_others():
    latin = [c for c in map(chr, range(0x2100)) if not bpe.NOT_LATIN.match(c)]
    assert len(latin) > 0x250
    for c in latin:
        for text in (f"a{c}b", f"1{c}2", f" {c}  x {c}", f".{c}.{c}{c}", f"'s{c}'ll"):
            assert bpe.split_words(text) == bpe.WORDS.findall(text), hex(ord(c))
