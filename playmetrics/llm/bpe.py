"""Byte-level BPE encoding and decoding of whole texts.

The corpus's frequent words, with the token ids they are encoded as, are
compiled into a lexicon: a minimal acyclic automaton in which words share their
beginnings and their endings.  Every edge carries the number of words that come
before it, so that a walk ends with the word's number and thus its ids.  The
lexicon is a few flat arrays, which each worker maps into memory.  Words outside
it are merged exactly by the tokenizer's own BPE model.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmetrics.llm.common import id_and_text, in_batches, rows_of

# How byte-level BPE splits a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same for texts in Latin script, with classes written out, which is much faster.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
NOT_LATIN = re.compile("[^\0-\u024f\u2010-\u2027\u2030-\u205e€]")


def split_words(text: str) -> list[str]:
    return (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE tokenizer read from its JSON definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.model = Tokenizer.from_str(definition).model
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") \
            if self.special else None
        byte = {letter: b for b, letter in self.letters.items()}
        vocabulary = spec["model"]["vocab"]
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, by exact merging."""
        return [t.id for t in self.model.tokenize(
            word.encode().decode("latin-1").translate(self.letters))]

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """Parts of a text, with whether each is a special token."""
        if self.at_special is None or not any(s in text for s in self.special):
            yield text, False
        else:
            for i, part in enumerate(self.at_special.split(text)):
                if part:
                    yield part, i % 2 == 1


class Lexicon:
    """Words to token ids, as a minimal acyclic automaton held in flat arrays.

    ``first[s] .. first[s + 1]`` are the edges of state ``s``: ``label`` has their bytes, ``target``
    the states they lead to and ``before`` how many words of ``s`` come before theirs.  A word that
    ends in a state is its first.  ``ids[offset[n] : offset[n + 1]]`` are the ids of word ``n``.
    """

    ARRAYS = ("first", "final", "target", "before", "offset", "ids")

    def __init__(self, blob: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(blob)
            f.flush()
            self.map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = struct.unpack_from("<7q", self.map)
        at = 56
        for name, n in zip(self.ARRAYS, sizes[1:], strict=True):
            setattr(self, name, memoryview(self.map)[at:at + 4 * n].cast("i"))
            at += 4 * n
        self.label_at, self.root = at, sizes[0]

    def __getitem__(self, word: bytes) -> bytes | None:
        """The word's ids as packed 32-bit integers; None for other words."""
        state, number, base = self.root, 0, self.label_at
        first, find = self.first, self.map.find
        for i in range(len(word)):
            edge = find(word[i:i + 1], base + first[state], base + first[state + 1]) - base
            if edge < 0:
                return None
            number += self.before[edge]
            state = self.target[edge]
        if not self.final[state]:
            return None
        return self.ids[self.offset[number]:self.offset[number + 1]].tobytes()

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> bytes:
        """The lexicon's arrays for ``words``, as bytes for the constructor."""
        states: dict[tuple, int] = {}
        size: list[int] = []  # words that a state leads to

        def register(final: bool, edges: list[tuple[int, int]]) -> int:
            key = (final, *edges)
            if key not in states:
                states[key] = len(states)
                size.append(final + sum(size[t] for _, t in edges))
            return states[key]

        path: list[list] = [[False, []]]  # of the last word: state not yet registered after each byte
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                path[-1][1].append((last[len(path) - 1], register(final, edges)))

        ordered = sorted(words)
        for word in ordered:
            common = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b),
                          min(len(last), len(word)))
            close(common)
            path.extend([False, []] for _ in word[common:])
            path[-1][0] = True
            last = word
        close(0)
        root = register(*path[0])
        first, final, label, target, before = [0], [], bytearray(), [], []
        for ends, *edges in states:
            final.append(int(ends))
            n = int(ends)
            for byte, t in edges:
                label.append(byte)
                target.append(t)
                before.append(n)
                n += size[t]
            first.append(len(target))
        ids = [words[w] for w in ordered]
        offset = np.cumsum([0, *map(len, ids)])
        arrays = [np.asarray(a, np.int32) for a in
                  (first, final, target, before, offset, [i for x in ids for i in x])]
        return b"".join([struct.pack("<7q", root, *map(len, arrays)),
                         *(a.tobytes() for a in arrays), bytes(label)])


def frequent_words(texts: DataFrame, size: int, per_task: int = 20_000) -> list[str]:
    """About the ``size`` most frequent words of all texts; the list decides speed, never results.

    Each task counts all its words, forgetting the rarest when there are too many, and reports its
    ``per_task`` most frequent ones.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for (text,) in rows_of(batches, "text"):
            counts.update(split_words(text))
            if len(counts) > 20 * per_task:
                counts = Counter(dict(counts.most_common(5 * per_task)))
        top = ((w, n) for w, n in counts.most_common(per_task) if n > 1 and len(w) <= 64)
        yield from in_batches(top, schema, size=per_task)

    found = texts.mapInArrow(summarise, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


def encode(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
           frequent: int = 65_536, cached: int = 200_000) -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) of every row of ``docs``.

    Ids are those of the tokenizer without added special tokens; a special token's own text is
    read as that token, as the tokenizer does by default.  A NULL or empty text gives an empty
    array; repeated rows and NULL ids each give a row.  ``frequent`` bounds the lexicon and
    ``cached`` each worker's cache, in words.
    """
    sc = docs.sparkSession.sparkContext
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    bpe = ByteBpe(definition)
    lexicon = sc.broadcast(Lexicon.compile(
        {w.encode(): bpe.merge(w) for w in frequent_words(texts.select("text"), frequent)}))
    shared = sc.broadcast(definition)
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frequent_ids = ByteBpe(shared.value), Lexicon(lexicon.value)
        special = {s: struct.pack("<i", i) for s, i in tokenizer.special.items()}

        class Cache(dict):
            def __missing__(self, word: str) -> bytes:
                ids = frequent_ids[word.encode()]
                if ids is None:
                    ids = np.asarray(tokenizer.merge(word), np.int32).tobytes()
                if len(self) >= cached:
                    self.clear()
                if len(word) <= 64:
                    self[word] = ids
                return ids

        known = Cache()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                packed = [b"".join(
                    special[piece] if is_special
                    else b"".join(map(known.__getitem__, split_words(piece)))
                    for piece, is_special in tokenizer.pieces(text))
                    for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], names=["id", "token_ids"])

    return texts.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, *, keep: list[str], ids_col: str = "token_ids",
           text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``encoded``, and ``text_col``: the text that its token ids stand for.

    Special tokens stay in the text.  NULL ids give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(f.read()).token_bytes)
    kept = encoded.select(*keep, F.col(ids_col).alias("_ids"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = part.column("_ids")
                ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                texts = [b"".join(map(token, ids[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(texts, pa.string())],
                    names=[*keep, text_col])

    return kept.mapInArrow(run, f"{kinds}, `{text_col}` string")
