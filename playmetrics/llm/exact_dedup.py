"""Exact duplicates, decided by owners that hold whole texts in Patricia tries.

Texts are compared without ASCII white space.  Each task first merges the copies
it reads in a trie of its own, so a text with very many copies leaves a task
once.  What remains is dealt by length and content hash to owners, which insert
the full byte strings into compressed radix tries; a text's last node keeps the
copy that stays.  A trie that outgrows its memory writes its largest subtree to
disk and handles it afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text, in_batches, release_memory, rows_of

WHITE_SPACE = b" \t\n\v\f\r"
NODE_BYTES = 400  # what a node costs besides its text

#: Rank of the copy that stays (smallest first), the text's SHA-256, number of copies.
Owner = tuple[tuple, bytes, int]


def merged(a: Owner, b: Owner) -> Owner:
    return min(a[0], b[0]), a[1], a[2] + b[2]


def common_length(a: bytes, b: bytes, start: int) -> int:
    """How many leading bytes of ``a`` are found in ``b`` at ``start``."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low:start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner: Owner | None = None):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner = owner


class PatriciaTrie:
    """Byte strings and their owners; all strings share their first ``skip`` bytes.

    Beyond ``budget`` bytes the largest subtree below the root goes to a temporary file, and so do
    later strings that belong to it.
    """

    def __init__(self, budget: int, prefix: bytes = b""):
        self.budget, self.prefix = budget, prefix
        self.root = Node(b"")
        self.held: dict[int, int] = {}  # bytes by subtree
        self.total = 0
        self.spilled: dict[int, tuple] = {}

    def add(self, text: bytes, owner: Owner) -> None:
        at = len(self.prefix)
        top = text[at] if at < len(text) else -1
        if top in self.spilled:
            pickle.dump((text, owner), self.spilled[top])
            return
        grown = self._insert(text, at, owner)
        self.held[top] = self.held.get(top, 0) + grown
        self.total += grown
        if self.total > self.budget:
            self._spill()

    def _insert(self, text: bytes, at: int, owner: Owner) -> int:
        node = self.root
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], owner)
                return len(text) - at + NODE_BYTES
            if text.startswith(child.label, at):
                node = child
                at += len(child.label)
                continue
            n = common_length(child.label, text, at)
            fork = Node(child.label[:n])
            child.label = child.label[n:]
            fork.children[child.label[0]] = child
            node.children[text[at]] = fork
            node = fork
            at += n
        node.owner = merged(node.owner, owner) if node.owner else owner
        return NODE_BYTES

    def _spill(self) -> None:
        top = max((t for t in self.held if t >= 0), key=self.held.__getitem__, default=None)
        node = self.root.children.get(top) if top is not None else None
        if node is None or not node.children:  # a single string can't be divided
            return
        del self.root.children[top]
        self.total -= self.held.pop(top)
        self.spilled[top] = f = tempfile.TemporaryFile()
        for item in self._walk(node, self.prefix):
            pickle.dump(item, f)

    @staticmethod
    def _walk(node: Node, before: bytes) -> Iterator[tuple[bytes, Owner]]:
        stack = [(node, before)]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.owner:
                yield text, node.owner
            stack.extend((child, text) for child in node.children.values())

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        """Every distinct string with its owner.  The trie is empty afterwards."""
        yield from self._walk(self.root, self.prefix)
        self.root, self.held, self.total = Node(b""), {}, 0
        for f in self.spilled.values():
            with f:
                shared = None
                for text, _ in _unpickled(f):
                    shared = text if shared is None else shared[:common_length(shared, text, 0)]
                below = PatriciaTrie(self.budget, shared)
                for text, owner in _unpickled(f):
                    below.add(text, owner)
                yield from below.items()
        self.spilled = {}


def _unpickled(f) -> Iterator[tuple[bytes, Owner]]:
    f.seek(0)
    while True:
        try:
            yield pickle.load(f)
        except EOFError:
            return


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     memory: int = 96 << 20) -> DataFrame:
    """For every row of ``docs``, the row of its group of equal texts that stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex,
    of the text without white space).  The row whose original text has the most code points stays,
    of these the one with the smallest id; NULL ids come last.  NULL, empty and blank texts are
    equal to each other.  Rows that repeat an id count as copies, and each is marked kept if its id
    stays.  ``memory`` bounds a task's trie, in bytes.
    """
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    id_type = texts.limit(0).toArrow().schema.field("id").type
    local = pa.schema([("length", pa.int64()), ("content_hash", pa.int64()), ("content", pa.binary()),
                       ("digest", pa.binary()), ("points", pa.int64()), ("id", id_type),
                       ("copies", pa.int64())])
    owned = pa.schema([("text_sha256", pa.string()), ("keep_id", id_type), ("group_size", pa.int64())])

    def merge_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(trie: PatriciaTrie) -> Iterator[tuple]:
            for text, ((points, _, ident), digest, copies) in trie.items():
                yield (len(text), int.from_bytes(digest[:8], "little", signed=True), text, digest,
                       -points, ident, copies)

        trie = PatriciaTrie(1 << 62)
        for ident, text in rows_of(batches, "id", "text"):
            content = text.encode().translate(None, WHITE_SPACE)
            trie.add(content, ((-len(text), ident is None, ident), hashlib.sha256(content).digest(), 1))
            if trie.total > memory:
                yield from in_batches(found(trie), local)
        yield from in_batches(found(trie), local)
        release_memory()

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(memory)
        for text, digest, points, ident, copies in rows_of(
                batches, "content", "digest", "points", "id", "copies"):
            trie.add(text, ((-points, ident is None, ident), digest, copies))
        yield from in_batches(((digest.hex(), rank[2], copies)
                               for _, (rank, digest, copies) in trie.items()), owned)
        release_memory()

    owners = (texts.mapInArrow(merge_copies, "length long, content_hash long, content binary, "
                               f"digest binary, points long, id {kind}, copies long")
              .repartition("length", "content_hash")
              .mapInArrow(own, f"text_sha256 string, keep_id {kind}, group_size long"))
    members = texts.select("id", F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]", ""), 256)
                           .alias("text_sha256"))
    return (members.join(owners, "text_sha256")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
