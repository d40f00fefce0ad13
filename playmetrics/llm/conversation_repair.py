"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation may open with a system turn, then user and assistant take turns, and
the assistant has the last word.  The cheapest edits that get there are found by dynamic
programming over the turns: for every role that the repaired part may end with, one sequence
of edits is held.  Sequences are linked nodes that share their beginnings, so a step costs one
node however long the sequence is.  Of equally cheap sequences the first in alphabetical order
counts.  To compare two, each node knows its ancestors 1, 2, 4, ... steps back and a rolling
hash of all letters up to it, so their longest common prefix is found in a few jumps; what equal
hashes suggest is then verified letter by letter, up to the node that both share.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import in_batches, rows_of

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired part ends with
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"
ROOM = 8 << 20  # bytes of one conversation's text held in memory

BASE, MODULUS = 257, (1 << 61) - 1


class Edit:
    """The last edit of a sequence; ``up[k]`` is the one 2**k edits earlier."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, letter: str, before: Edit | None = None):
        self.letter = letter
        self.length = self.hash = 0
        self.up: list[Edit] = []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * BASE + ord(letter)) % MODULUS
            self.up.append(before)
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def cut(self, length: int) -> Edit:
        """The sequence's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.up:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in alphabetical order."""
    shared = min(a.length, b.length)
    x, y = a.cut(shared), b.cut(shared)
    first = None  # letters at the first place where the two differ
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
        first = x.letter, y.letter
        x, y = x.up[0], y.up[0]
    while x is not y:  # equal hashes: verify down to the shared node
        if x.letter != y.letter:
            first = x.letter, y.letter
        x, y = x.up[0], y.up[0]
    return a.length < b.length if first is None else first[0] < first[1]


Ways = list[tuple[int, Edit] | None]  # by what the repaired part ends with: cost and edits


def offer(ways: Ways, end: int, cost: int, before: Edit, letter: str) -> None:
    """Let a longer sequence take the place of the one held for ``end``, if it is better."""
    held = ways[end]
    if held is None or cost <= held[0]:
        edit = Edit(letter, before)
        if held is None or cost < held[0] or precedes(edit, held[1]):
            ways[end] = cost, edit


def with_insertions(ways: Ways) -> Ways:
    for end in (START, SYSTEM, ASSISTANT, USER):
        if ways[end] is not None:
            cost, edits = ways[end]
            offer(ways, ASSISTANT if end == USER else USER, cost + INSERT_COST, edits, INSERT)
    return ways


def after_turn(ways: Ways, initial: str, unusable: bool, truncated: bool) -> Ways:
    """The best ways once one more turn, whose role begins with ``initial``, is dealt with."""
    found: Ways = [None] * len(ways)
    for end, way in enumerate(ways):
        if way is None:
            continue
        cost, edits = way
        offer(found, end, cost + DELETE_COST, edits, DELETE)
        if unusable:
            continue
        cost += TRUNCATED_COST * truncated
        following = ASSISTANT if end == USER else USER
        offer(found, following, cost + REROLE_COST, edits, REROLE)
        if initial == ("a" if end == USER else "u"):
            offer(found, following, cost, edits, KEEP)
        elif initial == "s" and end == START:
            offer(found, SYSTEM, cost, edits, KEEP)
    return with_insertions(found)


def best_way(ways: Ways) -> tuple[int, Edit]:
    """The best way that ends well: with an assistant's turn, or with none at all."""
    nothing, answered = ways[START], ways[ASSISTANT]
    if answered[0] == nothing[0]:
        return answered if precedes(answered[1], nothing[1]) else nothing
    return min(answered, nothing, key=lambda way: way[0])


class Conversation:
    """Takes a conversation's turns in order and then knows its faults and its repair.

    Texts beyond ``ROOM`` bytes wait in a temporary file of the task; what stays in memory are the
    digests of the turns seen and the edits, some hundred bytes a turn.
    """

    def __init__(self, key):
        self.key = key
        self.turns = 0
        self.texts = tempfile.SpooledTemporaryFile(max_size=ROOM)
        self.seen: set[bytes] = set()
        self.first_turn = self.last_turn = self.last_role = None
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.ways = with_insertions([(0, Edit("")), None, None, None])

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        content = text.rstrip(WHITE_SPACE)
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        blank = not content
        duplicate = not blank and digest in self.seen
        truncated = not (blank or duplicate) and content[-1] not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        if self.turns:
            self.illegal += self.last_role[:1] + role[:1] not in LEGAL_PAIRS
        if turn is not None and turn != self.last_turn:
            self.gaps += 0 if self.last_turn is None else turn - self.last_turn - 1
            self.last_turn = turn
        self.last_role = role
        self.turns += 1
        pickle.dump((role, text), self.texts)
        self.ways = after_turn(self.ways, role[:1], blank or duplicate, truncated)

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn of the repaired conversation."""
        self.texts.seek(0)
        last = ""
        for edit in edits:
            role, text = ("", "") if edit == INSERT else pickle.load(self.texts)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = "assistant" if last == "u" else "user"
            last = role[:1]
            yield edit, role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Conversation]:
    """The conversations of a task, whose rows arrive in order."""
    current = None
    for key, turn, role, text in rows_of(batches, "conversation", "turn", "role", "text"):
        if current is None or key != current.key:
            if current is not None:
                yield current
            current = Conversation(key)
        current.add(turn, role, text)
    if current is not None:
        yield current


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """Whole conversations in one task each, as a stream of turns in their order."""
    return (turns.select(F.col(id_col).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                         "role", "text")
            .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text"))


def audit_conversations(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``.  Turns count in the order of ``turn``
    (NULL first, then by role and text).  The first of these faults that a turn has is counted:
    ``blank`` (no text), ``duplicate`` (same role and text as an earlier turn), ``truncated`` (does
    not end with ``.``, ``!`` or ``?``).  ``gaps`` is how many turn numbers are missing between the
    smallest and the largest, ``illegal`` how many neighbours don't follow each other as system,
    user, assistant, user, ... do.

    ``audit`` has one letter per edit, in order: K keeps a turn, R gives it the role that is due (cost
    3), D deletes it (4; blank and duplicate turns have to go) and I inserts an empty turn (3).  A
    truncated turn that stays costs 3 more.  ``repaired_sha256`` is the digest of the repaired
    turns, written as ``role:text`` in lines.

    A NULL role or text counts as empty, and rows with a NULL id form a conversation.  As a digest has to
    read a conversation from start to end, one task streams it, whatever its length.
    """
    ordered = _in_order(turns, id_col)
    id_type = ordered.limit(0).toArrow().schema.field("conversation").type
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conversation", id_type), *((n, pa.int64()) for n in numbers),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for c in _conversations(batches):
                cost, way = best_way(c.ways)
                edits, digest = way.letters(), hashlib.sha256()
                for n, (_, role, text) in enumerate(c.repaired(edits)):
                    digest.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
                yield (c.key, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, cost, edits,
                       digest.hexdigest())

        yield from in_batches(rows(), schema)

    kind = ordered.schema["conversation"].dataType.simpleString()
    columns = "".join(f", {n} long" for n in numbers)
    return (ordered.mapInArrow(audits, f"conversation {kind}{columns}, audit string, repaired_sha256 string")
            .withColumnRenamed("conversation", id_col))


def repaired_turns(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_col``, ``turn`` (from 0), ``role``, ``text`` and ``edit``.

    Takes what ``audit_conversations`` takes and makes the edits that it reports.  Conversations of which
    nothing is left have no rows.
    """
    ordered = _in_order(turns, id_col)
    id_type = ordered.limit(0).toArrow().schema.field("conversation").type
    schema = pa.schema([("conversation", id_type), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("edit", pa.string())])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(
            ((c.key, n, role, text, edit) for c in _conversations(batches)
             for n, (edit, role, text) in enumerate(c.repaired(best_way(c.ways)[1].letters()))), schema)

    kind = ordered.schema["conversation"].dataType.simpleString()
    return (ordered.mapInArrow(repair, f"conversation {kind}, turn long, role string, text string, edit string")
            .withColumnRenamed("conversation", id_col))
