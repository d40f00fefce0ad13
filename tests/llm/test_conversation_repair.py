"""Conversation repair against a search through all edits.  All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from playmetrics.llm import conversation_repair as repair

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        text = text or ""
        found.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                     else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, edits and repaired lines, by trying every edit of every turn and insertions around them."""
    bad, best = faults(turns), None
    edits = [["D"] if f in ("blank", "duplicate") else ["D", "K", "R"] for f in bad]
    for chosen in itertools.product(*edits):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(chosen, inserts[1:]))
            cost = sum(COSTS[e] for e in audit) + 3 * sum(
                f == "truncated" and e != "D" for f, e in zip(bad, chosen))
            if best is not None and (cost, audit) >= best[:2]:
                continue
            lines, rows = [], iter(turns)
            for e in audit:
                role, text = ("", "") if e == "I" else next(rows)
                if e == "D":
                    continue
                due = "assistant" if lines and lines[-1][0] == "u" else "user"
                lines.append(f"{role if e == 'K' else due}:{text or ''}")
            if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
                best = cost, audit, "\n".join(lines)
    return best


def made_up_conversation(pick):
    roles = pick.choice([["user", "assistant"], ["user"], ["user", "assistant", "system", "tool"]])
    return [(pick.choice(roles), pick.choice(["One.", "Two!", "Three", " \n", None, f"No {i}?"]))
            for i in range(pick.randrange(5))]


def test_audits_match_a_search_through_all_edits(spark):
    pick = random.Random(4)
    talks = {i: made_up_conversation(pick) for i in range(60)}
    rows = [(i, t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: r for r in repair.audit_conversations(table).collect()}
    assert set(found) == {i for i, turns in talks.items() if turns}
    lines = {}
    for r in repair.repaired_turns(table).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, r in found.items():
        cost, audit, text = cheapest(talks[i])
        assert (r.cost, r.audit) == (cost, audit), talks[i]
        assert "\n".join(lines.get(i, [])) == text
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        kinds = faults(talks[i])
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(talks[i], talks[i][1:])]
        assert (r.gaps, r.illegal) == (0, sum(p not in ("su", "ua", "au") for p in pairs))


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (None, None, "user", "Hi."), (None, 9, "assistant", "Yes."), (None, 5, "user", "So?"),
            (None, 5, "user", "So?"), (1, None, None, "Only one.")]
    rows += [(2, i, "user" if i % 2 == 0 else "assistant", f"{'long ' * 20_000}{i}.") for i in range(100)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.audit_conversations(table).collect()}
    assert (found[None].gaps, found[None].blank, found[None].duplicate, found[None].audit) == (3, 1, 1, "DKIKDK")
    assert (found[1].gaps, found[1].cost, found[1].audit) == (0, 4, "D")
    assert (found[2].cost, found[2].audit) == (0, "K" * 100)
    assert repair.audit_conversations(table.limit(0)).count() == repair.repaired_turns(table.limit(0)).count() == 0


@pytest.mark.parametrize("modulus", [repair.MODULUS, 2, 1])
def test_sequences_compare_as_text_even_when_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(repair, "MODULUS", modulus)
    pick = random.Random(modulus)
    nodes = [repair.Edit("")]
    for _ in range(400):
        nodes.append(repair.Edit(pick.choice("DIKR"), pick.choice(nodes[-40:])))
    for _ in range(2000):
        a, b = pick.choice(nodes), pick.choice(nodes)
        assert repair.precedes(a, b) == (a.letters() < b.letters())
