"""Conversation repair against a plain best-first search; all turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from tweetlake.llm.conversations import PIECE, cheapest_edits, repair_conversations, repaired_messages

WHITE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, edits string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_cheapest(messages):
    """Cost, edits and repaired messages by expanding the cheapest and least edits first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, kept = heapq.heappop(heap)
        if i == len(messages) and last in ("", "a"):
            return cost, edits, list(kept)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        speaker = AFTER[last][-1]
        name = {"u": "user", "a": "assistant"}[speaker]
        heapq.heappush(heap, (cost + 5, edits + "I", i, speaker, (*kept, (name, ""))))
        if i == len(messages):
            continue
        role, text, fault = messages[i]
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, kept))
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            heapq.heappush(heap, (cost + extra + 1, edits + "R", i + 1, speaker, (*kept, (name, text))))
            if role[:1] and role[:1] in AFTER[last]:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[:1], (*kept, (role, text))))


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    seen, messages = set(), []
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] or " " for r, _, _ in messages]
    cost, edits, kept = first_cheapest(messages)
    count = lambda fault: sum(f == fault for _, _, f in messages)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "edits": edits,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest(),
    }, kept


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ünïcode. \t", "x " * 5000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    made = [(c, draw.choice([None, *range(9)]) if draw.random() < 0.3 else t, draw.choice(roles), f"{c % 2}{t}" * (t % 3) + (draw.choice(texts) or ""), "x")
            for c in range(150) for t in range(draw.randint(1, 9))]
    made += [(900, t, ("user", "assistant")[t % 2] if t % 7 else draw.choice(roles), draw.choice(["Go on", "Good", "Well"]) + str(t) + draw.choice(".. !x"), "x")
             for t in range(5 * PIECE + 3)]
    return [*made, made[0], (None, 1, "user", "No id.", "x"), (None, 2, "assistant", "None at all.", "x"), (901, None, None, None, None)]


def test_repairs_equal_a_plain_search(spark, rows):
    messages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = repair_conversations(messages)
    found = {r.conv_id: r.asDict() for r in repairs.collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert found.keys() == groups.keys()
    kept = {}
    for r in repaired_messages(messages, repairs).orderBy("position").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, group in groups.items():
        result, repaired = expected(group)
        assert found[conv_id] == {"conv_id": conv_id, **result}
        assert kept.get(conv_id, []) == repaired


def test_conversations_without_messages_have_no_faults(spark):
    messages = spark.createDataFrame([(1, 0, "user", "Gone.", False), (2, 0, "user", "Hi.", True), (2, 1, "user", "Lost.", None)],
                                     "conv_id long, turn long, role string, text string, present boolean")
    gone, left = repair_conversations(messages, present="present").orderBy("conv_id").collect()
    assert tuple(gone) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (left.cost, left.edits, left.illegal) == (2, "D", 0)
    assert repair_conversations(messages.limit(0)).count() == 0


def test_edits_that_lead_nowhere():
    assert cheapest_edits("ua", 0, (1,)) is None
    assert cheapest_edits("") == (0, "")
