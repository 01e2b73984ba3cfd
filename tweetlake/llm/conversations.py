"""Repair the structure of conversations at the least cost, by iterative-deepening A*.

A sound conversation may open with a system message and then alternates
between user and assistant, who has the last word; it may also be empty.
Messages can be kept, given to the other speaker, deleted or inserted.  Blank
and repeated messages must go.

The search goes through the messages in order.  It tries edits in the order of
their letters, depth first, and turns back where the cost so far and what the
rest costs at least exceed a bound; the bound then rises to the least cost it
turned back from.  States that failed under the same bound are remembered with
the budget they had.  The first path to the end is the cheapest, and of
several the first by its letters.

One task reads a conversation in order and never holds more than ``PIECE`` of
its messages.  A longer conversation is searched piece by piece: for every
state that a piece can end in, the cheapest way there is kept, with the digest
of the messages that it leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.llm.text import Memo, slices

#: What an edit costs; keeping or reassigning a truncated message costs ``TRUNCATED`` more.
DELETE, INSERT, REASSIGN, TRUNCATED = 2, 5, 1, 5
#: More than two insertions and a deletion, which lead from any state to what another one can do.
_DETOUR = 2 * INSERT + DELETE + 1
#: Messages that are searched together.
PIECE = 16
_WHITE = " \t\n\v\f\r"
#: States: nothing yet, after a system message, after a user's, after an assistant's; and where each speaker leads.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
_ENDS = (_START, _ASSISTANT)
_ROLE = {"u": "user", "a": "assistant"}
_SOUND_PAIRS = {"su", "ua", "au"}


def _least_costs(messages: str) -> list[int]:
    """What the messages from each one on cost at least.

    One that must go or is truncated costs a deletion.  Two sound neighbours
    that must not follow each other cost an edit; such pairs count as long as
    they share no message.
    """
    least, forced, pairs, beyond, next_ = [0], 0, 0, 0, ""
    for message in reversed(messages):
        # ``pairs`` are counted from the next message on, ``beyond`` from the one after it.
        if message == "-":
            forced += DELETE
        elif message.isupper():
            forced, beyond, next_ = forced + DELETE, pairs, ""
        else:
            wrong = next_ and message + next_ not in _SOUND_PAIRS
            pairs, beyond, next_ = max(pairs, beyond + 1 if wrong else 0), pairs, message
        least.append(forced + pairs)
    return least[::-1]


def cheapest_edits(messages: str, start: int = _START, ends: tuple[int, ...] = _ENDS) -> tuple[int, str] | None:
    """Cost and letters (Delete, Insert, Keep, Reassign) of the cheapest edits that lead from ``start`` to one of ``ends``.

    ``messages`` has a character for each message: the initial of its role,
    in upper case if the text is truncated, or ``-`` if it must go.  None if
    no edits lead there.
    """
    ends = tuple(end for end in ends if end >= _USER or start <= end)
    if not ends:
        return None
    n, rest = len(messages), _least_costs(messages)
    if max(ends) < _USER:
        # All messages go but for one from the system.
        rest = [max(least, DELETE * (n - i - 1)) for i, least in enumerate(rest)]
    beyond, failed = 0, {}

    def search(i: int, state: int, budget: int) -> str | None:
        nonlocal beyond
        if rest[i] > budget:
            beyond = min(beyond, rest[i] - budget)
            return None
        if i == n and state in ends:
            return ""
        if failed.get((i, state), -1) >= budget:
            return None
        failed[i, state] = budget
        if i < n and (path := search(i + 1, state, budget - DELETE)) is not None:
            return "D" + path
        for speaker, after in _NEXT[state].items():
            if speaker != "s" and (path := search(i, after, budget - INSERT)) is not None:
                return "I" + path
        if i == n or messages[i] == "-":
            return None
        extra, initial = TRUNCATED * messages[i].isupper(), messages[i].lower()
        if initial in _NEXT[state] and (path := search(i + 1, _NEXT[state][initial], budget - extra)) is not None:
            return "K" + path
        for speaker, after in _NEXT[state].items():
            if speaker != "s" and (path := search(i + 1, after, budget - extra - REASSIGN)) is not None:
                return "R" + path
        return None

    # Whatever can be reached, deleting all and inserting at most two messages gets there, or keeping a system message.
    bound, most = rest[0], DELETE * n + 2 * INSERT + TRUNCATED
    while bound <= most:
        beyond = most + 1
        failed.clear()
        if (path := search(0, start, bound)) is not None:
            return bound, path
        bound += beyond
    return None


def apply_edits(edits: str, messages: Iterable[tuple[str, str]], state: int = _START) -> Iterator[tuple[str, str]]:
    """The messages ``(role, text)`` that the edits leave; ``state`` is where they start."""
    messages = iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(messages)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else next(s for s in _NEXT[state] if s != "s")
        state = _NEXT[state][initial]
        yield role if edit == "K" else _ROLE[initial], text


class _Transcript:
    """A digest of messages as lines ``role:text`` that can be copied and continued."""

    def __init__(self, digest=None, empty: bool = True):
        self.digest, self.empty = digest or hashlib.sha256(), empty

    def extended(self, messages: Iterable[tuple[str, str]]) -> _Transcript:
        longer = _Transcript(self.digest.copy(), self.empty)
        for role, text in messages:
            longer.digest.update(f"{'' if longer.empty else chr(10)}{role}:{text}".encode())
            longer.empty = False
        return longer


@dataclass
class _Conversation:
    """What is known of a conversation after some of its messages; ``search`` maps arguments to ``cheapest_edits``."""

    search: Memo
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    first_turn: int | None = None
    last_turn: int | None = None
    n_turns: int = 0
    last_initial: str = ""
    pattern: str = ""
    piece: list[tuple[str, str]] = field(default_factory=list)
    #: For every state reached: cost, edits and transcript of the cheapest way there.
    ways: dict[int, tuple[int, str, _Transcript]] = field(default_factory=lambda: {_START: (0, "", _Transcript())})

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if len(self.piece) == PIECE:
            self._search_piece([(end,) for end in range(len(_NEXT))])
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        initial = role[:1] or " "
        if self.last_initial and self.last_initial + initial not in _SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.last_initial = initial
        bare = text.rstrip(_WHITE)
        fault = "blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        known = initial if initial in "sua" else "x"
        self.pattern += "-" if fault in ("blank", "duplicate") else known.upper() if fault else known
        self.piece.append((role, text))

    def _search_piece(self, goals: list[tuple[int, ...]]) -> None:
        found = {}
        for ends in goals:
            ways = [(cost + more[0], edits + more[1], state, more[1])
                    for state, (cost, edits, _) in self.ways.items() if (more := self.search[self.pattern, state, ends])]
            if ways:
                found[ends[0]] = min(ways)
        # Whatever follows one state can follow any other for less than _DETOUR.
        most = min(way[0] for way in found.values()) + _DETOUR
        self.ways = {end: (cost, edits, self.ways[state][2].extended(apply_edits(own, self.piece, state)))
                     for end, (cost, edits, state, own) in found.items() if cost <= most}
        self.pattern, self.piece = "", []

    def result(self) -> dict:
        self._search_piece([_ENDS])
        (cost, edits, transcript), = self.ways.values()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_turns
        return {"gaps": gaps, **self.counts, "cost": cost, "edits": edits, "repaired_sha256": transcript.digest.hexdigest()}


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TEXTS = ["edits", "repaired_sha256"]
#: Messages are taken by turn, then by role and text; the first of several equal ones is not ``repeated``.
_IN_ORDER = ["role", "text", "repeated"]


def _ordered(messages: DataFrame, present: str | None) -> DataFrame:
    """``conv_id, turn, role, text, repeated`` in order, each conversation in one partition.

    Role and text are null where ``present`` is false, else a blank stands for
    null.  ``repeated``: role and text came earlier in the conversation.
    """
    known = lambda c: F.when(F.col(present) if present else F.lit(True), F.coalesce(c, F.lit(" "))).alias(c)
    turn = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(turn)
    return (messages.select("conv_id", "turn", known("role"), known("text")).repartition("conv_id")
            .withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", turn, *_IN_ORDER))


def repair_conversations(messages: DataFrame, present: str | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``messages`` (``conv_id, turn, role, text``): faults and the cheapest repair.

    ``gaps`` counts turns missing between the first and the last; ``blank``,
    ``duplicate`` (role and text came earlier) and ``truncated`` (no final
    ``.``, ``!`` or ``?``) count messages by their first fault; ``illegal``
    counts neighbours that must not follow each other.  ``edits`` has a letter
    for each edit and ``cost`` their sum.  ``repaired_sha256`` is of the
    repaired messages as lines ``role:text``; ``repaired_messages`` returns
    them themselves.

    Messages are taken by turn, nulls first, then by role and text.  Null roles
    and texts count as a blank, and null ids as one conversation.  Rows where
    the boolean column ``present`` is not true only say that their conversation
    exists; one without messages has no faults and no edits.
    """
    ordered = _ordered(messages, present)
    columns = ordered.columns

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Memo(lambda arguments: cheapest_edits(*arguments), 200_000)
        current, conversation, done, id_type = None, None, [], None

        def results() -> pa.RecordBatch:
            ids, found = pa.array([i for i, _ in done], id_type), [r for _, r in done]
            values = [pa.array([r[c] for r in found], t) for names, t in ((_COUNTS, pa.int64()), (_TEXTS, pa.string())) for c in names]
            done.clear()
            return pa.RecordBatch.from_arrays([ids, *values], ["conv_id", *_COUNTS, *_TEXTS])

        for batch in slices(batches, "text"):
            id_type = batch.schema.field("conv_id").type
            for conv_id, turn, role, text, repeated in zip(*(batch.column(c).to_pylist() for c in columns)):
                if conversation is None or conv_id != current:
                    if conversation:
                        done.append((current, conversation.result()))
                    current, conversation = conv_id, _Conversation(search)
                if role is not None:
                    conversation.add(turn, role, text, repeated)
            yield results()
        if conversation:
            done.append((current, conversation.result()))
            yield results()

    fields = [f"{c} long" for c in _COUNTS] + [f"{c} string" for c in _TEXTS]
    return ordered.mapInArrow(repair, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {', '.join(fields)}")


def repaired_messages(messages: DataFrame, repairs: DataFrame, present: str | None = None) -> DataFrame:
    """``conv_id, position, role, text`` of the repaired conversations; ``position`` counts from 1.

    ``repairs`` is the result of ``repair_conversations`` for the same messages.
    """
    inserted = F.col("edit") == "I"
    edits = repairs.where(F.length("edits") > 0).select("conv_id", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    each = Window.partitionBy("conv_id")
    edits = edits.withColumn("message", F.sum((~inserted).cast("int")).over(each.orderBy("step"))).where("edit != 'D'")
    edits = edits.withColumn("position", F.row_number().over(each.orderBy("step")))
    edits = edits.select(F.col("conv_id").alias("_conv"), "position", "edit", F.when(~inserted, F.col("message")).alias("_message"))
    rows = _ordered(messages, present).where(F.col("role").isNotNull())
    rows = rows.withColumn("message", F.row_number().over(each.orderBy(F.col("turn").asc_nulls_first(), *_IN_ORDER)))
    joined = edits.join(rows, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_message") == F.col("message")), "left")
    # After a system message the user speaks at even positions, else at odd ones.
    opens = (F.col("position") == 1) & (F.col("edit") == "K") & F.col("role").startswith("s")
    system = F.max(opens.cast("int")).over(Window.partitionBy("_conv"))
    speaker = F.when((F.col("position") + system) % 2 == 1, "user").otherwise("assistant")
    return joined.select(F.col("_conv").alias("conv_id"), "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(speaker).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
