"""Repair the turns of conversations: find the cheapest edits after which roles alternate properly.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Blank turns and repeats of earlier ones have to go; turns may be kept, given another role or
deleted, and missing ones inserted, each at a price (see ``PRICE``).

Spark deals the turns out by conversation and sorts them, last turn first. A task then reads them as a
stream: what the rest of a conversation costs, from each of four states, is all it has to remember.
Each turn goes to a spool with the best edit from every state, two bits each. A long conversation's
spool moves from memory to a scratch file, which disappears with the task. Read backwards from its
end, the spool gives the edits in the order of the conversation.

Null roles and texts count as one space; null turns come first. Turns with equal numbers are ordered
by role and text, so repeats stand together. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from struct import Struct
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_PRICE = 5  # of a truncated turn that stays

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = [None, BLANK, DUPLICATE, TRUNCATED]

_SPACE = " \t\n\x0b\f\r"
_IN_MEMORY = 8 << 20  # bytes of a conversation's spool
_EDITS = DELETE + INSERT + KEEP + REROLE  # in order, so that the least letter wins a tie
_ROLES = {"s": "system", "u": "user", "a": "assistant"}

# What may follow: nothing yet, the system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
_ANSWER = ["u", "u", "a", "u"]  # the role that an inserted or changed turn takes
_COMPLETE = (_START, _ASSISTANT)


def _inserted(costs: list[int], edits: list[str]) -> None:
    """Improve on each state's cost by turns inserted first."""
    for _ in costs:
        for state, role in enumerate(_ANSWER):
            cost = PRICE[INSERT] + costs[_NEXT[state][role]]
            if (cost, INSERT) < (costs[state], edits[state]):
                costs[state], edits[state] = cost, INSERT


@cache
def _end() -> tuple[tuple[int, ...], str]:
    """Costs and edits from each state where no turn is left."""
    costs, edits = [0 if state in _COMPLETE else 1 << 30 for state in range(4)], [""] * 4
    _inserted(costs, edits)
    return tuple(costs), "".join(e or DELETE for e in edits)


@cache
def _before(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[int, tuple[int, ...], str]:
    """Costs and edits from each state ahead of a turn, given the costs behind it.

    Costs are given above their least, which comes first: few combinations remain, and each is computed once."""
    costs, edits = [], []
    for state in range(4):
        ways = [(PRICE[DELETE] + after[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            stays = TRUNCATED_PRICE if fault == TRUNCATED else 0
            ways.append((PRICE[REROLE] + stays + after[_NEXT[state][_ANSWER[state]]], REROLE))
            if initial in _NEXT[state]:
                ways.append((PRICE[KEEP] + stays + after[_NEXT[state][initial]], KEEP))
        cost, edit = min(ways)
        costs.append(cost)
        edits.append(edit)
    _inserted(costs, edits)
    least = min(costs)
    return least, tuple(c - least for c in costs), "".join(edits)


_TURN = Struct("<qIIBBB")  # turn, bytes of role and text, fault, whether the turn has a number, best edits


def _replay(spool: SpooledTemporaryFile) -> Iterator[tuple]:
    """The spooled turns from the last written to the first, each with its edits."""
    end = spool.tell()
    while end:
        spool.seek(end - _TURN.size)
        turn, role, text, fault, numbered, best = _TURN.unpack(spool.read(_TURN.size))
        end -= _TURN.size + role + text
        spool.seek(end)
        yield turn if numbered else None, spool.read(role).decode(), spool.read(text).decode(), FAULTS[fault], [
            _EDITS[best >> 2 * state & 3] for state in range(4)]


def _edits(conversation: object, turns: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of one conversation whose turns come last first."""
    with SpooledTemporaryFile(max_size=_IN_MEMORY) as spool:
        costs, last = _end()
        for turn, role, text, fault in turns:
            _, costs, best = _before(costs, role[:1], fault)
            role, text = role.encode(), text.encode()
            spool.write(role + text + _TURN.pack(turn or 0, len(role), len(text), FAULTS.index(fault), turn is not None,
                                                 sum(_EDITS.index(e) << 2 * state for state, e in enumerate(best))))
        step, state = 0, _START

        def insert() -> tuple:
            return conversation, step, INSERT, None, None, _ROLES[_ANSWER[state]], "", None

        for turn, role, text, fault, best in _replay(spool):
            while best[state] == INSERT:
                yield insert()
                step, state = step + 1, _NEXT[state][_ANSWER[state]]
            edit = best[state]
            new = {KEEP: role, REROLE: _ROLES[_ANSWER[state]], DELETE: None}[edit]
            yield conversation, step, edit, turn, role, new, text, fault
            step += 1
            if new is not None:
                state = _NEXT[state][new[:1]]
        while state not in _COMPLETE:
            yield insert()
            step, state = step + 1, _NEXT[state][_ANSWER[state]]


_EDIT_TYPES = [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
               ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]
_BATCH_BYTES = 4 << 20


def _batches(rows: Iterable[tuple], types: list[tuple[str, pa.DataType]], text: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``text`` is the place of the column that may be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[text] or "")
        if size > _BATCH_BYTES:
            yield _batch(held, types)
            held, size = [], 0
    if held:
        yield _batch(held, types)


def _batch(rows: list[tuple], types: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), types, strict=True)],
                                      [name for name, _ in types])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), key=lambda row: row[0])
    yield from _batches((edit for key, rows in conversations for edit in _edits(key, (row[1:] for row in rows))), _EDIT_TYPES, 6)


def _fault(seen_before: Column) -> Column:
    last = F.right(F.rtrim(F.col("text"), F.lit(_SPACE)), F.lit(1))
    return (F.when(last == "", BLANK).when(seen_before, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation: ``(conv_id, step, edit, turn, old_role, role, text, fault)``.

    ``turns`` has ``conv_id, turn, role, text``. Every turn comes with its first ``fault`` and its ``edit``; ``role``
    is its role afterwards, null where the turn is deleted. Inserted turns have neither ``turn`` nor ``old_role``.
    The rows of a conversation stand together in the order of its steps.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", F.sha2(F.concat_ws(":", "role", "text"), 256), "role").orderBy("turn")
    seen = F.row_number().over(same)
    order = [F.col(c).desc() for c in ("turn", "role", "text", "seen")]
    sorted_ = (turns.withColumn("seen", seen).repartition("conv_id").sortWithinPartitions("conv_id", *order)
               .select("conv_id", "turn", "role", "text", _fault(F.col("seen") > 1).alias("fault")))
    return sorted_.mapInArrow(_repair, "conv_id long, step long, edit string, turn long, old_role string, role string, text string, fault string")


_LEGAL = {"su", "ua", "au"}
_SUMMARY_TYPES = [("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                  ("audit", pa.string()), ("repaired_sha256", pa.string())]


def _summary(conversation: object, edits: Iterable[tuple]) -> tuple:
    faults, illegal, cost, audit, digest = dict.fromkeys(FAULTS, 0), 0, 0, bytearray(), sha256()
    first = last = before = None
    numbers = n_left = 0
    for edit, turn, old_role, role, text, fault in edits:
        audit += edit.encode()
        cost += PRICE[edit] + (TRUNCATED_PRICE if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in _LEGAL
            before = old_role[:1]
            if turn is not None:
                numbers += turn != last
                first, last = turn if first is None else first, turn
        if role is not None:
            digest.update(f"{chr(10) if n_left else ''}{role}:{text}".encode())
            n_left += 1
    gaps = last - first + 1 - numbers if numbers else 0
    return conversation, gaps, *[faults[f] for f in FAULTS[1:]], illegal, cost, audit.decode(), digest.hexdigest()


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches((_summary(key, (row[1:] for row in rows)) for key, rows in groupby(_rows(batches), key=lambda row: row[0])), _SUMMARY_TYPES, 7)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`, whose order of rows it relies on.

    ``gaps`` counts the numbers missing between the first and last turn, the next columns the turns with each
    fault, ``illegal`` the neighbours whose roles don't follow each other. ``audit`` has a letter per edit, and
    ``repaired_sha256`` is the digest of the repaired turns, as lines of role and text.
    """
    return edits.select("conv_id", "edit", "turn", "old_role", "role", "text", "fault").mapInArrow(
        _summaries, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
