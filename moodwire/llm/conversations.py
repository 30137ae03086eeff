"""Finding faults in the structure of conversations and repairing them at the lowest cost.

A sound conversation is empty, or an optional system message followed by pairs of a user's and an
assistant's message. A repair edits messages in order: keep one, give it another role, delete it,
or insert an empty one. The cheapest repair is found by Knuth's agenda for lightest derivations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.llm.common import map_rows, staged

RETITLE, INSERT, DELETE, MEND = 3, 3, 4, 3  # what edits cost; MEND: keeping a truncated message
BLANKS = " \t\n\x0b\f\r"
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
# What may follow: state, then the role initial read and the state it leads to.
STEPS = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
INTO = {to: [(state, role) for state, roles in STEPS.items() for role, t in roles.items() if t == to] for to in STEPS}
ENDS = {"start": (0, ""), "answered": (0, "")}
BLOCK = 1_000  # messages repaired at once


def with_faults(messages: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault): every message's place in its conversation, from 1, and first fault.

    Messages follow each other by turn, those without one first; within a turn by role and text.
    Null roles and texts count as one space. ``fault`` is b (blank text), d (role and text occurred
    before), t (the last character that is not white space doesn't end a sentence), or empty.
    """
    known = messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                            *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    core = F.rtrim("text", F.lit(BLANKS))
    seen = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = F.when(core == "", "b").when(seen, "d").when(~F.substring(core, -1, 1).isin(".", "!", "?"), "t").otherwise("")
    return known.withColumn("place", F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))) \
        .withColumn("fault", fault).select("conv_id", "place", "turn", "role", "text", "fault")


def _letters(audit) -> str:
    """An audit as text; it is kept as (first letter, rest) so that alternatives share their ends."""
    found = []
    while isinstance(audit, tuple):
        found.append(audit[0])
        audit = audit[1]
    return "".join(found) + audit


def _precedes(a, b) -> bool:
    """Whether audit ``a`` comes before ``b`` in ASCII order; they are read only up to a difference or a shared end."""
    while a is not b:
        if isinstance(a, str) or isinstance(b, str):
            return _letters(a) < _letters(b)
        if a[0] != b[0]:
            return a[0] < b[0]
        a, b = a[1], b[1]
    return False


def _lightest(messages: list[tuple[str, str]], ends: dict, goals: tuple[str, ...]) -> dict:
    """The cheapest repair of ``messages`` (role initial, fault) from every state in ``goals``: cost and audit.

    ``ends`` gives the same for what follows them. Items are an edited message ``(i, initial)``,
    with no initial if deleted, an inserted one ``(None, initial)``, and a repaired rest
    ``(i, state)`` from message ``i`` on. One deduction joins an edited or inserted message with the rest after
    it: the costs add up and the edit's letter precedes the audit, so a result never costs less
    than its parts. The agenda gives items out by cost and then by messages covered: all deductions
    of an item at its lowest cost are known by then, and the first audit in ASCII order stands.
    """
    edits: dict = {(None, role): (INSERT, "I") for role in ROLES}
    for i, (initial, fault) in enumerate(messages):
        edits[i, ""] = (DELETE, "D")
        if fault not in ("b", "d"):
            mend = MEND if fault == "t" else 0
            edits |= {(i, role): (RETITLE + mend, "R") for role in ROLES}
            if initial in ("s", "u", "a"):
                edits[i, initial] = (mend, "K")
    n, best, done, agenda, order = len(messages), {}, {}, [], count()

    def propose(item: tuple, cost: int, audit, covered: int) -> None:
        known = best.get(item)
        if known is None or cost < known[0] or cost == known[0] and _precedes(audit, known[1]):
            best[item] = (cost, audit)
            if known is None or cost < known[0]:
                heappush(agenda, (cost, covered, next(order), item))

    def join(edit: tuple, rest: tuple) -> None:
        (cost, letter), (after, audit) = done[edit], done[rest]
        before = rest[1:] if edit[1] == "" else [state for state, role in INTO[rest[1]] if role == edit[1]]
        at = rest[0] if edit[0] is None else edit[0]
        for state in before:
            propose((at, state), cost + after, (letter, audit), n - at)

    for item, (cost, letter) in edits.items():
        propose(item, cost, letter, 0)
    for state, (cost, audit) in ends.items():
        propose((n, state), cost, audit, 0)
    wanted = {(0, state) for state in goals}
    while agenda and wanted:
        *_, item = heappop(agenda)
        if item in done:
            continue
        done[item] = best[item]
        wanted.discard(item)
        if item in edits:
            for rest in [r for r in done if r not in edits] if item[0] is None else [(item[0] + 1, state) for state in STEPS]:
                if rest in done:
                    join(item, rest)
        else:
            for edit in [(i, role) for i in (item[0] - 1, None) for role in ("", "s", "u", "a")]:
                if edit in done:
                    join(edit, item)
    return {state: (done[0, state][0], _letters(done[0, state][1])) for state in goals}


def cheapest_repair(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as (role initial, fault) per message.

    The audit has one letter per edit, in order: K keep, R new role, D delete, I insert; among
    equally cheap repairs the first in ASCII order counts. Long conversations are repaired from
    the end in blocks, so that memory follows the block.
    """
    ends = ENDS
    for at in range((max(len(messages), 1) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        ends = _lightest(messages[at:at + BLOCK], ends, tuple(STEPS) if at else ("start",))
    return ends["start"]


def plan_repairs(faulty: DataFrame) -> DataFrame:
    """One row per conversation of ``with_faults``: its faults and its cheapest repair.

    ``gaps`` counts turns missing between the first and last known one; ``blank``, ``duplicate``
    and ``truncated`` count messages by fault, ``illegal`` neighbours whose roles may not follow
    each other. Only role initials and faults are gathered per conversation, no texts.
    """
    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, itemgetter(0)):
            messages, turns, first, last = [], 0, None, None
            for _, _, turn, initial, fault in own:
                messages.append((initial, fault))
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            faults = [sum(f == fault for _, f in messages) for fault in "bdt"]
            illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(messages, messages[1:]))
            yield conv, last - first + 1 - turns if turns else 0, *faults, illegal, *cheapest_repair(messages)

    own = faulty.select("conv_id", "place", "turn", F.substring("role", 1, 1), "fault")
    schema = T.StructType([own.schema["conv_id"], *T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields])
    return map_rows(own.repartition("conv_id").sortWithinPartitions("conv_id", "place"), plan, schema)


def apply_repairs(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text, edit (K, R or I) and the place it came from.

    Messages stream past their conversation's audit, so no conversation is held whole.
    """
    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, itemgetter(0)):
            audit = next(own)[-1]
            opened = (len(audit) - audit.count("D")) % 2  # a system message comes first
            position = 0
            for edit in audit:
                _, place, role, text, _ = (conv, None, None, "", None) if edit == "I" else next(own)
                if edit != "D":
                    yield conv, position, role if edit == "K" else ROLES["ua"[(position - opened) % 2]], text, edit, place
                    position += 1

    heads = plans.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = heads.union(faulty.select("conv_id", "place", "role", "text", F.lit(None).cast("string")))
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("position long, role string, text string, edit string, place int").fields])
    return map_rows(rows.repartition("conv_id").sortWithinPartitions("conv_id", "place"), edited, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation's ``role:text`` lines, read message by message."""
    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, itemgetter(0)):
            sha = hashlib.sha256()
            for _, position, role, text in own:
                sha.update(("\n" if position else "").encode() + f"{role}:{text}".encode())
            yield conv, sha.hexdigest()

    own = repaired.select("conv_id", "position", "role", "text")
    schema = T.StructType([own.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    return map_rows(own.repartition("conv_id").sortWithinPartitions("conv_id", "position"), digest, schema)


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conv_id in ``conversations``.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.
    ``conversations`` may name some that have no message left; these have nothing to repair.
    Repeated ids give one row; a null id is a conversation like any other.
    """
    faulty = staged(with_faults(messages), "conversations")
    plans = staged(plan_repairs(faulty), "conversations")

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["conv_id"].eqNullSafe(b["conv_id"])

    every, digest = conversations.select("conv_id").distinct(), digests(apply_repairs(faulty, plans))
    found = every.join(plans, same(every, plans), "left").drop(plans["conv_id"])
    found = found.join(digest, same(every, digest), "left").drop(digest["conv_id"])
    return found.fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]) \
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
