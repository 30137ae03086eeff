"""Conversation repair against a search over all edits. All messages are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from moodwire.llm import conversations


def plain_repair(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest cost and first audit over all edits, with up to two insertions in a row."""
    @cache
    def rest(i: int, before: str, inserted: int) -> tuple | None:
        if before and not re.fullmatch("s?(ua)*u?", before):
            return None
        # The last two initials (and whether there are any) say what may follow.
        found = [(0, "")] if i == len(messages) and re.fullmatch("(s?(ua)+)?", before) else []
        steps = [(3, "I", i, r, inserted + 1) for r in "ua"] if inserted < 2 else []
        if i < len(messages):
            initial, fault = messages[i]
            steps.append((4, "D", i + 1, "", 0))
            if fault not in ("b", "d"):
                mend = 3 if fault == "t" else 0
                steps += [(mend, "K", i + 1, initial or "?", 0), *((3 + mend, "R", i + 1, r, 0) for r in "ua")]
        for cost, letter, j, role, count in steps:
            after = rest(j, before + role, count)
            if after:
                found.append((cost + after[0], letter + after[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_repairs_equal_a_search_over_all_edits(monkeypatch):
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 4, 5, 6] * 25:
        messages = [(rng.choice("suuuaaa x"), rng.choice(["", "", "", "b", "d", "t"])) for _ in range(size)]
        for block in (1_000, 1, 2):
            monkeypatch.setattr(conversations, "BLOCK", block)
            assert conversations.cheapest_repair(messages) == plain_repair(messages), (messages, block)


def test_long_conversations_are_repaired_in_blocks():
    cost, audit = conversations.cheapest_repair([("u", ""), ("a", ""), ("a", "d")] * 3_000)
    assert (cost, audit) == (12_000, "KKD" * 3_000)


ROWS = [(1, 0, "system", "Rules."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day!"),  # sound
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 4, "assistant", "No end"),  # repeated, gap, truncated
        (3, None, None, None), (3, None, "user", " \t "), (3, 7, "", ""),  # nothing to keep
        (4, 1, "assistant", "Only an answer."), (4, None, "robot", "日本語。.\n"),
        (None, 0, "user", "No id here?"), (None, 1, "assistant", "x" * 100_000 + ".")]


def test_report_covers_every_conversation(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("x")).withColumn("place", F.lit("y"))
    ids = spark.createDataFrame([(5,), (5,)], "conv_id long").union(rows.select("conv_id"))
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(rows, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Rules.", "user:Hello.", "assistant:Good day!")),
        2: (3, 0, 1, 1, 1, 7, "KDK", sha("user:Hello.", "assistant:No end")),
        3: (0, 3, 0, 0, 2, 12, "DDD", sha("")),
        4: (0, 0, 0, 0, 1, 3, "RK", sha("user:日本語。.\n", "assistant:Only an answer.")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id here?", "assistant:" + "x" * 100_000 + "."))}
    assert conversations.repair_report(rows.limit(0), ids.limit(0)).count() == 0
