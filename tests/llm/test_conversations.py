"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import random
import re

from sanitas.llm import conversations
from sanitas.llm.conversations import cheapest_repair, digest_repairs, repair_conversations, review_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, most):
    """Every way to edit turns given by their letters into a sound conversation, up to a cost."""
    found, waiting = [], [(0, "", "", 0)]
    while waiting:
        cost, audit, roles, at = waiting.pop()
        if at == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        steps = [(5, "I", r, at) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            steps.append((2, "D", "", at + 1))
            if turn != "x":
                late = 5 if turn.isupper() else 0
                steps.append((late, "K", turn.lower(), at + 1))
                steps += [(late + 1, "R", r, at + 1) for r in "ua"]
        for more, edit, role, to in steps:
            # A prefix that no sound conversation has is given up.
            if cost + more <= most and re.fullmatch(r"s?(ua)*u?", roles + role):
                waiting.append((cost + more, audit + edit, roles + role, to))
    return found


def test_cheapest_repair_equals_exhaustive_search(monkeypatch):
    draw = random.Random(5)
    for _ in range(400):
        turns = "".join(draw.choices("suaoxSUA", [2, 8, 8, 1, 2, 1, 2, 2], k=draw.randint(0, 6)))
        want = min(all_repairs(turns, 2 * len(turns)))
        assert cheapest_repair(turns) == want, turns
        with monkeypatch.context() as patch:
            patch.setattr(conversations, "FOLDED_TURNS", -1)
            assert cheapest_repair(turns) == want, turns


def test_long_conversations_share_columns():
    draw = random.Random(6)
    turns = "".join(draw.choices("suaxUA", [1, 9, 9, 2, 1, 1], k=400))
    assert conversations._cheapest(turns, folded=True) == conversations._cheapest(turns, folded=False)
    cost, audit = cheapest_repair("ua" * 20_000 + "u")
    assert cost == 2 and len(audit) == 40_001


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 4, "assistant", "Three?  "),
    (3, 5, "user", " "), (3, 6, None, None),
    (None, 1, "assistant", "Lost."), (None, None, "user", "Found."),
    (4, 1, "user", "Left alone."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_review_and_repair(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'x' AS review", "1 AS conversation")
    found = {r.conv_id: r[1:] for r in review_conversations(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 4, "KDDK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    rows = sorted(repair_conversations(turns).collect(), key=lambda r: (str(r.conv_id), r.place))
    lines = {}
    for r in rows:
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:One.", "assistant:Three?  "]
    assert lines[None] == ["user:Found.", "assistant:Lost."]
    digests = {r.conv_id: r.repaired_sha256 for r in digest_repairs(turns).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() for i in found}


def test_inserted_and_rerolled_turns(spark):
    # Five assistant turns, one of them long: a role costs less than deleting a turn.
    rows = [(7, i, "assistant", f"{'word ' * 50_000 * (i == 2)}{i}.") for i in range(4)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(turns).orderBy("place").collect()
    assert [r.edit for r in repaired] == list("RKRK")
    assert [r.role for r in repaired] == ["user", "assistant"] * 2
    assert list(conversations._walk(iter([]))) == []


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert review_conversations(turns).count() == 0
    assert repair_conversations(turns).count() == 0
    assert digest_repairs(turns).count() == 0
