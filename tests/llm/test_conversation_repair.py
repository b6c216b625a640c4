from __future__ import annotations

import hashlib
import random
import re

from adtide.llm import conversation_repair
from adtide.llm.conversation_repair import DELETE, DOOMED, INSERT, REROLE, UNFINISHED, repair, repair_conversations, turn_digests


def _by_trying_all_edits(turns: str) -> tuple[int, str]:
    """Cheapest edits of a short conversation, from every way to edit it."""
    found = []

    def go(at: int, roles: str, audit: str, cost: int) -> None:
        if cost > DELETE * len(turns):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(at, roles + role, audit + "I", cost + INSERT)
        if at < len(turns):
            go(at + 1, roles, audit + "D", cost + DELETE)
            if turns[at] != DOOMED:
                extra = UNFINISHED if turns[at].isupper() else 0
                go(at + 1, roles + turns[at].lower(), audit + "K", cost + extra)
                for role in "ua":
                    go(at + 1, roles + role, audit + "R", cost + extra + REROLE)

    go(0, "", "", 0)
    return min(found)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for turns in ["", "s", "su", "ua", "S", DOOMED, *("".join(rng.choices("suaxSUAX" + DOOMED, k=rng.randint(1, 4))) for _ in range(150))]:
        assert repair(turns) == _by_trying_all_edits(turns), turns


def test_pieces_give_the_same_as_whole_conversations(monkeypatch):
    rng = random.Random(6)
    cases = ["".join(rng.choices("suaauuaxSUA" + DOOMED, k=rng.randint(5, 14))) for _ in range(60)]
    whole = [repair(turns) for turns in cases]
    for size in (1, 3):
        conversation_repair.cheapest.cache_clear()
        monkeypatch.setattr(conversation_repair, "PIECE", size)
        assert [repair(turns) for turns in cases] == whole


def test_a_long_conversation_is_repaired_in_pieces():
    cost, audit = repair("ua" * 5000 + "u" + "ua" * 5000)
    assert (cost, len(audit) - audit.count("I")) == (3, 20_001)


def test_faults_edits_and_repaired_turns(spark):
    # Made-up turns: a system turn out of place, a blank one, a repeated one, an unfinished one and one without a role.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", " \t"), (1, 4, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"), (1, 7, "user", "and"),
        (2, None, "system", "Be brief."), (2, None, "user", "So?"), (2, 0, None, "Yes."),
        (3, 1, "user", None),
        (None, 1, "user", "Lost."),
    ]
    found, repaired = repair_conversations(spark.createDataFrame([(*row, "x") for row in rows], "conv_id int, turn int, role string, text string, audit string"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [tuple(row) for row in found.select(names).orderBy("conv_id").collect()] == [
        (1, 3, 1, 1, 1, 2, 12, "KDKDD"),
        (2, 0, 0, 0, 0, 1, 3, "KKR"),
        (3, 0, 1, 0, 0, 0, 4, "D"),
    ]
    turns = [tuple(row) for row in repaired.orderBy("conv_id", "turn_no").collect()]
    assert turns == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be brief."), (2, 1, "user", "So?"), (2, 2, "assistant", "Yes."),
    ]
    digests = dict(map(tuple, turn_digests(repaired).collect()))
    assert digests == {
        1: hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest(),
        2: hashlib.sha256(b"system:Be brief.\nuser:So?\nassistant:Yes.").hexdigest(),
    }


def test_no_conversations(spark):
    found, repaired = repair_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert found.count() == repaired.count() == turn_digests(repaired).count() == 0
