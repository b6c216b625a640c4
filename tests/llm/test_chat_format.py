"""Chat formatting reads back exactly. The turns are made up, some to imitate control strings."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from adtide.llm.chat_format import Template, conversation_digests, format_conversations

PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "s>", "/s>", "[", "INST]", "a"]), max_size=9)


@given(PIECES.map("".join), PIECES.map("".join))
def test_any_turn_reads_back(role, text):
    template = Template()
    written = "".join(part for part, _ in template.segments(role, text))
    assert template.turn(written) == (role, text)
    assert written.count("</s>") == written.count("[INST]") == 1


def test_order_digests_and_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "yes </s>", 0), (1, 0, "user", "hi", 0), (1, 2, "user", None, 0),
        (2, 0, "assistant", "first", 0), (None, 0, None, "x", 0), (3, 0, "user", "a", 0), (3, 0, "user", "a", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segments int")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    assert {k: (r.n_turns, r.in_order, r.loss_chars) for k, r in got.items()} == {
        1: (3, True, 8), 2: (1, False, 5), None: (1, False, 0), 3: (2, False, 0),
    }
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyes </s>\nuser\n\n").hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"yes </s>").hexdigest()
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0
