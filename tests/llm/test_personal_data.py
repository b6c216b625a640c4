"""Personal data: patterns, checksums, context words. All data below is made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from adtide.llm.personal_data import emails, find_spans, luhn, mod_97, personal_data

ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@given(st.text(alphabet="ab.@- é", max_size=40))
def test_addresses_equal_the_plain_pattern(text):
    assert list(emails(text)) == [m.span() for m in ADDRESS.finditer(text)]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")


def test_kinds_and_context():
    def kinds(text: str | None) -> list[str]:
        return [s[0] for s in find_spans(text)]

    assert kinds("mail a.b@example.org from 10.0.0.255, not 10.0.0.256") == ["email", "ip"]
    assert kinds("pay 4111 1111 1111 1111 or 4111-1111-1111-1112") == ["card"]
    assert kinds("+1 (555) 010-9999 and +12 34") == ["phone"]
    assert kinds("account GB82 WEST 1234 5698 7654 32") == ["iban"]
    assert kinds("ssn 078-05-1120") == ["ssn"] and kinds("part 078-05-1120") == []
    assert kinds("call 555-010-9999") == ["national_phone"] and kinds("code 555-010-9999") == []
    assert kinds(None) == kinds("") == []


def test_further_kinds_give_way_where_they_overlap():
    many = "call 555-010-9999, a@b.cc " * 20_000
    assert [s[0] for s in find_spans(many)] == ["national_phone", "email"] * 20_000
    assert [s[0] for s in find_spans("call +1 555-010-9999 or 555-010-9998")] == ["phone", "national_phone"]


def test_long_runs_take_no_repeated_attempts():
    assert find_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, "x"), (None, "a@b.cc", "x"), (2, "é a@b.cc", "x"), (2, "é a@b.cc", "x")], "doc_id bigint, text string, spans string")
    got = sorted(((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in personal_data(table).collect()))
    assert got == [(0, [("email", 0, 6)]), (1, []), (2, [("email", 2, 8)]), (2, [("email", 2, 8)])]
    assert personal_data(table.limit(0)).count() == 0
