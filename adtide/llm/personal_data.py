"""Finding personal data in text.

Regular expressions propose spans, checksums confirm them (Luhn for card
numbers, mod-97 for bank accounts), and words nearby move a span's score.
E-mail addresses, IP addresses, card numbers and phone numbers in
international form count wherever they pass their checks. Bank accounts,
social security numbers and phone numbers in national form need a score of
``LEAST_SCORE``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])")
NOT_DIGIT = re.compile(r"[^0-9]")

#: The order of kinds that start at the same place.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "national_phone")
BASE_KINDS = KINDS[:4]
#: Score of a span that passes its checks, before the words around it count.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4, "national_phone": 0.4}
#: Words that make a kind likelier when they stand within ``NEAR`` characters of a span.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security"),
    "national_phone": ("phone", "call", "tel", "mobile", "fax"),
}
NEARBY = {kind: re.compile(rf"(?<![a-z])(?:{'|'.join(words)})", re.IGNORECASE) for kind, words in CONTEXT.items()}
NEAR = 40
BONUS = 0.2
LEAST_SCORE = 0.6

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long words cost no repeated attempts."""
    done = 0
    for m in DOMAIN.finditer(text):
        at = m.start()
        head = text[max(done, text.rfind("@", 0, at) + 1) : at]
        local = len(head) - len(head.rstrip(LOCAL_CHARS))
        if local:
            done = m.end()
            yield at - local, done


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass the checks of their kind."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if mod_97(m[0]):
            yield "iban", *m.span()
    yield from (("ssn", *m.span()) for m in SSN.finditer(text))
    yield from (("national_phone", *m.span()) for m in NATIONAL_PHONE.finditer(text))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of a text's personal data, by start; offsets are characters, ends exclusive.

    A span of the kinds beyond ``BASE_KINDS`` is left out where it overlaps one of these.
    """
    kept: list[tuple[str, int, int, float]] = []
    text = text or ""
    covered = bytearray(len(text))
    for kind, start, end in proposals(text):
        near = NEARBY[kind].search(text[max(0, start - NEAR) : start]) or NEARBY[kind].search(text[end : end + NEAR])
        score = min(1.0, SCORES[kind] + BONUS * bool(near))
        if kind in BASE_KINDS or score >= LEAST_SCORE and covered.find(1, start, end) < 0:
            kept.append((kind, start, end, score))
            covered[start:end] = b"\x01" * (end - start)
    return sorted(kept, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(text.as_py())]
            for text in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its spans of personal data.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    result has ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``,
    ``score``). A null or empty text has no spans; repeated rows give repeated
    rows; an empty table gives an empty result.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_find, SCHEMA)
