"""The byte-context model against a plain one that follows the definition, and odd rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtide.llm import language_model
from adtide.llm.language_model import ORDER, score_texts

TEXTS = ["the cat sat on the mat", "The  cat\tate", "", None, "the the the the hat", "über die Katze 東京", "zzz", "a" * 3000, "the cat sat on the mat"]


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return lowered.split()


def plain_chance(trie: dict[bytes, Counter], context: bytes, byte: int) -> float:
    """Escape from context to context, leaving out what longer ones have seen."""
    excluded, chance = set(), 1.0
    for n in range(ORDER, -1, -1):
        counts = {b: c for b, c in trie[context[len(context) - n :]].items() if b not in excluded}
        total = sum(counts.values())
        if byte in counts:
            return chance * (counts[byte] - 0.5) / total
        if total:
            chance *= len(counts) / 2 / total
        excluded |= set(counts)
    return chance / (256 - len(excluded))


@pytest.fixture
def learnt() -> dict[bytes, Counter]:
    trie: dict[bytes, Counter] = defaultdict(Counter)
    for key, text in enumerate(TEXTS):
        if key % 3:
            line = b"\xff" * ORDER + " ".join(words(text)).encode() + b"\xff"
            for at in range(ORDER, len(line)):
                for n in range(ORDER + 1):
                    trie[line[at - n : at]][line[at]] += 1
    return trie


def test_scores_equal_those_of_a_plain_model(spark, learnt):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = Counter(w for key, text in enumerate(TEXTS) if key % 3 for w in [*words(text), ""])
    total, kinds = tokens.total(), len(tokens)
    for key, text in enumerate(TEXTS):
        line = b"\xff" * ORDER + " ".join(words(text)).encode() + b"\xff"
        want = sum(math.log10(plain_chance(learnt, line[at - ORDER : at], line[at])) for at in range(ORDER, len(line)))
        base = sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*words(text), ""])
        row = found[key]
        assert row.score == pytest.approx(want, rel=1e-5)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(words(text)) + 1, total)
        assert row.n_known == sum(w in tokens for w in [*words(text), ""])


def test_chances_of_all_bytes_add_up_to_one(learnt):
    for context in (b"\xff\xff\xff\xff\xff", b"the c", b"n the", b"qqqqq"):
        assert sum(plain_chance(learnt, context, byte) for byte in range(256)) <= 1 + 1e-9


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert found[1].score == pytest.approx(-3 * math.log10(256), rel=1e-6)
    assert found[None].n_tokens == 1 and found[None].n_known == 0
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def word_block(key: int, counts: dict[bytes, int]) -> pa.RecordBatch:
    columns = {"block": [key], "words": pa.array([list(counts)], pa.list_(pa.binary())), "seen": pa.array([list(counts.values())], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_pydict(columns)


def test_words_are_counted_over_all_blocks():
    blocks = [{b"": 3, b"cat": 2, b"the": 0}, {b"": 1}, {b"cat": 5, b"\xff\xfe": 0, b"the": 0}]
    rows = list(language_model._word_questions(1)(word_block(key, counts) for key, counts in enumerate(blocks)))
    *answers, size = (row for batch in language_model._word_answers(iter(rows)) for row in batch.to_pylist())
    found = {row["block"]: language_model._decompressed(row["counts"], np.int64).tolist() for row in answers}
    assert found == {0: [4, 7, 0], 1: [4], 2: [7, 0, 0]}
    assert (size["block"], size["tokens"], size["kinds"]) == (None, 11, 2)
    (empty,) = language_model._word_answers(iter([]))
    assert empty.select(["tokens", "kinds"]).to_pylist() == [{"tokens": 0, "kinds": 0}]


def test_counts_of_a_block_are_converted_once_for_all_tasks(monkeypatch):
    block, calls = word_block(1, {b"%d" % n: n for n in range(500)}), []
    monkeypatch.setattr(np, "array", lambda *given, array=np.array, **named: calls.append(given) or array(*given, **named))

    def conversions(parts: int) -> int:
        calls.clear()
        assert sum(batch.num_rows for batch in language_model._word_questions(parts)(iter([block]))) == parts
        return len(calls)

    assert conversions(40) == conversions(2)
