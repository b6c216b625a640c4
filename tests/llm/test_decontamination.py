"""Benchmark passages in documents, against a direct comparison of word windows."""

from __future__ import annotations

import random

import pytest

from adtide.llm.decontamination import UPPER_WORD, benchmark_overlap, folded_words

DOCS = "doc_id bigint, text string, n_hit string"
ITEMS = "item_id bigint, text string"


def windows(words: list[bytes], n: int) -> list[tuple[int, tuple[bytes, ...]]]:
    return [(i, tuple(words[i : i + n])) for i in range(len(words) - n + 1)]


def expected(text: str | None, items: list[tuple[int | None, str | None]], n: int) -> tuple[int, set[str]]:
    words, hit, found = folded_words(text), set(), set()
    for item, wanted in items:
        parts = folded_words(wanted)
        patterns = {w for _, w in windows(parts, min(n, len(parts)))} if parts else set()
        for size in {len(p) for p in patterns}:
            for i, part in windows(words, size):
                if part in patterns:
                    hit.update(range(i, i + size))
                    found.update([str(item)] if item is not None else [])
    return len(hit), found


@pytest.mark.parametrize("block_words", [30_000, 20])
def test_matches_a_direct_comparison(spark, block_words):
    rng = random.Random(5)

    def draw(n: int) -> str:
        return " ".join(rng.choice(["Ab", "c", "é1", "dd", "x"]) for _ in range(n))

    items = [(i, draw(rng.randint(1, 9))) for i in range(8)] + [(3, "ab c"), (None, "c c c"), (9, None), (10, "?!")]
    docs = [(i, draw(rng.randint(0, 60)).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(30)]
    docs += [(None, "ab C"), (40, None), (41, ""), (0, docs[0][1])]
    got = benchmark_overlap(
        spark.createDataFrame([(*d, "mine") for d in docs], DOCS), spark.createDataFrame(items, ITEMS), 4, block_words
    ).collect()
    texts = dict(docs)
    assert len(got) == len(docs)
    for row in got:
        n_hit, found = expected(texts[row.doc_id], items, 4)
        assert (row.n_hit, set(row["items"]), row.n_words) == (n_hit, found, len(folded_words(texts[row.doc_id])))
        covered = sum(len(UPPER_WORD.findall(texts[row.doc_id][s.start : s.end])) for s in row.spans)
        assert covered == row.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "")], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [], [])]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
