"""Signatures against exact multiset overlap, and classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from adtide.llm import near_duplicates as module
from adtide.llm.near_duplicates import SIMILARITY, elements, near_duplicates, signatures, words_of


def runs(text: str | None) -> Counter:
    words = words_of((text or "").encode())
    return Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))


def plain_overlap(left: str | None, right: str | None) -> float:
    a, b = runs(left), runs(right)
    return (a & b).total() / (a | b).total()


def made_up_texts(seed: int, groups: int) -> list[str | None]:
    """Random words; of each text some copies with a few words changed, and a text that repeats itself."""
    rng = random.Random(seed)
    texts: list[str | None] = ["", None, "...", "one two", "One, two!", "one two three", "a b c d e " * 400]
    for _ in range(groups):
        words = [str(rng.randrange(5000)) for _ in range(rng.choice([30, 80, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(100))
            texts.append(" ".join(copy))
    return texts


def test_overlap_of_elements_is_exact():
    texts = made_up_texts(1, 10)
    sets = [set(part.tolist()) for part in elements([words_of((text or "").encode()) for text in texts])]
    for a, left in zip(sets, texts, strict=True):
        for b, right in zip(sets, texts, strict=True):
            assert len(a & b) / len(a | b) == pytest.approx(plain_overlap(left, right))


def test_registers_agree_as_often_as_multisets_overlap():
    parts = ["a b c d e ", "b c d x y ", "q r s t u "]
    errors = []
    for seed in range(150):
        rng = random.Random(seed)
        left, right = ("".join(f"{seed} {run * rng.randrange(1, 9)}" for run in parts) for _ in range(2))
        a, b = signatures([words_of(left.encode()), words_of(right.encode())])
        errors.append((a == b).mean() - plain_overlap(left, right))
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < 0.07


def classes_of_all_pairs(texts: list[str | None]) -> list[int]:
    parent = list(range(len(texts)))

    def root(at: int) -> int:
        return at if parent[at] == at else root(parent[at])

    counted = [runs(text) for text in texts]
    for a, left in enumerate(counted):
        for b, right in enumerate(counted[:a]):
            shared = sum(min(count, right[run]) for run, count in left.items())
            if shared / (left.total() + right.total() - shared) >= SIMILARITY:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [root(at) for at in range(len(texts))]


def test_classes_equal_those_of_all_pairs(spark):
    texts = made_up_texts(2, 40)
    parent = list(range(len(texts)))

    def root(at: int) -> int:
        return at if parent[at] == at else root(parent[at])

    for a in range(len(texts)):
        for b in range(a):
            if plain_overlap(texts[a], texts[b]) >= SIMILARITY:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rows = [(key, text, "x") for key, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[8], (None, "one two", None)], "doc_id int, text string, class_id string")
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in found) == Counter([*((k, root(k)) for k in range(len(texts))), (8, root(8)), (None, None)])


def around_the_threshold(count: int) -> list[str]:
    """Each text changes two to four words of the same made-up text, so overlaps spread around the threshold."""
    rng = random.Random(1)
    words = [f"word{at}" for at in range(100)]
    places, texts = rng.sample(range(100), 20), []
    for _ in range(count):
        copy = list(words)
        for at in rng.sample(places, rng.randint(2, 4)):
            copy[at] = f"new{rng.randrange(3)}"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [module.BLOCK, 20_000])
def test_large_group_around_the_threshold_keeps_all_links(spark, monkeypatch, block):
    """Also where the group is split into blocks."""
    monkeypatch.setattr(module, "BLOCK", block)
    texts = around_the_threshold(400)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(classes_of_all_pairs(texts)))


def test_links_grow_in_step_with_the_texts():
    """A task gives at most one link per text, and none between texts of one class."""
    for count in (200, 400):
        words = [words_of(text.encode()) for text in around_the_threshold(count)]
        signature, texts = signatures(words).view(np.uint8)[:, ::8], elements(words)
        links = list(module.joining_links(np.arange(count), signature, texts))
        assert count / 2 < len(links) < count
        assert not list(module.joining_links(np.zeros(count, int), signature, texts))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
