from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtide.llm import fingerprints
from adtide.llm.fingerprints import KEPT_BELOW, SPAN, containment, fingerprint, merged, text_hashes


def _words(seed: int, count: int) -> str:
    """Made-up text of random letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(count))


def test_a_fingerprint_holds_each_low_hash_of_the_single_shingles():
    text = _words(1, 300).replace(" ", "")
    single = {int(text_hashes(text[at : at + SPAN])[0]) for at in range(len(text) - SPAN + 1)}
    assert text_hashes(text).tolist() == sorted(h for h in single if h < int(KEPT_BELOW))


def test_long_texts_hashed_in_parts_give_the_same(monkeypatch):
    text = _words(2, 2000)
    whole = text_hashes(text)
    monkeypatch.setattr(fingerprints, "PART", 100)
    assert np.array_equal(text_hashes(text), whole)


def test_containment_and_union_of_unequal_texts(spark):
    long, short = _words(3, 20_000), _words(4, 1000)
    rows = [(long + " " + short, short, long), (long, short, long), (None, "", "..."), ("a", "A!", "b")]
    prints = spark.createDataFrame(rows, "a string, b string, c string").select(*(fingerprint(name).alias(name) for name in "abc"))
    found = prints.select(containment(F.col("b"), F.col("a")), containment(F.col("b"), F.col("c")), merged(F.col("b"), F.col("c")), "a", "b").collect()
    assert found[0][0] == pytest.approx(1, abs=0.02) and found[0][1] == 0
    assert found[1][0] == 0
    # Only the shingles across the seam are in the joined text alone.
    assert len(set(found[0][2]) ^ set(found[0].a)) <= SPAN
    # Texts without letters or digits share a fingerprint, and case and punctuation don't count.
    assert found[2].a == found[2].b and found[2][0] == found[2][1] == 1
    assert found[3].a == found[3].b and found[3][1] == 0


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).count() == 0
