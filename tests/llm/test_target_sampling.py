from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from adtide.llm.target_sampling import bit_planes, importance_ranks, weighted_sums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(word.encode()) % 10_000 for word in WORD.findall(lower)]


def _plainly(docs: list[tuple], target: list[str | None], percent: int) -> list[tuple]:
    """The same draw by plain loops."""
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(_buckets(text))
    for text in target:
        wanted.update(_buckets(text))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for key, text in docs:
        found = _buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    for number, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = number
    return sorted(map(tuple, rows), key=str)


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 3000, (7, 10_000)) * (rng.random((7, 10_000)) < 0.1), rng.integers(-9000, 9000, 10_000)
    assert np.array_equal(weighted_sums(counts, bit_planes(gains, 15)), counts @ gains)
    assert not weighted_sums(np.zeros((2, 10_000), np.int64), bit_planes(gains, 15)).any()


def test_draw_equals_plain_loops(spark):
    rng = random.Random(3)
    # Made-up words, some with capitals, accents, digits and control characters.
    words = [*(f"w{i}" for i in range(50)), "Été", "ÀB", "x\x01y", "日本", "no-one", "7"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 40, 900])))) for i in range(400)]
    docs += [(400, None), (401, ""), (7, docs[7][1]), (None, "w1 " * 30)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(9)] + [None]
    given = spark.createDataFrame([(*row, 1) for row in docs], "doc_id int, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance_ranks(given, wanted, percent=30)
    assert sorted(map(tuple, found.collect()), key=str) == _plainly(docs, target, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert importance_ranks(none, none).count() == 0
    assert importance_ranks(spark.createDataFrame([(1, "a")], "doc_id int, text string"), none).first().weight == math.floor(1000 * math.log(10_001 / 20_000))
