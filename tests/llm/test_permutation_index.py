"""Nearest vectors against brute force, with ties and vectors that can't take part."""

from __future__ import annotations

import numpy as np
import pytest

from adtide.llm.permutation_index import nearest

KIND = "vec_id long, embedding array<float>"


def test_small_table_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8)).astype(np.float32)
    x[50:60] = x[7]
    odd = [(1000, None), (1001, [0.0] * 8), (1020, [None] + [1.0] * 7), (1040, [float("nan")] * 8), (None, [9.0] * 8), (1060, [1.0])]
    table = spark.createDataFrame([(key, row.tolist()) for key, row in enumerate(x)] + odd, KIND)
    found = {(row.query_id, row["rank"]): row.vec_id for row in nearest(table).collect()}
    expected = {}
    for query in range(0, 200, 20):
        scores = (x.astype(float) * x[query].astype(float)).sum(axis=1)
        order = [key for key in np.lexsort((np.arange(200), -scores)) if key != query][:20]
        expected |= {(query, rank): key for rank, key in enumerate(order, 1)}
    assert found == expected


@pytest.mark.parametrize("count", [500, 3000])
def test_most_of_the_nearest_are_found(spark, count):
    x = np.random.default_rng(5).normal(size=(count, 48)).astype(np.float32)
    table = spark.createDataFrame([(key, row.tolist()) for key, row in enumerate(x)], KIND)
    found = {(row.query_id, row.vec_id) for row in nearest(table).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(len(scores)), np.arange(0, count, 20)] = -np.inf
    wanted = {(20 * at, int(key)) for at, row in enumerate(scores) for key in np.argsort(-row)[:20]}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], KIND)).count() == 0
