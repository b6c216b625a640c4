"""Mixing sources: targets, nearness of what is taken, and training order."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtide.llm.curriculum import PHASES, plan_mix, training_sequence

DOCS = "doc_id bigint, text string, source string, size string"


def filled(sizes: list[int], weights: list[float], total: float, cap: float) -> list[float]:
    """Targets by repeated resharing of what is above a cap."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = (total - sum(targets[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        over = {i for i in open_ if level * weights[i] > cap * sizes[i]}
        for i in over or open_:
            targets[i] = cap * sizes[i] if over else level * weights[i]
        open_ -= over or open_
    return targets


def test_targets_and_taken_words(spark):
    counts = {"a": 40, "b": 300, "c": 10, "d": 500, None: 60}
    rows = [(i, "w " * (1 + i % 7), s, "") for s, n in counts.items() for i in range(n)]
    rows += [(1000, None, "a", ""), (1001, "", "b", "")]
    plan = plan_mix(spark.createDataFrame(rows, DOCS).repartition(5)).withColumn("source", F.col("doc.source"))
    by = {r.source: r for r in plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("source_size").alias("whole")).collect()}
    sizes = [by[s].size for s in counts]
    want = filled(sizes, [3, 1, 2, 3, 1], 1.5 * sum(sizes), 2)
    for source, target in zip(counts, want, strict=True):
        assert abs(by[source].target - target) < 1e-6 and by[source].whole == by[source].size
        assert abs(by[source].taken - target) <= 7
    assert plan.where("taken > 2 * size").count() == 0
    again = plan_mix(spark.createDataFrame(rows, DOCS))
    assert sorted(map(str, again.select("doc", "positions").collect())) == sorted(map(str, plan.select("doc", "positions").collect()))


def test_shares_follow_the_schedule_over_time(spark):
    rows = [(i, "one two", "abc"[i % 3], "") for i in range(6000)]
    plan = plan_mix(spark.createDataFrame(rows, DOCS), share=0.6)
    read = plan.select("doc.source", F.explode("positions").alias("at"))
    found = {(r.source, r.phase): r["count"] for r in read.groupBy("source", F.floor(F.col("at") * 3).alias("phase")).count().collect()}
    for phase, weights in enumerate(PHASES):
        total = sum(found[s, phase] for s in "abc")
        for source, weight in zip("abc", weights, strict=True):
            assert abs(found[source, phase] / total - weight / sum(weights)) < 0.01
    order = [tuple(r) for r in training_sequence(plan).collect()]
    assert len(order) == read.count() and {len(r) for r in order} == {4}


def test_an_empty_table_and_texts_without_words(spark):
    empty = spark.createDataFrame([], DOCS)
    assert plan_mix(empty).count() == 0
    rows = plan_mix(spark.createDataFrame([(1, None, None, ""), (1, None, None, "")], DOCS)).collect()
    assert [(r.size, r.taken, r.positions) for r in rows] == [(0, 0, [])] * 2
