"""The whole pipeline on made-up documents: what each stage must drop, and the order of the token files."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, scratch_dir):
    rng = random.Random(5)
    words = ["w" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def text(n: int = 60) -> str:
        return " ".join(rng.choices(words, k=n))

    clean = {key: text() for key in [*range(100), *range(1000, 2000)]}
    # "vilestscum" stands for an insult; the word is made up for the test.
    toxic = {key: f"{text(30)} vilestscum horridfool {text(30)}" for key in [*range(100, 200), *range(2000, 3000)]}
    copies = {200 + key: clean[key] for key in range(10)} | {210: clean[20] + " more"}
    question = text(15)
    leaked = {300: f"{text()} {question.upper()} {text()}"}
    odd = {400: None, 401: "", None: text()}
    every = clean | toxic | copies | leaked | odd
    rows = [(key, t, "en", "web" if (key or 0) % 2 else None, len(t or "")) for key, t in every.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = [(key, 1, int(key in toxic)) for key in [*clean, *toxic] if key % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], [set(toxic), {*copies, 401}, {300}], strict=True):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept))
        assert before - after == gone, name
        kept.write.parquet(os.path.join(scratch_dir, name))
        docs = spark.read.parquet(os.path.join(scratch_dir, name))
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir)
    mixed.write.parquet(os.path.join(scratch_dir, "mixed"))
    order = [r.doc_id for r in mixed.collect()]
    assert {*order} <= {*clean, None} and len(order) > len(clean)
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(os.path.join(scratch_dir, "mixed")), scratch_dir)
    assert [r.doc_id for r in found.orderBy("start").collect()] == order
