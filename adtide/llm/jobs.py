"""Jobs over the text tables: each takes ``(spark, folder)`` and gives its whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import curriculum, decontamination, language_id, language_model, near_duplicates, permutation_index, personal_data, target_sampling, token_files, toxicity
from adtide.llm.work import fold_of
from adtide.sources.tables import read_table

#: The id that closes each document in token files.
END_ID = 2


def tokenizer_definition() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names, as JSON text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie inside benchmark passages, and in which items."""
    found = decontamination.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def encoded_positions(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write documents as token files and read them back: each one's place, length and checksum."""
    manifest = token_files.write_token_files(docs, tokenizer_definition(), END_ID, order)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in token files ordered by ``doc_id``."""
    return encoded_positions(read_table(spark, root, "documents"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the personal data found: counts, all spans, and a digest of those of the base kinds."""
    found = personal_data.personal_data(read_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words the mix takes and when training first reads it, in that order."""
    plan = curriculum.plan_mix(read_table(spark, root, "documents"), keep=["doc_id"])
    first = F.try_element_at("positions", F.lit(1))
    return plan.withColumn("position", first).orderBy(F.col("position").asc_nulls_last(), "place").select(
        "doc.doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "position"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones; the rest is held out."""
    docs, held_out = read_table(spark, root, "documents"), fold_of(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; the rest is held out."""
    docs, held_out = read_table(spark, root, "documents"), fold_of(F.col("doc_id"), 3) == 1
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return permutation_index.nearest(read_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learnt from nine tenths of them; the rest is held out."""
    held_out = fold_of(F.col("doc_id"), 10) == 0
    scored = language_model.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def benchmark_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    return target_sampling.importance_ranks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
