"""From raw documents to token files for training, in five stages.

Each stage takes what the one before it kept, as a written table, and returns a
table with the columns of ``documents``; the last one writes token files and
returns each document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import jobs
from adtide.llm.curriculum import plan_mix, training_sequence
from adtide.llm.decontamination import benchmark_overlap
from adtide.llm.near_duplicates import one_of_each_class
from adtide.llm.toxicity import THRESHOLD, toxicity, train
from adtide.llm.work import stored
from adtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` doesn't take for toxic; those without text stay."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    # The documents travel in a struct of their own, where no column of theirs can clash with the score.
    scored = toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where((F.coalesce("text", F.lit("")) == "") | (F.col("toxicity") < THRESHOLD)).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``; a row without ``doc_id`` stays."""
    found = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it; those without words are not read."""
    return training_sequence(plan_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in token files, which keep the order of the stored rows.

    Documents that aren't read from files are ordered by ``doc_id``.
    """
    stored_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return jobs.encoded_positions(docs, stored_order if docs.inputFiles() else None)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
