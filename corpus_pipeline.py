"""Build a training mix from raw documents: filter, deduplicate lines and documents, decontaminate, and mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.llm.decontamination import drop_contaminated
from tidemere.llm.frames import checkpoint_step
from tidemere.llm.line_runs import drop_repeated_line_runs
from tidemere.llm.mixing import mix_sources
from tidemere.llm.near_duplicates import SimilaritySpec, drop_near_duplicates
from tidemere.llm.quality import drop_rejected, train_quality_model
from tidemere.llm.queries import read_table, training_mix


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and zero-word documents using a classifier trained on the `labels` table."""
    return drop_rejected(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line runs of at least three lines or fifty words, and any line found in ten or more documents.

    Documents left empty by this are dropped, and `n_chars` is recomputed.
    """
    return drop_repeated_line_runs(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates. Documents without words are in no group."""
    return drop_near_duplicates(docs, SimilaritySpec(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per sampled copy of a document, numbered by `copy_no`."""
    return mix_sources(docs, training_mix())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, checkpointing each result as Parquet on shared storage.

    See each stage's operator for how it handles nulls, ties, duplicate rows and extra columns. An empty
    input table produces an empty mix.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
