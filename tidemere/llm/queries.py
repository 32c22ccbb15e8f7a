"""Queries that apply each operator to a full corpus, stored in one directory as `<table>.parquet` files.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.llm.decontamination import find_contamination
from tidemere.llm.line_runs import remove_repeated_line_runs
from tidemere.llm.main_text import extract_main_text
from tidemere.llm.mixing import MixSpec, allocate_copies, round_robin_weights
from tidemere.llm.near_duplicates import SimilaritySpec, near_duplicate_groups
from tidemere.llm.neighbours import build_index, search
from tidemere.llm.pseudonyms import pseudonymise
from tidemere.llm.quality import score_quality, train_quality_model
from tidemere.llm.repeated_spans import remove_repeated_spans
from tidemere.llm.token_counts import count_tokens, read_piece_scores
from tidemere.storage import literal_path

KEY_SETTING = "spark.tidemere.pseudonyms.secret"
EXAMPLE_KEY = "an example key, which hides nothing"
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def training_mix() -> MixSpec:
    """Return a mix with round-robin source weights 3, 1, 2, a 1.5x corpus budget and at most 2 copies per document."""
    return MixSpec(round_robin_weights(3, 1, 2), budget=1.5, max_copies=2)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the secret key from the `KEY_SETTING` session config."""
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"),
        spark.conf.get(KEY_SETTING, EXAMPLE_KEY),
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("replacements.kind")), ",")
    n_replaced = F.size("replacements").cast("long")
    return pseudonymised.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    docs = read_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), width=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `training_mix`."""
    allocated = allocate_copies(
        read_table(spark, data_dir, "documents"), training_mix()
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    lengths = F.transform("removed_spans", lambda span: span["end"] - span["start"])
    n_removed = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count tokens per document with a SentencePiece vocabulary, loaded from `TOKENIZER_DIR` by default."""
    scores = read_piece_scores(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), scores).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality and toxicity probabilities and a `keep` flag for each document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", "quality_score", "toxic_score", "keep"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose 3-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilaritySpec(shingle_words=3, threshold=0.85),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of 3 lines or 50 words, and lines found in 10 or more documents, keeping the first occurrence."""
    deduplicated = remove_repeated_line_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
