"""From raw documents to token files for language-model training.

Each stage takes all documents that the one before it kept.  The stages reject
low quality, keep one document of each group of near copies, cut benchmark
passages out, sample to target shares, and write token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import decontaminate, mixing, ngram_join, quality_classifier, token_files
from wxlake.llm.store import keep
from wxlake.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; of a repeated doc_id, those rows that it accepts."""
    scores = quality_classifier.score_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = scores.groupBy("doc_id").agg(F.max("predicted").alias("best")).where("best = 0").select(F.col("doc_id").alias("id"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["id"]), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = ngram_join.similar_documents(docs, ngram=5, percent=80)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of ten words or more that benchmark items have."""
    cut = decontaminate.without_passages(docs, read_table(spark, sf_dir, "benchmark"), size=10)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample as large as the corpus in which rare sources, languages and topics weigh more.

    No document is taken more than four times; one without words is taken once.
    """
    return mixing.draw_sample(docs, repeats=4)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns each one's place in them."""
    folder = token_files.token_folder(docs)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_tokens(token_files.write_tokens(docs, folder, tokenizer), folder)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing sources to target weights", sample_to_targets),
    ("token-ID / binary output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "stage")
    return docs
