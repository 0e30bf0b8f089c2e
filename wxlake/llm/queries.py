"""Corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm import byte_bpe, decontaminate, html_text, mixing, ngram_join, phrases
from wxlake.llm import quality_classifier, substring_dedup, warc
from wxlake.llm import quality_rules as rules
from wxlake.llm import token_files as tokens
from wxlake.llm.store import keep
from wxlake.sources.tables import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), ngram=3, percent=90)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = substring_dedup.without_repeats(read_table(spark, folder, "documents"), size=13)
    left = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "))) + 1)
    return cut.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - left).cast("long").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words inside ten-word passages of benchmark items, and those items."""
    found = decontaminate.find_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"), size=10
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's place in the token files, and a checksum of its ids read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents")
    target = tokens.token_folder(documents)
    return tokens.read_tokens(tokens.write_tokens(documents, target, tokenizer), target)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality and boilerplate rules keep it."""
    return rules.apply_rules(read_table(spark, folder, "documents")).drop("common_lines", "row_key")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from four fifths of the labelled ones."""
    return quality_classifier.score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), least_score=0.3
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's record in newly written web archives says."""
    pages = read_table(spark, folder, "pages")
    target = warc.archive_folder(pages)
    return warc.read_archives(warc.write_archives(pages, target, least_bytes=0), target)


def mixture(spark: SparkSession, folder: str, sample: float = 0.5) -> DataFrame:
    """Each document's probability, and the choice, for a sample of half the corpus.

    It mixes sources, languages and topics more evenly and repeats no document.
    """
    documents = read_table(spark, folder, "documents")
    weighted = mixing.mix_weights(documents, sample=sample, repeats=1)
    return weighted.select("doc_id", "source", "lang", "topic", "tokens", "weight", "kept")


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Checksums of every document's token ids, and of the bytes that the stored ids decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = keep(byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks), "token-ids")
    listed = F.replace(F.col("ids").cast("string"), F.lit(","))  # [1 2 3]
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.substring(listed, F.lit(2), F.length(listed) - 2), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), longest=4, least=30, covered=80, top=2000)
