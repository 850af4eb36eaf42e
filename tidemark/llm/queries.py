"""Named queries over the text tables, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package to whole tables and reduce their outputs to ids, counts and digests.
Tokeniser files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_pair, fuzzy_lines, jaccard_join, kernel_quality, language_id, main_text, packing, permutation_index,
                          quality_votes, repeated_spans, slot_shards, source_divergence)
from tidemark.llm.storage import checkpoint
from tidemark.session import scratch_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, as count and digest, and the digest of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pair.encode_texts(documents, ranks).drop("text")
    return byte_pair.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or of its pieces, in as few training sequences of 2048 tokens as found."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(documents, tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packing.pack(pieces, order=("doc_id", "piece"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 with near equal bytes, through a stored slot map, and its place there."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = slot_shards.assign_shards(documents, scratch_folder(spark, "slot-map"), 40, "doc_id", "size", spare="text_crc32")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, by rules that vote with estimated accuracies."""
    measured = quality_votes.measure(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return quality_votes.judge(measured, failed=quality_votes.mostly_repeated()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, at a similarity of 0.8 on five-word shingles."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones, as counts and digest."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier place has exactly or nearly."""
    return fuzzy_lines.remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, by its text, markup and host; the text model is fitted to labelled documents."""
    languages, model = language_id.fit_trigrams(read(spark, data_dir, "documents").select("text", "lang"))
    return language_id.identify_languages(read(spark, data_dir, "pages").select("page_id", "url", "html"), languages, model)


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each source diverges from: the other sources of its language, and its 200 most excessive terms."""
    return source_divergence.audit_sources(read(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from labels of three quarters of the ids."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(0))
    measured = checkpoint(kernel_quality.add_statistics(documents).drop("text").withColumn("remainder", remainder))
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label IS NOT NULL")
    model = kernel_quality.fit(measured.where("remainder != 2").join(labels, "doc_id"), F.col("remainder") == 3)
    return kernel_quality.score(measured, model).select(
        "doc_id", (F.col("remainder") == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
