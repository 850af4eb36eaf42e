"""From raw documents to packed training sequences, in five stages.

    documents -> good ones -> without repeated lines -> one of each group of near duplicates
              -> without long strings of earlier documents -> places in sequences of 2048 tokens

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the columns of ``docs``.
:func:`run` writes each result as Parquet into the session's shared folder and starts the next stage from the files, so that
a lost executor costs one stage at most. Null and empty texts, repeated rows and further columns pass through as each
operator's docstring says; empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import fuzzy_lines, jaccard_join, packing, quality_votes, repeated_spans
from tidemark.llm.queries import tokenizer_file
from tidemark.session import scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep. The measured documents are checkpointed."""
    return _restored(quality_votes.judge(quality_votes.measure(_carried(docs))).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier place has, exactly or nearly."""
    return _restored(fuzzy_lines.remove_repeated_lines(_carried(docs)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; of rows with the same id one stays, those without an id all do."""
    firsts = jaccard_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = docs.join(firsts, "doc_id", "left_semi").withColumn("_copy", copy).where("_copy = 1")
    return kept.select(_columns(docs)).unionByName(docs.where("doc_id is null"))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without 50-byte strings of earlier ones; a character that a cut splits goes as a whole."""
    whole = F.expr("replace(make_valid_utf8(cast(kept as string)), '\\uFFFD', '')")
    cut = repeated_spans.remove_repeats(_carried(docs))
    return _restored(cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of a document with text: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    texts = docs.where("text != ''").select("doc_id", "text")
    return packing.pack(packing.cut_documents(texts, tokenizer_file("word_bpe_49k.json"), keep_ids=False), order=("doc_id", "piece"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", drop_repeated_strings),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{name}`") for name in docs.columns]


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that none clashes with a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"))


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` after :func:`_carried`, with ``n_chars`` counted anew if there is one."""
    columns = {name: F.col("_row").getField(name) for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[value.alias(name) for name, value in columns.items()])
