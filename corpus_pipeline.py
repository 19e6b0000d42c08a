"""Clean a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns documents with the same columns. The last stage
returns the token ids' sums of what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm import byte_bpe, decontaminate, near_copies, substrings, toxicity
from steerage.llm.language import held_out
from steerage.llm.tables import corpus_table, fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold. The model learns from the
    labelled documents outside the held-out third."""
    model = toxicity.train(docs, corpus_table(spark, base_dir, "labels").where(~held_out()))
    toxic = toxicity.score(docs, model).where(F.col("score") >= toxicity.THRESHOLD).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    others = near_copies.near_copies(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out passages that stand earlier in the corpus. What is left keeps its
    line ends and indents; documents that consist of nothing else go. Null and
    empty texts stay as they are."""
    found = substrings.remove_repeats(docs, spacing=True).where("n_removed > 0")
    cut = found.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.max(F.expr("n_removed < n_words")).alias("any_left"))
    left = docs.join(cut, "doc_id", "left").where("coalesce(any_left, true)")
    text = F.coalesce("kept", "text")
    sizes = {"n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("kept"))} if "n_chars" in docs.columns else {}
    return left.withColumns({**sizes, "text": text}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, re-parameterised ones included."""
    leaks = decontaminate.find_leaks(docs, corpus_table(spark, base_dir, "benchmark")).where("leaked").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token counts and check sums of what is left."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
