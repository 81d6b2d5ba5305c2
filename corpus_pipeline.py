"""From raw documents to token ids for language-model training, in five stages.

Each stage takes (spark, docs, warehouse folder), works on all documents that
the one before kept, and returns a table with the columns of ``documents``;
the last returns token ids. ``run`` writes each result to the shared folder
of ``spark.checkpoint.dir`` and reads it back as the next stage's input.

A stage drops documents by ``doc_id``. Rows without one are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.benchmark_leaks import find_leaks
from ballast.llm.byte_pairs import BytePairs, encode_and_decode, load_tokens
from ballast.llm.quality_rules import judge_documents
from ballast.llm.repeated_lines import remove_repeated_lines
from ballast.llm.similar_documents import similar_groups
from ballast.llm.storage import Scratch, broadcast_if_small


def _without(docs: DataFrame, gone: DataFrame, scratch: Scratch) -> DataFrame:
    gone = scratch.write(gone.select(F.col("doc_id").alias("gone_id")).distinct(), "gone")
    return docs.join(broadcast_if_small(gone), docs["doc_id"] == gone["gone_id"], "left_anti")


def reject_low_quality(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop texts that are short, repeat themselves or lie outside their language's perplexity band."""
    scratch = Scratch(spark, "pipeline-quality")
    return _without(docs, judge_documents(docs, scratch).where("not kept"), scratch)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Cut lines that repeat an earlier passage; a document that loses all its words goes."""
    cut = remove_repeated_lines(docs, Scratch(spark, "pipeline-lines")).where(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars"))
                          .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    scratch = Scratch(spark, "pipeline-similar")
    return _without(docs, similar_groups(docs, scratch).where("component_id != doc_id"), scratch)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that contain an item of the evaluation benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{warehouse}/benchmark.parquet"))
    return _without(docs, leaks, Scratch(spark, "pipeline-leaks"))


def encode_texts(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Token ids of each text (little-endian unsigned 32-bit), and whether they decode to exactly that text."""
    pairs = BytePairs(load_tokens())
    coded = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), pairs)
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes_to_text"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a warehouse folder."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{warehouse}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, warehouse), name.replace(" ", "-"))
    return docs
