"""Turns raw documents into training batches: good documents, one of each group of copies, packed by length."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.exact_dedup import exact_duplicates
from flightmart.llm.length_buckets import pack_by_length
from flightmart.llm.near_dedup import near_duplicates
from flightmart.llm.quality import keep_good, train_quality
from flightmart.llm.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; a row repeated with the same id and text stays once."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id", F.col("text_hash").alias("dropped_hash"))
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents laid out in batches of a similar number of tokens."""
    return pack_by_length(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to shared storage and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
