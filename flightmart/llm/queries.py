"""The corpus operators applied to whole tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.chat_perspectives import rotate_perspectives
from flightmart.llm.exact_dedup import exact_duplicates
from flightmart.llm.language_model import score_texts
from flightmart.llm.length_buckets import pack_by_length
from flightmart.llm.license_scan import scan_licenses
from flightmart.llm.merge_automaton import decode_words, encode_words
from flightmart.llm.near_dedup import near_duplicates
from flightmart.llm.quality import score_quality, train_quality
from flightmart.llm.sentencepiece_codec import decode_pieces, encode_pieces
from flightmart.llm.token_counts import count_tokens
from flightmart.llm.vector_dedup import similar_vectors


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which one stays of all those with the same text."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, its group of near copies and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training batches of all documents, by length."""
    return pack_by_length(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each conversation as told to train every one of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's size in bytes and byte-level BPE tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(docs, train_quality(docs, labels.where(~held_out)))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under models learned from six sevenths of the ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return score_texts(docs, ~held_out, ranks).withColumn("held_out", held_out)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector, its near copies of the same label and whether it is the one to keep."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_words(encode_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer), tokenizer)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
