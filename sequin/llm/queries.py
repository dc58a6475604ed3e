"""Corpus queries over stored tables: read the documents, apply one operator, return its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sequin.llm import exact_dedup, language, packing, personal_data, quality, repeated_text, secrets, sentence_pieces, simhash, token_files
from sequin.llm.columns import count_kind, listed, with_file_rows
from sequin.llm.tokens import vocabulary
from sequin.sources.sinks import new_output_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays."""
    return exact_dedup.exact_groups(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the counts that the quality rules use, and whether it is kept."""
    verdicts = quality.judged(documents(spark, data_dir), labels(spark, data_dir), carried=["doc_id"])
    return verdicts.select(
        "doc.doc_id", *[F.col(f"measures.{c}") for c in quality.COUNTS], "base_failed", "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document that it is linked to."""
    return simhash.near_groups(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets found in its text."""
    return _span_report(
        secrets.find_secrets(documents(spark, data_dir), carried=["doc_id"]), ["assign", "access", "hex"]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data found in its text."""
    return _span_report(
        personal_data.find_personal_data(documents(spark, data_dir), carried=["doc_id"]), personal_data.KINDS
    )


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    return found.select(
        "doc.doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.array_sort("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 ids, with a checksum of its ids."""
    pieces = packing.packed_documents(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back from binary token files, with a checksum of its ids."""
    folder = new_output_dir(spark, "token-files")
    files = token_files.write_token_files(documents(spark, data_dir), folder, vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the language of its text, learned from the documents that aren't held out."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identified(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = sentence_pieces.encoded_pieces(documents(spark, data_dir), sentence_pieces.piece_table(spark, model))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that also occur elsewhere."""
    return repeated_text.without_repeats(with_file_rows(documents(spark, data_dir)), row="row").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
