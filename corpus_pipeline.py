"""Turns raw documents into packed training sequences.

Each stage reads what its predecessor kept. Between stages the documents are written as Parquet to the
shared job folder, so a lost executor never sends the run back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sequin.llm import queries
from sequin.llm.columns import stored
from sequin.llm.exact_dedup import without_exact_copies
from sequin.llm.packing import packed_documents
from sequin.llm.quality import good_documents
from sequin.llm.secrets import without_secrets
from sequin.llm.simhash import without_near_copies
from sequin.llm.tokens import vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, queries.labels(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked.

    Who holds a string is counted over all stored documents: of an example that many owners copied, just one copy is left.
    """
    return without_secrets(docs, corpus=queries.documents(spark, data_dir))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return packed_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed sequences."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
