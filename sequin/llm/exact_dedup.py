"""Exact duplicate texts, found by merging sorted runs of digests in a tree.

Every input partition forms one run of text digests. In each round, sixteen neighbouring
runs are merged into one, and each digest keeps its smallest document and its count. The
last round merges what is left. A text with very many copies is therefore reduced to one row
per run before it travels on. Results return the same way, first to the runs and then to the copies within each,
so no task ever receives all copies of a text.

Texts count as equal when they are identical after each run of blanks becomes one space. A
null text is an empty one. Two texts merge only if SHA-256 and a second, independent hash agree.
A null id ranks behind all others, and of rows that repeat id and text just one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.llm.columns import BLANK_RUN, checkpointed

FAN_IN = 16
ROUNDS = 3
KEYS = ["digest", "proof"]

#: The same groups in DuckDB SQL.
EXACT_GROUPS_SQL = r"""
WITH normal AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM normal
WINDOW same AS (PARTITION BY text_sha256)
"""


def normal_text(text: Column) -> Column:
    """The text with every run of blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_RUN, " ")


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    normal = docs.withColumn("_normal", normal_text(docs[text]))
    return normal.withColumns(
        {"digest": F.unhex(F.sha2("_normal", 256)), "proof": F.xxhash64("_normal")}
    ).drop("_normal")


def merged_runs(runs: DataFrame, fan_in: int = FAN_IN, rounds: int = ROUNDS) -> DataFrame:
    """One row per digest: its first document and the number of copies.

    ``runs`` has ``run`` (long), the digest columns, ``first`` (a struct that orders documents) and
    ``copies``. Structs make Spark aggregate by sorting, so each round is a merge of sorted runs.
    """
    for _ in range(rounds - 1):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *KEYS)
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
    return runs.groupBy(*KEYS).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the one that stays of its group of equal texts.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    prints = checkpointed(
        with_digest(rows).select("doc_id", *KEYS, F.monotonically_increasing_id().alias("row"))
    )
    # The upper bits of the row number are the number of the partition that made it.
    prints = prints.withColumn("run", F.shiftright("row", 33))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = prints.groupBy("run", *KEYS).agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    # Each run learns what became of its texts, and passes that on to their copies within the run.
    results = runs.select("run", *KEYS).join(merged_runs(runs), KEYS)
    return prints.join(results, ["run", *KEYS]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )


def without_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged, whatever their names."""
    kept = exact_groups(docs, doc_id, text).where("kept").select("doc_id", "digest")
    named = docs.select(
        F.struct("*").alias("doc"), docs[doc_id].alias("id"), F.unhex(F.sha2(normal_text(docs[text]), 256)).alias("text_digest")
    )
    same = named["id"].eqNullSafe(kept["doc_id"]) & (named["text_digest"] == kept["digest"])
    # Ids and digests are unique in ``kept``; the last step only thins out rows that repeat both.
    return named.join(kept, same, "left_semi").dropDuplicates(["id", "text_digest"]).select("doc.*")
