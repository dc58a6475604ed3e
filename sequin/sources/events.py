"""Login and transaction events: declared schemas, readers, dedup and validation.

Readers never infer a schema: stored values are read as declared and kept unchanged
(no trimming, case folding or Unicode change).  Collectors may deliver a row twice;
rows that share an ``event_id`` are exact copies, so one row per id is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

LOGIN_COLUMNS = [f.name for f in LOGIN_SCHEMA.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_login_events(spark: SparkSession, path: str) -> DataFrame:
    """Login events from Parquet with the declared schema."""
    return spark.read.schema(LOGIN_SCHEMA).parquet(path)


def read_transaction_events(spark: SparkSession, path: str) -> DataFrame:
    """Transactions from Parquet with the declared schema."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def one_per_id(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """One row per id.  Copies are identical, so which one survives does not matter."""
    return df.dropDuplicates([id_col])


def login_problem() -> Column:
    """Why a login row cannot take part in matching; null if it can."""
    return F.when(F.col("user_id").isNull(), F.lit("null_user_id")).when(F.col("ts").isNull(), F.lit("null_ts"))


def transaction_problem() -> Column:
    """Why a transaction cannot take part in matching; null if it can."""
    amount = F.col("amount")
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(amount.isNull(), F.lit("null_amount"))
        .when(F.isnan(amount), F.lit("nan_amount"))
    )


def login_quarantine(logins: DataFrame) -> DataFrame:
    """Login rows that cannot take part in matching: null ``user_id`` or null ``ts``.

    Rows with other status text are not quarantined; they take part without qualifying.
    """
    bad = logins.where(F.col("user_id").isNull() | F.col("ts").isNull())
    return one_per_id(bad).select("event_id", login_problem().alias("reason"), "user_id", "ts")


def transaction_quarantine(transactions: DataFrame) -> DataFrame:
    """Transactions that cannot take part: null ``user_id``, null or NaN ``amount``."""
    amount = F.col("amount")
    bad = transactions.where(F.col("user_id").isNull() | amount.isNull() | F.isnan(amount))
    return one_per_id(bad).select("event_id", transaction_problem().alias("reason"), "user_id", "amount")
