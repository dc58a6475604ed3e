"""Tracking log: conform raw JSON tracking records to the twelve-field record table.

Each payload should be one JSON object whose keys are the record's fields.  Keys
match exactly (case-sensitive).  A JSON string gives its decoded text unchanged; a
number, boolean, object or array gives its compact JSON text; an absent key or a
JSON null gives null.  Producers spell the operation field either ``operationNname``
(the record's own spelling) or ``operationName``; the first wins when both are set.
Payloads that are not exactly one JSON object are rejected to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACKING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Payload key -> column of the conformed table, in the record's field order.
FIELDS = [
    ("time", "time"),
    ("entryid", "entry_id"),
    ("event", "event"),
    ("project", "project"),
    ("type", "type"),
    ("trackSign", "track_sign"),
    ("operationNname", "operation_name"),
    ("locationType", "location_type"),
    ("isLogin", "is_login"),
    ("platformName", "platform_name"),
    ("productCode", "product_code"),
    ("positionFullName", "position_full_name"),
]
ALTERNATE_OPERATION_KEY = "operationName"
RECORD_COLUMNS = [c for _, c in FIELDS]

_CORRUPT = "_corrupt_record"
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k, _ in FIELDS]
    + [T.StructField(ALTERNATE_OPERATION_KEY, T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)
_OBJECT_START = r"^\s*\{"


def read_tracking_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACKING_LOG_SCHEMA).parquet(path)


def _parsed(log: DataFrame) -> DataFrame:
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **strict}
    j = F.from_json(F.col("payload"), _PAYLOAD_SCHEMA, opts)
    # As the only element of a strict JSON array, the payload is one well-formed value.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    starts = F.col("payload").rlike(_OBJECT_START)
    is_object = F.coalesce(starts & alone, F.lit(False)) & j.isNotNull() & j.getField(_CORRUPT).isNull()
    return log.select("record_id", "received_ts", "payload", j.alias("_j"), is_object.alias("_is_object"))


def conform(log: DataFrame) -> DataFrame:
    """Rows whose payload is one JSON object, as the twelve-field record table."""
    p = _parsed(log).where(F.col("_is_object"))
    cols = []
    for key, name in FIELDS:
        value = F.col("_j").getField(key)
        if key == "operationNname":
            value = F.coalesce(value, F.col("_j").getField(ALTERNATE_OPERATION_KEY))
        cols.append(value.alias(name))
    return p.select("record_id", "received_ts", *cols)


def rejects(log: DataFrame) -> DataFrame:
    """Rows whose payload is not exactly one JSON object, payload unchanged."""
    return _parsed(log).where(~F.col("_is_object")).select("record_id", "received_ts", "payload")


def checked(log: DataFrame) -> DataFrame:
    """Every row as ``record_id``, ``received_ts`` and whether its payload is ``rejected``."""
    return _parsed(log).select("record_id", "received_ts", (~F.col("_is_object")).alias("rejected"))


def record_text(records: DataFrame) -> DataFrame:
    """Each conformed record in the record's own text form."""
    from sequin.functions import texts

    text = F.format_string(texts.TRACKING_RECORD, *[F.col(c) for c in RECORD_COLUMNS])
    return records.select("record_id", text.alias("text"))
