"""Secrets in texts: fixed patterns, and random-looking strings that only one owner holds.

Passwords and tokens that are assigned, cloud access keys and long hexadecimal strings are always
reported. Other long strings of mixed letters and digits may be keys, or examples that many
people copy. The whole corpus tells them apart: each string is counted by the distinct owners
that hold it, and by repositories if the documents name them. Only strings that few of them hold are
reported, as kind ``lone``. How many documents hold a string doesn't matter: an owner may repeat a key.

A null text is an empty one. A null repository or owner is not counted. Repeated rows are scanned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.llm import columns as c

ASSIGNED = (
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
    r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Shorter matches could be dropped afterwards; asking for the length at once finds the same ones.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
RANDOM = r"[A-Za-z0-9+_-]{20,}+"
MIN_VALUE = 8
#: A string held by more owners or repositories than this is an example that people copy.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10
MASK = "[secret]"


def base_spans(text: Column) -> Column:
    """Assigned secrets, access keys and long hexadecimal strings."""
    long_enough = lambda value: F.length(F.regexp_extract(value, ASSIGNED, 1)) >= MIN_VALUE
    keys = F.when(F.contains(text, F.lit("AKIA")), c.match_spans(text, "access", 1, ACCESS_KEY))
    return F.concat(
        c.match_spans(text, "assign", 0, ASSIGNED, long_enough),
        F.coalesce(keys, c.no_spans()),
        c.match_spans(text, "hex", 2, HEX),
    )


def _looks_random(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    kinds = F.size(F.array_distinct(F.split(value, "")))
    return (digits >= 4) & (digits <= F.length(value) - 4) & (kinds >= 10)


def _scanned(docs: DataFrame, text: str, repository: str | None, owner: str, *kept: Column) -> DataFrame:
    content = F.coalesce(docs[text], F.lit(""))
    return docs.select(
        *kept,
        (docs[repository] if repository else F.lit(None)).alias("repository"),
        docs[owner].alias("owner"),
        base_spans(content).alias("base"),
        c.match_spans(content, "lone", 3, RANDOM, _looks_random).alias("candidates"),
    ).withColumn("candidates", c.apart(F.col("candidates"), F.col("base")))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    repository: str | None = None,
    owner: str = "source",
    carried: list[str] | None = None,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Each document as ``doc`` with its ``base`` spans and all ``spans``.

    ``doc`` holds the ``carried`` columns, all by default. Owners are counted over ``corpus``, a table with the same
    columns; by default over ``docs``. Give the whole corpus if copies were removed from ``docs``, since a removed copy may
    be all that shows a string to be an example.
    """
    doc = F.struct(*[docs[n] for n in carried or docs.columns]).alias("doc")
    scanned = _scanned(docs, text, repository, owner, F.monotonically_increasing_id().alias("row"), doc)
    rows = c.stored(scanned, "secrets")
    hashed = lambda df: df.withColumn("hash", F.sha2("span.value", 256))
    strings = hashed(rows.select("row", "repository", "owner", F.explode("candidates").alias("span")))
    counted = strings
    if corpus is not None:
        everywhere = _scanned(corpus, text, repository, owner)
        counted = hashed(everywhere.select("repository", "owner", F.explode("candidates").alias("span")))
    held = counted.groupBy("hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    lone = held.where((F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES))
    return c.with_found(rows, strings.join(lone, "hash").select("row", "span")).select("doc", "base", "spans")


def without_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", **options) -> DataFrame:
    """``docs`` with every secret in their texts masked and the lengths of changed texts renewed.

    The ``options`` are those of :func:`find_secrets`.
    """
    found = find_secrets(docs, text, **options)
    changed = F.size("spans") > 0
    columns = {name: F.col("doc")[name] for name in docs.columns}
    columns[text] = F.when(changed, c.masked(columns[text], F.col("spans"), MASK)).otherwise(columns[text])
    if length in columns:
        renewed = F.when(changed, F.length(columns[text])).otherwise(columns[length])
        columns[length] = renewed.cast(docs.schema[length].dataType)
    return found.select(*[column.alias(name) for name, column in columns.items()])
