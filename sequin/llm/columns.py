"""Column helpers that the native text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sequin.sources.sinks import new_output_dir, work_root

#: Words are separated by the six blank characters of ASCII.
BLANK_RUN = r"[\x20\x09-\x0D]+"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"
#: Matches folded at a time; keeps the copying of growing arrays small in texts with many matches.
BLOCK = 512
#: Characters that mostly hold the two words before a match; if they don't, all up to the last match are kept.
BEFORE = 40


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe from lost executors."""
    work_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as a table to the shared folder for job outputs."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most: int = 10_000) -> DataFrame:
    """``df`` computed once, and marked for broadcast only if it has at most ``most`` rows."""
    done = checkpointed(df)
    return F.broadcast(done) if done.count() <= most else done


def with_file_rows(table: DataFrame) -> DataFrame:
    """A Parquet table with ``row``: a number for each row, made of its file and its place there.

    It is the same in every read, in whatever splits Spark reads the files.
    """
    files = table.select(F.col("_metadata.file_path").alias("_file")).distinct()
    numbers = small(files.withColumn("_number", F.row_number().over(Window.orderBy("_file"))), 100_000)
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    row = F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_index")
    return placed.join(numbers, "_file").withColumn("row", row).drop("_file", "_number", "_index")


def match_spans(
    text: Column, kind: str, rank: int, pattern: str, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that pass ``keep``.

    Positions count code points and ``end`` is exclusive. The text between the matches gives
    them: a match begins where the pieces and matches before it end.
    """

    def located(found: Column) -> Column:
        def from_pieces(pieces: Column) -> Column:
            def step(acc: Column, i: Column) -> Column:
                value = F.get(found, i)
                piece = F.get(pieces, i)
                start = acc["at"] + F.length(piece)
                end = start + F.length(value)
                span = F.array(
                    F.struct(
                        start.alias("start"),
                        F.lit(rank).alias("rank"),
                        end.alias("end"),
                        F.lit(kind).alias("kind"),
                        value.alias("value"),
                        two_words_before(piece).alias("before"),
                    )
                )
                spans = F.concat(acc["spans"], span)
                if keep is not None:
                    spans = F.when(keep(value), spans).otherwise(acc["spans"])
                return F.struct(end.alias("at"), spans.alias("spans"))

            def block(acc: Column, first: Column) -> Column:
                last = F.least(first + BLOCK, F.size(found)) - 1
                begun = F.struct(acc["at"].alias("at"), no_spans().alias("spans"))
                return bound(
                    F.aggregate(F.sequence(first, last), begun, step),
                    lambda part: F.struct(
                        part["at"].alias("at"), F.concat(acc["blocks"], F.array(part["spans"])).alias("blocks")
                    ),
                )

            begun = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
            firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK))
            return F.flatten(F.aggregate(firsts, begun, block)["blocks"])

        return F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), from_pieces)).otherwise(no_spans())

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def two_words_before(piece: Column) -> Column:
    """The end of ``piece``, with its last two words whole."""
    last = F.right(piece, F.lit(BEFORE))
    return F.when(last.rlike(r"\s\S+\s+\S+\s*$"), last).otherwise(piece)


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def in_order(*spans: Column) -> Column:
    """All given spans by start, then by the rank of their kind."""
    return F.array_sort(F.concat(*spans))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans share one mask."""

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        grown = F.when(s["start"] < acc["at"], acc["parts"]).otherwise(
            F.concat(acc["parts"], F.array(gap, F.lit(mask)))
        )
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), grown.alias("parts"))

    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return bound(
        F.aggregate(F.array_sort(spans), begun, step),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    )


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    clash = lambda s: F.exists(others, lambda o: (o["start"] < s["end"]) & (o["end"] > s["start"]))
    return F.when(F.size(others) == 0, spans).otherwise(F.filter(spans, lambda s: ~clash(s)))


def with_found(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with ``spans``: their ``base`` spans and those that ``found`` lists for their ``row``.

    Only rows with ``candidates`` can gain spans, so only they take part in the join.
    """
    plain = rows.where(F.size("candidates") == 0).withColumn("spans", F.array_sort("base"))
    added = found.groupBy("row").agg(F.collect_list("span").alias("added"))
    gained = rows.where(F.size("candidates") > 0).join(added, "row", "left")
    every = F.when(F.col("added").isNull(), F.array_sort("base")).otherwise(in_order(F.col("base"), F.col("added")))
    return plain.unionByName(gained.withColumn("spans", every).drop("added"))
