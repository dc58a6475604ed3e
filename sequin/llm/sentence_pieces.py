"""SentencePiece encoding and decoding as joins and folds, for BPE models.

Every word's substrings are joined with the vocabulary. A fold over the pieces found starts with single
characters and keeps merging the two neighbours whose joined piece has the best score, the leftmost
of equals first. These are the ids that the model's own encoder gives.

Every different word of the corpus is solved once. The most frequent ones then go to every executor, as a
table of limited size, and texts are spelled where they are read. Only words that are missing there are joined
to their texts, and none of these is frequent. So the texts themselves are never shuffled.

Spaces become ``▁``, and one is put before the text. No piece has a space after another character, so words
can be solved by themselves. Characters without a piece are spelled in bytes. Words may have any length; the
substrings of long ones are made in blocks. A null text is an empty one and has no pieces. Rows that repeat an id
are encoded one by one, and other columns of the texts, whatever their names, play no part.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sequin.llm.columns import bound, stored

SPACE = "▁"
WORD = f"{SPACE}*+[^{SPACE}]++|{SPACE}++"
#: Starts of substrings made from one row. Longer words go by their digest, which has more characters than this.
BLOCK = 48
#: Words that every executor knows; each has at most ``BLOCK`` ids.
FREQUENT = 100_000
#: Characters spelled at a time.
BATCH_CHARS = 1_000_000
SPELLED = "doc_id {}, row long, ids array<int>, missing array<struct<at:int,name:string>>"


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``piece``, ``id`` and ``score`` of the vocabulary's ordinary pieces, and ``byte`` for single bytes."""
    model = SentencePieceProcessor(model_file=model_file)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, None, int(piece[3:5], 16)))
        elif not (model.is_control(i) or model.is_unknown(i)):
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {i} reaches over the end of a word")
            rows.append((piece, i, model.get_score(i), None))
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int")


def merged_pieces(edges: list[tuple], first_byte: int) -> list[int]:
    """Ids of a word from its pieces ``(start, end, id, score, letter)``.

    Every single character is among them; one without a piece has no id but its ``letter``.
    """
    known = {(start, end): (i, score, letter) for start, end, i, score, letter in edges}
    size = max(end for _, end in known)
    ends, starts = list(range(1, size + 1)), list(range(-1, size))  # of the part that begins or ends at a place
    heap = []

    def offer(start: int, middle: int, end: int) -> None:
        piece = known.get((start, end))
        if piece:
            heapq.heappush(heap, (-piece[1], start, middle, end))

    for at in range(size - 1):
        offer(at, at + 1, at + 2)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], starts[end], ends[middle] = end, start, -1
        if start:
            offer(starts[start], start, end)
        if end < size:
            offer(start, end, ends[end])
    ids, at = [], 0
    while at < size:
        i, _, letter = known[at, ends[at]]
        ids += [b + first_byte for b in letter.encode()] if i is None else [i]
        at = ends[at]
    return ids


def _fold(first_byte: int):
    def run(words: pa.Array) -> pa.Array:
        edges = words.flatten()
        edges = list(zip(*(edges.field(k).to_pylist() for k in range(5))))
        found, at = [], 0
        for size in words.value_lengths().to_pylist():
            found.append(merged_pieces(edges[at : at + size], first_byte))
            at += size
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")


def solved_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The piece ``ids`` of each row of ``words``, which has a unique ``name``, the ``word`` and other columns."""
    first_byte, longest = pieces.agg(F.min(F.when(F.col("byte") == 0, F.col("id"))), F.max(F.length("piece"))).first()
    carried = [c for c in words.columns if c != "word"]
    starts = F.sequence(F.lit(0), F.length("word") - 1, F.lit(BLOCK))
    blocks = words.select("*", F.explode(starts).alias("at")).select(
        *carried, "at", F.substring("word", F.col("at") + 1, F.lit(BLOCK + longest - 1)).alias("block")
    )

    def substrings(block: Column, at: Column) -> Column:
        def from_start(start: Column) -> Column:
            lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length(block) - start))
            return F.transform(
                lengths,
                lambda n: F.struct(
                    (at + start).alias("start"),
                    (at + start + n).alias("end"),
                    F.substring(block, start + 1, n).alias("piece"),
                ),
            )

        starts = F.sequence(F.lit(0), F.least(F.lit(BLOCK), F.length(block)) - 1)
        return F.flatten(F.transform(starts, from_start))

    # The vocabulary has a fixed size, so it can be sent to every executor.
    vocabulary = F.broadcast(pieces.where("piece is not null").select("piece", "id", "score"))
    letter = F.when(F.col("id").isNull(), F.col("piece")).alias("letter")
    return (
        blocks.select(*carried, F.inline(substrings(F.col("block"), F.col("at"))))
        .join(vocabulary, "piece", "left")
        .where("id is not null or end = start + 1")
        .groupBy(*carried)
        .agg(F.collect_list(F.struct("start", "end", "id", "score", letter)).alias("edges"))
        .select(*carried, _fold(first_byte)("edges").alias("ids"))
    )


def _spell(known: dict[str, bytes]):
    """Spells texts with the ``known`` words, and lists the others with the number of ids before them."""
    word = re.compile(WORD)

    def name(w: str) -> str:
        return w if len(w) <= BLOCK else sha256(w.encode()).hexdigest()

    def rows(keys: list, numbers: list, texts: list[str], schema: pa.Schema) -> pa.RecordBatch:
        ids, missing = [], []
        for text in texts:
            names = [name(w) for w in word.findall(text)]
            found = [known.get(n) for n in names]
            ids.append(np.frombuffer(b"".join(filter(None, found)), "<i4"))
            gaps = []
            if None in found:
                at = 0
                for n, value in zip(names, found):
                    if value is None:
                        gaps.append({"at": at, "name": n})
                    else:
                        at += len(value) // 4
            missing.append(gaps)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        gaps = pa.array(missing, pa.list_(pa.struct([("at", pa.int32()), ("name", pa.string())])))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, schema.field("doc_id").type), pa.array(numbers, pa.int64()), lists, gaps],
            ["doc_id", "row", "ids", "missing"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers, texts, size = [], [], [], 0
            for key, number, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                keys.append(key.as_py())
                numbers.append(number.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield rows(keys, numbers, texts, batch.schema)
                    keys, numbers, texts, size = [], [], [], 0
            if keys:
                yield rows(keys, numbers, texts, batch.schema)

    return run


def encoded_pieces(
    docs: DataFrame, pieces: DataFrame, doc_id: str = "doc_id", text: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text."""
    marked = F.translate(F.coalesce(docs[text], F.lit("")), " ", SPACE)
    texts = docs.select(
        docs[doc_id].alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.when(marked != "", F.concat(F.lit(SPACE), marked)).otherwise("").alias("text"),
    )
    in_text = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    name = F.when(F.length("word") <= BLOCK, F.col("word")).otherwise(F.sha2("word", 256)).alias("name")
    words = texts.select(F.explode(in_text).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    # Dealt by name, a word's pieces are made and grouped in one task, so they are never shuffled.
    named = words.select(name, "word", "texts").repartition("name")
    solved = stored(solved_words(named, pieces), "sentence-piece-words")
    most = solved.where(F.size("ids") <= BLOCK).orderBy(F.desc("texts"), "name").limit(frequent).select("name", "ids")
    known = {r["name"]: np.array(r["ids"], "<i4").tobytes() for r in most.toLocalIterator()}
    key_type = texts.schema["doc_id"].dataType.simpleString()
    # Written once, so the row numbers that the missing words are joined by can't change.
    spelled = stored(texts.mapInArrow(_spell(known), SPELLED.format(key_type)), "sentence-pieces")
    whole = spelled.where(F.size("missing") == 0).select("doc_id", "ids")
    gaps = spelled.where(F.size("missing") > 0)
    fills = (
        gaps.select("row", F.posexplode("missing").alias("nth", "gap"))
        .select("row", "nth", F.col("gap.name").alias("name"))
        .join(solved.select("name", "ids"), "name")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("nth", "ids"))).alias("fills"))
    )

    def with_ids_before(fill: Column, nth: Column) -> Column:
        before = F.when(nth == 0, 0).otherwise(F.get("missing", nth - 1)["at"])
        return F.concat(F.slice("ids", before + 1, F.get("missing", nth)["at"] - before), fill["ids"])

    last = F.element_at("missing", -1)["at"]
    filled = F.concat(F.flatten(F.transform("fills", with_ids_before)), F.slice("ids", last + 1, F.size("ids") - last))
    return whole.unionByName(gaps.join(fills, "row").select("doc_id", filled.alias("ids")))


def decoded_text(ids: Column, pieces: DataFrame) -> Column:
    """The text of piece ids, as a column."""
    rows = pieces.orderBy("id").collect()
    first = rows[0]["id"]
    spelled = [f"{r['byte']:02X}" if r["piece"] is None else r["piece"].encode().hex().upper() for r in rows]
    if [r["id"] for r in rows] != list(range(first, first + len(rows))):
        raise ValueError("piece ids must follow each other")
    table = F.split(F.lit(" ".join(spelled)), " ")
    letters = bound(table, lambda t: F.array_join(F.transform(ids, lambda i: F.get(t, i - first)), ""))
    text = F.decode(F.unhex(letters), "utf-8")
    return F.translate(F.substring(text, F.lit(2), F.length(text)), SPACE, " ")
