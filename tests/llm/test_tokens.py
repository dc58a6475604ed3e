"""Tokenization, packing, token files, languages and SentencePiece: round trips and plain versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from corpus import ODD, PROSE, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sequin.llm import language, packing, sentence_pieces, token_files, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_words_encode_like_whole_texts(name):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab \n\t'1s,é　") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    plain = Tokenizer.from_str(tokens.vocabulary(name))
    found = tokens.TextEncoder(tokens.vocabulary(name)).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_special_tokens_get_their_ids(name):
    plain = Tokenizer.from_str(tokens.vocabulary(name))
    special = [t.content for t in plain.get_added_tokens_decoder().values()]
    texts = [text for t in special for text in (t, f"{t}a b", f"a {t} b", f"a b{t}", f"a  {t}{t}", t[:-1], f"é {t.upper()}")]
    found = tokens.TextEncoder(tokens.vocabulary(name)).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    encoder = tokens.TextEncoder(tokens.vocabulary(FILES[0]))
    texts = [f"a b{k} c{k % 3} a" for k in range(20)]
    assert [encoder.encode([t])[0] for t in texts] == tokens.TextEncoder(tokens.vocabulary(FILES[0])).encode(texts)
    assert len(encoder.known) < 20


def _ids(name):
    plain = Tokenizer.from_str(tokens.vocabulary(name))
    return sorted((i is not None, i or 0, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in ODD)


def test_packing_keeps_every_token_once(spark):
    pieces = packing.packed_documents(documents(spark, ODD[:4] + ODD[5:]), tokens.vocabulary(FILES[0])).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    ids = {i if known else None: v for known, i, v in _ids(FILES[0])}
    assert {k: np.frombuffer(b"".join(x for _, x in sorted(v)), "<u4").tolist() for k, v in by_doc.items()} == ids
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


def test_packing_wastes_little():
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(600)]
    sequences = packing.pack(sizes)
    assert sum(sizes) / (packing.CAPACITY * len(sequences)) > 0.98


def test_growing_numbers():
    rng = np.random.default_rng(1)
    for n in (0, 1, 700):
        values = np.sort(rng.integers(-5, 10**9, n))
        code = token_files.GrowingNumbers.from_bytes(*token_files.GrowingNumbers.of(values).to_bytes())
        assert code.all().tolist() == values.tolist() == [code[i] for i in range(n)]


def test_token_files_round_trip(spark, tmp_path):
    files = token_files.write_token_files(documents(spark, ODD), str(tmp_path), tokens.vocabulary(FILES[1]))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    found = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert found == _ids(FILES[1])
    assert [r.start for r in rows] == np.cumsum([0, *(len(f[2]) for f in found[:-1])]).tolist()


def test_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    profiles = language.language_profiles(docs.where("doc_id % 2 = 0"))
    found = language.identified(docs.where("doc_id % 2 = 1"), profiles).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identified(documents(spark, {1: None, 2: "12 !", 3: PROSE}), profiles).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == "und" and odd[3].lang_pred == "en" and 0 < odd[3].score <= 1


def test_sentence_pieces_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentence_pieces.piece_table(spark, model)
    texts = {1: "a  b", 2: None, 3: "", 4: " x", 5: "日本語😀\tq\n\n z ", 6: "x" * 200, 7: PROSE}
    found = sentence_pieces.encoded_pieces(documents(spark, texts), pieces)
    decoded = found.select("doc_id", sentence_pieces.decoded_text(F.col("ids"), pieces).alias("text")).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in texts.items()}


@pytest.mark.parametrize("frequent", [0, 50, sentence_pieces.FREQUENT])
def test_sentence_pieces_equal_the_library_encoder(spark, sf001, frequent):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    texts = ["".join(rng.choice("etaoin srhé  \n日😀▁") for _ in range(rng.randint(0, 300))) for _ in range(200)]
    texts += ["x" * 2000, "internationalization" * 40, " " * 100, "".join(rng.choice("theinar") for _ in range(3000))]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()]
    pieces = sentence_pieces.piece_table(spark, model)
    found = sentence_pieces.encoded_pieces(documents(spark, enumerate(texts)), pieces, frequent=frequent)
    encoder = SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.ids for r in found.collect()} == {i: encoder.encode(t or "") for i, t in enumerate(texts)}


def test_sentence_pieces_of_no_and_repeated_rows(spark):
    pieces = sentence_pieces.piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sentence_pieces.encoded_pieces(documents(spark, []), pieces).collect() == []
    found = sentence_pieces.encoded_pieces(documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), pieces, frequent=1)
    assert sorted(str(r.doc_id) for r in found.collect()) == ["1", "1", "None"]
    assert len({tuple(r.ids) for r in found.collect()}) == 1
