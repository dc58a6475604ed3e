"""The corpus pipeline over a few documents. The credentials are made up."""

import numpy as np
from corpus import PROSE, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sequin.llm.tokens import vocabulary

EXAMPLE, LIVE = "Zk3" + "vT9wQ2mX7bR5nL8pD", "aB4" + "yH6sJ1cF0gU3eW9iO"


def test_pipeline(spark, tmp_path):
    words = PROSE.split()
    own = lambda n: " ".join(f"{w}{n}" for w in words)
    long = " ".join(own(1000 + n) for n in range(60))
    texts = [(n, own(n)) for n in range(20)]
    # Copies of one text under many owners, a near copy, a live key, and a text too short to keep.
    texts += [(100 + n, f"{own('x')} {EXAMPLE}") for n in range(5)]
    texts += [(150, long), (200, long + " end"), (201, f"{own('y')} {LIVE}"), (202, "too short"), (203, None)]
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), "doc_id"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        kept[p.doc_id] = kept.get(p.doc_id, []) + np.frombuffer(p.ids, "<u4").tolist()[: p.length]
    assert kept.keys() == {*range(20), 100, 150, 201}
    text = {k: Tokenizer.from_str(vocabulary("byte_bpe_50k.json")).decode(ids[:-1]) for k, ids in kept.items()}
    assert text[3] == own(3) and text[150] == long and EXAMPLE in text[100] and text[201].endswith("[secret]")
