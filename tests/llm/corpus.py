"""Small tables for the corpus operators. All texts, secrets and personal data are made up for the tests."""

from __future__ import annotations

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the quiet mill"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans string, digest string"


def documents(spark, texts: dict | list, lang: str | None = "en", source: str | None = "src1"):
    """Documents with extra columns whose names the operators use themselves."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, lang, source, len(t or ""), "r", "s", "d") for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, PROSE), (4, PROSE), (5, PROSE + "  "), (6, "é😀 " * 3000), (None, "no id"), (7, "x" * 30000)]
