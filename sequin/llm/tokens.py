"""Token ids of whole texts, from the vocabulary files of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, repeat
from operator import is_

import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 1
#: Characters encoded at a time.
BATCH_CHARS = 1_000_000
#: Bytes of memory for words and their ids; beyond that, all are forgotten.
REMEMBERED_BYTES = 160_000_000
#: What Python takes for an entry beside its characters and ids.
ENTRY_BYTES = 150
#: A blank before a space that isn't followed by a word; such blanks may form one token together.
JOINED_BLANKS = re.compile(r"\s (?:\s|\Z)")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, read once where the job is planned and sent along with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids.

    These vocabularies never join characters across a space that starts a word. So words are
    encoded one by one, and each is encoded only once while it is remembered. A text that spells out one of the
    vocabulary's special tokens is encoded as a whole, so it gets that token's id.
    """

    def __init__(self, vocabulary_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary_text)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([i.to_bytes(4, "little") for i in e.ids]) for e in found]

    def _whole(self, text: str) -> bool:
        return any(token in text for token in self.special) or bool(JOINED_BLANKS.search(text))

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        known = self.known
        firsts, rests, new = [], [], set()
        for text in texts:
            first, *words = [text] if self._whole(text) else text.split(" ")
            found = list(map(known.get, words))
            unknown = list(compress(words, map(is_, found, repeat(None))))
            new.update(unknown)
            firsts.append(first)
            rests.append((found, unknown))
        missing = list(new)
        encoded_words = self._plain([" " + w for w in missing])
        known.update(zip(missing, encoded_words))
        self.size += ENTRY_BYTES * len(missing) + sum(map(len, missing)) + sum(map(len, encoded_words))
        out = []
        for start, (found, unknown) in zip(self._plain(firsts), rests):
            filled = map(known.__getitem__, unknown)
            out.append(start + b"".join([next(filled) if ids is None else ids for ids in found]))
        return out


#: One encoder per worker process, so that what it remembers serves later tasks too.
encoder = lru_cache(maxsize=1)(TextEncoder)


def encoded(
    batches: Iterable[pa.RecordBatch], vocabulary_text: str, doc_id: str = "doc_id", text: str = "text"
) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and encoded texts of some rows at a time; the end id closes each text, and null is empty."""
    encode = encoder(vocabulary_text).encode
    end = END_ID.to_bytes(4, "little")
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, value in zip(batch[doc_id], batch[text]):
            ids.append(key.as_py())
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= BATCH_CHARS:
                yield ids, [t + end for t in encode(texts)]
                ids, texts, size = [], [], 0
        if ids:
            yield ids, [t + end for t in encode(texts)]
