"""Byte-pair encoding and decoding with published vocabularies, at corpus speed.

Texts are cut where no token can reach across, and the parts are encoded on their
own and put together again.  Such parts repeat all the time, so most of them come
from a cache.  White space is one kind of certain cut.  Inside words there is
another: two bytes that never stand side by side in any token of the vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

from barsight.llm.text import documents

# Parts of each kind that a Python worker keeps, twice over at most.
CACHE_PARTS = 250_000
WORD_END = "</w>"
# ASCII signs that often end a word.
SIGNS = ".,;:!?)"


class _Cache(dict):
    """Results of ``make``. A full cache starts anew, but takes over what is used again."""

    def __init__(self, make: Callable):
        self.make, self.older = make, {}

    def __missing__(self, part):
        if len(self) >= CACHE_PARTS:
            self.older = dict(self)
            self.clear()
        value = self.older.get(part)
        if value is None:
            value = self.make(part)
        self[part] = value
        return value


class BpeCodec:
    """Encodes and decodes like the tokenizer in ``path``, without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_words = model["end_of_word_suffix"] == WORD_END
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_cut = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._last = self.tokenizer.model
        self._inner = models.BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]]
                                 ) if self.ends_words else self._last
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self._joined = {t[i:i + 2] for t in (t.removesuffix(WORD_END) for t in model["vocab"])
                        for i in range(len(t) - 1)}
        self._pieces = _Cache(self._encode_piece)
        self._spaced = _Cache(lambda part: self._encode_part(" " + part))
        self._words = _Cache(self._encode_part)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers."""
        return np.frombuffer(self.encode_bytes(text), "<u4")

    def encode_bytes(self, text: str) -> bytes:
        if self.special and "<|" in text:
            return b"".join(
                np.uint32(self.special[part]).tobytes() if part in self.special
                else self._encode_plain(part) for part in self._special_cut.split(text))
        return self._encode_plain(text)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, special tokens included."""
        if self.ends_words:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_plain(self, text: str) -> bytes:
        if self.ends_words:
            # Python's split takes these four control characters for white space.
            parts = (regex.split(r"[^\S\x1c-\x1f]+", text)
                     if regex.search("[\x1c-\x1f]", text) else text.split())
            return b"".join(map(self._words.__getitem__, parts))
        if regex.search(r" [\s\x1c-\x1f]|[\s\x1c-\x1f] ", text):
            parts = regex.split(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])", text)
            return b"".join(map(self._words.__getitem__, parts))
        first, *rest = text.split(" ")
        return self._words[first] + b"".join(map(self._spaced.__getitem__, rest))

    def _encode_part(self, part: str) -> bytes:
        """Encode the pieces into which the tokenizer's own rules cut ``part``."""
        if self.ends_words:
            part = self.tokenizer.normalizer.normalize_str(part)
        # Most parts are a plain word, one piece, with signs after it, which are another.
        if part.isascii() and self.ends_words:
            word = part.rstrip(SIGNS)
            if word.isalpha():
                return self._pieces[word] + (self._pieces[part[len(word):]] if word != part else b"")
        return b"".join(self._pieces[named]
                        for named, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))

    def _encode_piece(self, named: str) -> bytes:
        """Encode the fragments between certain cuts one by one; a character names each byte."""
        cuts = [i for i in range(1, len(named)) if named[i - 1:i + 1] not in self._joined]
        ids, begin = [], 0
        for end in cuts:
            ids += [t.id for t in self._inner.tokenize(named[begin:end])]
            begin = end
        ids += [t.id for t in self._last.tokenize(named[begin:])]
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=4)
def codec(path: str) -> BpeCodec:
    """The codec of ``path``, once per Python worker."""
    return BpeCodec(path)


def default_path(name: str) -> str:
    """Tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; null and empty texts have no ids.

    Repeated rows are encoded alike; other columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_path)
        for batch in batches:
            ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype("int32")
            values = np.concatenate([*ids, np.empty(0, "<u4")]).astype("int32")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, ids array<int>")


def token_digests(spark: SparkSession, tables_dir: str,
                  tokenizer_path: str | None = None) -> DataFrame:
    """Length and hash of every document's ids, and the hash of the text decoded from them."""
    tokenizer_path = tokenizer_path or default_path("word_bpe_49k.json")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_path)
        for batch in batches:
            ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, ids), "int64"),
                pa.array(sha256(i).hexdigest() for i in ids),
                pa.array(sha256(bpe.decode(i).encode()).hexdigest() for i in ids)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents(spark, tables_dir).select("doc_id", "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
