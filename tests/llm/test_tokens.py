"""Encoding, decoding and packed token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsight.llm import bpe, token_files
from barsight.llm.text import documents
from tests.llm.conftest import docs

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Made up to hold every kind of cut.
ODD_TEXTS = [
    None, "", " ", "  a  b ", "a\n\n b \n", "It's we'll THEY'RE 'sword", "<|endoftext|>x <|startoftext|>",
    "<|EndOfText|> <| <|endoftext|", "ÀÉ é ΟΔΟΣ İstanbul ß ſ K", "a\x1cb \x1c c\x1f \x85 \xa0x",
    "12345 ½ ٣ x²", "漢字かな 한국어 🙂🙂 👩‍👩‍👧", "zqxj" * 300, "aaaa" * 500, "　x y​z", "!!!??? ...",
    "tab\tand\x0bvt\x0cff\rcr", "é" * 100, "a ́b", " lead", "trail ", "a  b", "\x00\x01",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_same_ids_and_text_as_the_library(spark, odd_dir, name):
    library, own = Tokenizer.from_file(path(name)), bpe.codec(path(name))
    table = [r["text"] or "" for r in documents(spark, odd_dir).limit(300).collect()]
    for text in [t or "" for t in ODD_TEXTS] + table:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text[:80]
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n'stAé"), max_size=30))
def test_any_text_encodes_like_the_library(name, text):
    own = bpe.codec(path(name))
    assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_every_character_encodes_like_the_library(name):
    own = bpe.codec(path(name))
    for code in [*range(0xD800), *range(0xE000, 0x20000), *range(0xE0000, 0xE0200)]:
        text = f"a{chr(code)}b"
        assert own.encode(text).tolist() == own.tokenizer.encode(
            text, add_special_tokens=False).ids, hex(code)


def test_digests_are_those_of_the_library(spark, odd_dir):
    library = Tokenizer.from_file(path(FILES[0]))
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark, odd_dir).collect()}
    rows = bpe.token_digests(spark, odd_dir, path(FILES[0])).collect()
    assert {r["doc_id"] for r in rows} == texts.keys()
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256(back.encode()).hexdigest())


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70000) | st.integers(0, 1), max_size=700))
@settings(deadline=None)
def test_packed_ids_come_back(ids):
    ids = np.array(ids, "<u8")
    data = token_files.pack(ids)
    assert token_files.unpack(data).tolist() == ids.tolist()
    assert token_files.unpack(data, 1, 2).tolist() == ids[256:512].tolist()


def test_fast_encoder_gives_the_library_ids():
    library = Tokenizer.from_file(path(FILES[1]))
    for text in [*filter(None, ODD_TEXTS), " " * 1_500_000 + "x"]:
        assert token_files.byte_level_ids(text, path(FILES[1])).tolist() == library.encode(
            text, add_special_tokens=False).ids, text[:80]


def test_packed_ids_take_less_room():
    ids = np.array([random.Random(1).randrange(4096) for _ in range(10_000)])
    assert len(token_files.pack(ids)) < 10_000 * 2


def test_token_files_list_every_document(spark):
    frame = docs(spark, ODD_TEXTS).repartition(3)
    library = Tokenizer.from_file(path(FILES[1]))
    got = {r["doc_id"]: r for r in token_files.read_token_files(
        token_files.write_token_files(frame, path(FILES[1]))).collect()}
    start = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (
            start, len(ids), crc32(ids.tobytes())), i
        start += len(ids)
    empty = token_files.write_token_files(frame.limit(0), path(FILES[1]))
    assert token_files.read_token_files(empty).count() == 0


def test_encoded_documents_keep_ids_and_repeats(spark):
    frame = docs(spark, ["a b", None])
    rows = bpe.encode_documents(frame.union(frame), path(FILES[0])).collect()
    assert sorted((r["doc_id"], len(r["ids"])) for r in rows) == [(0, 2), (0, 2), (1, 0), (1, 0)]
