"""Token ids in word-aligned binary blocks that decode without a loop over ids.

Each 64-bit word holds a selector in its top four bits and as many ids as fit the
other sixty: 60 of one bit, 30 of two, ... or one of sixty.  An id that needs more
is stored aside, and its word holds its place there.  Words never cross a block, so
any block can be read from its offset.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.llm.bpe import codec, default_path
from barsight.llm.text import documents
from barsight.sources.staging import stage

BLOCK = 256
# Ids per word and bits per id, by selector; the last one marks an id stored aside.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ASIDE = len(COUNTS) - 1
# Ids after which a file row is closed.
ROW_IDS = 2_000_000
# How byte-level tokenizers cut a text into pieces.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FILE_SCHEMA = "part int, row int, doc_ids array<bigint>, lengths array<int>, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned) as a header, block offsets, ids stored aside, and words."""
    ids = ids.astype("<u8")
    n = len(ids)
    width = np.zeros(n + 60, "u1")
    for bits in np.unique(BITS):
        width[:n] += ids >= np.uint64(1 << int(bits))
    room = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n))
    selector = np.full(n, ASIDE, "u1")
    most, seen = width[:n].copy(), 1
    for s in range(ASIDE - 1, -1, -1):
        while seen < COUNTS[s]:
            np.maximum(most, width[seen:seen + n], out=most)
            seen += 1
        np.putmask(selector, (most <= s) & (room >= COUNTS[s]), s)
    begins = []
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        begins.append(at)
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(begins)) if begins else np.empty(0, int)
    chosen = selector[starts]
    words = chosen.astype("<u8") << np.uint64(60)
    aside = starts[chosen == ASIDE]
    for s in range(ASIDE):
        here = np.flatnonzero(chosen == s)
        shifts = np.arange(COUNTS[s], dtype="u8") * np.uint64(BITS[s])
        words[here] |= np.bitwise_or.reduce(
            ids[starts[here, None] + np.arange(COUNTS[s])] << shifts, axis=1)
    words[chosen == ASIDE] |= np.arange(len(aside), dtype="u8")
    offsets = np.searchsorted(starts, np.arange(0, n, BLOCK))
    head = np.array([n, len(offsets), len(aside)], "<u8")
    return b"".join(a.tobytes() for a in (head, offsets.astype("<u8"), ids[aside], words))


def unpack(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of the given blocks, all by default."""
    n, blocks, n_aside = map(int, np.frombuffer(data, "<u8", 3))
    body = np.frombuffer(data, "<u8", offset=24)
    offsets, aside = body[:blocks], body[blocks:blocks + n_aside]
    words = body[blocks + n_aside:]
    last_block = blocks if last_block is None else min(last_block, blocks)
    if first_block >= last_block:
        return np.empty(0, "<u8")
    stop = int(offsets[last_block]) if last_block < blocks else len(words)
    words = words[int(offsets[first_block]):stop]
    selector = (words >> np.uint64(60)).astype(int)
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    ids = np.empty(ends[-1], "<u8")
    for s in range(ASIDE):
        here = np.flatnonzero(selector == s)
        shifts = np.arange(COUNTS[s], dtype="u8") * np.uint64(BITS[s])
        ids[starts[here, None] + np.arange(COUNTS[s])] = (
            words[here, None] >> shifts) & np.uint64((1 << int(BITS[s])) - 1)
    out = selector == ASIDE
    ids[starts[out]] = aside[(words[out] & np.uint64((1 << 60) - 1)).astype(int)]
    return ids


def _byte_names() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in ``path``, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {name: byte for byte, name in _byte_names().items()}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=BYTE_PIECES, mergeable_ranks=ranks,
                             special_tokens=special)


def byte_level_ids(text: str, path: str) -> np.ndarray:
    """Token ids of ``text`` by the byte-level tokenizer in ``path``."""
    try:
        return byte_encoder(path).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        # Runs of a million blanks overflow the fast encoder's pattern stack.
        return codec(path).encode(text)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` and write the ids, each text's with ``end_id`` after them, by doc_id.

    Returns the written files as a table of FILE_SCHEMA; part and row give the order.
    The tokenizer must be byte-level.  Null and empty texts hold only the end id.  Rows without doc_id come first, rows
    that share one are all kept, other columns are ignored.
    """
    end = np.uint32(end_id).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def file_row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], "int32"), pa.array([row], "int32"),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())),
                pa.array([pack(ids)], pa.binary())], ["part", "row", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(byte_level_ids(text.as_py() or "", tokenizer_path).tobytes() + end)
                held += len(texts[-1]) // 4
                if held >= ROW_IDS:
                    yield file_row()
                    doc_ids, texts, held, row = [], [], 0, row + 1
        if texts:
            yield file_row()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stage(ordered.mapInArrow(encoded, FILE_SCHEMA), "token-ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the written files.

    ``start`` counts the ids of all documents before it.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row, doc_ids, lengths, data in zip(*batch.columns):
                ids = unpack(data.as_buffer()).astype("<u4")
                lengths = lengths.values.to_numpy().astype("int64")
                ends = np.cumsum(lengths)
                crc = [crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), part.as_py(), "int32")),
                    pa.array(np.full(len(ends), row.as_py(), "int32")), doc_ids.values,
                    pa.array(ends - lengths), pa.array(lengths), pa.array(crc, "int64")],
                    ["part", "row", "doc_id", "inner", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(decoded, "part int, row int, doc_id bigint, inner bigint, "
                                      "n_tokens bigint, ids_crc32 bigint")
    # One number per file row and per partition: these windows stay small.
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, n: acc + n)
    rows = files.select("part", "row", total.alias("held"))
    before = lambda window: F.coalesce(F.sum("held").over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (rows.groupBy("part").agg(F.sum("held").alias("held"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = (rows.select("part", "row", before(Window.partitionBy("part").orderBy("row"))
                          .alias("row_start")).join(parts, "part"))
    return found.join(starts, ["part", "row"]).select(
        "doc_id", (F.col("part_start") + F.col("row_start") + F.col("inner")).alias("start"),
        "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids and list what the files hold."""
    return read_token_files(write_token_files(
        documents(spark, tables_dir), tokenizer_path or default_path("byte_bpe_50k.json")))
