"""Remove passages that an earlier document already has, byte for byte.

Equal strings of 50 bytes have to meet in one place without sending every string
there.  Each string is sent with the others around the same landmark: the 16 bytes
in it with the smallest hash.  A landmark's strings overlap, so they make one short
piece of text.  A landmark that only one document has needs no comparison: landmarks
travel first, as numbers, and bytes follow only for those that documents share, once
for equal pieces.  The pieces of a shard are then ordered by a suffix array; strings
that agree lie side by side in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import documents
from barsight.sources.staging import free_shuffles, stage

LENGTH = 50
MARK = 16
# Bytes of text in one suffix array; more of them make another shard.  Arrays of this size
# stay in the processor cache, where sorting is fastest.
SHARD_BYTES = 200_000
# Bytes of text cut into pieces at a time, or one longer text.
CUT_BYTES = 500_000
TEXT_STEP = 0x2545F4914F6CDD1D


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def landmark_pieces(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, begin, end) of pieces that hold every 50-byte string of each text once.

    ``data`` holds texts of the given sizes, one after another.  Which piece a string
    goes to depends on its own bytes alone.
    """
    if len(data) < LENGTH:
        return np.empty(0, "u8"), np.empty(0, int), np.empty(0, int)
    hashes, width = data.astype("u8") + np.uint64(1), 1
    while width < MARK:
        step = min(width, MARK - width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) ^ (
            hashes[step:] + (hashes[step:] >> np.uint64(29)))
        width += step
    marks = LENGTH - MARK + 1
    least = _sliding(hashes, marks, np.minimum)
    crossing = (np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) < LENGTH)[:len(least)]
    # Strings next to each other with the same smallest hash share a piece.
    new = np.append(True, (least[1:] != least[:-1]) | crossing[:-1])
    begin = np.flatnonzero(new & ~crossing)
    breaks = np.append(np.flatnonzero(new | crossing), len(least))
    last = breaks[np.searchsorted(breaks, begin, "right")] - 1
    return least[begin], begin, last + LENGTH


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` ordered by the 64 bytes that follow.

    Larsson and Sadakane's refinement: places start in groups by their first 8 bytes,
    and each round orders only groups that still hold several places, by the group of
    the place just behind the bytes already compared.
    """
    n = len(data)
    first = np.zeros(n, "u8")
    padded = np.append(data, np.zeros(8, "u1")).astype("u8")
    for k in range(8):
        first = (first << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(first, kind="stable")
    new = np.append(True, first[order][1:] != first[order][:-1])
    depth = 8
    while depth < 64:
        starts = np.flatnonzero(new)
        group = np.empty(n + depth, int)
        group[order] = np.repeat(starts, np.diff(np.append(starts, n)))
        group[n:] = -1
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
        places = order[open_]
        behind = group[places + depth]
        by = np.lexsort((behind, group[places]))
        order[open_] = places[by]
        same = (group[places[by]][1:] == group[places[by]][:-1]) & (behind[by][1:] == behind[by][:-1])
        new[open_] = np.append(True, ~same)[:len(open_)]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each place in ``order`` shares its first 50 bytes with the one before."""
    padded = np.append(data, np.zeros(LENGTH, "u1"))
    same = np.append(False, np.ones(max(len(order) - 1, 0), bool))[:len(order)]
    for k in range(LENGTH):
        live = np.flatnonzero(same)
        same[live] = padded[order[live] + k] == padded[order[live - 1] + k]
    return same


def first_owners(pieces: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each 50-byte string of each piece, the smallest owner of an equal one.

    Shards have a suffix array each; their sorted strings are then merged by binary
    search.
    """
    sizes = np.array([len(p) for p in pieces])
    shard_of = (np.cumsum(sizes) - sizes) // SHARD_BYTES
    shards = []
    for shard in np.unique(shard_of):
        mine = np.flatnonzero(shard_of == shard)
        data = np.frombuffer(b"".join([pieces[k] for k in mine]), "u1")
        ends = np.cumsum(sizes[mine])
        inside = np.repeat(ends, sizes[mine]) - np.arange(len(data)) >= LENGTH
        order = suffix_order(data)
        order = order[inside[order]]
        group = np.cumsum(~common_prefixes(data, order)) - 1
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(np.repeat(owners[mine], sizes[mine])[order], heads)
        shards.append([mine, data, order, group, order[heads], least])
    if len(shards) > 1:
        texts = [np.lib.stride_tricks.sliding_window_view(s[1], LENGTH)[s[4]].copy().view(
            f"S{LENGTH}").ravel() for s in shards]
        merged = [s[5].copy() for s in shards]
        for a, mine in enumerate(texts):
            for b, other in enumerate(texts):
                if a != b:
                    at = np.minimum(np.searchsorted(other, mine), len(other) - 1)
                    hit = other[at] == mine
                    merged[a][hit] = np.minimum(merged[a][hit], shards[b][5][at[hit]])
        for s, least in zip(shards, merged):
            s[5] = least
    out: list = [None] * len(pieces)
    for mine, data, order, group, _, least in shards:
        owner = np.zeros(len(data), "i8")
        owner[order] = least[group]
        for k, end in zip(mine, np.cumsum(sizes[mine])):
            out[k] = owner[end - sizes[k]:end - LENGTH + 1]
    return out


def _cut(docs: DataFrame, schema: str) -> DataFrame:
    """The pieces of each text with the columns of ``schema``.

    Where ``docs`` has an array ``wanted``, only pieces with those keys.
    """
    names = [column.split()[0] for column in schema.split(", ")]

    def pieces(ids: list, raws: list[bytes], wanted: list[np.ndarray]) -> pa.RecordBatch:
        raw, sizes = b"".join(raws), np.array([len(r) for r in raws])
        keys, begins, ends = landmark_pieces(np.frombuffer(raw, "u1"), sizes)
        keys, stops = keys.view("i8"), np.cumsum(sizes)
        text = np.searchsorted(stops, begins, "right")
        if wanted:
            # A text's number in the key keeps other texts' wishes apart.
            of = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
            kept = np.isin(keys + text * TEXT_STEP, np.concatenate(wanted) + of * TEXT_STEP)
            keys, begins, ends, text = keys[kept], begins[kept], ends[kept], text[kept]
        columns = {"key": lambda: pa.array(keys), "doc_id": lambda: pa.array(np.array(ids, "i8")[text]),
                   "begin": lambda: pa.array((begins - (stops - sizes)[text]).astype("i4")),
                   "piece": lambda: pa.array(
                       [raw[b:e] for b, e in zip(begins.tolist(), ends.tolist())], "binary")}
        return pa.RecordBatch.from_arrays([columns[name]() for name in names], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, raws, wanted, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, *keys in zip(*batch.columns):
                ids.append(doc_id.as_py())
                raws.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
                wanted.extend(k.values.to_numpy() for k in keys)
                size += len(raws[-1])
                if size >= CUT_BYTES:
                    yield pieces(ids, raws, wanted)
                    ids, raws, wanted, size = [], [], [], 0
        if ids:
            yield pieces(ids, raws, wanted)

    return docs.mapInArrow(cut, schema)


def _shared(places: DataFrame) -> DataFrame:
    """Only the rows of ``places`` whose key more than one document has.

    Rows arrive in order of their keys.  A key's rows are held back until a second
    document turns up; from then on they pass straight through.
    """
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not len(table):
                continue
            key, doc = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            several[0] |= key[0] == known
            if several[-1]:
                held, known = None, key[-1]
            else:
                held = table.slice(starts[-1])
            kept = np.repeat(several, np.diff(np.append(starts, len(table))))
            yield from table.filter(pa.array(kept)).to_batches()

    return places.repartition("key").sortWithinPartitions("key").mapInArrow(passing, places.schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begins, ends): bytes covered by 50-byte strings of earlier documents."""
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    content = F.xxhash64("piece").alias("content")
    places = stage(_shared(_cut(docs, "key bigint, doc_id bigint, begin int, piece binary").select(
        "key", content, "doc_id", "begin")), "shared-places")
    # Each step below is staged, so that the disk holds the shuffles of one at a time.
    free_shuffles(docs.sparkSession)
    # Equal pieces are fetched once, from the first document that has them.
    wanted = stage(places.groupBy("key", "content").agg(F.min("doc_id").alias("doc_id"))
                   .groupBy("doc_id").agg(F.collect_set("key").alias("wanted")), "wanted-pieces")
    free_shuffles(docs.sparkSession)
    owned = (_cut(docs.join(wanted, "doc_id"), "key bigint, doc_id bigint, piece binary")
             .repartition("key").groupBy("key", "piece").agg(F.min("doc_id").alias("owner"))
             .sortWithinPartitions("key"))

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def runs(rows: list) -> pa.RecordBatch:
            owners = first_owners([r[1] for r in rows], np.array([r[2] for r in rows]))
            starts = np.cumsum([0] + [len(o) for o in owners])
            flat = np.concatenate(owners)
            new = np.append(True, flat[1:] != flat[:-1])
            new[starts[:-1]] = True
            cuts = np.flatnonzero(new)
            bounds = np.searchsorted(cuts, starts)
            froms = cuts - np.repeat(starts[:-1], np.diff(bounds))
            return pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], "int64"), pa.array([r[1] for r in rows], "binary"),
                pa.ListArray.from_arrays(bounds.astype("i4"), froms.astype("i4")),
                pa.ListArray.from_arrays(bounds.astype("i4"), flat[cuts])],
                ["key", "piece", "froms", "owners"])

        size = 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield runs(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield runs(held)

    known = stage(owned.mapInArrow(
        ordered, "key bigint, piece binary, froms array<int>, owners array<bigint>").select(
        "key", content, F.length("piece").alias("size"), "froms", "owners"), "piece-owners")
    free_shuffles(docs.sparkSession)
    # A run of strings owned by an earlier document covers from its first to its last byte.
    run = F.transform("froms", lambda at, k: F.struct(
        (F.col("begin") + at).alias("begin"),
        (F.col("begin") + F.coalesce(F.get("froms", k + 1), F.col("size") - LENGTH + 1)
         + LENGTH - 1).alias("end"), F.get("owners", k).alias("owner")))
    earlier = F.filter(run, lambda r: r["owner"] < F.col("doc_id"))
    return (places.join(known, ["key", "content"]).select("doc_id", F.explode(earlier).alias("r"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("r.begin", "r.end")))
                                   .alias("spans"))
            .select("doc_id", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with the bytes that stay of each text.

    A byte goes when a 50-byte string over it also starts in a document with a smaller
    doc_id.  Null and empty texts have no bytes.  Rows without doc_id stay whole, rows
    that share one lose the same places.  Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in zip(*[c.to_pylist() for c in batch.columns]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, at, spans, removed = [], 0, 0, 0
                for begin, end in zip(begins or [], ends or []):
                    if begin > at or not spans:
                        kept.append(raw[at:begin])
                        spans, at = spans + 1, begin
                    removed += max(end - at, 0)
                    at = max(at, end)
                rows.append((doc_id, len(raw), removed, spans, b"".join([*kept, raw[at:]])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]) if rows else batch

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    spans = stage(repeated_spans(docs), "repeated-spans")
    free_shuffles(docs.sparkSession)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the hash of what stays."""
    return remove_repeated(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
