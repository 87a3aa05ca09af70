"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states follow the kind of text (its language, its style) from word to word.
While the states are being found they emit word classes: frequent words are classes
of their own, the others share classes by their ending.  Each training round runs
forward and backward over every training text, adds up the expected counts of all
partitions, and takes the new model from them.  A last pass gathers the expected
counts of every single word by state, in a table with a row per word.  Texts are
scored with these: a word's probability in a state is its probability by count,
times how much more often than usual the state goes with the word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import documents
from barsight.sources.staging import free_shuffles, stage

STATES = 6
ROUNDS = 6
# Words that have their own class in the training rounds, classes for the others, and
# words whose counts every worker holds. Those of the remaining words are joined, so
# none is left out.
OWN_CLASSES = 4096
ENDINGS = 256
HELD_WORDS = 100_000
# Words of a text that are worked through as one row, and words on either side of them
# that only lead in and out when a longer text is cut for training.
PIECE = 512
EDGE = 32
# How many occurrences the states of a word's class count for, beside the word's own.
CLASS_WEIGHT = 1.0
FLUSH_WORDS = 100_000
# Texts that a worker holds in its own arrays at a time.
SLICE = 2000
# Texts meet the counts of their rare words in this many parts, one after another, so
# that only one part's shuffles take up disk at a time.
PARTS = 4
# The end of a text, counted as a token; no word contains a space.
END = b" "


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + crc32(word[-2:]) % ENDINGS


@dataclass(frozen=True)
class Vocabulary:
    """Training counts: in total, of the most frequent words, and by class."""

    total: int
    distinct: int
    words: dict[bytes, int]
    counts: np.ndarray
    class_tokens: np.ndarray

    def base_log10(self, count):
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def classes(self) -> np.ndarray:
        """The class of each code: of the held words, then of the others by ending."""
        own = range(min(OWN_CLASSES, len(self.counts)))
        return np.array([*own, *map(ending_class, list(self.words)[OWN_CLASSES:]),
                         *range(OWN_CLASSES, OWN_CLASSES + ENDINGS)], "i4")


def count_words(training: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts of ``training``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array(seen.keys(), "binary"), pa.array(map(ending_class, seen), "int32"),
                pa.array(seen.values(), "int64")], ["word", "ending", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) >= FLUSH_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return (training.select("text").mapInArrow(counted, "word binary, ending int, n bigint")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Bring the totals and the most frequent words to the driver, at most HELD_WORDS of them."""
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()
    by_class = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("n").alias("words"))
    tokens_in, distinct = np.zeros(OWN_CLASSES + ENDINGS), 0
    for row in by_class.collect():
        tokens_in[row["ending"]] = row["n"]
        distinct += row["words"]
    total = int(tokens_in.sum())
    for k, row in enumerate(top[:OWN_CLASSES]):
        tokens_in[row["ending"]] -= row["n"]
        tokens_in[k] = row["n"]
    return Vocabulary(total, distinct, {bytes(r["word"]): k for k, r in enumerate(top)},
                      np.array([r["n"] for r in top], "f8"), tokens_in)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


ABOUT = "row bigint, doc_id bigint, held_out boolean"
CODED = f"{ABOUT}, codes binary, n_tokens bigint, n_known bigint, base double, rare array<binary>"


def coded(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Each text as word codes, with the sum over its held words and a list of its others."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = sent.value
        held = len(voc.counts)
        base = np.append(voc.base_log10(voc.counts), 0.0)
        known = {word: np.uint32(k).tobytes() for word, k in voc.words.items()}
        other = np.uint32(held).tobytes()
        for batch in _slices(batches):
            columns: list[list] = [[] for _ in range(5)]
            for text in batch.column("text"):
                found = tokens(text.as_py())
                at = np.frombuffer(b"".join([known.get(w, other) for w in found]), "<u4")
                places = np.flatnonzero(at == held)
                rare = [found[p] for p in places.tolist()]
                codes = at.copy()
                codes[places] = [held + ending_class(w) - OWN_CLASSES for w in rare]
                for column, value in zip(columns, (
                        codes.tobytes(), len(at), len(at) - len(rare), base[at].sum(), rare)):
                    column.append(value)
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, columns, types)],
                ["row", "doc_id", "held_out", "codes", "n_tokens", "n_known", "base", "rare"])

    return docs.select("row", F.col("doc_id").cast("bigint"), "held_out", "text").mapInArrow(
        code, CODED)


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emit`` has a row per word class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @staticmethod
    def first(class_tokens: np.ndarray) -> Model:
        """States that differ at random and seldom change."""
        noise = np.random.default_rng(11).gamma(2.0, size=(len(class_tokens), STATES))
        emit = noise * (class_tokens[:, None] + 0.5)
        stay = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(stay, 0.95)
        return Model(np.full(STATES, 1 / STATES), stay, emit / emit.sum(0))

    @staticmethod
    def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def pieces(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences in rows of PIECE classes, and the length of each row; later rows continue."""
    lengths = [n for s in sequences for n in
               [PIECE] * (len(s) // PIECE) + [len(s) % PIECE] * (len(s) % PIECE > 0)]
    lengths = np.array(lengths, int)
    rows = np.zeros((len(lengths), PIECE), int)
    rows[np.arange(PIECE) < lengths[:, None]] = np.concatenate([*sequences, np.empty(0, "u4")])
    return rows, lengths


def overlapping_pieces(sequences: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Rows for ``expected_counts``: PIECE classes each, with up to EDGE more on either side.

    Returns the rows, their lengths, and where the classes that count begin and end.
    """
    sizes = np.array([len(s) for s in sequences], int)
    counts = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * PIECE
    low, high = np.maximum(first - EDGE, 0), np.minimum(first + PIECE + EDGE, sizes[text])
    lengths = high - low
    inside = np.arange(PIECE + 2 * EDGE) < lengths[:, None]
    rows = np.zeros(inside.shape, "i4")
    places = ((np.cumsum(sizes) - sizes)[text] + low)[:, None] + np.arange(PIECE + 2 * EDGE)
    rows[inside] = np.concatenate([*sequences, np.empty(0, "u4")])[places[inside]]
    return rows, lengths, first - low, np.minimum(first + PIECE, sizes[text]) - low


def expected_counts(model: Model, rows: np.ndarray, lengths: np.ndarray, begins: np.ndarray,
                    ends: np.ndarray):
    """Baum-Welch sums over the classes from ``begins`` to ``ends`` of each row.

    The classes around them only tell how likely each state is there.  A row that begins
    at 0 starts a text; all others continue one, and count the step from the class before.
    """
    order = np.argsort(-lengths)
    lengths, begins, ends = lengths[order], begins[order], ends[order]
    # One line per step, so that each step reads its classes in one piece.
    at = np.ascontiguousarray(rows[order].T)
    steps = int(lengths.max(initial=0))
    alive = [int((lengths > t).sum()) for t in range(steps)]
    # Every step is scaled to sum to 1, so single precision is enough until the sums.
    emission, onward = model.emit.astype("f4"), model.move.astype("f4")
    backward, ones = np.ascontiguousarray(onward.T), np.ones((STATES, STATES), "f4")
    now = np.where((begins == 0)[:, None], model.start, 1 / STATES).astype("f4")
    ahead, seen = [], []
    for t in range(steps):
        likely = emission.take(at[t, :alive[t]], 0)
        now = (now[:alive[t]] @ onward if t else now) * likely
        scale = now @ ones
        now /= scale
        ahead.append(now)
        seen.append(likely / scale)
    start, move = np.zeros(STATES), np.zeros((STATES, STATES))
    emit = np.zeros((len(model.emit), STATES))
    back = np.ones((len(rows), STATES), "f4")
    weights, classes = [], []
    for t in range(steps - 1, -1, -1):
        n = alive[t]
        counted = (begins[:n] <= t) & (t < ends[:n])
        counted = slice(None) if counted.all() else np.flatnonzero(counted)
        # Steps are let go of on the way back, as the weights take up their room.
        weights.append((ahead.pop() * back[:n])[counted])
        classes.append(at[t, :n][counted])
        later = seen.pop()
        if t:
            later *= back[:n]
            move += (ahead[-1][:n][counted].T @ later[counted]) * model.move
            back[:n] = later @ backward
        else:
            start += weights[-1].sum(0)
    if steps:
        weights, classes = np.concatenate(weights), np.concatenate(classes)
        for s in range(STATES):
            emit[:, s] = np.bincount(classes, weights[:, s], len(emit))
    return start, move, emit


def _forward(model: Model, rows: np.ndarray, lengths: np.ndarray, opening: np.ndarray):
    """Take each line of ``opening`` through all classes of every row.

    Returns the states reached, scaled to sum to 1 for each row, and the log10 of the scales.
    """
    order = np.argsort(-lengths)
    at, k = np.ascontiguousarray(rows[order].T), len(opening)
    ends = [int((lengths > t).sum()) for t in range(int(lengths.max(initial=0)) + 1)]
    reached, logs = np.zeros((len(rows), k, STATES)), np.zeros(len(rows))
    now = np.broadcast_to(opening, reached.shape)
    for t, n in enumerate(ends[:-1]):
        if t:
            now = (now[:n].reshape(-1, STATES) @ model.move).reshape(n, k, STATES)
        now = now * model.emit.take(at[t, :n], 0)[:, None]
        scale = now.reshape(n, -1) @ np.ones(k * STATES)
        now /= scale[:, None, None]
        logs[:n] += np.log10(scale)
        reached[order[ends[t + 1]:n]] = now[ends[t + 1]:]
    logs[order] = logs.copy()
    return reached, logs


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each whole sequence.

    All pieces run forward at once, the later ones of a sequence from every state they
    may begin in; their results are then multiplied in order.
    """
    rows, lengths = pieces(sequences)
    counts = np.array([-(-len(s) // PIECE) for s in sequences], int)
    first = (np.cumsum(counts) - counts)[counts > 0]
    later = np.setdiff1d(np.arange(len(rows)), first)
    begun, logs = _forward(model, rows[first], lengths[first], model.start[None])
    through, more = _forward(model, rows[later], lengths[later], model.move)
    out, at = np.zeros(len(sequences)), 0
    out[counts > 0] = logs
    states = dict(zip(np.flatnonzero(counts > 0).tolist(), begun[:, 0]))
    for k in np.flatnonzero(counts > 1).tolist():
        state = states[k]
        for at in range(at, at + counts[k] - 1):
            state = state @ through[at]
            scale = state.sum()
            out[k] += more[at] + np.log10(scale)
            state = state / scale
        at += 1
    return out


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(c.as_py(), "<u4") for c in column]


def train(training: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> tuple[Model, np.ndarray]:
    """Fit the model to the classes of all ``training`` rows.

    Returns the model and how the states share each class.
    """
    model, classes = Model.first(words.class_tokens), words.classes()
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros(model.emit.shape)]
            for batch in _slices(batches):
                rows, *about = overlapping_pieces(_sequences(batch.column(0)))
                rows = classes[rows]
                for total, more in zip(sums, expected_counts(model, rows, *about)):
                    total += more
            stacked = np.vstack([sums[0][None], sums[1], sums[2]])
            used = np.flatnonzero(stacked.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, "int32"), *(pa.array(stacked[used, s]) for s in range(STATES))],
                ["place", *(f"s{s}" for s in range(STATES))])

        fields = ", ".join(f"s{s} double" for s in range(STATES))
        rows = (training.select("codes").mapInArrow(expect, f"place int, {fields}")
                .groupBy("place").agg(*[F.sum(f"s{s}") for s in range(STATES)]).collect())
        sums = np.zeros((1 + STATES + len(model.emit), STATES))
        for row in rows:
            sums[row[0]] = row[1:]
        model = Model.from_counts(sums[0], sums[1:1 + STATES], sums[1 + STATES:])
    shares = sums[1 + STATES:] + 0.01
    return model, shares / shares.sum(1, keepdims=True)


IN_STATES = [f"s{s}" for s in range(STATES)]


def _local_codes(codes: list[np.ndarray], rare: list, held: int) -> list[np.ndarray]:
    """``codes`` with those of rare words, in order, replaced by ``held`` + ``rare``."""
    flat = np.concatenate([*codes, np.empty(0, "u4")]).astype("i8")
    flat[flat >= held] = held + np.asarray(rare, "i8")
    return np.split(flat, np.cumsum([len(c) for c in codes])[:-1])


def word_states(training: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """(place, word, s0, s1, ...): expected counts of every training word by state.

    Held words have their place and no word, the others the place -1.
    """
    held, classes = len(words.counts), words.classes()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(places, names, sums) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(places, "int32"), pa.array(names, "binary"),
                 *(pa.array(sums[:, s], "float32") for s in range(STATES))],
                ["place", "word", *IN_STATES])

        total, own = np.zeros((held, STATES)), model.emit[classes[:held]]
        for part in _slices(batches):
            number: dict[bytes, int] = {}
            rare = [number.setdefault(w.as_py(), len(number)) for w in part.column(1).flatten()]
            codes = _local_codes(_sequences(part.column(0)), rare, held)
            emit = np.vstack([own, model.emit[[ending_class(w) for w in number]]]
                             if number else [own])
            sums = expected_counts(Model(model.start, model.move, emit),
                                   *overlapping_pieces(codes))[2]
            total += sums[:held]
            if number:
                yield rows(np.full(len(number), -1), list(number), sums[held:])
        used = np.flatnonzero(total.any(1))
        yield rows(used, [None] * len(used), total[used])

    fields = ", ".join(f"{s} float" for s in IN_STATES)
    return (training.select("codes", "rare").mapInArrow(gather, f"place int, word binary, {fields}")
            .groupBy("place", "word").agg(*[F.sum(s).cast("float").alias(s) for s in IN_STATES]))


def score(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probability of every text of ``docs``, learnt from the rows not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (each word by
    its count alone) and score (the model's).  Null and empty texts consist of the end.
    Repeated rows are scored each; a null doc_id or mark of held_out counts as training.
    Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = vocabulary(stage(count_words(rows.filter("NOT held_out")), "word-counts"))
    known = stage(coded(rows.withColumn("row", F.monotonically_increasing_id()), words),
                  "word-codes")
    training = known.filter("NOT held_out")
    model, shares = train(training, words)
    free_shuffles(docs.sparkSession)
    learnt = stage(word_states(training, words, model), "word-states")
    free_shuffles(docs.sparkSession)

    # How the states share each word: its own expected counts, and those of its class.
    held, room = len(words.counts), words.total + 0.5 * (words.distinct + 1)
    own = np.zeros((held, STATES))
    found = learnt.filter("place >= 0").drop("word").toArrow()
    own[found["place"].to_numpy()] = np.column_stack([found[s].to_numpy() for s in IN_STATES])
    own = (own + CLASS_WEIGHT * shares[words.classes()[:held]]) / (
        words.counts[:, None] + CLASS_WEIGHT)
    by_ending = F.broadcast(docs.sparkSession.createDataFrame(
        [(k, *map(float, shares[k])) for k in range(OWN_CLASSES, OWN_CLASSES + ENDINGS)],
        "ending int, " + ", ".join(f"c{s} double" for s in range(STATES))))
    ending = (F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS + OWN_CLASSES).cast("int")
    count = F.coalesce(F.round(sum((F.col(s) for s in IN_STATES), F.lit(0.0))), F.lit(0.0))
    in_state = [(F.coalesce(s, F.lit(0.0)) + CLASS_WEIGHT * F.col(f"c{k}")) / (
        F.col("n") + CLASS_WEIGHT) for k, s in enumerate(IN_STATES)]
    shared = lambda table: table.withColumn("n", count).withColumn("ending", ending).join(
        by_ending, "ending")
    others = learnt.filter("place < 0").drop("place")
    sums = shared(others).agg(*[F.sum((F.col("n") + 0.5) * x) for x in in_state]).first()
    # The share of each state in all words, with an even one for the unseen word.
    usual = (((words.counts + 0.5) @ own if held else 0) + np.array([x or 0.0 for x in sums])
             + 0.5 / STATES) / room
    sent = docs.sparkSession.sparkContext.broadcast((own / usual).astype("f4"))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                more = part.column("found").flatten().to_numpy().reshape(-1, STATES)
                codes = _local_codes(_sequences(part.column("codes")), range(len(more)), held)
                emit = np.vstack([sent.value, more]).astype("f8")
                logs = log10_likelihoods(Model(model.start, model.move, emit), codes)
                yield part.drop_columns(["codes", "found"]).append_column("states", pa.array(logs))

    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    base = F.col("base") + zero("others") - float(np.log10(room)) * zero("n_others")
    parts = []
    for k in range(PARTS):
        part = known.filter(F.col("row") % PARTS == k)
        rare = shared(part.select("row", F.posexplode("rare").alias("at", "word"))
                      .join(others, "word", "left")).groupBy("row").agg(
            F.sum((F.col("n") > 0).cast("long")).alias("more_known"),
            F.sum(F.log10(F.col("n") + 0.5)).alias("others"), F.count(F.lit(1)).alias("n_others"),
            F.sort_array(F.collect_list(F.struct("at", F.array(*[
                (x / float(u)).cast("float") for x, u in zip(in_state, usual)]).alias("e"))))
            .alias("found")).withColumn("found", F.flatten("found.e"))
        parts.append(stage(part.drop("rare").join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_known") + zero("more_known")).alias("n_known"), base.alias("base_score"),
            "codes", "found").mapInArrow(likelihoods, (
                "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                "base_score double, states double")), "text-scores"))
        del rare
        free_shuffles(docs.sparkSession)
    return reduce(DataFrame.unionByName, parts).select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(words.total).cast("long").alias("train_tokens"), "base_score",
        (F.col("base_score") + F.col("states")).alias("score"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the model learns from about four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score(documents(spark, tables_dir), held_out)
