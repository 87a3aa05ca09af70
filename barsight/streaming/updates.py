"""Continuous merging of update loads with Structured Streaming.

Update loads land as files in a folder, one or more files per load, in
(loaded_at, load_id) order.  ``UpdateMerger`` reads them as a file stream
with the declared update schema and handles each micro-batch in
``foreachBatch``:

1. invalid rows go to the batch's quarantine table with their reason;
2. valid rows go to the batch's change table (trimmed ticker, parsed date,
   load_id kept);
3. per-ticker outputs are recomputed for the tickers the batch touched
   only; with ``track_series`` each ticker's series state (growth, running
   sums behind the 50-row average) is extended from its stored tail when the
   batch only appends days to it;
4. a marker is written last.

Each batch writes into its own attempt folder and is visible only once its
marker exists; a replayed batch whose marker already exists is skipped.  With
the stream's checkpoint this gives every load exactly once across stops and
restarts, without deleting anything.  Late and corrected bars are never
dropped: no watermark applies, every valid row joins the change log.

The merged price table is the history upserted with every published change
(``merged_prices``): the winner per (ticker, sector, trade_date) is chosen by
the same rule as the batch upsert, which is order-independent, so batches
may hold several loads and loads may arrive in any grouping.

A per-ticker output depends on one ticker's own series, so a batch costs the
history of the tickers it touched, not the whole table.  ``current(name)``
takes, per ticker, the rows of the newest batch that touched it, and the
base computation (made once when the stream starts) for the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsight.operators import growth as growth_ops
from barsight.operators import ingest
from barsight.operators import series_state as series_state_ops
from barsight.operators.series import price_series
from barsight.schemas import BAR_UPDATES, DAILY_BARS
from barsight.sources import publish
from barsight.sources.staging import stage

MARKER = "_PUBLISHED"
PerTicker = Callable[[DataFrame], DataFrame]


def read_update_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of update rows with the declared schema."""
    reader = spark.readStream.schema(BAR_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    return publish.path_exists(spark, path)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = publish._fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


class UpdateMerger:
    """Merge a stream of update loads into a price history, batch by batch.

    ``state_dir`` holds the stream checkpoint and the per-batch folders; it
    must be shared storage.  ``per_ticker`` maps an output name to a function
    from landed bars to rows keyed by Ticker that uses each ticker's own bars
    only (its growth, its newest row, ...).

    With per-ticker outputs the merger keeps a copy of the history, and its
    change rows, partitioned by a hash bucket of the ticker (``buckets``
    buckets): a batch reads only the buckets of the tickers it touched.
    """

    def __init__(self, spark: SparkSession, history_path: str, state_dir: str,
                 per_ticker: dict[str, PerTicker] | None = None, buckets: int = 16,
                 track_series: bool = False, compact_every: int | None = 10):
        self.spark = spark
        self.history_path = history_path
        self.state_dir = state_dir.rstrip("/")
        self.per_ticker = per_ticker or {}
        self.buckets = buckets
        self.track_series = track_series
        self.compact_every = compact_every

    def bucket_of(self, ticker: str = "ticker"):
        return F.pmod(F.xxhash64(ticker), F.lit(self.buckets)).cast("int")

    @property
    def batches_dir(self) -> str:
        return f"{self.state_dir}/batches"

    def _batch_root(self, batch_id: int) -> str:
        return f"{self.batches_dir}/{batch_id:012d}"

    def published(self) -> list[str]:
        """One published attempt folder per batch not yet folded into the base, in order."""
        upto = self._base_upto()
        out = []
        for batch in _list_dirs(self.spark, self.batches_dir):
            if int(batch.rstrip("/").rsplit("/", 1)[-1]) < upto:
                continue
            done = [a for a in _list_dirs(self.spark, batch)
                    if _exists(self.spark, f"{a}/{MARKER}/_SUCCESS")]
            if done:
                out.append(done[0])
        return out

    def history(self) -> DataFrame:
        """The prices before the published batches: the landed history, or the compacted base."""
        base = self._base_attempt()
        if base is not None and _exists(self.spark, f"{base}/prices"):
            return self.spark.read.schema(_HISTORY).parquet(f"{base}/prices")
        return self.spark.read.schema(_HISTORY).parquet(self.history_path)

    def _tables(self, name: str, attempts: list[str]) -> DataFrame | None:
        paths = [f"{a}/{name}" for a in attempts]
        return self.spark.read.parquet(*paths) if paths else None

    def changes(self, attempts: list[str] | None = None,
                buckets: list[int] | None = None) -> DataFrame:
        """Every valid update row published so far (or in ``attempts``, or in ``buckets``)."""
        attempts = self.published() if attempts is None else attempts
        if not attempts:
            return self.spark.createDataFrame([], _CHANGE_SCHEMA)
        # One read per attempt: each change table is its own partitioned root.
        parts = []
        for attempt in attempts:
            part = self.spark.read.schema(_CHANGE_SCHEMA + ", _bucket int").parquet(
                f"{attempt}/changes")
            if buckets is not None:
                part = part.filter(F.col("_bucket").isin(buckets))
            parts.append(part.drop("_bucket"))
        return reduce(DataFrame.unionByName, parts)

    def quarantine(self) -> DataFrame:
        """Every quarantined row published so far (compacted ones included)."""
        attempts = self.published()
        base = self._base_attempt()
        if base is not None and _exists(self.spark, f"{base}/quarantine"):
            attempts = [base] + attempts
        found = self._tables("quarantine", attempts)
        if found is None:
            return self.spark.createDataFrame(
                [], "load_id long, loaded_at timestamp, trade_date string, ticker string, "
                    "reason string")
        return found

    def merged_prices(self, attempts: list[str] | None = None) -> DataFrame:
        """The history upserted with the published changes."""
        return merge_changes(self.history(), self.changes(attempts)).drop("load_id")

    @property
    def base_dir(self) -> str:
        return f"{self.state_dir}/base"

    def _base_attempt(self) -> str | None:
        """The newest marked base; a base named upto-N covers every batch below N."""
        done = [a for a in _list_dirs(self.spark, self.base_dir)
                if _exists(self.spark, f"{a}/{MARKER}/_SUCCESS")]
        return done[-1] if done else None

    def _base_upto(self) -> int:
        base = self._base_attempt()
        return int(base.rstrip("/").rsplit("/", 1)[-1].split("-")[1]) if base else 0

    def _write_base(self, upto: int, prices: DataFrame | None,
                    quarantine: DataFrame | None) -> None:
        """Write a base covering batches below ``upto``; its marker goes last."""
        attempt = f"{self.base_dir}/upto-{upto:012d}-{uuid.uuid4().hex[:12]}"
        if prices is not None:
            prices.select(*_HISTORY.names) \
                .write.mode("errorifexists").parquet(f"{attempt}/prices")
            prices = self.spark.read.schema(_HISTORY).parquet(f"{attempt}/prices")
        else:
            prices = self.history()
        if quarantine is not None:
            quarantine.write.mode("errorifexists").parquet(f"{attempt}/quarantine")
        if self.per_ticker or self.track_series:
            # Copies of a bar collapse here once, and not again in every batch.
            copy = ingest.merged_bars(prices if self.per_ticker else _closes(prices))
            (copy.withColumn("_bucket", self.bucket_of())
             .write.partitionBy("_bucket").mode("errorifexists").parquet(f"{attempt}/history"))
        for name, fn in self.per_ticker.items():
            fn(prices.drop("load_id")).write.mode("errorifexists").parquet(f"{attempt}/{name}")
        if self.track_series:
            copy = self.spark.read.schema(_HISTORY).parquet(f"{attempt}/history")
            self._write_series(attempt, -1, _series_state(copy), "replace")
        publish.mark_published(self.spark, attempt, {"upto": upto})

    def ensure_base(self) -> None:
        """Once, before any batch: the bucketed history copy and the per-ticker outputs."""
        if not (self.per_ticker or self.track_series) or self._base_attempt() is not None:
            return
        self._write_base(0, None, None)

    def compact(self) -> None:
        """Fold every published batch into a new base.

        The merged prices, the quarantine so far, the bucketed history copy and
        the per-ticker state are rewritten once; later readers start from this
        base and only the batches after it.  Until its marker exists the
        previous base and batches stay in force, and nothing is deleted.
        """
        attempts = self.published()
        if not attempts:
            return
        last = int(attempts[-1].rstrip("/").rsplit("/", 2)[-2])
        self._write_base(last + 1, merge_changes(self.history(), self.changes()),
                         self.quarantine())

    def _write_series(self, attempt: str, batch_id: int, state: DataFrame, kind: str) -> None:
        """Write the values of ``state`` and, for each ticker's last 50 rows, their state.

        Rows marked ``_old`` are there for the tail alone: their values are stored already.
        """
        old = F.col("_old") if "_old" in state.columns else F.lit(False)
        marked = series_state_ops.with_tail(state.withColumn("_old", old))
        value = growth_ops.investment_value().alias("Investment_Value_Numeric")
        kept = [F.when(F.col("_tail"), F.col(c)).alias(c)
                for c in series_state_ops.STATE_COLUMNS if c not in ("Date", "Ticker")]
        (marked.filter(F.col("_tail") | ~F.col("_old"))
         .select("Date", "Ticker", value, *kept, "_tail", "_old",
                 F.lit(batch_id).cast("long").alias("_batch"), F.lit(kind).alias("_kind"))
         .write.mode("append").parquet(f"{attempt}/series"))

    def _series_parts(self) -> DataFrame:
        paths = [f"{a}/series" for a in [self._base_attempt(), *self.published()]]
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def series_tails(self) -> DataFrame:
        """Each ticker's last 50 rows of series state, as of its newest batch."""
        self.ensure_base()
        tails = self._series_parts().filter("_tail")
        newest = tails.groupBy("Ticker").agg(F.max("_batch").alias("_newest"))
        return (tails.join(newest, "Ticker").filter(F.col("_batch") == F.col("_newest"))
                .select(*series_state_ops.STATE_COLUMNS))

    def current_last_rows(self) -> DataFrame:
        """Each ticker's newest series row with its price and 50-row average."""
        newest = self.series_tails().groupBy("Ticker").agg(
            F.max_by(F.struct("Date", "Price", "MA50"), "Date").alias("_r"))
        return newest.select("Ticker", "_r.Date", "_r.Price", "_r.MA50")

    def current_growth(self) -> DataFrame:
        """Daily growth of a 100000 stake with every published batch applied.

        Per ticker: the rows of its newest full recomputation, plus the rows
        appended by later batches.
        """
        self.ensure_base()
        parts = self._series_parts().filter("NOT _old")
        # Stored, as Spark then knows how small it is and need not shuffle the values.
        last_full = stage(parts.filter(F.col("_kind") == "replace").groupBy("Ticker")
                          .agg(F.max("_batch").alias("_full")), "series-newest")
        # A ticker first seen in an update load has appended rows only.
        full = F.coalesce(F.col("_full"), F.lit(-2).cast("long"))
        kept = parts.join(last_full, "Ticker", "left").filter(
            ((F.col("_kind") == "replace") & (F.col("_batch") == full))
            | ((F.col("_kind") == "append") & (F.col("_batch") > full)))
        return kept.select("Date", "Ticker", "Investment_Value_Numeric")

    def _history_buckets(self, buckets: list[int]) -> DataFrame:
        """The bucketed history copy restricted to ``buckets`` (partition pruning)."""
        schema = T.StructType([*_HISTORY.fields, T.StructField("_bucket", T.IntegerType())])
        copy = self.spark.read.schema(schema).parquet(
            f"{self._base_attempt()}/history")
        return copy.filter(F.col("_bucket").isin(buckets)).drop("_bucket")

    def current(self, name: str) -> DataFrame:
        """The per-ticker output ``name`` with every published batch applied."""
        self.ensure_base()
        base = self.spark.read.parquet(f"{self._base_attempt()}/{name}")
        attempts = self.published()
        if not attempts:
            return base
        versions = self.spark.read.parquet(*[f"{a}/{name}" for a in attempts])
        newest = versions.groupBy("Ticker").agg(F.max("_batch").alias("_newest"))
        fresh = (versions.join(newest, "Ticker")
                 .filter(F.col("_batch") == F.col("_newest")).drop("_batch", "_newest"))
        untouched = base.join(newest.select("Ticker"), "Ticker", "left_anti")
        return untouched.unionByName(fresh).select(*base.columns)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        root = self._batch_root(batch_id)
        done = [a for a in _list_dirs(self.spark, root)
                if _exists(self.spark, f"{a}/{MARKER}/_SUCCESS")]
        if done:
            return
        attempt = f"{root}/attempt-{uuid.uuid4().hex[:12]}"
        marked = ingest.with_rejection(batch).persist()
        try:
            (marked.filter(F.col("reason").isNotNull()).select(*ingest.QUARANTINE_COLUMNS)
             .write.mode("errorifexists").parquet(f"{attempt}/quarantine"))
            (ingest.valid_updates(marked.drop("reason"))
             .withColumn("_bucket", self.bucket_of())
             .write.partitionBy("_bucket").mode("errorifexists").parquet(f"{attempt}/changes"))
        finally:
            marked.unpersist()
        if self.track_series:
            self._advance(attempt, batch_id)
        if self.per_ticker:
            mine = self.changes([attempt])
            touched = mine.select("ticker").distinct()
            # At most ``buckets`` values: the bucket list is bounded by construction.
            buckets = sorted(r[0] for r in mine.select(self.bucket_of().alias("b"))
                             .distinct().collect())
            merged = merge_changes(self._history_buckets(buckets),
                                   self.changes(self.published() + [attempt], buckets))
            bars = merged.drop("load_id").join(touched, "ticker", "left_semi")
            for name, fn in self.per_ticker.items():
                (fn(bars).withColumn("_batch", F.lit(batch_id).cast("long"))
                 .write.mode("errorifexists").parquet(f"{attempt}/{name}"))
        publish.mark_published(self.spark, attempt, {"batch": batch_id})
        if self.compact_every and len(self.published()) >= self.compact_every:
            self.compact()

    def _advance(self, attempt: str, batch_id: int) -> None:
        """Extend or recompute each touched ticker's series state for this batch.

        A ticker whose new rows all fall after its tail is extended from the
        tail (work in proportion to the new rows); one with a late or
        corrected bar is recomputed from its history bucket and changes.
        """
        mine = self.changes([attempt])
        tails = self.series_tails()
        first = mine.groupBy(F.col("ticker").alias("Ticker")).agg(
            F.min("trade_date").alias("_first"))
        last = tails.groupBy("Ticker").agg(F.max("Date").alias("_tail_date"))
        mode = stage(first.join(last, "Ticker", "left").select(
            "Ticker", (F.col("_tail_date").isNull()
                       | (F.col("_first") > F.col("_tail_date"))).alias("_append")),
            "series-mode")
        appending = mode.filter("_append").select("Ticker")
        refreshing = mode.filter(~F.col("_append")).select("Ticker")
        old = tails.join(appending, "Ticker", "left_semi")
        # The upsert's rule picks each bar's winner before the series takes its price.
        arrived = merge_changes(self.spark.createDataFrame([], DAILY_BARS), mine)
        new_series = price_series(arrived.join(appending.withColumnRenamed("Ticker", "ticker"),
                                               "ticker", "left_semi"))
        grown = stage(series_state_ops.extend_state(old, new_series), "series-append")
        self._write_series(attempt, batch_id, old.withColumn("_old", F.lit(True)).unionByName(
            grown.withColumn("_old", F.lit(False))), "append")
        # At most ``buckets`` values: the bucket list is bounded by construction.
        buckets = sorted(r[0] for r in refreshing.select(self.bucket_of("Ticker").alias("b"))
                         .distinct().collect())
        if buckets:
            changed = ingest.merged_bars(_closes(self.changes(self.published() + [attempt], buckets)))
            bars = _closes(self._history_buckets(buckets)).unionByName(changed).join(
                refreshing.withColumnRenamed("Ticker", "ticker"), "ticker", "left_semi")
            self._write_series(attempt, batch_id, _series_state(bars), "replace")

    def start(self, stream: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        self.ensure_base()
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.state_dir}/checkpoint"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


# The first history lacks load_id, which then reads as null.
_HISTORY = T.StructType([*DAILY_BARS.fields, T.StructField("load_id", T.LongType())])
_CHANGE_SCHEMA = ("trade_date date, ticker string, sector string, close double, "
                  "adj_close double, volume long, loaded_at timestamp, load_id long")


def _closes(bars: DataFrame) -> DataFrame:
    """Bars without the figures that the series state does not use, nor the choice of a close."""
    return bars.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                         if f.name in ("adj_close", "volume") else F.col(f.name) for f in _HISTORY])


def _series_state(bars: DataFrame) -> DataFrame:
    """The series state of bars without large groups of copies.

    They are shuffled once, by ticker, which serves the merge, the series and its windows.
    """
    merged = ingest.merged_bars(_closes(bars).repartition("ticker"))
    return series_state_ops.series_state(price_series(merged))


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert already validated change rows into the history (batch upsert's winner rule).

    ``load_id`` names the load that a bar came from; it is null for the first history.
    """
    as_updates = changes.select(
        "load_id", "loaded_at", F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
        "ticker", "sector", "close", "adj_close", "volume")
    return ingest.merge_landings(history, as_updates)


def start_ingest_counts(stream: DataFrame, sink: Callable[[DataFrame, int], None],
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running count of valid rows per ticker with the newest trade date and load time.

    A streaming aggregation: per-ticker state lives in the fault-tolerant
    state store, and each trigger hands the updated tickers to ``sink``.
    """
    valid = ingest.valid_updates(stream)
    counts = valid.groupBy(F.col("ticker").alias("Ticker")).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.max("trade_date").alias("Last_Trade_Date"),
        F.max("loaded_at").alias("Last_Loaded_At"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append invalid update rows with their reason to a parquet table (exactly once)."""
    rows = ingest.quarantined(stream)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class LatestPerKey:
    """A ``foreachBatch`` sink keeping the newest row per key from update-mode output.

    Each batch's rows go to their own attempt folder, visible once marked;
    ``table()`` keeps, per key, the row of the highest batch.  A replayed
    batch that was already marked is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        root = f"{self.root}/batches/{batch_id:012d}"
        if any(_exists(self.spark, f"{a}/{MARKER}/_SUCCESS") for a in _list_dirs(self.spark, root)):
            return
        attempt = f"{root}/attempt-{uuid.uuid4().hex[:12]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")) \
            .write.mode("errorifexists").parquet(f"{attempt}/rows")
        publish.mark_published(self.spark, attempt, {"batch": batch_id})

    def table(self) -> DataFrame:
        attempts = []
        for batch in _list_dirs(self.spark, f"{self.root}/batches"):
            done = [a for a in _list_dirs(self.spark, batch)
                    if _exists(self.spark, f"{a}/{MARKER}/_SUCCESS")]
            if done:
                attempts.append(f"{done[0]}/rows")
        if not attempts:
            if self.schema is None:
                raise ValueError("no batch has produced rows yet and no schema was given")
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.parquet(*attempts)
        values = [c for c in rows.columns if c not in self.keys and c != "_batch"]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "_batch").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
