"""Structured Streaming jobs: landing load, telemetry dedupe and scoring, alerts, KPIs.

Every job reads a folder of files as a file stream, runs the available input
to completion (``trigger(availableNow=True)``) and keeps its progress in a
checkpoint folder, so a stopped run resumes where it left off.

Sinks that must not repeat rows use ``foreachBatch`` with an idempotent
write: each micro-batch replaces only its own ``_batch=<id>`` partition of the
target table, so a batch replayed after a failure rewrites exactly the rows
it wrote before.  Duplicate deliveries are removed against the target table
itself (a left anti join restricted to the look-back window the data
promises), which keeps the dedupe state bounded and on the cluster.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import first_delivery
from tideline.plans.finance import FIRST_TXN_GAP_SEC
from tideline.plans.healthcare import alerting_vitals
from tideline.plans.manufacturing import TELEMETRY_COLUMNS, score_anomaly_rules
from tideline.sources import landing

BATCH_COL = "_batch"


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Files of ``source_dir`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .load(source_dir))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:  # not written yet
        return False


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of the table (idempotent under replay).

    Micro-batches do not merge small shuffle partitions by themselves; one file per core is enough.
    """
    (df.coalesce(df.sparkSession.sparkContext.defaultParallelism).withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


def earlier_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by earlier batches (a replayed batch does not see its own rows)."""
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH_COL) != batch_id)


def new_deliveries(batch: DataFrame, seen: DataFrame | None, key: str | list[str], ingested: str,
                   lookback: dt.timedelta | None) -> DataFrame:
    """First delivery of every key in the batch that earlier batches did not already keep."""
    rows = first_delivery(batch, key, ingested)
    if seen is None:
        return rows
    keys = [key] if isinstance(key, str) else key
    if lookback is not None:
        low = rows.agg(F.min(ingested).alias("m")).first()["m"]
        if low is None:
            return rows
        seen = seen.where(F.col(ingested) >= F.lit(low - lookback))
    return rows.join(seen.select(*keys), keys, "left_anti")


def run_available(stream: DataFrame, checkpoint: str, handler=None, sink_path: str | None = None,
                  output_mode: str = "append") -> dict | None:
    """Process all available input and stop; returns the last progress report."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.foreachBatch(handler) if handler is not None else writer.format("parquet").option("path", sink_path)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q.lastProgress


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ----------------------------------------------------------- telemetry

TELEMETRY_LOOKBACK = dt.timedelta(days=3)
SCORED_COLUMNS = TELEMETRY_COLUMNS + ["is_anomalous", "anomaly_confidence", "top_driver", "top_driver_value"]


def dedupe_telemetry_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target: str,
                            checkpoint: str, score: bool = False, files_per_batch: int = 1) -> None:
    """Append each telemetry event once (its earliest delivery) to ``target``.

    Re-deliveries arrive within three days of the first, so only the last
    three days of ingest time of the target are consulted.  With
    ``score=True`` the new events are scored by the anomaly rule before they
    are written (the silver anomaly table).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(batch, earlier_rows(spark, target, batch_id), "event_id", "_ingested_at",
                               TELEMETRY_LOOKBACK)
        if score:
            ingested = fresh.select("event_id", "_ingested_at")
            fresh = score_anomaly_rules(fresh).join(ingested, "event_id")
        write_batch(fresh, target, batch_id)

    run_available(file_stream(spark, source_dir, schema, files_per_batch), checkpoint, handle)


def deduped_telemetry(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, TELEMETRY_COLUMNS + ["_ingested_at"])


def scored_telemetry(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, SCORED_COLUMNS)


# -------------------------------------------------------------- vitals

ALERT_COLUMNS = ["reading_id", "patient_id", "facility", "timestamp", "heart_rate", "spo2", "reason"]


def vitals_alert_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target: str, checkpoint: str,
                        files_per_batch: int = 1) -> None:
    """Append one alert per distinct reading outside safe ranges.

    Copies of a reading carry the same values, so a repeated alerting
    reading is found in the alert table itself; non-alerting readings never
    need remembering.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = alerting_vitals(first_delivery(batch, "reading_id"))
        seen = earlier_rows(spark, target, batch_id)
        if seen is not None:
            alerts = alerts.join(seen.select("reading_id"), "reading_id", "left_anti")
        write_batch(alerts, target, batch_id)

    run_available(file_stream(spark, source_dir, schema, files_per_batch), checkpoint, handle)


# --------------------------------------------------------- landing load

DELIVERY_LOG = "_deliveries"


def bronze_stream(spark: SparkSession, source_dir: str, schema: T.StructType, warehouse: str, checkpoint: str,
                  files_per_batch: int = 1) -> None:
    """Incremental bronze load of landing lines (each delivery once).

    Per micro-batch: deliveries not yet in the delivery log are classified,
    accepted lines are typed into ``warehouse/<source>`` and rejected ones go
    to ``warehouse/_quarantine``; the log records every delivery with its
    outcome.  Unknown fields (such as an added ``schema_rev``) are kept in
    ``_extra``.
    """
    log_path = os.path.join(warehouse, DELIVERY_LOG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(batch, earlier_rows(spark, log_path, batch_id), ["file_name", "line_no"],
                               "arrived_at", None)
        classified = landing.classify_lines(fresh).withColumn("_ingested_at", F.current_timestamp())
        classified = classified.coalesce(spark.sparkContext.defaultParallelism).persist()
        arrived = {r["source"] for r in classified.select("source").distinct().collect()}

        def write(table: str) -> None:
            rows = landing.quarantine(classified) if table == "_quarantine" else landing.parse_source(
                classified, table).withColumn("_ingested_at", F.current_timestamp())
            write_batch(rows, os.path.join(warehouse, table), batch_id)

        # the tables are small and independent, so they are planned and written side by side
        tables = [s for s in landing.SOURCE_SCHEMAS if s in arrived] + ["_quarantine"]
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write, tables))
        # the log comes last: what it lists is in the tables
        write_batch(classified.select("source", "file_name", "line_no", "arrived_at", "_reason"), log_path, batch_id)
        classified.unpersist()

    run_available(file_stream(spark, source_dir, schema, files_per_batch), checkpoint, handle)


def bronze_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per source: deliveries, accepted, quarantined and files loaded so far."""
    log = spark.read.parquet(os.path.join(warehouse, DELIVERY_LOG))
    return log.groupBy("source").agg(
        F.count("*").alias("lines"), F.count_if(F.col("_reason").isNull()).alias("accepted"),
        F.count_if(F.col("_reason").isNotNull()).alias("quarantined"),
        F.count_distinct("file_name").alias("files"))


# --------------------------------------------------- player concurrency

CONCURRENCY_WATERMARK = "7 days"


def _windows(events: DataFrame) -> DataFrame:
    # one row per window, game and player first: the players of a large game spread over tasks
    players = events.select(F.window("timestamp", "5 minutes").alias("w"), "game_title", "player_id").dropDuplicates(["w", "game_title", "player_id"])
    g = players.groupBy("w", "game_title").agg(F.count("player_id").alias("active_players"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "game_title",
                    "active_players")


def concurrency_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Five-minute active players per game, windows appended once the watermark closes them.

    Windows still open when the available input is exhausted are computed from
    the source in one batch pass and written next to the stream's output.  They
    are found by their absence from the closed windows, so a further run
    replaces the open ones and repeats nothing.
    """
    events = file_stream(spark, source_dir, schema, files_per_batch).withWatermark("timestamp", CONCURRENCY_WATERMARK)
    run_available(_windows(events), checkpoint, sink_path=os.path.join(out_dir, "closed"))
    arrived = spark.read.schema(schema).parquet(source_dir)
    latest = arrived.agg(F.max("timestamp")).first()[0]
    if latest is not None:
        # an hour more than the watermark leaves open; what the stream has closed is taken out again
        arrived = arrived.where(F.col("timestamp") >= F.lit(latest) - F.expr(f"INTERVAL {CONCURRENCY_WATERMARK}") - F.expr("INTERVAL 1 HOUR"))
    closed = spark.read.parquet(os.path.join(out_dir, "closed")).select("window_start", F.col("game_title").alias("_game"))
    same = (F.col("w.window_start") == F.col("c.window_start")) & F.col("w.game_title").eqNullSafe(F.col("c._game"))
    still_open = _windows(arrived).alias("w").join(closed.alias("c"), same, "left_anti")
    still_open.write.mode("overwrite").parquet(os.path.join(out_dir, "open_at_end"))


def concurrency_result(spark: SparkSession, out_dir: str) -> DataFrame:
    closed = spark.read.parquet(os.path.join(out_dir, "closed"))
    flushed = spark.read.parquet(os.path.join(out_dir, "open_at_end"))
    return closed.unionByName(flushed).select("window_start", "window_end", "game_title", "active_players")


# --------------------------------------------------- transaction velocity

VELOCITY_LATE_LIMIT = dt.timedelta(days=6)
VELOCITY_COLUMNS = ["transaction_id", "customer_id", "timestamp", "velocity_1h", "time_since_last_txn"]


def _with_velocity(txns: DataFrame) -> DataFrame:
    """Velocity and gap of every transaction among ``txns``, and the time of the customer's next one."""
    rows = txns.withColumn("_sec", F.col("timestamp").cast("long"))
    by_time = Window.partitionBy("customer_id").orderBy("_sec")
    by_order = Window.partitionBy("customer_id").orderBy("timestamp", "transaction_id")
    return rows.select(
        *txns.columns, F.count("*").over(by_time.rangeBetween(-3600, 0)).cast("int").alias("velocity_1h"),
        F.coalesce(F.col("_sec") - F.lag("_sec").over(by_order), F.lit(FIRST_TXN_GAP_SEC)).cast("int")
        .alias("time_since_last_txn"), F.lead("timestamp").over(by_order).alias("_next"))


FINAL_PASS = 1 << 30  # batch number of the rows that still wait when the input ends


def velocity_stream(spark: SparkSession, source_dir: str, schema: T.StructType, work_dir: str, checkpoint: str,
                    files_per_batch: int = 1) -> None:
    """Per-customer one-hour velocity and gap, emitted once the watermark passes a transaction.

    Included transactions are ingested at most six days after their time, so
    none can come whose time is before the latest ingestion minus six days, the
    watermark.  Earlier transactions can no longer gain neighbours and are
    emitted.  Kept for the next batch are the transactions since an hour before
    the watermark and each customer's latest one before that.  What still waits
    when the input is exhausted is emitted by a final pass.
    """
    seen, kept, output = (os.path.join(work_dir, d) for d in ("seen", "kept", "emitted"))
    columns = ["transaction_id", "customer_id", "timestamp", "_ingested_at"]

    def last_kept(batch_id: int) -> DataFrame | None:
        """What the batch before kept."""
        if not table_exists(spark, kept):
            return None
        rows = spark.read.parquet(kept).where(F.col(BATCH_COL) < batch_id)
        return rows.where(F.col(BATCH_COL) == F.lit(rows.agg(F.max(BATCH_COL)).first()[0])).drop(BATCH_COL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        included = batch.select(*columns).where(F.col("_ingested_at") <= F.col("timestamp") + F.expr("INTERVAL 6 DAYS"))
        fresh = new_deliveries(included, earlier_rows(spark, seen, batch_id), "transaction_id", "_ingested_at", None).persist()
        write_batch(fresh.select("transaction_id"), seen, batch_id)
        txns, before = fresh.withColumn("emitted", F.lit(False)), last_kept(batch_id)
        txns = txns if before is None else txns.unionByName(before)
        latest = txns.agg(F.max("_ingested_at")).first()[0]
        if latest is not None:
            watermark = F.lit(latest - VELOCITY_LATE_LIMIT)
            needed = F.lit(latest - VELOCITY_LATE_LIMIT - dt.timedelta(seconds=3601))
            rows = _with_velocity(txns).persist()
            write_batch(rows.where(~F.col("emitted") & (F.col("timestamp") < watermark)).select(*VELOCITY_COLUMNS), output, batch_id)
            still = rows.where((F.col("timestamp") >= needed) | F.col("_next").isNull() | (F.col("_next") >= needed))
            write_batch(still.select(*columns, (F.col("timestamp") < watermark).alias("emitted")), kept, batch_id)
            rows.unpersist()
        fresh.unpersist()

    run_available(file_stream(spark, source_dir, schema, files_per_batch), checkpoint, handle)
    waiting = last_kept(FINAL_PASS)
    if waiting is not None:
        write_batch(_with_velocity(waiting).where("NOT emitted").select(*VELOCITY_COLUMNS), output, FINAL_PASS)


def velocity_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every transaction once, also while a later run is replacing the rows of the final pass."""
    rows = spark.read.parquet(os.path.join(work_dir, "emitted"))
    waiting, settled = rows.where(F.col(BATCH_COL) == FINAL_PASS), rows.where(F.col(BATCH_COL) < FINAL_PASS)
    since = waiting.agg(F.min("timestamp")).first()[0]
    replaced = settled.where(F.col("timestamp") >= F.lit(since)).select("transaction_id")
    return settled.unionByName(waiting.join(replaced, "transaction_id", "left_anti")).select(*VELOCITY_COLUMNS)
