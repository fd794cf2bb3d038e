"""Landing JSON lines → typed bronze tables.

Raw deliveries arrive as JSON lines in per-source landing folders; the input
table ``landing_lines`` holds one row per delivered line with its source,
file name, line number and arrival time.  A delivery is (file_name, line_no):
a file delivered twice counts once.

Each accepted line (one complete JSON object) is typed with the source's
declared schema.  A field that is absent or has the wrong JSON type is null,
a number given for a text field keeps its digits as text, and fields outside
the declared list are preserved as JSON text in ``_extra`` instead of being
dropped.  Lines that are empty or not one JSON object go to quarantine with a
reason.  Everything is a per-row expression (``from_json``), so parsing runs
on the executors in one pass and scales with the number of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import first_delivery
from tideline.sources.tables import read_table

S, TS, L, D, B = T.StringType(), T.TimestampType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WORKSPACE_PAYLOAD = _schema(
    ("users", T.ArrayType(_schema(("userName", S), ("admin", B)))),
    ("groups", T.ArrayType(_schema(("name", S), ("members", T.ArrayType(S))))),
    ("clusters", T.ArrayType(_schema(("cluster_id", S), ("autotermination_minutes", L),
                                     ("enable_local_disk_encryption", B)))),
    ("policies", T.ArrayType(_schema(("name", S), ("definition", S)))),
    ("ip_lists", T.ArrayType(_schema(("label", S), ("list_type", S)))),
    ("workspace_conf", _schema(("maxTokenLifetimeDays", L), ("enableExportNotebook", B),
                               ("enableIpAccessLists", B), ("enableResultsDownloading", B))),
    ("secrets", T.ArrayType(_schema(("scope", S)))),
    ("shares", T.ArrayType(_schema(("name", S)))),
    ("init_contents", T.ArrayType(S)),
)

# Declared bronze schema of every landing source (field order as delivered).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "access_logs": _schema(("event_id", S), ("timestamp", TS), ("user_id", S), ("email", S),
                           ("asset_accessed", S), ("ip_address", S), ("geo_location", S), ("device_type", S),
                           ("access_method", S), ("session_duration_sec", L)),
    "compliance_scans": _schema(("scan_id", S), ("timestamp", TS), ("framework", S), ("domain", S),
                                ("control_id", S), ("control_name", S), ("status", S), ("finding_detail", S),
                                ("severity", S), ("assessor", S)),
    "pii_detections": _schema(("detection_id", S), ("timestamp", TS), ("table_name", S), ("column_name", S),
                              ("pii_type", S), ("confidence", D), ("record_count", L), ("masked", B),
                              ("pipeline_id", S)),
    "game_transactions": _schema(("transaction_id", S), ("timestamp", TS), ("player_id", S), ("game_title", S),
                                 ("transaction_type", S), ("item_name", S), ("item_rarity", S),
                                 ("amount_usd", D), ("currency_amount", L)),
    "match_events": _schema(("match_id", S), ("timestamp", TS), ("game_title", S), ("region", S),
                            ("game_mode", S), ("player_count", L), ("avg_skill_rating", D), ("skill_spread", D),
                            ("queue_time_sec", D), ("match_duration_sec", L), ("reported_unfair", B)),
    "equipment_telemetry": _schema(("event_id", S), ("timestamp", TS), ("asset_id", S), ("facility", S),
                                   ("equipment_type", S), ("usage_hours", D), ("temperature", D),
                                   ("vibration", D), ("error_count", L), ("maintenance_due", B)),
    "discharges": _schema(("discharge_id", S), ("timestamp", TS), ("patient_id", S), ("facility", S),
                          ("department", S), ("los_days", D), ("diagnosis_code", S),
                          ("discharge_disposition", S), ("readmission_risk_score", D)),
    "market_data": _schema(("record_id", S), ("timestamp", TS), ("asset_class", S), ("ticker", S), ("price", D),
                           ("daily_return", D), ("volatility_30d", D), ("volume", L), ("region", S)),
    "job_runs": _schema(("job_id", S), ("run_id", S), ("run_name", S), ("result_state", S),
                        ("run_duration_seconds", L), ("period_start_time", TS)),
    "warehouse_events": _schema(("warehouse_id", S), ("event_type", S), ("event_time", TS), ("cluster_count", L)),
    "list_prices": _schema(("sku_name", S), ("pricing", _schema(("default", D))), ("usage_unit", S),
                           ("currency_code", S), ("price_end_time", TS)),
    "workspace_config": _schema(("workspace_url", S), ("region", S), ("payload", WORKSPACE_PAYLOAD)),
}

# Identifier of each source's records (used by the jobs to count each record once).
SOURCE_KEYS = {
    "access_logs": "event_id", "compliance_scans": "scan_id", "pii_detections": "detection_id",
    "game_transactions": "transaction_id", "match_events": "match_id", "equipment_telemetry": "event_id",
    "discharges": "discharge_id", "market_data": "record_id", "job_runs": "run_id",
}

JSON_OPTIONS = {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]"}

REASON_EMPTY = "empty line"
REASON_NOT_OBJECT = "not a complete JSON object"


def distinct_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): files delivered twice count once."""
    return first_delivery(lines, ["file_name", "line_no"], "arrived_at")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_keys`` (top-level keys, null unless one JSON object) and ``_reason``."""
    # the parser ignores what follows a value, so the line must also hold up as the only element of a list and a field
    alone = ((F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"line":'), "line", F.lit("}"))).isNotNull())
    keys = F.when(alone, F.json_object_keys(F.col("line")))
    reason = (F.when(F.trim(F.col("line")) == "", F.lit(REASON_EMPTY))
              .when(keys.isNull(), F.lit(REASON_NOT_OBJECT)))
    return lines.withColumn("_keys", keys).withColumn("_reason", reason)


def parse_source(classified: DataFrame, source: str) -> DataFrame:
    """Typed bronze rows of one source from classified deliveries."""
    schema = SOURCE_SCHEMAS[source]
    declared = F.array(*[F.lit(f.name) for f in schema.fields])
    extra_keys = F.array_except(F.col("_keys"), declared)
    as_text = F.from_json(F.col("line"), T.MapType(S, S), JSON_OPTIONS)
    extra = F.when(F.size(extra_keys) > 0,
                   F.to_json(F.map_filter(as_text, lambda k, v: F.array_contains(extra_keys, k))))
    typed = F.from_json(F.col("line"), schema, JSON_OPTIONS)
    rows = classified.where((F.col("source") == source) & F.col("_reason").isNull())
    return rows.select(
        typed.alias("_r"), extra.alias("_extra"), "file_name", "line_no", "arrived_at"
    ).select(*[F.col("_r")[f.name].alias(f.name) for f in schema.fields], "_extra",
             F.col("file_name").alias("_file_name"), F.col("line_no").alias("_line_no"),
             F.col("arrived_at").alias("_arrived_at"))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_reason").isNotNull()).select(
        "source", "file_name", "line_no", "arrived_at", "line", F.col("_reason").alias("reason"))


def bronze_source(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Accepted, typed rows of one landing source (one row per delivery)."""
    lines = read_table(spark, root, "landing_lines").where(F.col("source") == source)
    return parse_source(classify_lines(distinct_deliveries(lines)), source)


def bronze_records(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Accepted rows of a source with each record id once (its first delivery)."""
    rows = bronze_source(spark, root, source)
    key = SOURCE_KEYS.get(source)
    if key is None:
        return rows
    return first_delivery(rows, key, "_arrived_at")


def ingest_summary(classified: DataFrame) -> DataFrame:
    """Per source: distinct deliveries, accepted, quarantined and files."""
    return classified.groupBy("source").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_reason").isNull()).alias("accepted"),
        F.count_if(F.col("_reason").isNotNull()).alias("quarantined"),
        F.count_distinct("file_name").alias("files"))


def bronze_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Summary of a batch bronze load over all landing lines."""
    return ingest_summary(classify_lines(distinct_deliveries(read_table(spark, root, "landing_lines"))))


def write_bronze(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load landing lines into ``warehouse/bronze/<source>`` and the quarantine table.

    Idempotent: deliveries already present in a bronze table (same file and
    line) are not appended again, so a rerun over the same files adds nothing.
    Returns the summary of this load.
    """
    classified = classify_lines(distinct_deliveries(read_table(spark, root, "landing_lines")))
    classified = classified.withColumn("_ingested_at", F.current_timestamp())
    for source in SOURCE_SCHEMAS:
        path = os.path.join(warehouse, "bronze", source)
        rows = parse_source(classified, source).withColumn("_ingested_at", F.current_timestamp())
        rows = _only_new(spark, rows, path, ["_file_name", "_line_no"])
        rows.write.mode("append").parquet(path)
    qpath = os.path.join(warehouse, "bronze", "_quarantine")
    _only_new(spark, quarantine(classified), qpath, ["file_name", "line_no"]).write.mode("append").parquet(qpath)
    return ingest_summary(classified)


def _only_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    try:
        existing = spark.read.parquet(path).select(*keys)
    except Exception:  # first load: the table does not exist yet
        return rows
    return rows.join(existing, keys, "left_anti")
