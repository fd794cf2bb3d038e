"""End-to-end refresh jobs: landing → bronze → silver → gold per vertical, and the usage snapshot.

``run_vertical`` loads the landing lines into bronze (batch or incremental
stream), then overwrites the vertical's silver tables and writes its gold
tables (KPI rows are appended, keeping history).  ``refresh_usage_snapshot``
collects usage, billing, price, configuration and audit results and appends
them to snapshot tables stamped with one snapshot id per run.  Both return
the rows written per table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans import audit, finance, gaming, healthcare, manufacturing, risk, usage
from tideline.session import ensure_checkpoint_dir
from tideline.sources import landing, table_path
from tideline.sources.sinks import stored_table

# silver and gold tables of each vertical: name → (layer, builder(spark, root), write mode);
# a "history" table is appended to, and its builder also takes the rows stored so far (None at first)
VERTICALS = {
    "manufacturing": {
        "cnc_anomalies": ("silver", manufacturing.cnc_anomaly_scoring, "overwrite"),
        "enriched_orders": ("silver", manufacturing.enriched_orders, "overwrite"),
        "tolerance_stats": ("silver", manufacturing.tolerance_stats, "overwrite"),
        "build_tracking": ("silver", manufacturing.build_tracking, "overwrite"),
        "model_health_metrics": ("gold", manufacturing.model_health_metrics, "append"),
        "production_kpis": ("gold", manufacturing.production_kpis, "append"),
        "inventory_forecast": ("gold", manufacturing.inventory_forecast, "overwrite"),
        "process_capability": ("gold", manufacturing.process_capability, "overwrite"),
    },
    "finance": {
        "fraud_scores": ("silver", finance.transaction_fraud_scores, "overwrite"),
        "credit_risk": ("silver", finance.credit_risk_profiles, "overwrite"),
        "portfolio": ("silver", finance.portfolio_positions, "overwrite"),
        "fraud_analytics": ("gold", finance.fraud_analytics, "overwrite"),
        "credit_portfolio": ("gold", finance.credit_portfolio, "overwrite"),
        "market_risk": ("gold", finance.market_risk_summary, "overwrite"),
        "risk_kpis": ("gold", finance.risk_dashboard_kpis, "append"),
    },
    "gaming": {
        "player_profiles": ("silver", gaming.player_profiles, "overwrite"),
        "economy_metrics": ("silver", gaming.economy_metrics, "overwrite"),
        "match_quality": ("silver", gaming.match_quality, "overwrite"),
        "live_ops_kpis": ("gold", gaming.live_ops_kpis, "append"),
        "retention_cohorts": ("gold", gaming.retention_cohorts, "overwrite"),
        "economy_health": ("gold", gaming.economy_health, "overwrite"),
        "matchmaking_quality": ("gold", gaming.matchmaking_quality, "overwrite"),
    },
    "healthcare": {
        "patient_flow": ("silver", healthcare.patient_flow, "overwrite"),
        "readmission_risk": ("silver", healthcare.readmission_risk, "overwrite"),
        "equipment_health": ("silver", healthcare.equipment_health, "overwrite"),
        "operations_kpis": ("gold", healthcare.operations_kpis, "append"),
        "facility_capacity": ("gold", healthcare.facility_capacity, "overwrite"),
        "readmission_summary": ("gold", healthcare.readmission_summary, "overwrite"),
        "equipment_status": ("gold", healthcare.equipment_status, "overwrite"),
    },
    "risk": {
        "access_anomalies": ("silver", risk.access_anomalies, "overwrite"),
        "compliance_status": ("silver", risk.compliance_status, "overwrite"),
        "pii_exposure_map": ("silver", risk.pii_exposure_map, "overwrite"),
        "compliance_scores": ("gold", risk.compliance_scores, "overwrite"),
        "active_alerts": ("gold", risk.active_alerts, "overwrite"),
        "user_risk_profiles": ("gold", risk.user_risk_profiles, "overwrite"),
        "risk_summary": ("gold", risk.risk_summary, "history"),
    },
}


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def write_layer_table(spark: SparkSession, root: str, path: str, build: Callable[..., DataFrame], mode: str) -> int:
    """Build one silver or gold table, write it to ``path`` and return the rows it has now."""
    if mode == "history":
        build(spark, root, stored_table(spark, path)).write.mode("append").parquet(path)
    else:
        build(spark, root).write.mode(mode).parquet(path)
    return spark.read.parquet(path).count()


def run_vertical(spark: SparkSession, root: str, warehouse: str, vertical: str = "manufacturing",
                 mode: str = "batch") -> DataFrame:
    """Landing → bronze (batch or stream) → silver → gold for one vertical; rows written per table."""
    written = []
    if mode == "stream":
        from tideline.streaming import jobs

        table = table_path(root, "landing_lines")
        # a file stream reads a folder; a single-file table is matched by a glob in its folder
        source = table if os.path.isdir(table) else os.path.join(os.path.dirname(table), "landing_lines*.parquet")
        jobs.bronze_stream(spark, source, spark.read.parquet(table).schema,
                           os.path.join(warehouse, "bronze"), os.path.join(warehouse, "_checkpoints", "bronze"))
    else:
        landing.write_bronze(spark, root, warehouse)
    for table, (layer, build, write_mode) in VERTICALS[vertical].items():
        path = os.path.join(warehouse, layer, table)
        written.append((layer, table, write_layer_table(spark, root, path, build, write_mode)))
    return spark.createDataFrame(written, "layer string, table_name string, rows bigint")


def lakehouse_refresh(spark: SparkSession, root: str, vertical: str = "manufacturing", mode: str = "batch") -> DataFrame:
    return run_vertical(spark, root, fresh_folder(spark, "lakehouse"), vertical, mode)


SNAPSHOT_TABLES = {
    "user_activity": usage.user_query_activity,
    "daily_queries": usage.daily_query_trends,
    "warehouse_events": usage.warehouse_event_log,
    "list_prices": usage.current_list_prices,
    "monthly_cost": usage.monthly_cost_by_product,
    "cost_by_product": usage.cost_by_product,
    "cost_by_tag": usage.cost_by_tag,
    "daily_cost_split": usage.daily_cost_split,
    "billing_line_items": usage.billing_line_items,
    "job_runs": usage.job_run_performance,
    "workspace_profile": audit.workspace_profile,
    "security_findings": audit.security_findings,
    "security_score": audit.security_score,
    "compliance_controls": audit.compliance_controls,
}


def refresh_usage_snapshot(spark: SparkSession, root: str, warehouse: str, snapshot_id: str | None = None
                           ) -> DataFrame:
    """Append every usage and audit result to its snapshot table with one snapshot id and time.

    A finding's id names its workspace and check, so it is the same in every snapshot.  Re-running
    with the same ``snapshot_id`` replaces that snapshot's rows (partitioned
    by snapshot id), so a retried run does not duplicate history.
    """
    sid = snapshot_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    stamp = F.current_timestamp()
    written = []
    for table, build in SNAPSHOT_TABLES.items():
        df = build(spark, root)
        if table == "security_findings":
            df = df.withColumn("finding_id", F.concat_ws("/", "workspace_url", "check"))
        path = os.path.join(warehouse, "snapshots", table)
        (df.withColumn("snapshot_id", F.lit(sid)).withColumn("snapshot_ts", stamp)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path))
        rows = spark.read.parquet(path).where(F.col("snapshot_id") == sid).count()
        written.append((table, sid, rows))
    return spark.createDataFrame(written, "table_name string, snapshot_id string, rows bigint")


def usage_snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_usage_snapshot(spark, root, fresh_folder(spark, "usage"))
