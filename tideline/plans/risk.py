"""Security-risk vertical: access anomalies, compliance posture, personal data.

Silver: every data-access event scored with additive rules; every
compliance scan with open violations, audit age and a half-over-half trend;
every personal-data detection with an exposure risk and remediation status.
Gold: compliance scores per framework, an enterprise risk snapshot, grouped
active alerts and per-user risk profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import norm_text
from tideline.operators.selection import kth_by_group
from tideline.sources.landing import bronze_records

DEFAULT_AS_OF = dt.date(2024, 4, 1)

# Sensitivity of each data asset (exact names); other assets are Low.
HIGH_SENSITIVITY_ASSETS = ["finance.payroll", "finance.treasury", "customer.pii", "hr.benefits",
                           "healthcare.claims", "healthcare.records"]
MEDIUM_SENSITIVITY_ASSETS = ["finance.reporting", "customer.orders", "hr.analytics"]
# Assets each known account is expected to read; other users score 0.5.
ROLE_ALLOWED_ASSETS = {
    "sys_pipeline_01": ["finance.reporting", "hr.analytics"],
    "ml_service_account": ["hr.analytics", "finance.reporting"],
    "j_doe": ["finance.payroll", "hr.benefits"],
    "a_smith": ["customer.orders", "customer.support"],
}
# Office locations; access from anywhere else (or unknown) counts as unusual.
KNOWN_LOCATIONS = ["New York, US", "San Francisco, US", "Chicago, US", "London, UK", "Berlin, DE"]
OFF_HOURS_BEFORE = 7
OFF_HOURS_FROM = 19

HIGH_LEVELS = ["Critical", "High"]


def count_per_group(df: DataFrame, keys: list[str], alias: str, where: F.Column | None = None) -> DataFrame:
    """Attach the row count of each key group (nulls form a group of their own).

    A grouped count joined back instead of an unordered window: the count is
    pre-aggregated map-side and the join can be split by adaptive skew
    handling when one key holds a large share of the rows.
    """
    src = df if where is None else df.where(where)
    counts = src.groupBy(*keys).agg(F.count("*").alias(alias))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    out = df.join(counts, cond, "left").select(df["*"], counts[alias])
    return out.withColumn(alias, F.coalesce(F.col(alias), F.lit(0)))


# ----------------------------------------------------------------- access

def score_access(logs: DataFrame) -> DataFrame:
    e = count_per_group(logs, ["user_id"], "access_frequency")
    asset = F.col("asset_accessed")
    sensitivity = (F.when(asset.isin(*HIGH_SENSITIVITY_ASSETS), "High")
                   .when(asset.isin(*MEDIUM_SENSITIVITY_ASSETS), "Medium").otherwise("Low"))
    pairs = []
    for user, assets in ROLE_ALLOWED_ASSETS.items():
        pairs += [F.lit(user), F.array(*[F.lit(a) for a in assets])]
    allowed = F.try_element_at(F.create_map(*pairs), F.col("user_id"))
    role = (F.when(allowed.isNull(), 0.5).when(F.array_contains(allowed, asset), 1.0).otherwise(0.2))
    hour = F.hour("timestamp")
    freq = F.col("access_frequency")
    score = (F.when((hour < OFF_HOURS_BEFORE) | (hour >= OFF_HOURS_FROM), 0.2).otherwise(0.0)
             + F.when(F.col("geo_location").isin(*KNOWN_LOCATIONS), 0.0).otherwise(0.2)
             + F.when(F.col("data_sensitivity") == "High", 0.15).when(F.col("data_sensitivity") == "Medium", 0.05)
             .otherwise(0.0)
             + F.when(freq >= 100, 0.2).when(freq >= 50, 0.1).otherwise(0.0)
             + F.when(F.col("role_match_score") < 0.5, 0.25).otherwise(0.0))
    e = e.withColumn("data_sensitivity", sensitivity).withColumn("role_match_score", role).withColumn("_s", score)
    conf = F.round(F.least(F.col("_s"), F.lit(1.0)), 4)
    s = F.col("_s")
    level = F.when(s >= 0.8, "Critical").when(s >= 0.6, "High").when(s >= 0.4, "Medium").otherwise("Low")
    return e.select("event_id", "timestamp", "user_id", "email", "asset_accessed", "ip_address", "geo_location",
                    F.col("access_frequency").cast("int"), "data_sensitivity", "role_match_score",
                    (s >= 0.5).alias("is_anomalous"), conf.alias("anomaly_confidence"), level.alias("risk_level"))


def access_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return score_access(bronze_records(spark, root, "access_logs"))


def user_profiles(access: DataFrame) -> DataFrame:
    g = access.groupBy("user_id", "email").agg(
        F.count_if(F.col("is_anomalous")).alias("_anom"),
        F.max(F.when(F.col("is_anomalous"), F.col("timestamp"))).alias("last_anomaly_time"),
        F.count("*").alias("_total"),
        F.count_if(F.col("data_sensitivity") == "High").alias("_high"),
        F.max("anomaly_confidence").alias("_conf"))
    m = g.agg(F.greatest(F.max("_anom"), F.lit(1)).alias("_m"))
    score = F.round(0.4 * (100.0 * F.col("_anom") / F.col("_m"))
                    + 0.3 * (100.0 * F.coalesce(F.col("_conf"), F.lit(0.0)))
                    + 0.3 * (100.0 * F.col("_high") / F.greatest(F.col("_total"), F.lit(1))), 2)
    g = g.crossJoin(F.broadcast(m)).withColumn("risk_score", score)
    r = F.col("risk_score")
    level = F.when(r >= 75, "Critical").when(r >= 50, "High").when(r >= 25, "Medium").otherwise("Low")
    return g.select("user_id", "email", "risk_score", F.col("_anom").cast("int").alias("anomalous_access_count"),
                    "last_anomaly_time", level.alias("risk_level"), F.current_timestamp().alias("last_updated"))


def user_risk_profiles(spark: SparkSession, root: str) -> DataFrame:
    return user_profiles(access_anomalies(spark, root))


# ------------------------------------------------------------- compliance

def _fails() -> F.Column:
    return norm_text("status") == "FAIL"


def compliance_of_scans(scans: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    fail = _fails()
    s = scans.withColumn("_fail", fail)
    s = count_per_group(s, ["framework", "control_id"], "open_violations", where=F.col("_fail"))
    last = s.groupBy("framework").agg(F.max("timestamp").alias("_last"))
    s = s.join(last, s["framework"].eqNullSafe(last["framework"]), "left").select(s["*"], last["_last"])
    # half split per (framework, domain): the floor(n/2)-th scan in (timestamp, scan_id) order is found by
    # histogram selection, so a large group is never sorted as a whole
    groups = ["framework", "domain"]
    keyed = s.withColumn("_t", F.unix_micros("timestamp"))
    cut = kth_by_group(keyed, groups, "_t", ["timestamp", "scan_id"], F.floor(F.col("_n") / 2), "_cut")
    halves = keyed.join(cut, keyed["framework"].eqNullSafe(cut["framework"])
                        & keyed["domain"].eqNullSafe(cut["domain"]), "left").select(keyed["*"], cut["_cut"])
    first_half = F.coalesce(F.struct("timestamp", "scan_id") <= F.col("_cut"), F.lit(False))
    per_group = halves.groupBy(*groups).agg(
        F.count_if(first_half & F.col("_fail")).alias("_f1"), F.count_if(~first_half & F.col("_fail")).alias("_f2"))
    s = s.join(per_group, s["framework"].eqNullSafe(per_group["framework"])
               & s["domain"].eqNullSafe(per_group["domain"]), "left").select(s["*"], "_f1", "_f2")
    trend = (F.when(F.col("_f2") < F.col("_f1"), "Improving").when(F.col("_f2") > F.col("_f1"), "Degrading")
             .otherwise("Stable"))
    return s.select("scan_id", "timestamp", "framework", "domain", "control_id", "control_name", "status",
                    "severity", F.col("open_violations").cast("int"),
                    F.datediff(F.lit(as_of), F.to_date("_last")).alias("days_since_last_audit"),
                    trend.alias("trend"))


def compliance_status(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return compliance_of_scans(bronze_records(spark, root, "compliance_scans"), as_of)


def scores_by_framework(status: DataFrame) -> DataFrame:
    g = status.groupBy("framework").agg(
        F.max("timestamp").alias("last_audit_date"),
        F.count_if(_fails()).cast("int").alias("open_violations"),
        F.count("*").alias("total_controls"),
        F.count_if(norm_text("status") == "PASS").alias("passing_controls"))
    pct = F.round(100.0 * F.col("passing_controls") / F.col("total_controls"), 2)
    g = g.withColumn("compliance_pct", pct)
    p = F.col("compliance_pct")
    return g.select("framework", "last_audit_date", "open_violations", "total_controls", "passing_controls",
                    "compliance_pct",
                    F.when(p >= 95, "Compliant").when(p >= 80, "Needs Review").otherwise("At Risk").alias("status"),
                    F.when(p < 70, "Critical").when(p < 80, "High").when(p < 90, "Medium").otherwise("Low")
                    .alias("risk_level"),
                    F.current_timestamp().alias("last_updated"))


def compliance_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores_by_framework(compliance_status(spark, root))


# ------------------------------------------------------------ personal data

def classify_exposure(detections: DataFrame) -> DataFrame:
    masked, conf, n = F.col("masked"), F.col("confidence"), F.col("record_count")
    risk = (F.when(~masked & (conf >= 0.9) & (n >= 100000), "Critical")
            .when(~masked & (conf >= 0.75), "High")
            .when(masked & (conf >= 0.9), "Medium").otherwise("Low"))
    d = detections.withColumn("exposure_risk", risk)
    r = F.col("exposure_risk")
    remediation = (F.when(n < 100, "Acknowledged").when(masked & (r == "Low"), "Remediated")
                   .when(masked & r.isin("Medium", "High"), "In Progress").otherwise("Open"))
    return d.select("detection_id", "timestamp", "table_name", "column_name", "pii_type", "confidence",
                    "record_count", "masked", "exposure_risk", remediation.alias("remediation_status"))


def pii_exposure_map(spark: SparkSession, root: str) -> DataFrame:
    return classify_exposure(bronze_records(spark, root, "pii_detections"))


# -------------------------------------------------------------------- gold

def grouped_alerts(access: DataFrame, exposure: DataFrame) -> DataFrame:
    acc = (access.where(F.col("is_anomalous") & F.col("risk_level").isin(*HIGH_LEVELS))
           .groupBy("asset_accessed", "risk_level").agg(
               F.max("timestamp").alias("timestamp"), F.count("*").alias("event_count"),
               F.count_distinct("user_id").cast("int").alias("affected_users"))
           .select(F.lit("Access Anomaly").alias("alert_type"), F.col("risk_level").alias("severity"),
                   F.col("asset_accessed").alias("subject"), "timestamp", "event_count", "affected_users",
                   F.lit(None).cast("bigint").alias("total_records")))
    pii = (exposure.where(F.col("exposure_risk").isin(*HIGH_LEVELS))
           .groupBy("table_name", "pii_type", "exposure_risk").agg(
               F.max("timestamp").alias("timestamp"), F.count("*").alias("event_count"),
               F.sum("record_count").alias("total_records"))
           .select(F.lit("PII Exposure").alias("alert_type"), F.col("exposure_risk").alias("severity"),
                   F.concat_ws(":", "table_name", "pii_type").alias("subject"), "timestamp", "event_count",
                   F.lit(0).alias("affected_users"), "total_records"))
    alerts = acc.unionByName(pii)
    alert_id = F.substring(F.sha2(F.concat_ws("|", "alert_type", "subject", "severity"), 256), 1, 16)
    description = (F.when(F.col("alert_type") == "Access Anomaly",
                          F.format_string("%d anomalous accesses to %s by %d users", F.col("event_count"),
                                          F.col("subject"), F.col("affected_users")))
                   .otherwise(F.format_string("%d detections exposing %d records in %s", F.col("event_count"),
                                              F.col("total_records"), F.col("subject"))))
    return alerts.select(alert_id.alias("alert_id"), "alert_type", "severity", "subject", "timestamp",
                         "event_count", "affected_users", "total_records", F.lit("Open").alias("status"),
                         description.alias("description"))


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    return grouped_alerts(access_anomalies(spark, root), pii_exposure_map(spark, root))


def risk_snapshot(access: DataFrame, exposure: DataFrame, status: DataFrame,
                  history: DataFrame | None = None) -> DataFrame:
    a = access.agg(F.count_if(F.col("is_anomalous") & F.col("risk_level").isin(*HIGH_LEVELS)).alias("_a"))
    p = exposure.agg(F.count_if(F.col("exposure_risk").isin(*HIGH_LEVELS)).alias("_p"))
    c = status.agg(F.count_if(_fails()).alias("_f"), F.count("*").alias("_c"))
    row = a.crossJoin(p).crossJoin(c).select(
        F.current_timestamp().alias("snapshot_time"),
        F.round(0.05 * F.col("_a") + 0.15 * F.col("_p") + 0.25 * F.col("_f"), 2).alias("total_financial_risk"),
        F.round(100.0 * F.col("_f") / F.greatest(F.col("_c"), F.lit(1))).cast("int").alias("compliance_risk_score"),
        (F.col("_a") + F.col("_p")).cast("int").alias("active_alerts"))
    if history is None:
        prev = row.sparkSession.createDataFrame([], "_prev double")
    else:
        prev = history.orderBy(F.col("snapshot_time").desc()).limit(1).select(
            F.col("total_financial_risk").alias("_prev"))
    d = F.col("total_financial_risk") - F.col("_prev")
    trend = F.when(d > 0.5, "Increasing").when(d < -0.5, "Decreasing").otherwise("Stable")
    return row.join(prev, how="left").select("snapshot_time", "total_financial_risk", "compliance_risk_score",
                                             "active_alerts", trend.alias("risk_trend"))


def risk_summary(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    return risk_snapshot(access_anomalies(spark, root), pii_exposure_map(spark, root),
                         compliance_status(spark, root), history)
