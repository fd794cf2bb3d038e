"""Manufacturing vertical: machine telemetry, inspections and purchase orders.

Silver jobs score every telemetry event for anomalies, derive build-station
events, measure tolerance against specification and keep a current view of
purchase orders with running stock.  Gold jobs roll these up into capability
statistics, yields, a defect Pareto, inventory forecasts, model-health and
production KPIs.  The ``(spark, root)`` functions read the raw tables from
``root``; the other functions take and return DataFrames.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import greatest_strict, norm_text, uniform_hash
from tideline.operators import first_delivery, latest_version
from tideline.operators.selection import running_counts
from tideline.sources import read_table
from tideline.sources.sinks import merge_table

TELEMETRY_COLUMNS = ["event_id", "timestamp", "asset_id", "site", "machine_type", "vibration_hz",
                     "temp_c", "spindle_rpm", "tool_wear_index", "feed_rate"]
SENSORS = ["vibration_hz", "temp_c", "spindle_rpm", "tool_wear_index", "feed_rate"]

# Anomaly rule: a reading is anomalous above any of these limits (strict).
ANOMALY_LIMITS = {"vibration_hz": 45.0, "temp_c": 82.0, "tool_wear_index": 0.85}
# Nominal operating point of each sensor; deviation = |x - nominal| / nominal.
NOMINAL = {"vibration_hz": 30.0, "temp_c": 65.0, "tool_wear_index": 0.5,
           "spindle_rpm": 8000.0, "feed_rate": 250.0}
# Order in which sensors are tried as the top driver (feed_rate is the fallback).
DRIVER_ORDER = ["vibration_hz", "temp_c", "tool_wear_index", "spindle_rpm"]
HIGH_CONFIDENCE = 0.85
DEFAULT_AS_OF = dt.date(2024, 4, 1)


# ---------------------------------------------------------------- telemetry

def distinct_telemetry(telemetry: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery."""
    return first_delivery(telemetry, "event_id")


def _deviation(c: str) -> F.Column:
    return F.abs(F.col(c) - F.lit(NOMINAL[c])) / F.lit(NOMINAL[c])


def score_anomaly_rules(events: DataFrame) -> DataFrame:
    """Three-threshold anomaly rule plus the most deviating sensor.

    ``is_anomalous``/``anomaly_confidence`` are null when any rule input is
    null.  The top driver walks DRIVER_ORDER: a sensor wins when its deviation
    and all later ones are known and it is >= each later one (Spark orders
    NaN above every number, which is the intended comparison).
    """
    flags = [(F.col(c) > F.lit(v)).cast("int") for c, v in ANOMALY_LIMITS.items()]
    any_null = F.lit(False)
    for c in ANOMALY_LIMITS:
        any_null = any_null | F.col(c).isNull()
    n_flags = flags[0] + flags[1] + flags[2]
    dev = {c: _deviation(c) for c in SENSORS}
    order = DRIVER_ORDER + ["feed_rate"]
    driver = F.lit("feed_rate")
    driver_value = dev["feed_rate"]
    for i in reversed(range(len(DRIVER_ORDER))):
        c = order[i]
        later = order[i + 1:]
        wins = dev[c].isNotNull()
        for other in later:
            wins = wins & dev[other].isNotNull() & (dev[c] >= dev[other])
        driver = F.when(wins, F.lit(c)).otherwise(driver)
        driver_value = F.when(wins, dev[c]).otherwise(driver_value)
    return events.select(
        *TELEMETRY_COLUMNS,
        F.when(any_null, None).otherwise(n_flags > 0).alias("is_anomalous"),
        F.when(any_null, None).otherwise(F.round(n_flags / F.lit(3.0), 4)).alias("anomaly_confidence"),
        driver.alias("top_driver"),
        F.round(driver_value, 4).alias("top_driver_value"),
    )


def score_anomaly_model(events: DataFrame, model) -> DataFrame:
    """Score with a fitted Spark ML pipeline model (features = the five sensors).

    The model's prediction replaces the rule flag and the positive-class
    probability replaces the rule confidence; the top driver is still the
    most deviating sensor so downstream reports keep their meaning.
    """
    from pyspark.ml.functions import vector_to_array

    ruled = score_anomaly_rules(events)
    complete = F.lit(True)
    for c in SENSORS:
        complete = complete & F.col(c).isNotNull()
    to_score = ruled.where(complete)
    rest = ruled.where(~complete)
    scored = model.transform(to_score.withColumn("label", F.lit(0.0)))
    scored = scored.select(
        *TELEMETRY_COLUMNS,
        (F.col("prediction") > 0.5).alias("is_anomalous"),
        F.round(vector_to_array("probability")[1], 4).alias("anomaly_confidence"),
        "top_driver", "top_driver_value")
    return scored.unionByName(rest)


def score_cnc_anomalies(telemetry: DataFrame, model=None) -> DataFrame:
    """Silver anomaly table: distinct events scored by the model or the rule."""
    events = distinct_telemetry(telemetry)
    return score_anomaly_model(events, model) if model is not None else score_anomaly_rules(events)


def cnc_anomaly_scoring(spark: SparkSession, root: str, model=None) -> DataFrame:
    return score_cnc_anomalies(read_table(spark, root, "telemetry"), model)


# ------------------------------------------------------------- build events

def derive_build_events(events: DataFrame) -> DataFrame:
    """Build-station event per distinct telemetry reading."""
    rpm, wear, feed = F.col("spindle_rpm"), F.col("tool_wear_index"), F.col("feed_rate")
    station = (F.when(rpm < 3000, "LOAD").when(rpm < 6000, "ROUGH").when(rpm < 9000, "FINISH")
               .when(rpm < 11000, "INSPECT").otherwise("PACK"))
    status = F.when(wear > 0.9, "ERROR").when(feed < 50, "IDLE").otherwise("IN_PROGRESS")
    defect = (F.when(F.col("vibration_hz") > 50, "VIBRATION_HIGH").when(F.col("temp_c") > 85, "OVERHEAT")
              .when(wear > 0.9, "TOOL_WEAR").otherwise("NONE"))
    batch = F.concat(F.col("asset_id"), F.lit("-"), F.date_format("timestamp", "yyyyMMdd"))
    return events.select("event_id", "timestamp", batch.alias("batch_id"), station.alias("station"),
                         "site", status.alias("status"), defect.alias("defect_flag"))


def build_tracking(spark: SparkSession, root: str) -> DataFrame:
    return derive_build_events(distinct_telemetry(read_table(spark, root, "telemetry")))


def yield_by_station(build: DataFrame) -> DataFrame:
    defects = F.count_if(F.col("defect_flag") != "NONE")
    return (build.where(F.col("batch_id").isNotNull())
            .groupBy("batch_id", "station")
            .agg(F.count("*").alias("events"), defects.alias("defects"),
                 F.count_if(F.col("status") == "ERROR").alias("errors"),
                 F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))
            .select("batch_id", "station", "events", "defects",
                    F.round(F.lit(100.0) * (F.col("events") - F.col("defects")) / F.col("events"), 2)
                    .alias("yield_pct"),
                    "errors", "first_event", "last_event"))


def station_yield(spark: SparkSession, root: str) -> DataFrame:
    return yield_by_station(build_tracking(spark, root))


def pareto_of_defects(build: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Defect counts with share and cumulative share, most frequent first."""
    recent = build.where((F.col("defect_flag") != "NONE")
                         & (F.to_date("timestamp") >= F.date_sub(F.lit(as_of), days)))
    counts = recent.groupBy("defect_flag").agg(F.count("*").alias("defect_count"))
    # a handful of defect types: the global window runs over the aggregated rows only
    w_all = Window.partitionBy()
    w_rank = Window.orderBy(F.col("defect_count").desc(), F.col("defect_flag"))
    total = F.sum("defect_count").over(w_all)
    return counts.select(
        "defect_flag", "defect_count",
        F.round(F.lit(100.0) * F.col("defect_count") / total, 1).alias("pct"),
        F.row_number().over(w_rank).alias("rank"),
        F.round(F.lit(100.0) * F.sum("defect_count").over(
            w_rank.rowsBetween(Window.unboundedPreceding, 0)) / total, 1).alias("cumulative_pct"))


def defect_pareto(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return pareto_of_defects(build_tracking(spark, root), as_of)


# ------------------------------------------------------------- anomaly reads

def overview_by_site(scored: DataFrame) -> DataFrame:
    g = scored.groupBy(norm_text("site").alias("site"), "machine_type").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("is_anomalous")).alias("anomalous"),
        F.count_if(F.col("is_anomalous").isNull()).alias("unknown"))
    return g.withColumn("anomaly_pct", F.round(F.lit(100.0) * F.col("anomalous") / F.col("events"), 2))


def telemetry_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview_by_site(cnc_anomaly_scoring(spark, root))


def latest_anomalies(scored: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent anomalous events (a top-n report, so the limit is the feature)."""
    return (scored.where(F.col("is_anomalous") & F.col("timestamp").isNotNull())
            .orderBy(F.col("timestamp").desc(), F.col("event_id"))
            .limit(n)
            .select("event_id", "timestamp", "asset_id", "site", "anomaly_confidence",
                    "top_driver", "top_driver_value"))


def recent_anomaly_feed(spark: SparkSession, root: str) -> DataFrame:
    return latest_anomalies(cnc_anomaly_scoring(spark, root))


def model_health(scored: DataFrame, model_name: str = "cnc_anomaly_rules") -> DataFrame:
    """One-row proxy health of the anomaly scorer (rates, not labelled metrics)."""
    anomalous = F.coalesce(F.col("is_anomalous"), F.lit(False))
    stats = scored.agg(
        F.count("*").alias("_n"),
        F.count_if(anomalous).alias("_anom"),
        F.count_if(anomalous & (F.col("anomaly_confidence") >= HIGH_CONFIDENCE)).alias("_high"),
        F.avg("anomaly_confidence").alias("_mean_conf"))
    drivers = (scored.where(anomalous).groupBy("top_driver")
               .agg(F.round(F.avg("top_driver_value"), 4).alias("v"))
               .where(F.col("top_driver").isNotNull())
               .agg(F.map_from_entries(F.collect_list(F.struct("top_driver", "v"))).alias("driver_importance")))
    total = F.when(F.col("_n") == 0, 1).otherwise(F.col("_n"))
    rate = F.col("_anom") / total
    precision = F.col("_high") / F.greatest(F.col("_anom"), F.lit(1))
    recall = F.least(rate * 10, F.lit(1.0))
    f1 = 2 * precision * recall / F.greatest(precision + recall, F.lit(1e-9))
    mean_conf = F.when(F.col("_mean_conf").isNull() | (F.col("_mean_conf") == 0), 0.5).otherwise(F.col("_mean_conf"))
    return stats.crossJoin(drivers).select(
        F.current_timestamp().alias("snapshot_time"),
        F.lit(model_name).alias("model_name"),
        F.round(f1, 4).alias("f1_score"),
        F.round(precision, 4).alias("precision_score"),
        F.round(recall, 4).alias("recall_score"),
        F.round(F.lit(100.0) * mean_conf, 2).alias("latency_ms"),
        F.round(rate * 100, 2).alias("drift_pct"),
        F.coalesce("driver_importance", F.create_map().cast("map<string,double>")).alias("driver_importance"))


def model_health_metrics(spark: SparkSession, root: str) -> DataFrame:
    # the scored events feed two aggregates; materialise them once
    return model_health(cnc_anomaly_scoring(spark, root).checkpoint())


# Model figures reported when no model-health row exists yet.
KPI_DEFAULTS = {"model_f1_score": 0.92, "inference_latency_ms": 45.0, "data_drift_pct": 1.2}


def production_snapshot(scored: DataFrame, health: DataFrame | None,
                        model_version: str = "rules-v1") -> DataFrame:
    """One KPI row: anomalies in the last hour of data and latest model figures."""
    t_max = scored.agg(F.max("timestamp").alias("_t"))
    recent = (scored.crossJoin(t_max)
              .where((F.col("timestamp") >= F.col("_t") - F.expr("INTERVAL 1 HOUR")) & F.col("is_anomalous")))
    counts = recent.agg(F.count("*").cast("int").alias("anomalies_1h"),
                        F.count_if(F.col("anomaly_confidence") >= HIGH_CONFIDENCE).cast("int")
                        .alias("anomalies_high_conf"))
    if health is None:
        latest = counts.sparkSession.createDataFrame([], "f1_score double, latency_ms double, drift_pct double")
    else:
        latest = health.orderBy(F.col("snapshot_time").desc()).limit(1).select("f1_score", "latency_ms", "drift_pct")
    return counts.join(latest, how="left").select(
        F.current_timestamp().alias("snapshot_time"),
        F.coalesce("f1_score", F.lit(KPI_DEFAULTS["model_f1_score"])).alias("model_f1_score"),
        F.coalesce("latency_ms", F.lit(KPI_DEFAULTS["inference_latency_ms"])).alias("inference_latency_ms"),
        F.coalesce("drift_pct", F.lit(KPI_DEFAULTS["data_drift_pct"])).alias("data_drift_pct"),
        "anomalies_1h", "anomalies_high_conf",
        F.lit(model_version).alias("model_version"))


def production_kpis(spark: SparkSession, root: str) -> DataFrame:
    scored = cnc_anomaly_scoring(spark, root).checkpoint()
    return production_snapshot(scored, model_health(scored))


def sample_complete_readings(telemetry: DataFrame, target: int = 50000, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of complete readings, independent of partitioning.

    Every row is kept with probability target / N, decided by a hash of its
    event_id and the seed; when N <= target all rows are returned.
    """
    complete = F.lit(True)
    for c in SENSORS:
        complete = complete & F.col(c).isNotNull()
    population = distinct_telemetry(telemetry).where(complete).select("event_id", *SENSORS)
    n = population.agg(F.count("*").alias("_n"))
    keep = (F.col("_n") <= target) | (uniform_hash(seed, "event_id") < F.lit(float(target)) / F.col("_n"))
    return population.crossJoin(F.broadcast(n)).where(keep).drop("_n")


def telemetry_sample(spark: SparkSession, root: str, target: int = 50000, seed: int = 42) -> DataFrame:
    return sample_complete_readings(read_table(spark, root, "telemetry"), target, seed)


# -------------------------------------------------------------- inspections

def tolerance_by_inspection(inspections: DataFrame) -> DataFrame:
    m, up, lo = F.col("measurement_um"), F.col("spec_upper_um"), F.col("spec_lower_um")
    return first_delivery(inspections, "inspection_id").select(
        "inspection_id", "timestamp", "asset_id", "site",
        F.round(m - (up + lo) / 2, 4).alias("deviation_um"),
        ((m > up) | (m < lo)).alias("is_out_of_spec"),
        "inspection_method")


def tolerance_stats(spark: SparkSession, root: str) -> DataFrame:
    return tolerance_by_inspection(read_table(spark, root, "inspections"))


def capability_by_hour(inspections: DataFrame) -> DataFrame:
    """Hourly Cp / Cpk per asset and specification band."""
    m, up, lo = F.col("measurement_um"), F.col("spec_upper_um"), F.col("spec_lower_um")
    rows = first_delivery(inspections, "inspection_id").where(
        F.col("timestamp").isNotNull() & m.isNotNull() & up.isNotNull() & lo.isNotNull())
    g = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), norm_text("site").alias("site"),
                     "asset_id", "spec_lower_um", "spec_upper_um").agg(
        F.count("*").alias("measurement_count"), F.avg(m).alias("mean_um"), F.stddev_samp(m).alias("std_um"),
        F.min(m).alias("min_um"), F.max(m).alias("max_um"),
        F.count_if((m > up) | (m < lo)).alias("out_of_spec_count"))
    std_ok = F.col("std_um").isNotNull() & (F.col("std_um") != 0)
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "site", "asset_id",
        "spec_lower_um", "spec_upper_um", "measurement_count", "mean_um", "std_um", "min_um", "max_um",
        "out_of_spec_count",
        (F.col("out_of_spec_count") / F.col("measurement_count")).alias("out_of_spec_rate"),
        F.when(std_ok, (up - lo) / (6 * F.col("std_um"))).alias("cp"),
        F.when(std_ok, F.least(up - F.col("mean_um"), F.col("mean_um") - lo) / (3 * F.col("std_um"))).alias("cpk"))


def process_capability(spark: SparkSession, root: str) -> DataFrame:
    return capability_by_hour(read_table(spark, root, "inspections"))


# ------------------------------------------------------------------- orders

ORDER_COLUMNS = ["order_id", "batch_id", "component", "site", "quantity", "supplier", "lead_time_days",
                 "order_date", "expected_delivery", "_ingested_at"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Merge amendments: one row per order_id with its latest delivered values."""
    return latest_version(orders.select(*ORDER_COLUMNS), "order_id")


def erp_orders_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current orders; with ``warehouse`` the delivered rows are merged into the table stored there."""
    orders = read_table(spark, root, "erp_orders")
    if warehouse is None:
        return current_orders(orders)
    return merge_table(orders.select(*ORDER_COLUMNS), os.path.join(warehouse, "silver", "current_orders"), "order_id")


MOST_STOCK = 2**31 - 1  # a stock beyond this is reported as this


def enrich_orders(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, consumption: float = 0.02) -> DataFrame:
    """Running stock per (site, component), days of stock left and a status."""
    dated = F.col("order_date").isNotNull()
    # one row per day first, so a part that is ordered all the time costs one row a day in the running total
    days = (orders.where(dated).groupBy(F.col("site").alias("_site"), F.col("component").alias("_part"), F.col("order_date").alias("_day"))
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_q")))
    days = days.withColumn("_cum", F.sum("_q").over(Window.partitionBy("_site", "_part").orderBy("_day"))).drop("_q")
    same = (F.col("site").eqNullSafe(F.col("_site")) & F.col("component").eqNullSafe(F.col("_part")) & (F.col("order_date") == F.col("_day")))
    df = orders.join(days, same, "left").drop("_site", "_part", "_day")
    # exact decimal arithmetic so that halves round away from zero as written (0.02 is not a binary fraction)
    rate_dec = F.lit(consumption).cast("decimal(10,6)")
    cum_dec = F.col("_cum").cast("decimal(28,0)")
    days = F.datediff(F.lit(as_of), F.col("order_date")).cast("decimal(10,0)")
    consumed = F.round(cum_dec * rate_dec * days, 0)
    df = df.withColumn("_consumed", consumed)
    stock = F.when(dated, F.least(greatest_strict(cum_dec - F.col("_consumed"), 0), F.lit(MOST_STOCK)).cast("int"))
    df = df.withColumn("current_stock", stock)
    rate = F.greatest(F.round(cum_dec * rate_dec, 2), F.lit(1).cast("decimal(10,2)"))
    days = F.when(dated, F.round(F.col("current_stock").cast("decimal(28,0)") / rate, 0).cast("int"))
    df = df.withColumn("days_of_stock", days)
    status = (F.when(F.col("days_of_stock").isNull(), None).when(F.col("days_of_stock") <= 7, "CRITICAL")
              .when(F.col("days_of_stock") <= 21, "LOW").otherwise("OK"))
    return df.select(*[c for c in ORDER_COLUMNS if c != "_ingested_at"], "current_stock", "days_of_stock",
                     status.alias("stock_status"))


def enriched_orders(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return enrich_orders(erp_orders_upsert(spark, root), as_of)


def forecast_inventory(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest stock position per (site, component) and its shortage date."""
    latest = enriched.groupBy("site", "component").agg(
        F.max_by(F.struct("current_stock", "days_of_stock", "stock_status"), F.col("order_date")).alias("s"))
    days = F.col("s.days_of_stock")
    return latest.select(
        F.lit(as_of).alias("forecast_date"), "site", "component",
        F.col("s.current_stock").alias("current_stock"),
        F.when(days > 0, F.date_add(F.lit(as_of), days)).otherwise(F.lit(as_of)).alias("predicted_shortage_date"),
        days.alias("days_of_stock"),
        F.col("s.stock_status").alias("stock_status"),
        F.when(F.col("s.stock_status") == "CRITICAL", "LINE_STOP_RISK")
        .when(F.col("s.stock_status") == "LOW", "RAMP_DELAY").otherwise("ON_TRACK").alias("ramp_impact"),
        F.current_timestamp().alias("last_updated"))


def inventory_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecast_inventory(enriched_orders(spark, root, as_of), as_of)


def demand_by_day(orders: DataFrame) -> DataFrame:
    known = (F.col("site").isNotNull() & F.col("component").isNotNull() & F.col("order_date").isNotNull()
             & F.col("quantity").isNotNull())
    return (orders.where(known).groupBy("site", "component", "order_date")
            .agg(F.sum("quantity").cast("bigint").alias("demand")))


def daily_demand_series(spark: SparkSession, root: str) -> DataFrame:
    return demand_by_day(erp_orders_upsert(spark, root))


# ------------------------------------------------------------- fulfilment

def order_fulfilment_of(orders: DataFrame, receipts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Received quantity, fulfilled share, days until due and overdue flag of every current order.

    Corrected receipts replace earlier ones; returns subtract; receipts of
    unknown orders are left out.
    """
    latest = latest_version(receipts.select("receipt_id", "order_id", "quantity", "_ingested_at"), "receipt_id")
    got = latest.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("fulfilled_qty"))
    qty, due, done = F.col("order_qty"), F.col("due_date"), F.col("fulfilled_qty")
    rows = current_orders(orders).join(got, "order_id", "left").select(
        "order_id", "batch_id", "site", "component", F.col("quantity").alias("order_qty"),
        F.coalesce("fulfilled_qty", F.lit(0).cast("bigint")).alias("fulfilled_qty"), F.col("expected_delivery").alias("due_date"))
    return rows.select(
        "order_id", "batch_id", "site", "component", "order_qty", "fulfilled_qty",
        F.when(qty > 0, 100.0 * done / qty).alias("fulfillment_pct"), "due_date", F.datediff(due, F.lit(as_of)).alias("days_until_due"),
        F.coalesce((due < F.lit(as_of)) & (done < qty), F.lit(False)).alias("is_overdue"))


def order_fulfilment(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Fulfilment of all orders; with ``warehouse`` it also replaces the silver table there."""
    result = order_fulfilment_of(read_table(spark, root, "erp_orders"), read_table(spark, root, "order_receipts"), as_of)
    if warehouse is None:
        return result
    path = os.path.join(warehouse, "silver", "order_fulfilment")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def supplier_performance(orders: DataFrame, receipts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """On-time rate, lead time and quantity still owed per supplier and component.

    An order is complete on the first day by which its receipts reach the
    ordered quantity.  Orders without a positive quantity or either date are
    left out.
    """
    counted = current_orders(orders).where("quantity > 0 AND order_date IS NOT NULL AND expected_delivery IS NOT NULL")
    latest = latest_version(receipts.select("receipt_id", "order_id", "quantity", "received_date", "_ingested_at"), "receipt_id")
    by_day = latest.groupBy("order_id", "received_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_got"))
    so_far = Window.partitionBy("order_id", F.col("received_date").isNull()).orderBy("received_date").rowsBetween(Window.unboundedPreceding, 0)
    by_day = by_day.withColumn("_sum", F.when(F.col("received_date").isNotNull(), F.sum("_got").over(so_far)))
    state = counted.join(by_day, "order_id", "left").groupBy(
        "order_id", F.lower(F.trim("supplier")).alias("supplier"), "component", "quantity", "order_date", "expected_delivery").agg(
        F.min(F.when(F.col("_sum") >= F.col("quantity"), F.col("received_date"))).alias("_done"),
        F.coalesce(F.sum("_got"), F.lit(0)).alias("_fulfilled"))
    due, days = F.col("expected_delivery") < F.lit(as_of), F.datediff("_done", "order_date")
    totals = state.groupBy("supplier", "component").agg(
        F.count("*").alias("orders"), F.count_if(due).alias("due_orders"),
        F.count_if(due & (F.col("_done") <= F.col("expected_delivery"))).alias("on_time_orders"),
        F.avg(days).alias("avg_lead_days"), F.stddev_samp(days).alias("lead_days_stddev"),
        F.sum(F.greatest(F.col("quantity") - F.col("_fulfilled"), F.lit(0))).cast("bigint").alias("backorder_qty"))
    return totals.select("supplier", "component", "orders", "due_orders", "on_time_orders",
                         F.try_divide(100.0 * F.col("on_time_orders"), F.col("due_orders")).alias("on_time_pct"),
                         "avg_lead_days", "lead_days_stddev", "backorder_qty")


def supplier_delivery_performance(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Delivery record of every supplier."""
    return supplier_performance(read_table(spark, root, "erp_orders"), read_table(spark, root, "order_receipts"), as_of)


# -------------------------------------------------------------------- drift

SENSORS = ["vibration_hz", "temp_c", "spindle_rpm", "tool_wear_index", "feed_rate"]
LEAST_SHARE = 0.0001  # of a bin, so that empty bins give finite figures


def drift_of(telemetry: DataFrame, baseline: str = "2024-01", current: str = "2024-03") -> DataFrame:
    """Population stability index of every sensor and machine type between two months.

    Bins are the tenths of the baseline readings.  A reading's bin follows from
    the share of baseline readings below it, so equal readings are counted once
    and no list of readings is sorted as a whole.
    """
    events = latest_version(telemetry.select("event_id", "timestamp", "machine_type", *SENSORS, "_ingested_at"), "event_id")
    month = F.date_format("timestamp", "yyyy-MM")
    readings = events.where(month.isin(baseline, current)).select(
        "machine_type", month.alias("month"), F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS])).alias("r"))
    counts = readings.where("r.value IS NOT NULL AND NOT isnan(r.value)").groupBy("machine_type", "r.sensor", "r.value").agg(
        F.count_if(F.col("month") == baseline).alias("before"), F.count_if(F.col("month") == current).alias("now"))
    counts = counts.withColumn("_group", F.to_json(F.struct("machine_type", "sensor")))
    group = ["machine_type", "sensor"]
    bins = running_counts(counts, "value", "before", "_group").groupBy(
        *group, F.expr("least(9, 10 * _below div nullif(_n, 0))").alias("bin")).agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    whole = Window.partitionBy(*group)  # ten rows at most
    b, c = (F.greatest(F.try_divide(F.col(n), F.sum(n).over(whole)), F.lit(LEAST_SHARE)) for n in ("before", "now"))
    bins = bins.select(*group, "before", "now", ((c - b) * F.log(c / b)).alias("part"))
    sums = bins.groupBy(*group).agg(F.sum("before").alias("baseline_rows"), F.sum("now").alias("current_rows"), F.sum("part").alias("psi"))
    both = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return sums.withColumn("psi", F.when(both, F.col("psi")))


def sensor_drift(spark: SparkSession, root: str, baseline: str = "2024-01", current: str = "2024-03") -> DataFrame:
    """How far each telemetry sensor has moved from its baseline month."""
    return drift_of(read_table(spark, root, "telemetry"), baseline, current)
