"""Platform usage and cost: warehouse query history, job runs, billing, prices.

Reports over the last 30 days of SQL statements (per user, per day, KPIs,
cost ranking), warehouse scaling events and job runs, and over the last 90
days of metered billing (by product, month, tag, day and line item), plus the
current list prices used to turn usage units into estimated cost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.sources import read_table
from tideline.sources.landing import bronze_source

DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF_DATE = dt.date(2024, 4, 1)
BYTES_PER_GB = 1073741824
COST_PER_MINUTE = 0.07
DEFAULT_UNIT_PRICE = 0.07


def _since(col: str, as_of: dt.datetime, days: int, strict: bool = True) -> F.Column:
    start = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    return F.col(col) > start if strict else F.col(col) >= start


# ---------------------------------------------------------- query history

def recent_statements(history: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return history.where(_since("start_time", as_of, 30))


def _volume_aggs(read_gb: str, minutes: str, rows: str):
    return [F.round(F.sum(F.coalesce(F.col("read_bytes"), F.lit(0))) / BYTES_PER_GB, 4).alias(read_gb),
            F.sum(F.coalesce(F.col("read_rows"), F.lit(0))).cast("bigint").alias(rows),
            F.round(F.sum(F.coalesce(F.col("total_duration_ms"), F.lit(0))) / 60000.0, 2).alias(minutes)]


def activity_by_user(statements: DataFrame) -> DataFrame:
    return statements.groupBy("executed_by", "execution_status").agg(
        F.count("*").alias("cnt"), *_volume_aggs("total_read_gb", "total_minutes", "total_rows")
    ).select("executed_by", "execution_status", "cnt", "total_read_gb", "total_rows", "total_minutes")


def user_query_activity(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return activity_by_user(recent_statements(read_table(spark, root, "query_history"), as_of))


def trends_by_day(statements: DataFrame) -> DataFrame:
    status = F.col("execution_status")
    g = statements.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count("*").alias("total_queries"), F.count_if(status == "FINISHED").alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"), *_volume_aggs("read_gb", "total_minutes", "read_rows"))
    n = F.col("total_queries")
    return g.select("query_date", "total_queries", "succeeded", "failed", "read_gb", "read_rows", "total_minutes",
                    F.when(n > 500, "HIGH").when(n > 50, "MEDIUM").otherwise("LOW").alias("level"))


def daily_query_trends(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return trends_by_day(recent_statements(read_table(spark, root, "query_history"), as_of))


def usage_kpis(trends: DataFrame, activity: DataFrame) -> DataFrame:
    t = trends.agg(
        F.sum("total_queries").cast("bigint").alias("total_queries"),
        F.sum("succeeded").cast("bigint").alias("total_succeeded"),
        F.sum("failed").cast("bigint").alias("total_failed"),
        F.round(F.sum("read_gb"), 2).alias("total_gb"), F.round(F.sum("total_minutes"), 1).alias("total_minutes"),
        F.min_by(F.struct("query_date", "total_queries"),
                 F.struct((-F.col("total_queries")).alias("n"), F.col("query_date"))).alias("_peak"))
    users = activity.agg(F.count_distinct("executed_by").alias("active_users"))
    return t.crossJoin(users).select(
        "total_queries", "total_succeeded", "total_failed", "total_gb", "total_minutes",
        F.round(100.0 * F.col("total_succeeded") / F.greatest(F.col("total_queries"), F.lit(1)), 1)
        .alias("success_pct"),
        F.col("_peak.query_date").alias("peak_day"), F.col("_peak.total_queries").alias("peak_queries"),
        "active_users")


def query_usage_kpis(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = recent_statements(read_table(spark, root, "query_history"), as_of)
    return usage_kpis(trends_by_day(s), activity_by_user(s))


def cost_ranking(activity: DataFrame, top: int = 12) -> DataFrame:
    status = F.col("execution_status")
    g = activity.where(F.col("executed_by").isNotNull()).groupBy("executed_by").agg(
        F.round(COST_PER_MINUTE * F.sum("total_minutes"), 2).alias("est_cost"),
        F.sum("cnt").cast("bigint").alias("queries"),
        F.coalesce(F.sum(F.when(status == "FINISHED", F.col("cnt"))), F.lit(0)).cast("bigint").alias("finished"),
        F.coalesce(F.sum(F.when(status == "FAILED", F.col("cnt"))), F.lit(0)).cast("bigint").alias("failed"))
    top_rows = g.orderBy(F.col("est_cost").desc(), F.col("executed_by")).limit(top)
    w = Window.orderBy(F.col("est_cost").desc(), F.col("executed_by"))
    return top_rows.select("executed_by", F.row_number().over(w).alias("rank"), "est_cost", "queries", "finished",
                           "failed")


def user_cost_ranking(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return cost_ranking(user_query_activity(spark, root, as_of))


# -------------------------------------------------------- warehouses, jobs

def scaling_event_log(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, top: int = 100) -> DataFrame:
    order = [F.col("event_time").desc(), F.col("warehouse_id"), F.col("event_type")]
    latest = events.where(_since("event_time", as_of, 30)).orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    ranked = latest.withColumn("_rn", F.row_number().over(w))
    first_seen = F.min("_rn").over(Window.partitionBy("warehouse_id"))
    ranked = ranked.withColumn("_first", first_seen)
    n = F.dense_rank().over(Window.orderBy("_first"))
    return ranked.select(
        "warehouse_id",
        F.concat(F.lit("WH-"), n.cast("string"), F.lit(" ("), F.substring("warehouse_id", 1, 8), F.lit(")"))
        .alias("label"),
        "event_type", "event_time", F.col("cluster_count").cast("int").alias("cluster_count"))


def warehouse_event_log(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return scaling_event_log(bronze_source(spark, root, "warehouse_events"), as_of)


def job_performance(runs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, top: int = 100) -> DataFrame:
    state = F.col("result_state")
    g = (runs.where(_since("period_start_time", as_of, 30, strict=False))
         .groupBy("job_id", F.coalesce("run_name", "job_id").alias("job_name")).agg(
             F.count_distinct("run_id").alias("total_runs"), F.count_if(state == "SUCCESS").alias("succeeded"),
             F.count_if(state.isin("FAILED", "TIMEDOUT", "INTERNAL_ERROR")).alias("failed"),
             F.count_if(state == "CANCELED").alias("canceled"),
             F.round(F.avg("run_duration_seconds") / 60.0, 1).alias("avg_duration_min"),
             F.round(F.sum("run_duration_seconds") / 60.0, 1).alias("total_duration_min")))
    return g.orderBy(F.col("total_runs").desc(), "job_id", "job_name").limit(top)


def job_run_performance(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return job_performance(bronze_source(spark, root, "job_runs"), as_of)


# ------------------------------------------------------------------ prices

def list_prices_current(prices: DataFrame) -> DataFrame:
    open_ended = prices.where(F.col("price_end_time").isNull())
    n_usd = open_ended.agg(F.count_if(F.col("currency_code") == "USD").alias("_n_usd"))
    chosen = (open_ended.crossJoin(F.broadcast(n_usd))
              .where((F.col("currency_code") == "USD") | (F.col("_n_usd") == 0)))
    per_sku = chosen.groupBy("sku_name").agg(
        F.max_by(F.struct(F.col("pricing.default").alias("price_usd"), "usage_unit"),
                 F.struct("_arrived_at", "_file_name", "_line_no")).alias("p"))
    per_sku = per_sku.select("sku_name", "p.price_usd", "p.usage_unit")
    avg = per_sku.agg(F.round(F.avg(F.when(F.col("price_usd") > 0, F.col("price_usd"))), 4).alias("_avg"))
    return per_sku.crossJoin(F.broadcast(avg)).select(
        "sku_name", "price_usd", "usage_unit",
        F.coalesce(F.col("_avg"), F.lit(DEFAULT_UNIT_PRICE)).alias("avg_unit_price"))


def current_list_prices(spark: SparkSession, root: str) -> DataFrame:
    return list_prices_current(bronze_source(spark, root, "list_prices"))


def categorize_prices(current: DataFrame) -> DataFrame:
    s = F.upper(F.col("sku_name"))
    cat = (F.when(s.contains("SQL"), "SQL").when(s.contains("JOBS"), "Jobs")
           .when(s.contains("ALL_PURPOSE") & ~s.contains("SERVERLESS"), "All-Purpose")
           .when(s.contains("SERVERLESS"), "Serverless").when(s.contains("DLT"), "DLT")
           .when(s.contains("MODEL"), "Model Serving").when(s.contains("SECURITY"), "Security")
           .when(s.contains("APPS"), "Apps").otherwise("Other"))
    return (current.where(F.col("usage_unit") == "DBU").groupBy(cat.alias("category"))
            .agg(F.count("*").alias("skus"), F.round(F.avg("price_usd"), 3).alias("avg_price"),
                 F.round(F.max("price_usd"), 3).alias("max_price")))


def price_categories(spark: SparkSession, root: str) -> DataFrame:
    return categorize_prices(current_list_prices(spark, root))


# ----------------------------------------------------------------- billing

def recent_billing(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE, days: int = 90) -> DataFrame:
    return billing.where(F.col("usage_date") >= F.date_sub(F.lit(as_of), days))


def monthly_matrix(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE, days: int = 90) -> DataFrame:
    """Month × product usage, zero where a product has no usage in a month.

    The candidate months come from the parameters (at most a handful for a
    90-day range), are exploded per product and kept only where the month
    has usage at all, so no data-sized cartesian product is formed.
    """
    b = recent_billing(billing, as_of, days).withColumn("month", F.trunc("usage_date", "month"))
    sums = b.groupBy("month", "billing_origin_product").agg(F.sum("usage_quantity").alias("_u"))
    first = (as_of - dt.timedelta(days=days)).replace(day=1)
    months, m = [], first
    while m <= as_of:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    present = b.select("month").distinct()
    grid = (b.select("billing_origin_product").distinct()
            .select("billing_origin_product", F.explode(F.array(*[F.lit(x) for x in months])).alias("month"))
            .join(present, "month", "left_semi"))
    sums = sums.withColumnRenamed("month", "_month").withColumnRenamed("billing_origin_product", "_product")
    same = (F.col("month") == F.col("_month")) & F.col("billing_origin_product").eqNullSafe(F.col("_product"))
    return grid.join(sums, same, "left").select(
        "month", "billing_origin_product", F.round(F.coalesce(F.col("_u"), F.lit(0.0)), 2).alias("total_units"))


def monthly_cost_by_product(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return monthly_matrix(read_table(spark, root, "billing_usage"), as_of)


def product_costs(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    g = recent_billing(billing, as_of).groupBy("billing_origin_product").agg(
        F.sum("usage_quantity").alias("_u"), F.count_distinct("usage_date").alias("active_days"))
    # one row per product: the grand total is a window over the aggregated rows, not a second scan
    total = F.sum("_u").over(Window.partitionBy())
    return g.select("billing_origin_product", F.round("_u", 2).alias("total_units"), "active_days",
                    F.round(100.0 * F.col("_u") / total, 2).alias("share_pct"))


def cost_by_product(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return product_costs(read_table(spark, root, "billing_usage"), as_of)


def tag_costs(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE, top: int = 50) -> DataFrame:
    tags = F.col("custom_tags")
    has = tags.isNotNull() & (F.size(tags) > 0)
    key = F.when(has, F.element_at(F.map_keys(tags), 1)).otherwise(F.lit("Untagged"))
    value = F.when(has, F.element_at(F.map_values(tags), 1)).otherwise(F.lit("Untagged"))
    g = (recent_billing(billing, as_of).groupBy(key.alias("tag_key"), value.alias("tag_value"),
                                               "billing_origin_product")
         .agg(F.sum("usage_quantity").alias("_u")))
    return (g.orderBy(F.col("_u").desc(), "tag_key", "tag_value", "billing_origin_product").limit(top)
            .select("tag_key", "tag_value", "billing_origin_product", F.round("_u", 2).alias("total_units")))


def cost_by_tag(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return tag_costs(read_table(spark, root, "billing_usage"), as_of)


# Product columns of the daily split; all other products add to other_units.
SPLIT_PRODUCTS = {"sql_units": "SQL", "jobs_units": "JOBS", "allpurpose_units": "ALL_PURPOSE", "dlt_units": "DLT"}


def daily_split(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    p, q = F.col("billing_origin_product"), F.col("usage_quantity")
    named = list(SPLIT_PRODUCTS.values())
    return recent_billing(billing, as_of).groupBy("usage_date").agg(
        F.round(F.sum(q), 2).alias("total_units"),
        *[F.round(F.coalesce(F.sum(F.when(p == v, q)), F.lit(0.0)), 2).alias(k) for k, v in SPLIT_PRODUCTS.items()],
        F.round(F.coalesce(F.sum(F.when(~p.isin(*named) | p.isNull(), q)), F.lit(0.0)), 2).alias("other_units"))


def daily_cost_split(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return daily_split(read_table(spark, root, "billing_usage"), as_of)


def line_items(billing: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE, top: int = 500) -> DataFrame:
    keys = ["billing_origin_product", "sku_name", "warehouse_id", "job_id", "notebook_id"]
    b = recent_billing(billing, as_of).select(
        "billing_origin_product", "sku_name", F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
        F.col("usage_metadata.job_id").alias("job_id"), F.col("usage_metadata.notebook_id").alias("notebook_id"),
        "usage_quantity", "usage_date")
    g = b.groupBy(*keys).agg(F.sum("usage_quantity").alias("_u"), F.count_distinct("usage_date").alias("active_days"),
                             F.min("usage_date").alias("first_seen"), F.max("usage_date").alias("last_seen"))
    return (g.orderBy(F.col("_u").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(top)
            .select(*keys, F.round("_u", 4).alias("total_units"), "active_days", "first_seen", "last_seen"))


def billing_line_items(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return line_items(read_table(spark, root, "billing_usage"), as_of)


def job_costs(performance: DataFrame, billing: DataFrame, prices: DataFrame,
              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    b = (billing.where((F.col("usage_date") >= F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), 30))
                       & F.col("usage_metadata.job_id").isNotNull())
         .select(F.col("usage_metadata.job_id").alias("job_id"), F.col("usage_metadata.job_name").alias("job_name"),
                 "sku_name", "usage_quantity"))
    per_job = b.groupBy("job_id").agg(
        F.sum("usage_quantity").alias("_units"),
        F.min_by("sku_name", F.struct("job_name", "sku_name")).alias("_sku"))
    avg = prices.agg(F.first("avg_unit_price").alias("_price"))
    s = F.upper(F.col("_sku"))
    compute = (F.when(s.contains("ALL_PURPOSE"), "All-Purpose").when(s.contains("SERVERLESS"), "Serverless")
               .when(s.contains("DLT"), "DLT").otherwise("Job Compute"))
    units = F.coalesce(F.col("_units"), F.lit(0.0))
    return (performance.join(per_job, "job_id", "left").crossJoin(F.broadcast(avg))
            .select("job_id", "job_name", compute.alias("compute_type"), "total_runs", "succeeded", "failed",
                    "canceled", "avg_duration_min", "total_duration_min", F.round(units, 4).alias("total_units"),
                    F.round(units * F.coalesce(F.col("_price"), F.lit(DEFAULT_UNIT_PRICE)), 2).alias("est_cost")))


def job_cost_estimate(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return job_costs(job_run_performance(spark, root, as_of), read_table(spark, root, "billing_usage"),
                     current_list_prices(spark, root), as_of)
