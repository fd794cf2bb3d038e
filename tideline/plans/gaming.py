"""Gaming vertical: player profiles, in-game economy, matchmaking, live ops.

Silver: per (player, game, region) engagement profile with a rule churn
score and lifetime value; hourly economy metrics per item category with a
cumulative inflation index; per-match fairness.  Gold: economy health,
matchmaking quality, a daily live-ops KPI row, retention cohorts and the
daily-active-player history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import clamp, greatest_strict, least_strict, lookup, norm_text
from tideline.operators import first_delivery, latest_version
from tideline.sources import read_table
from tideline.sources.landing import bronze_records

DEFAULT_AS_OF = dt.date(2024, 4, 1)
DEFAULT_DAY = dt.date(2024, 3, 31)

# Spending segment by purchases in 30 days, and its lifetime-value multiplier.
SEGMENT_STEPS = [(10, "Whale"), (3, "Dolphin"), (1, "Minnow")]
SEGMENT_LTV_MULTIPLIER = {"Whale": 8.0, "Dolphin": 3.0, "Minnow": 1.0}
FREE_TO_PLAY_MULTIPLIER = 0.1
LTV_BASE = 47.80

# Item name → economy category (exact names); everything else is "Other".
ITEM_CATEGORIES = {"Ember Blade": "Weapon", "Tide Cloak": "Armor", "Gem Pouch": "Currency",
                   "Season Ticket": "Currency", "Coin Crate": "Currency", "Rally Decal": "Cosmetic"}
HIGH_VALUE_USD = 500
SUSPICIOUS_HOURLY_COUNT = 3

# Expected match length in seconds per game mode (upper-case, trimmed).
MODE_DURATION_SEC = {"RANKED": 1800, "CASUAL": 900, "TOURNAMENT": 2700}
DEFAULT_DURATION_SEC = 1200


def distinct_player_events(events: DataFrame, *columns: str) -> DataFrame:
    """Each event once, with the ``columns`` a report needs, so that no others are read or shuffled."""
    return first_delivery(events.select("event_id", *columns, "_ingested_at"), "event_id")


# ---------------------------------------------------------------- profiles

def churn_rule_score(recency: F.Column, freq: F.Column, purchases: F.Column, friends: F.Column) -> F.Column:
    """Weighted churn risk in [0, 1]; each term is clamped to [0, 1] first."""
    return F.round(0.40 * clamp(recency / 30.0, 0, 1)
                   + 0.25 * clamp(1 - F.least(freq / 3.0, F.lit(1.0)), 0, 1)
                   + 0.20 * clamp(1 - F.least(purchases / 5.0, F.lit(1.0)), 0, 1)
                   + 0.15 * clamp(1 - F.least(friends / 20.0, F.lit(1.0)), 0, 1), 4)


CHURN_INPUTS = ["days_since_last_login", "session_frequency_7d", "purchase_count_30d", "friend_count"]


def profile_players(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF, churn_model=None) -> DataFrame:
    """Profile of every player per game and region, with churn risk by rule or by a fitted classifier.

    ``churn_model`` finds the ``CHURN_INPUTS``, in that order, in the vector
    ``features``; a null input counts as 0.
    """
    e = distinct_player_events(events, "timestamp", "player_id", "game_title", "region", "event_type", "session_id", "level")
    e = e.withColumn("_d", F.datediff(F.lit(as_of), F.to_date("timestamp")))
    g = e.groupBy("player_id", "game_title", "region").agg(
        F.min("_d").alias("days_since_last_login"),
        F.count_if((F.col("_d") <= 7) & F.col("session_id").isNotNull()).alias("_sess7"),
        F.count_if((F.col("event_type") == "purchase") & (F.col("_d") <= 30)).cast("int").alias("purchase_count_30d"),
        F.count_if(F.col("event_type") == "social").cast("int").alias("friend_count"),
        F.max("level").alias("_max_level"))
    freq = F.col("_sess7") / 7.0
    p = F.col("purchase_count_30d")
    segment = F.when(p >= 10, "Whale").when(p >= 3, "Dolphin").when(p >= 1, "Minnow").otherwise("Free-to-Play")
    g = g.withColumn("segment", segment).withColumn("_freq", freq)
    if churn_model is not None:
        inputs = [F.coalesce(F.col("_freq" if c == "session_frequency_7d" else c).cast("double"), F.lit(0.0)) for c in CHURN_INPUTS]
        g = churn_model.transform(g.withColumn("features", array_to_vector(F.array(*inputs)))).withColumn(
            "churn_risk_score", F.round(vector_to_array("probability")[1], 4))
    else:
        g = g.withColumn("churn_risk_score", churn_rule_score(
            F.col("days_since_last_login"), F.col("_freq"), p, F.col("friend_count")))
    score = F.col("churn_risk_score")
    level = F.when(score >= 0.8, "Critical").when(score >= 0.5, "High").when(score >= 0.3, "Medium").otherwise("Low")
    mult = lookup("segment", SEGMENT_LTV_MULTIPLIER, FREE_TO_PLAY_MULTIPLIER)
    return g.select(
        "player_id", "game_title", "region", "segment", F.col("days_since_last_login").cast("int"),
        F.round(F.col("_freq"), 2).alias("session_frequency_7d"), "purchase_count_30d", "friend_count",
        F.round(15 * F.col("_max_level"), 1).cast("double").alias("skill_rating"),
        "churn_risk_score", level.alias("churn_risk_level"),
        F.round(LTV_BASE * mult * (1 - score), 2).alias("ltv"))


def player_profiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return profile_players(read_table(spark, root, "player_events"), as_of)


# ----------------------------------------------------------------- economy

def hourly_economy(txns: DataFrame, other_category: str = "Other") -> DataFrame:
    cat = lookup("item_name", ITEM_CATEGORIES, other_category)
    hourly = (txns.withColumn("item_category", cat)
              .groupBy(F.date_trunc("hour", "timestamp").alias("timestamp"), "game_title", "item_category")
              .agg(F.count("*").alias("transaction_volume"),
                   F.round(F.avg("amount_usd"), 4).alias("avg_price"),
                   F.count_if(F.col("amount_usd") > HIGH_VALUE_USD).alias("_high")))
    w = Window.partitionBy("game_title", "item_category").orderBy("timestamp")
    prev = F.lag("avg_price").over(w)
    h = hourly.withColumn("_p", prev)
    change = F.when(F.col("_p") > 0, (F.col("avg_price") - F.col("_p")) / F.col("_p")).otherwise(F.lit(0.0))
    h = h.withColumn("_chg", change)
    return h.select(
        "timestamp", "game_title", "item_category", "transaction_volume", "avg_price",
        F.round(100 * F.col("_chg"), 4).alias("price_change_pct"),
        F.round(1.0 + F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)), 4).alias("inflation_index"),
        (F.col("_high") >= SUSPICIOUS_HOURLY_COUNT).alias("suspicious_flag"))


def economy_metrics(spark: SparkSession, root: str) -> DataFrame:
    return hourly_economy(bronze_records(spark, root, "game_transactions"))


def economy_status(metrics: DataFrame) -> DataFrame:
    g = metrics.groupBy("game_title", "item_category").agg(
        F.max_by("inflation_index", "timestamp").alias("inflation_index"),
        F.sum("transaction_volume").cast("int").alias("transaction_volume"),
        F.count_if(F.col("suspicious_flag")).cast("int").alias("suspicious_transactions"))
    i, s = F.col("inflation_index"), F.col("suspicious_transactions")
    status = (F.when((i >= 1.10) | (s >= 20), "Critical").when((i >= 1.05) | (s >= 5), "Warning")
              .otherwise("Healthy"))
    return g.withColumn("health_status", status).withColumn("last_updated", F.current_timestamp())


def economy_health(spark: SparkSession, root: str) -> DataFrame:
    return economy_status(economy_metrics(spark, root))


# ----------------------------------------------------------------- matches

def score_matches(matches: DataFrame) -> DataFrame:
    skill = greatest_strict(1 - F.col("skill_spread") / 500.0, 0.0)
    q = F.col("queue_time_sec")
    queue = F.when(q < 3, 0.5).when(q <= 20, 1.0).otherwise(greatest_strict(1 - (q - 20) / 60.0, 0.0))
    players = least_strict(F.col("player_count") / 100.0, 1.0)
    expected = lookup(norm_text("game_mode"), MODE_DURATION_SEC, DEFAULT_DURATION_SEC)
    return matches.select(
        "match_id", "timestamp", "game_title", "region", "game_mode", "skill_spread", "queue_time_sec",
        F.round(0.6 * skill + 0.2 * queue + 0.2 * players, 4).alias("fairness_score"),
        F.round(least_strict(F.col("match_duration_sec") / expected, 1.0), 4).alias("completion_rate"),
        "reported_unfair")


def match_quality(spark: SparkSession, root: str) -> DataFrame:
    return score_matches(bronze_records(spark, root, "match_events"))


def matchmaking_last_day(scored: DataFrame, as_of: dt.datetime) -> DataFrame:
    recent = scored.where(F.col("timestamp") >= F.lit(as_of) - F.expr("INTERVAL 24 HOURS"))
    return recent.groupBy("game_title", "region", "game_mode").agg(
        F.round(F.avg("queue_time_sec"), 2).alias("avg_queue_sec"),
        F.round(F.avg("fairness_score"), 4).alias("avg_fairness_score"),
        F.round(F.avg(F.col("reported_unfair").cast("double")), 6).alias("unfair_report_rate"),
        F.count("*").alias("matches_24h"))


def matchmaking_quality(spark: SparkSession, root: str,
                        as_of: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return matchmaking_last_day(match_quality(spark, root), as_of)


# ---------------------------------------------------------------- live ops

def live_ops_snapshot(events: DataFrame, txns: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    e = distinct_player_events(events, "timestamp", "player_id", "session_duration_sec").where(F.to_date("timestamp") == F.lit(day))
    micros = F.unix_micros("timestamp")
    base = e.agg(F.count_distinct("player_id").alias("_dau"), F.count("*").alias("_n"),
                 ((F.max(micros) - F.min(micros)) / 1e6).alias("_span"),
                 F.avg(F.col("session_duration_sec") / 60.0).alias("_sess"))
    peak = (e.groupBy(F.floor(F.unix_seconds("timestamp") / 300).alias("_b"))
            .agg(F.count_distinct("player_id").alias("_p"))
            .agg(F.max("_p").alias("_peak")))
    t = txns.where(F.to_date("timestamp") == F.lit(day))
    rev = t.agg(F.sum(F.when(F.col("amount_usd") > 0, F.col("amount_usd"))).alias("_rev"),
                F.count("*").alias("_nt"))
    dau = F.when(F.col("_n") > 0, F.col("_dau"))
    revenue = F.when(F.col("_nt") > 0, F.round(F.coalesce(F.col("_rev"), F.lit(0.0)), 2))
    return base.crossJoin(peak).crossJoin(rev).select(
        F.current_timestamp().alias("snapshot_time"),
        dau.cast("int").alias("dau"),
        F.col("_peak").cast("int").alias("concurrent_peak"),
        F.when(F.col("_n") > 0, F.floor(F.col("_n") / F.greatest(F.col("_span"), F.lit(1.0)))).cast("int")
        .alias("events_per_second"),
        F.round("_sess", 2).alias("avg_session_min"),
        revenue.alias("daily_revenue"),
        F.round(revenue / dau, 4).alias("arpdau"))


def live_ops_kpis(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return live_ops_snapshot(read_table(spark, root, "player_events"),
                             bronze_records(spark, root, "game_transactions"), day)


# --------------------------------------------------------------- retention

def cohort_retention(events: DataFrame, offsets: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """First-seen cohorts per game with day-N retention.

    Events are first reduced to distinct (player, game, day) rows, so a very
    active player costs at most one row per day.
    """
    days = (distinct_player_events(events, "timestamp", "player_id", "game_title")
            .select("player_id", "game_title", F.to_date("timestamp").alias("d")).distinct())
    w = Window.partitionBy("player_id", "game_title")
    days = days.withColumn("cohort_date", F.min("d").over(w))
    per_player = days.groupBy("player_id", "game_title", "cohort_date").agg(
        *[F.max((F.datediff("d", "cohort_date") == n).cast("int")).alias(f"_r{n}") for n in offsets])
    g = per_player.groupBy("cohort_date", "game_title").agg(
        F.count("*").alias("_size"), *[F.sum(f"_r{n}").alias(f"_s{n}") for n in offsets])
    return g.select("cohort_date", "game_title",
                    *[F.round(F.col(f"_s{n}") / F.col("_size"), 4).alias(f"d{n}_retention") for n in offsets],
                    F.col("_size").cast("int").alias("cohort_size"))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "player_events"))


def daily_active_history(events: DataFrame) -> DataFrame:
    """Players and events per day and game.

    Counted exactly in two grouped steps: first one row per player, day and
    game, which is combined before the shuffle, then the players.
    """
    players = distinct_player_events(events, "timestamp", "player_id", "game_title").groupBy(F.to_date("timestamp").alias("event_date"), "game_title", "player_id").agg(
        F.count("*").alias("events"))
    return players.groupBy("event_date", "game_title").agg(F.count("player_id").alias("dau"), F.sum("events").alias("events"))


def daily_active_players_approx(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_history(read_table(spark, root, "player_events"))


def player_sketches(events: DataFrame) -> DataFrame:
    """(event_date, game_title, players): a sketch of each day's distinct players, at most 64 KB, to be stored.

    ``players_of`` merges the sketches of any days, so no period needs the events again.
    """
    return (events.where("timestamp IS NOT NULL AND player_id IS NOT NULL").groupBy(F.to_date("timestamp").alias("event_date"), "game_title")
            .agg(F.hll_sketch_agg("player_id", 16).alias("players")))


def players_of(sketches: DataFrame, *group: str | Column) -> DataFrame:
    """Distinct players of each ``group`` of days and games, estimated within 2 percent."""
    return sketches.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))


def monthly_players_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per month and game, from daily sketches."""
    month = F.trunc("event_date", "month").alias("month")
    return players_of(player_sketches(read_table(spark, root, "player_events")), month, "game_title")


# ------------------------------------------------------------------ growth

def rolling_players(events: DataFrame) -> DataFrame:
    """Distinct players of the last 1, 7 and 30 days per day, game and region, split into new and returning.

    A day on which somebody plays makes them active for the next 7 (or 30) days
    or until they play again, whichever is sooner.  So each day adds one player
    at its start and takes them away at that end, and running sums of these
    changes are exact distinct counts; no day is copied into its windows.
    """
    group = ["game_title", "region"]
    latest = latest_version(events.select("event_id", "timestamp", "player_id", *group, "_ingested_at"), "event_id")
    days = latest.where("timestamp IS NOT NULL").groupBy(F.to_date("timestamp").alias("day"), *group, "player_id").agg(F.lit(1).alias("seen"))
    own = Window.partitionBy("player_id", *group).orderBy("day")
    days = days.withColumn("next", F.lead("day").over(own)).withColumn("first", (F.row_number().over(own) == 1).cast("int"))
    known = F.col("player_id").isNotNull().cast("int")

    def change(day, seen, dau, wau, mau, new) -> F.Column:
        values = {"seen": seen, "dau": dau, "wau": wau, "mau": mau, "new": new}
        return F.struct(day.alias("event_date"), *[(F.lit(v) if isinstance(v, int) else v).alias(k) for k, v in values.items()])

    def end(length: int) -> F.Column:
        return F.least(F.date_add("day", length), F.col("next"))

    changes = F.array(change(F.col("day"), 1, known, known, known, known * F.col("first")),
                      change(end(7), 0, 0, -known, 0, 0), change(end(30), 0, 0, 0, -known, 0))
    per_day = days.select(*group, F.explode(changes).alias("c")).groupBy("c.event_date", *group).agg(
        *[F.sum(f"c.{n}").alias(n) for n in ("seen", "dau", "wau", "mau", "new")])
    so_far = Window.partitionBy(*group).orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("event_date", *group, "seen", "dau", F.sum("wau").over(so_far).alias("wau"), F.sum("mau").over(so_far).alias("mau"),
                          F.col("new").alias("new_users"), (F.col("dau") - F.col("new")).alias("returning_users")).where("seen > 0").drop("seen")


def active_player_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active players per game and region for the growth chart."""
    return rolling_players(read_table(spark, root, "player_events"))
