"""Residency-application screening rules and the reports the case teams read.

Rule tables: duplicate identities (shared SSN, A-number, or name and birth
date), inadmissibility-answer risk tiers, financial anomalies, same-day
filing bursts and current-address clusters.  Their hits are unioned into one
flag table, rolled up into a capped composite risk score per application and
summarised.  Reports: data completeness, impossible dates, overview counts,
preparer concentration, the high-risk review list and the score's
distribution and accuracy against investigation labels.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import norm_text, try_date
from tideline.operators.graph import both_directions, connected_components
from tideline.operators.metrics import binary_metrics, exact_percentiles
from tideline.sources import read_table

DEFAULT_AS_OF = dt.date(2024, 4, 1)

# Inadmissibility question groups (question numbers, inclusive ranges).
CRIMINAL_QUESTIONS = list(range(22, 42))
SECURITY_QUESTIONS = list(range(42, 56))
IMMIGRATION_QUESTIONS = list(range(10, 22)) + list(range(67, 79))
FRAUD_QUESTIONS = list(range(68, 72))
TOTAL_QUESTIONS = list(range(10, 56)) + list(range(67, 87))
CRITICAL_QUESTIONS = [26, 27, 36, 37, 41, 42, 53]
HIGH_QUESTIONS = [22, 24, 30, 70, 74]
BASIC_QUESTIONS = list(range(10, 16))
# Key questions listed on the eligibility report when answered yes, in this order.
KEY_QUESTIONS = [10, 11, 12, 13, 14, 15, 22, 24, 26, 27, 30, 36, 37, 41, 42, 53, 68, 69, 70, 74, 75, 76]

NEGATIVE_NETWORTH_LIMIT = -50000
HIGH_ASSETS_LIMIT = 500000
NO_INCOME_PERCENTILE = 999999999
ADDRESS_CLUSTER_MIN = 10

# Points per flag severity in the composite risk score.
SEVERITY_POINTS = {"CRITICAL": 30, "HIGH": 15, "MEDIUM": 5, "LOW": 1}


FIRST_QUESTION, LAST_QUESTION = 10, 86


def _answers(apps: DataFrame) -> DataFrame:
    """Applications with eligibility answers as one 0/1 array (element 1 is q10; null counts as no)."""
    qs = range(FIRST_QUESTION, LAST_QUESTION + 1)
    return apps.withColumn("_ans", F.array(*[F.coalesce(F.col(f"eligibility.q{q}"), F.lit(False)).cast("int")
                                             for q in qs]))


def _yes(q: int) -> F.Column:
    return F.element_at("_ans", q - FIRST_QUESTION + 1)


def _count_yes(qs) -> F.Column:
    """Yes answers among ``qs``, summed over consecutive runs of the answer array."""
    total, run = F.lit(0), []
    for q in sorted(qs) + [None]:
        if run and (q is None or q != run[-1] + 1):
            part = F.slice("_ans", run[0] - FIRST_QUESTION + 1, len(run))
            total = total + F.aggregate(part, F.lit(0), lambda acc, x: acc + x)
            run = []
        if q is not None:
            run.append(q)
    return total.cast("int")


def _any_yes(qs) -> F.Column:
    return _count_yes(qs) > 0


# ------------------------------------------------------------- identities

MATCH_TYPES = ("SSN", "A_NUMBER", "NAME_DOB")


def identity_keys(apps: DataFrame) -> DataFrame:
    """(application_id, match_type, key, matched_value) for each usable identifier."""
    ssn = F.col("applicant.ssn")
    a_number = F.col("a_number")
    fam, giv, dob = F.col("applicant.family_name"), F.col("applicant.given_name"), F.col("applicant.date_of_birth")
    rows = F.array(
        F.struct(F.lit("SSN").alias("match_type"),
                 F.when(ssn.isNotNull() & (F.trim(ssn) != ""), ssn).alias("key"),
                 F.concat(F.lit("***-**-"), F.substring(ssn, -4, 4)).alias("matched_value")),
        F.struct(F.lit("A_NUMBER").alias("match_type"),
                 F.when(a_number.isNotNull() & (F.trim(a_number) != ""), a_number).alias("key"),
                 a_number.alias("matched_value")),
        F.struct(F.lit("NAME_DOB").alias("match_type"),
                 F.when(fam.isNotNull() & giv.isNotNull() & dob.isNotNull(),
                        F.to_json(F.array(fam, giv, dob))).alias("key"),
                 F.concat(fam, F.lit(", "), giv, F.lit(" ("), dob, F.lit(")")).alias("matched_value")))
    return (apps.select("application_id", F.explode(rows).alias("k"))
            .select("application_id", "k.*").where(F.col("key").isNotNull()))


def duplicate_members(apps: DataFrame) -> DataFrame:
    """Members of identifier groups with two or more applications (with group size)."""
    keys = identity_keys(apps)
    sizes = keys.groupBy("match_type", "key").agg(F.count_distinct("application_id").alias("group_size"))
    return keys.join(sizes.where(F.col("group_size") >= 2), ["match_type", "key"])


def duplicate_pairs(apps: DataFrame) -> DataFrame:
    """Unordered pairs of applications sharing an identifier group.

    The self-join runs only on keys of groups with at least two members
    (found by a grouped count first), so unique identifiers never enter it.
    """
    members = duplicate_members(apps).select("match_type", "key", "application_id", "matched_value").distinct()
    a = members.alias("a")
    b = members.select("match_type", "key", F.col("application_id").alias("other_id"))
    pairs = a.join(b, ["match_type", "key"]).where(F.col("application_id") < F.col("other_id"))
    confidence = F.when(F.col("match_type") == "NAME_DOB", "HIGH").otherwise("EXACT")
    return pairs.select(F.col("application_id").alias("application_id_1"), F.col("other_id").alias("application_id_2"),
                        "match_type", "matched_value", confidence.alias("confidence")).distinct()


def duplicate_identity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_pairs(read_table(spark, root, "applications"))


# ------------------------------------------------------------ eligibility

def eligibility_tiers(apps: DataFrame) -> DataFrame:
    tier = (F.when(_any_yes(CRITICAL_QUESTIONS), "CRITICAL").when(_any_yes(HIGH_QUESTIONS), "HIGH")
            .when(_count_yes(BASIC_QUESTIONS) > 2, "MEDIUM").when(_any_yes(BASIC_QUESTIONS), "LOW")
            .otherwise("CLEAN"))
    flagged = F.concat_ws(",", *[F.when(_yes(q) == 1, F.lit(f"q{q}")) for q in KEY_QUESTIONS])
    return _answers(apps.where(F.col("eligibility").isNotNull())).select(
        "application_id",
        _count_yes(CRIMINAL_QUESTIONS).alias("criminal_flag_count"),
        _count_yes(SECURITY_QUESTIONS).alias("security_flag_count"),
        _count_yes(IMMIGRATION_QUESTIONS).alias("immigration_flag_count"),
        _count_yes(FRAUD_QUESTIONS).alias("fraud_flag_count"),
        _count_yes(TOTAL_QUESTIONS).alias("total_yes_count"),
        tier.alias("risk_tier"), flagged.alias("flagged_questions"))


def eligibility_risk(spark: SparkSession, root: str) -> DataFrame:
    return eligibility_tiers(read_table(spark, root, "applications"))


# ------------------------------------------------------------- financial

def income_p99(apps: DataFrame) -> DataFrame:
    """One row: the 99th percentile of declared income, truncated (or a sentinel)."""
    inc = apps.where(F.col("finances").isNotNull()).select(F.col("finances.household_income").alias("income"))
    p = exact_percentiles(inc, "income", [0.99])
    return (apps.sparkSession.range(1).join(p, how="left")
            .select(F.coalesce(F.col("p99").cast("long"), F.lit(NO_INCOME_PERCENTILE)).cast("double").alias("_p99")))


def financial_outliers(apps: DataFrame) -> DataFrame:
    f = apps.where(F.col("finances").isNotNull()).select(
        "application_id", F.col("finances.household_income").alias("household_income"),
        F.col("finances.household_assets").alias("household_assets"),
        F.col("finances.household_liabilities").alias("household_liabilities"))
    inc, ast, lia = F.col("household_income"), F.col("household_assets"), F.col("household_liabilities")
    types = F.array(
        F.when(ast.isNotNull() & lia.isNotNull() & ((ast - lia) < NEGATIVE_NETWORTH_LIMIT), F.lit("NEGATIVE_NETWORTH")),
        F.when((inc.isNull() | (inc == 0)) & (ast > HIGH_ASSETS_LIMIT), F.lit("ZERO_INCOME_HIGH_ASSETS")),
        F.when(inc > F.col("_p99"), F.lit("INCOME_OUTLIER")))
    return (f.crossJoin(F.broadcast(income_p99(apps)))
            .select("application_id", F.explode(F.filter(types, lambda t: t.isNotNull())).alias("anomaly_type"),
                    "household_income", "household_assets", "household_liabilities"))


def financial_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return financial_outliers(read_table(spark, root, "applications"))


# ---------------------------------------------------------------- bursts

def filing_bursts(apps: DataFrame, k: float = 3.0) -> DataFrame:
    days = (apps.select(try_date("filing_date").alias("filing_date")).where(F.col("filing_date").isNotNull())
            .groupBy("filing_date").agg(F.count("*").alias("app_count")))
    stats = days.agg(F.avg("app_count").alias("_m"), F.stddev_samp("app_count").alias("_s"))
    return (days.crossJoin(F.broadcast(stats))
            .where(F.col("_s").isNotNull() & (F.col("_s") > 0) & (F.col("app_count") > F.col("_m") + k * F.col("_s")))
            .select("filing_date", "app_count",
                    F.round((F.col("app_count") - F.col("_m")) / F.col("_s"), 2).alias("z_score")))


def same_day_bursts(spark: SparkSession, root: str) -> DataFrame:
    return filing_bursts(read_table(spark, root, "applications"))


# -------------------------------------------------------------- addresses

def current_addresses(apps: DataFrame) -> DataFrame:
    a = apps.select("application_id", F.explode("addresses").alias("a"))
    return a.where(norm_text("a.address_type") == "CURRENT_PHYSICAL").select("application_id", "a.*")


def address_key() -> F.Column:
    return F.when(F.col("street").isNotNull(), F.concat_ws(
        "|", norm_text("street"), norm_text("city"), norm_text("state"), F.trim(F.col("zip_code"))))


def shared_addresses(apps: DataFrame, minimum: int = ADDRESS_CLUSTER_MIN) -> DataFrame:
    return (current_addresses(apps).select("application_id", address_key().alias("address_key"))
            .where(F.col("address_key").isNotNull())
            .groupBy("address_key").agg(F.count_distinct("application_id").alias("app_count"))
            .where(F.col("app_count") > minimum).withColumn("anomaly_type", F.lit("CLUSTER")))


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    return shared_addresses(read_table(spark, root, "applications"))


# ------------------------------------------------------------------ flags

FLAG_COLUMNS = ["application_id", "rule_code", "category", "severity", "detail", "description", "evidence"]
DUP_RULES = {"SSN": ("DUP_SSN", "CRITICAL"), "A_NUMBER": ("DUP_ANUM", "CRITICAL"), "NAME_DOB": ("DUP_NAME_DOB", "HIGH")}


def rule_flags(apps: DataFrame) -> DataFrame:
    members = duplicate_members(apps).select("application_id", "match_type", "matched_value", "group_size").distinct()
    rule = F.create_map(*[x for k, (r, _) in DUP_RULES.items() for x in (F.lit(k), F.lit(r))])
    sev = F.create_map(*[x for k, (_, s) in DUP_RULES.items() for x in (F.lit(k), F.lit(s))])
    dups = members.select(
        "application_id", F.element_at(rule, F.col("match_type")).alias("rule_code"), F.lit("IDENTITY").alias("category"),
        F.element_at(sev, F.col("match_type")).alias("severity"), F.lit(None).cast("string").alias("detail"),
        F.format_string("Shares %s with %d other application(s)", F.col("match_type"),
                        F.col("group_size") - 1).alias("description"),
        F.to_json(F.struct("matched_value", "group_size")).alias("evidence"))
    elig = eligibility_tiers(apps).where(F.col("risk_tier").isin("CRITICAL", "HIGH")).select(
        "application_id",
        F.when(F.col("risk_tier") == "CRITICAL", "ELIG_CRITICAL").otherwise("ELIG_WARNING").alias("rule_code"),
        F.lit("ELIGIBILITY").alias("category"),
        F.when(F.col("risk_tier") == "CRITICAL", "CRITICAL").otherwise("HIGH").alias("severity"),
        F.lit(None).cast("string").alias("detail"),
        F.format_string("Eligibility risk tier %s", F.col("risk_tier")).alias("description"),
        F.to_json(F.struct("flagged_questions", "total_yes_count")).alias("evidence"))
    wrong = apps.where(F.col("category.category_group") == "WRONG_GROUP").select(
        "application_id", F.lit("WRONG_CATEGORY").alias("rule_code"), F.lit("FILING").alias("category"),
        F.lit("MEDIUM").alias("severity"), F.lit(None).cast("string").alias("detail"),
        F.lit("Filing category group is WRONG_GROUP").alias("description"),
        F.to_json(F.struct(F.col("category.category_code").alias("category_code"))).alias("evidence"))
    fin = financial_outliers(apps).select(
        "application_id", F.lit("FINANCIAL_ANOMALY").alias("rule_code"), F.lit("FINANCIAL").alias("category"),
        F.lit("MEDIUM").alias("severity"), F.col("anomaly_type").alias("detail"),
        F.format_string("Financial anomaly %s", F.col("anomaly_type")).alias("description"),
        F.to_json(F.struct("household_income", "household_assets", "household_liabilities")).alias("evidence"))
    return dups.unionByName(elig).unionByName(wrong).unionByName(fin)


def fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    return rule_flags(read_table(spark, root, "applications"))


def composite_scores(flags: DataFrame) -> DataFrame:
    sev = F.col("severity")
    points = F.create_map(*[x for k, v in SEVERITY_POINTS.items() for x in (F.lit(k), F.lit(v))])
    g = flags.groupBy("application_id").agg(
        F.count("*").alias("total_flags"), F.count_if(sev == "CRITICAL").alias("critical_flags"),
        F.count_if(sev.isin("HIGH", "MEDIUM")).alias("warning_flags"), F.count_if(sev == "LOW").alias("info_flags"),
        F.sum(F.coalesce(F.element_at(points, sev), F.lit(0))).alias("_raw"),
        F.array_join(F.array_sort(F.collect_set("category")), ",").alias("flag_categories"))
    raw = F.col("_raw")
    level = F.when(raw >= 60, "CRITICAL").when(raw >= 30, "HIGH").when(raw >= 10, "MEDIUM").otherwise("LOW")
    return g.select("application_id", F.least(raw, F.lit(100)).cast("int").alias("risk_score"),
                    level.alias("risk_level"), "total_flags", "critical_flags", "warning_flags", "info_flags",
                    "flag_categories")


def composite_alerts(spark: SparkSession, root: str) -> DataFrame:
    return composite_scores(fraud_flags(spark, root))


def level_summary(alerts: DataFrame, flags: DataFrame) -> DataFrame:
    levels = alerts.groupBy(F.col("risk_level").alias("level")).agg(
        F.count("*").alias("applications"), F.sum("total_flags").cast("bigint").alias("flags"))
    rules = flags.groupBy("rule_code", F.col("severity").alias("level")).agg(
        F.count_distinct("application_id").alias("applications"), F.count("*").alias("flags"))
    return (levels.select(F.lit("LEVEL").alias("kind"), "level", F.lit(None).cast("string").alias("rule_code"),
                          "applications", "flags")
            .unionByName(rules.select(F.lit("RULE").alias("kind"), "level", "rule_code", "applications", "flags")))


def alert_level_summary(spark: SparkSession, root: str) -> DataFrame:
    flags = fraud_flags(spark, root)
    return level_summary(composite_scores(flags), flags)


# ----------------------------------------------------------- rule run job

def rule_tables(apps: DataFrame, run_time: F.Column | None = None) -> dict[str, DataFrame]:
    """Every screening result table, stamped with one run time."""
    stamp = run_time if run_time is not None else F.current_timestamp()
    flags = rule_flags(apps)
    bursts = filing_bursts(apps)
    wrong_count = apps.where(F.col("category.category_group") == "WRONG_GROUP").agg(F.count("*").alias("n"))
    wrong_pattern = wrong_count.select(F.lit("WRONG_GROUP").alias("pattern_type"),
                                       F.lit(None).cast("date").alias("filing_date"),
                                       F.col("n").alias("app_count"), F.lit(None).cast("double").alias("z_score"))
    patterns = bursts.select(F.lit("SAME_DAY_BURST").alias("pattern_type"), "*").unionByName(wrong_pattern)
    tables = {
        "dup_identity": duplicate_pairs(apps),
        "eligibility_risk": eligibility_tiers(apps),
        "filing_patterns": patterns,
        "financial_anomalies": financial_outliers(apps),
        "address_anomalies": shared_addresses(apps),
        "flags": flags,
        "alerts": composite_scores(flags),
    }
    return {k: v.withColumn("analyzed_at", stamp) for k, v in tables.items()}


def rows_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [t.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screening_rule_run(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every result table a rule run writes (computed, not written)."""
    return rows_per_table(rule_tables(read_table(spark, root, "applications")))


def write_rule_run(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Run every rule and replace each result table under ``warehouse/screening``.

    Tables are written in dependency order (flags before alerts); each write
    overwrites the previous run's rows.  Returns rows written per table.
    """
    run_time = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    tables = rule_tables(read_table(spark, root, "applications"), run_time)
    counts = []
    for name, df in tables.items():
        path = os.path.join(warehouse, "screening", name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --------------------------------------------------------------- reports

def completeness(apps: DataFrame) -> DataFrame:
    structs = ["applicant", "category", "finances", "eligibility", "interview"]
    lists = ["addresses", "other_names", "employment", "marital_history", "children", "parents", "contacts",
             "additional_text"]
    fields = [("application", "filing_date", "filing_date"), ("application", "status", "status"),
              ("application", "a_number", "a_number"),
              ("applicant", "family_name", "applicant.family_name"), ("applicant", "given_name", "applicant.given_name"),
              ("applicant", "date_of_birth", "applicant.date_of_birth"), ("applicant", "sex", "applicant.sex"),
              ("applicant", "country_of_birth", "applicant.country_of_birth"),
              ("category", "category_code", "category.category_code")]
    aggs = [F.count("*").alias("n_application")]
    aggs += [F.count_if(F.col(s).isNotNull()).alias(f"n_{s}") for s in structs]
    aggs += [F.sum(F.coalesce(F.size(F.col(s)), F.lit(0))).alias(f"n_{s}") for s in lists]
    aggs += [F.count_if(F.col(path).isNull() & (F.col(rec).isNotNull() if rec != "application" else F.lit(True)))
             .alias(f"m_{rec}_{f}") for rec, f, path in fields]
    one = apps.agg(*aggs)
    rows = [F.struct(F.lit(r).alias("record"), F.lit("*").alias("field"), F.lit(None).cast("bigint").alias("missing"),
                     F.col(f"n_{r}").cast("bigint").alias("total"))
            for r in ["application"] + structs + lists]
    rows += [F.struct(F.lit(rec).alias("record"), F.lit(f).alias("field"),
                      F.col(f"m_{rec}_{f}").cast("bigint").alias("missing"),
                      F.col(f"n_{rec}").cast("bigint").alias("total")) for rec, f, _ in fields]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return completeness(read_table(spark, root, "applications"))


def impossible_dates(apps: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    dob = try_date("applicant.date_of_birth")
    filed = try_date("filing_date")
    today = F.lit(as_of)
    issue = (F.when(dob > today, "Future date of birth").when(filed > today, "Future filing date")
             .when(dob > filed, "DOB after filing date")
             .when(F.datediff(filed, dob) / 365.0 > 120, "Age over 120"))
    return (apps.where(F.col("applicant").isNotNull())
            .select("application_id", F.col("applicant.family_name").alias("family_name"),
                    F.col("applicant.given_name").alias("given_name"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def date_error_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return impossible_dates(read_table(spark, root, "applications"), as_of)


def _top(counts: DataFrame, n: int) -> DataFrame:
    return counts.orderBy(F.col("cnt").desc(), F.col("value")).limit(n)


def overview_counts(apps: DataFrame) -> DataFrame:
    status = apps.groupBy(F.coalesce("status", F.lit("UNKNOWN")).alias("value")).agg(F.count("*").alias("cnt"))
    month = (apps.select(F.date_format(try_date("filing_date"), "yyyy-MM").alias("value"))
             .where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("cnt")))
    group = (apps.groupBy(F.coalesce(F.col("category.category_group"), F.lit("Uncategorized")).alias("value"))
             .agg(F.count("*").alias("cnt")))
    states = (current_addresses(apps).where(F.col("state").isNotNull()).groupBy(F.col("state").alias("value"))
              .agg(F.count_distinct("application_id").alias("cnt")))
    cit = (apps.where(F.col("applicant.country_of_citizenship").isNotNull())
           .groupBy(F.col("applicant.country_of_citizenship").alias("value")).agg(F.count("*").alias("cnt")))
    parts = [("status", status), ("month", month), ("category_group", group), ("state", _top(states, 15)),
             ("citizenship", _top(cit, 20))]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("dimension"), "value", "cnt")
        out = d if out is None else out.unionByName(d)
    return out


def application_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview_counts(read_table(spark, root, "applications"))


def preparers_over(apps: DataFrame, minimum: int = 3) -> DataFrame:
    c = apps.select("application_id", F.explode("contacts").alias("c"))
    return (c.where((norm_text("c.contact_type") == "PREPARER") & F.col("c.family_name").isNotNull())
            .groupBy(F.col("c.family_name").alias("family_name"), F.col("c.given_name").alias("given_name"))
            .agg(F.count_distinct("application_id").alias("app_count"))
            .where(F.col("app_count") > minimum))


def preparer_concentration(spark: SparkSession, root: str) -> DataFrame:
    return preparers_over(read_table(spark, root, "applications"))


def review_list(alerts: DataFrame, apps: DataFrame, top: int = 200) -> DataFrame:
    names = apps.select("application_id", F.col("applicant.family_name").alias("family_name"),
                        F.col("applicant.given_name").alias("given_name"))
    hi = alerts.where(F.col("risk_level").isin("CRITICAL", "HIGH"))
    return (hi.join(names, "application_id", "left")
            .orderBy(F.col("risk_score").desc(), F.col("application_id")).limit(top)
            .select("application_id", "family_name", "given_name", "risk_score", "risk_level", "total_flags",
                    "critical_flags", "warning_flags", "flag_categories"))


def high_risk_applications(spark: SparkSession, root: str) -> DataFrame:
    apps = read_table(spark, root, "applications")
    return review_list(composite_scores(rule_flags(apps)), apps)


def scored_applications(apps: DataFrame) -> DataFrame:
    """Every application with its composite rule score (0 without alerts) and label."""
    alerts = composite_scores(rule_flags(apps)).select("application_id", "risk_score")
    return (apps.select("application_id", "is_fraud").join(alerts, "application_id", "left")
            .select("application_id", "is_fraud", F.coalesce("risk_score", F.lit(0)).cast("double").alias("s")))


def score_distribution(scored: DataFrame, threshold: float = 30) -> DataFrame:
    pops = scored.select("s", F.explode(F.array(
        F.lit("all"), F.when(F.col("is_fraud") == 1, F.lit("fraud")), F.when(F.col("is_fraud") == 0, F.lit("clean"))
    )).alias("population")).where(F.col("population").isNotNull())
    stats = pops.groupBy("population").agg(
        F.count("*").alias("n"), F.count_if(F.col("s") >= threshold).alias("flagged"),
        F.avg("s").alias("mean"), F.stddev_samp("s").alias("std"))
    pct = exact_percentiles(pops, "s", [0.25, 0.5, 0.75, 0.95, 0.99], group="population")
    names = scored.sparkSession.createDataFrame([("all",), ("fraud",), ("clean",)], "population string")
    return (names.join(stats, "population", "left").join(pct, "population", "left")
            .select("population", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("n") > 0, F.col("flagged")).alias("flagged"),
                    F.when(F.col("n") > 0, F.round(100.0 * F.col("flagged") / F.col("n"), 2)).alias("flagged_pct"),
                    "mean", "std", "p25", "p50", "p75", "p95", "p99"))


def risk_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return score_distribution(scored_applications(read_table(spark, root, "applications")))


def rule_score_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return binary_metrics(scored_applications(read_table(spark, root, "applications")), "s", "is_fraud")


# ----------------------------------------------------------- case explorer

def explorer_rows(apps: DataFrame, top: int = 1000) -> DataFrame:
    """The latest ``top`` applications by filing date (then filing time) with category and current address."""
    addr = F.try_element_at(F.filter(F.coalesce(F.col("addresses"), F.array()),
                                     lambda a: norm_text(a["address_type"]) == "CURRENT_PHYSICAL"), F.lit(1))
    rows = apps.select(
        "application_id", "receipt_number", try_date("filing_date").alias("filing_date"), "status",
        F.col("applicant.family_name").alias("family_name"), F.col("applicant.given_name").alias("given_name"),
        F.col("category.category_code").alias("category_code"), F.col("category.category_group").alias("category_group"),
        addr["city"].alias("city"), addr["state"].alias("state"), "created_at")
    return (rows.orderBy(F.col("filing_date").desc_nulls_last(), F.col("created_at").desc(), "application_id")
            .limit(top).drop("created_at"))


def application_explorer(spark: SparkSession, root: str) -> DataFrame:
    return explorer_rows(read_table(spark, root, "applications"))


def detection_rule_counts(apps: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Applications hit by each fixed detection rule of the screening guide."""
    ssn = F.col("applicant.ssn")
    passport = F.col("applicant.passport_number")
    fin = F.to_json(F.array("finances.household_income", "finances.household_assets",
                            "finances.household_liabilities"))
    keyed = apps.select(
        "application_id",
        F.when(ssn.isNotNull() & (F.trim(ssn) != ""), ssn).alias("_ssn"),
        F.when(F.trim(F.col("atty_bar_number")) != "", F.col("atty_bar_number")).alias("_atty"),
        F.when(passport.isNotNull() & (F.trim(passport) != ""), passport).alias("_passport"),
        F.when(F.col("finances").isNotNull(), fin).alias("_fin"),
        (F.col("applicant").isNull() | F.col("applicant.family_name").isNull() | F.col("applicant.date_of_birth").isNull()
         | F.col("category").isNull()).alias("_missing"),
        (try_date("applicant.date_of_birth") > F.lit(as_of)).alias("_future_dob"))
    addr = current_addresses(apps).select("application_id", address_key().alias("_addr"))

    def shared(df: DataFrame, key: str, more_than: int) -> DataFrame:
        w = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct("application_id").alias("_n"))
        return df.join(w.where(F.col("_n") > more_than), key, "left_semi").select("application_id").distinct()

    rules = {
        "shared_ssn": shared(keyed, "_ssn", 1),
        "address_over_10": shared(addr, "_addr", 10),
        "attorney_over_200": shared(keyed, "_atty", 200),
        "missing_required_fields": keyed.where("_missing").select("application_id"),
        "future_date_of_birth": keyed.where("_future_dob").select("application_id"),
        "passport_reuse": shared(keyed, "_passport", 1),
        "identical_financials_over_15": shared(keyed, "_fin", 15),
    }
    out = None
    for name, ids in rules.items():
        part = ids.agg(F.count("*").alias("applications")).select(F.lit(name).alias("rule"), "applications")
        out = part if out is None else out.unionByName(part)
    return out


def detection_counts(spark: SparkSession, root: str) -> DataFrame:
    return detection_rule_counts(read_table(spark, root, "applications"))


def case_headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row with the headline figures of the case dashboard: statuses, data-quality issues and flagged applications."""
    apps = read_table(spark, root, "applications", ["application_id", "a_number", "status"])
    statuses = apps.agg(F.count("*").alias("total_applications"),
                        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in ("APPROVED", "DENIED", "PENDING", "RECEIVED")])
    rate = F.coalesce(F.try_divide(100.0 * F.col("approved"), F.col("total_applications")), F.lit(0.0))
    missing = missing_field_profile(spark, root).agg(
        F.sum(F.when(F.col("field") == "*", F.col("total"))).alias("total_records"),
        F.sum(F.when(F.col("field") != "*", F.col("missing"))).alias("total_missing"))
    holders = apps.where("a_number IS NOT NULL").groupBy("a_number").agg(F.count("*").alias("n")).agg(F.count_if(F.col("n") > 1).alias("_shared"))
    dates = date_error_report(spark, root).agg(F.count("*").alias("_dates"))
    alerts = composite_alerts(spark, root).agg(
        F.count("*").alias("flagged_applications"), F.count_if(F.col("risk_level") == "CRITICAL").alias("critical_applications"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_applications"), F.sum("total_flags").alias("total_flags"))
    row = statuses.withColumn("approval_rate", rate)
    for part in (missing, holders, dates, alerts):  # one row each
        row = row.crossJoin(part)
    row = row.fillna(0).withColumn("quality_issues", F.col("total_missing") + F.col("_shared") + F.col("_dates"))
    names = ["total_applications", "approved", "denied", "pending", "received", "approval_rate", "total_records", "total_missing",
             "quality_issues", "flagged_applications", "critical_applications", "high_applications", "total_flags"]
    return row.select(*[F.col(n) if n == "approval_rate" else F.col(n).cast("bigint").alias(n) for n in names])


def eligibility_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Applications per eligibility risk tier, as the case dashboard charts them."""
    return eligibility_risk(spark, root).groupBy("risk_tier").agg(F.count("*").alias("cnt"))


# -------------------------------------------------------- training labels

def labels_from_alerts(apps: DataFrame, alerts: DataFrame) -> DataFrame:
    """A second training target: labels and risk classes from the screening alerts; 0 where there is none."""
    risk_class = F.when(F.col("risk_level") == "CRITICAL", 3).when(F.col("risk_level") == "HIGH", 2).when(F.col("risk_level") == "MEDIUM", 1).otherwise(0)
    return apps.select("application_id").distinct().join(alerts, "application_id", "left").select(
        "application_id", F.coalesce("risk_score", F.lit(0)).alias("risk_score"), F.coalesce("total_flags", F.lit(0).cast("bigint")).alias("total_flags"),
        (risk_class >= 2).cast("int").alias("is_fraud"), risk_class.alias("risk_class"))


def alert_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Alert labels of every application."""
    return labels_from_alerts(read_table(spark, root, "applications", ["application_id"]), composite_alerts(spark, root))


# --------------------------------------------------------------- identities

def suspected_identities(apps: DataFrame) -> DataFrame:
    """Applications connected through shared identifiers, with the size and investigated frauds of their cluster.

    Every shared value links its applications to the smallest of them, so a
    value that many hold costs one link each and groups may have any size.
    """
    person = [F.upper("applicant.family_name"), F.upper("applicant.given_name"), F.col("applicant.date_of_birth")]
    values = [F.when(F.trim(c) != "", c) for c in (F.col("applicant.ssn"), F.col("a_number"))]
    values.append(F.when(person[0].isNotNull() & person[1].isNotNull() & person[2].isNotNull(), F.to_json(F.array(*person))))
    keys = apps.select("application_id", F.posexplode(F.array(*values)).alias("kind", "value")).where("value IS NOT NULL")
    first = keys.groupBy("kind", "value").agg(F.min("application_id").alias("src"), F.max("application_id").alias("last")).where("src < last")
    links = keys.join(first, ["kind", "value"]).where("application_id <> src").select("src", F.col("application_id").alias("dst"))
    members = apps.groupBy("application_id").agg(F.coalesce(F.max((F.col("is_fraud") == 1).cast("int")), F.lit(0)).alias("fraud"))
    clusters = connected_components(members.select(F.col("application_id").alias("id")), both_directions(links).checkpoint())
    placed = members.join(clusters.select(F.col("id").alias("application_id"), F.col("component").alias("cluster_id")), "application_id")
    sizes = placed.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"), F.sum("fraud").alias("fraud_count"))
    return placed.join(sizes, "cluster_id").select("application_id", "cluster_id", "cluster_size", "fraud_count")


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Suspected identity of every application."""
    return suspected_identities(read_table(spark, root, "applications", ["application_id", "a_number", "applicant", "is_fraud"]))
