"""Per-application fraud features of residency applications.

Each ``*_features`` function builds one feature group with one row per
application, from the nested application records.  Group counts ("how many
other applications share this SSN / attorney / address") are grouped counts
joined back on the key; rolling counts are range windows over day numbers;
per-application list logic (employment overlaps, child spacing) runs as
higher-order array functions inside the row, so no group of applications is
ever paired with itself.  ``feature_matrix`` joins all groups on
``application_id``, coerces everything to numbers with nulls as zero and
attaches the investigation label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions import norm_text, try_date
from tideline.operators import percent_rank_avg
from tideline.operators.metrics import exact_percentiles
from tideline.operators.windows import symmetric_range_counts
from tideline.sources import read_table

FUTURE_FILING_CUTOFF = dt.date(2026, 3, 1)
VERY_OLD_FILING = dt.date(2000, 1, 1)
OPEN_END_DATE = dt.date(2025, 1, 1)
EPOCH = dt.date(1970, 1, 1)

# Family names that mark a placeholder identity.
PLACEHOLDER_NAMES = ["DOE", "TEST", "UNKNOWN", "NONE", "NAN", ""]
ALL_QUESTIONS = list(range(10, 87))
CRITICAL_QUESTIONS = [26, 27, 36, 37, 41, 42, 53]
HIGH_QUESTIONS = [22, 24, 30, 70, 74]
CRIMINAL_QUESTIONS = list(range(22, 42))
SECURITY_QUESTIONS = list(range(42, 56))
IMMIGRATION_QUESTIONS = list(range(10, 22)) + list(range(67, 87))
# (prerequisite, consequence) answer pairs; yes to the second without the first contradicts.
CONTRADICTION_PAIRS = [(22, 24), (22, 26), (36, 37), (42, 43), (67, 74), (68, 70)]
# Education level → ordinal code.
EDUCATION_CODES = {"NONE": 0, "HIGH SCHOOL": 1, "BACHELOR": 2, "MASTER": 3, "DOCTORATE": 4}
# Continent of the countries that occur in applications (spouse-country check).
CONTINENTS = {
    "Vietnam": "Asia", "China": "Asia", "Japan": "Asia", "India": "Asia", "Philippines": "Asia",
    "Egypt": "Africa", "Kenya": "Africa", "Nigeria": "Africa",
    "Peru": "South America", "Brazil": "South America", "Colombia": "South America",
    "Poland": "Europe", "Germany": "Europe", "Ukraine": "Europe",
    "Mexico": "North America", "Canada": "North America", "USA": "North America", "United States": "North America",
}


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _day(c: Column) -> Column:
    return F.datediff(c, F.lit(EPOCH))


def key_group_sizes(df: DataFrame, id_col: str, keys: dict[str, Column]) -> DataFrame:
    """Per id, for every named key: number of distinct ids sharing that key (0 if null).

    All keys are exploded into (name, key) rows and counted in one grouped
    aggregate, then joined back, so k keys cost one shuffle instead of k.
    """
    rows = F.array(*[F.struct(F.lit(n).alias("n"), k.cast("string").alias("k")) for n, k in keys.items()])
    long = df.select(id_col, F.explode(rows).alias("e")).select(id_col, "e.n", "e.k").where(F.col("k").isNotNull())
    counts = long.groupBy("n", "k").agg(F.count("*").alias("c"))  # (name, key, id) rows are distinct
    joined = long.join(counts, ["n", "k"])
    wide = joined.groupBy(id_col).agg(*[F.max(F.when(F.col("n") == n, F.col("c"))).alias(n) for n in keys])
    return (df.select(id_col).join(wide, id_col, "left")
            .select(id_col, *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in keys]))


def _filing() -> Column:
    return try_date("filing_date")


# ------------------------------------------------------------------ identity

def identity_of(apps: DataFrame) -> DataFrame:
    ssn, anum = F.col("applicant.ssn"), F.col("a_number")
    fam, giv, dob = F.col("applicant.family_name"), F.col("applicant.given_name"), F.col("applicant.date_of_birth")
    passport, i94 = F.col("applicant.passport_number"), F.col("applicant.i94_number")
    sizes = key_group_sizes(apps, "application_id", {
        "ssn_cluster_size": ssn,
        "anum_cluster_size": F.when(~_blank(anum), anum),
        "name_dob_cluster_size": F.when(fam.isNotNull() & dob.isNotNull(),
                                        F.concat_ws("|", F.upper(fam), F.upper(F.coalesce(giv, F.lit(""))), dob)),
        "_passport": F.when(~_blank(passport), passport),
        "_i94": F.when(~_blank(i94), i94),
    })
    t = F.trim(ssn)
    area = F.substring(t, 1, 3)
    ssn_bad = (~_blank(ssn)) & (~t.rlike(r"^\d{3}-\d{2}-\d{4}$") | area.isin("000", "666") | (area >= "900"))
    anum_bad = (~_blank(anum)) & ~F.trim(anum).rlike(r"^A\d{9}$")
    base = apps.select(
        "application_id", _flag(ssn_bad).alias("ssn_format_invalid"), _flag(anum_bad).alias("anum_format_invalid"),
        F.coalesce(F.size("other_names"), F.lit(0)).cast("int").alias("num_other_names"),
        _flag(F.upper(F.trim(fam)).isin(*PLACEHOLDER_NAMES) | fam.isNull()).alias("name_is_placeholder"),
        _flag(_blank(ssn)).alias("missing_ssn"))
    out = base.join(sizes, "application_id")
    return out.select(
        "application_id", "ssn_cluster_size", _flag(F.col("ssn_cluster_size") > 1).alias("dup_ssn_flag"),
        "anum_cluster_size", _flag(F.col("anum_cluster_size") > 1).alias("dup_anum_flag"),
        "name_dob_cluster_size", _flag(F.col("name_dob_cluster_size") > 1).alias("dup_name_dob_flag"),
        "ssn_format_invalid", "anum_format_invalid",
        _flag(F.col("_passport") > 1).alias("passport_reuse_flag"), _flag(F.col("_i94") > 1).alias("i94_reuse_flag"),
        "num_other_names", _flag(F.col("num_other_names") > 5).alias("excessive_aliases"),
        "name_is_placeholder", "missing_ssn")


def identity_features(spark: SparkSession, root: str) -> DataFrame:
    return identity_of(read_table(spark, root, "applications"))


# --------------------------------------------------------------- demographic

def demographics_of(apps: DataFrame) -> DataFrame:
    dob, filed = try_date("applicant.date_of_birth"), _filing()
    age = F.datediff(filed, dob) / 365.25
    h = F.coalesce(F.col("applicant.height_inches"), F.lit(0))
    w = F.coalesce(F.col("applicant.weight_pounds"), F.lit(0))
    bmi = F.when(h > 0, 703.0 * w / (h * h))
    sex = norm_text("applicant.sex")
    birth_c, cit_c = F.col("applicant.country_of_birth"), F.col("applicant.country_of_citizenship")
    pass_c = norm_text("applicant.passport_country")
    cit_n = norm_text(cit_c)
    arrival, expires = try_date("applicant.arrival_date"), try_date("applicant.passport_expiration")
    return apps.select(
        "application_id",
        F.coalesce(F.round(age, 2), F.lit(0.0)).alias("age_at_filing"),
        _flag(age < 14).alias("age_impossibly_young"), _flag(age > 120).alias("age_impossibly_old"),
        _flag(dob > filed).alias("future_dob"), _flag(dob.isNull()).alias("missing_dob"),
        _flag(_blank(F.col("applicant.family_name"))).alias("missing_name"),
        F.when(sex == "MALE", 1).when(sex == "FEMALE", 0).otherwise(-1).alias("sex_encoded"),
        _flag((h > 85) | ((h > 0) & (h < 48))).alias("height_outlier"),
        _flag((w > 400) | ((w > 0) & (w < 80))).alias("weight_outlier"),
        _flag((bmi > 50) | (bmi < 15)).alias("bmi_outlier"),
        _flag(birth_c.isNotNull() & cit_c.isNotNull() & (birth_c != cit_c)).alias("country_citizenship_mismatch"),
        _flag((pass_c != "") & (cit_n != "") & (pass_c != cit_n)).alias("passport_country_mismatch"),
        _flag(arrival > filed).alias("arrival_after_filing"),
        _flag(expires < filed).alias("passport_expired_before_filing"))


def demographic_features(spark: SparkSession, root: str) -> DataFrame:
    return demographics_of(read_table(spark, root, "applications"))


# ----------------------------------------------------------------- financial

def benford_expected(d: Column) -> Column:
    return F.log10(1 + 1 / d.cast("double"))


def integer_first_digit(x: Column) -> Column:
    """First digit of a value >= 1 (its integer part); null below 1."""
    return F.when(x >= 1, F.substring(F.floor(x).cast("decimal(38,0)").cast("string"), 1, 1).cast("int"))


def financials_of(apps: DataFrame) -> DataFrame:
    inc = F.coalesce(F.col("finances.household_income"), F.lit(0.0))
    ast = F.coalesce(F.col("finances.household_assets"), F.lit(0.0))
    lia = F.coalesce(F.col("finances.household_liabilities"), F.lit(0.0))
    f = apps.select("application_id", inc.alias("income"), ast.alias("assets"), lia.alias("liabilities"),
                    F.col("finances.household_income").alias("_declared"))
    f = percent_rank_avg(f, "income", "income_percentile")
    f = percent_rank_avg(f, "assets", "assets_percentile")
    triple = F.to_json(F.array("income", "assets", "liabilities"))
    shared = key_group_sizes(f, "application_id", {"_same": triple})
    digit = integer_first_digit(F.col("_declared"))
    f = f.withColumn("_digit", F.when(F.col("_declared") > 0, digit))
    shares = (f.where(F.col("_digit").isNotNull()).groupBy("_digit").agg(F.count("*").alias("_dn"))
              .withColumn("_share", F.col("_dn") / F.sum("_dn").over(Window.partitionBy())))
    f = f.join(F.broadcast(shares.select("_digit", "_share")), "_digit", "left").join(shared, "application_id")
    i, a, li = F.col("income"), F.col("assets"), F.col("liabilities")

    def ratio(x: Column) -> Column:
        return F.when(i != 0, F.least(x / i, F.lit(1000.0))).otherwise(F.lit(0.0))

    return f.select(
        "application_id", "income", "assets", "liabilities", (a - li).alias("net_worth"),
        _flag((a - li) < -50000).alias("negative_networth"),
        _flag((i == 0) & (a > 500000)).alias("zero_income_high_assets"),
        ratio(li).alias("debt_to_income"), ratio(a).alias("assets_to_income"),
        "income_percentile", "assets_percentile",
        _flag(F.col("_declared").isNull() | (F.col("_declared") == 0)).alias("missing_income"),
        _flag((i > 0) & (i % 100000 == 0)).alias("round_number_income"),
        _flag((a > 0) & (a % 100000 == 0)).alias("round_number_assets"),
        _flag(F.col("_same") > 2).alias("identical_financials_flag"),
        F.coalesce(F.abs(F.col("_share") - benford_expected(F.col("_digit"))), F.lit(0.0))
        .alias("benford_income_deviation"))


def financial_features(spark: SparkSession, root: str) -> DataFrame:
    return financials_of(read_table(spark, root, "applications"))


# --------------------------------------------------------------- eligibility

def _q(q: int) -> Column:
    return F.col(f"eligibility.q{q}")


def _ranges(qs) -> list[tuple[int, int]]:
    """Consecutive runs of question numbers as (first, last) pairs."""
    runs, qs = [], sorted(qs)
    for q in qs:
        if runs and q == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], q)
        else:
            runs.append((q, q))
    return runs


def _yes_count(qs, answers: str = "_yes") -> Column:
    """Yes answers among ``qs`` from the 0/1 answer array (element 1 is q10)."""
    total = F.lit(0)
    for lo, hi in _ranges(qs):
        part = F.slice(answers, lo - ALL_QUESTIONS[0] + 1, hi - lo + 1)
        total = total + F.aggregate(part, F.lit(0), lambda acc, x: acc + x)
    return total


def eligibility_of(apps: DataFrame) -> DataFrame:
    # one projection builds the 0/1 answer arrays; every count below reads them
    base = apps.select(
        "application_id", "status", F.col("eligibility").isNull().alias("_none"),
        F.array(*[F.coalesce(_q(q), F.lit(False)).cast("int") for q in ALL_QUESTIONS]).alias("_yes"),
        F.array(*[_q(q).isNotNull().cast("int") for q in ALL_QUESTIONS]).alias("_known"))
    answered = F.aggregate("_known", F.lit(0), lambda acc, x: acc + x)
    yes = _yes_count(ALL_QUESTIONS)
    p = yes / F.greatest(answered, F.lit(1))

    def plogp(x: Column) -> Column:
        return F.when(x > 0, -x * F.log2(x)).otherwise(F.lit(0.0))

    def at(q: int) -> Column:
        return F.element_at("_yes", q - ALL_QUESTIONS[0] + 1)

    entropy = F.when(answered > 0, F.round(plogp(p) + plogp(1 - p), 4)).otherwise(F.lit(0.0))
    contradictions = F.lit(0)
    for a, b in CONTRADICTION_PAIRS:
        contradictions = contradictions + ((at(a) == 0) & (at(b) == 1)).cast("int")
    cols = {
        "total_yes_count": yes, "critical_yes_count": _yes_count(CRITICAL_QUESTIONS),
        "high_yes_count": _yes_count(HIGH_QUESTIONS), "criminal_yes_count": _yes_count(CRIMINAL_QUESTIONS),
        "security_yes_count": _yes_count(SECURITY_QUESTIONS), "immigration_yes_count": _yes_count(IMMIGRATION_QUESTIONS),
    }
    e = base.select("application_id", "status", "_none",
                    *[v.cast("int").alias(k) for k, v in cols.items()],
                    (answered == 0).alias("_all_null"), entropy.alias("_entropy"), contradictions.alias("_contra"),
                    ((at(68) + at(69) + at(70)) > 0).alias("_self_fraud"), (at(74) == 1).alias("_deported"))
    none = F.col("_none")

    def z(c: Column) -> Column:
        return F.when(none, F.lit(0)).otherwise(c)

    return e.select(
        "application_id", *[z(F.col(k)).cast("int").alias(k) for k in cols],
        z(_flag(F.col("critical_yes_count") > 0)).alias("has_critical_elig"),
        z(_flag(F.col("high_yes_count") > 0)).alias("has_high_elig"),
        z(_flag(F.col("_self_fraud"))).alias("self_reported_fraud"),
        z(_flag(F.col("_deported"))).alias("deported_filing"),
        z(_flag(F.col("total_yes_count") > 20)).alias("all_yes_data_error"),
        F.when(none, F.lit(1)).otherwise(_flag(F.col("_all_null"))).alias("all_null_not_completed"),
        z(_flag((F.col("security_yes_count") > 0) & (F.col("criminal_yes_count") > 0))).alias("combined_security_criminal"),
        F.when(none, F.lit(0.0)).otherwise(F.col("_entropy")).alias("elig_answer_entropy"),
        z(F.col("_contra")).cast("int").alias("elig_block_contradiction"),
        z(_flag((norm_text("status") == "APPROVED") & (F.col("critical_yes_count") > 0))).alias("approved_with_bars"))


def eligibility_features(spark: SparkSession, root: str) -> DataFrame:
    return eligibility_of(read_table(spark, root, "applications"))


# ------------------------------------------------------------ filing pattern

def _first_current_address(apps: DataFrame) -> Column:
    cur = F.filter("addresses", lambda a: norm_text(a["address_type"]) == "CURRENT_PHYSICAL")
    ordered = F.array_sort(cur, lambda x, y: F.when(x["sort_order"] < y["sort_order"], -1)
                           .when(x["sort_order"] > y["sort_order"], 1).otherwise(0))
    return F.try_element_at(ordered, F.lit(1))


def filing_patterns_of(apps: DataFrame) -> DataFrame:
    filed = _filing()
    anum = F.col("a_number")
    bar = F.col("atty_bar_number")
    addr = _first_current_address(apps)
    addr_key = F.concat_ws("|", norm_text(addr["street"]), norm_text(addr["city"]))
    a = apps.select("application_id", filed.alias("d"), anum, bar, addr_key.alias("_addr"),
                    addr["street"].isNotNull().alias("_has_street"),
                    norm_text("applicant.country_of_citizenship").alias("_cit"))
    sizes = key_group_sizes(a, "application_id", {
        "_vol": F.col("d"),
        "_country_day": F.when(F.col("_cit").isNotNull() & F.col("d").isNotNull(),
                               F.concat_ws("|", "_cit", F.col("d").cast("string"))),
        "_coord": F.when(~_blank(bar) & F.col("d").isNotNull() & F.col("_has_street"),
                         F.concat_ws("|", bar, F.col("d").cast("string"), "_addr")),
    })
    a = a.join(sizes, "application_id")
    stats = a.agg(F.avg("_vol").alias("_m"), F.stddev_samp("_vol").alias("_s"))
    z = F.when(F.col("_s") > 0, F.round((F.col("_vol") - F.col("_m")) / F.col("_s"), 4)).otherwise(F.lit(0.0))
    keyed = a.where(~_blank(anum) & F.col("d").isNotNull()).withColumn("_dn", _day(F.col("d")))
    w = Window.partitionBy("a_number").orderBy("_dn")
    rapid = keyed.select("application_id", (
        (F.count("*").over(w.rangeBetween(-30, -1)) + F.count("*").over(w.rangeBetween(1, 30))) > 0).alias("_rapid"))
    dow = F.when(F.col("d").isNull(), -1).otherwise(F.weekday("d"))
    return (a.crossJoin(F.broadcast(stats)).join(rapid, "application_id", "left").select(
        "application_id", F.col("_vol").alias("daily_filing_volume"), z.alias("filing_volume_zscore"),
        _flag(z > 3).alias("same_day_burst_flag"), dow.cast("int").alias("filing_dow"),
        _flag(dow.isin(5, 6)).alias("weekend_filing"),
        _flag(F.col("d") > F.lit(FUTURE_FILING_CUTOFF)).alias("filing_date_is_future"),
        _flag(F.col("_rapid")).alias("rapid_filing_pair"),
        _flag(F.col("_country_day") > 10).alias("same_country_burst"),
        _flag(F.col("_coord") > 1).alias("coordinated_filing"),
        _flag(F.col("d") < F.lit(VERY_OLD_FILING)).alias("filing_date_very_old")))


def filing_pattern_features(spark: SparkSession, root: str) -> DataFrame:
    return filing_patterns_of(read_table(spark, root, "applications"))


# ----------------------------------------------------------- filing velocity

def _symmetric_counts(df: DataFrame, key: str, days: list[int], prefix: str) -> DataFrame:
    """Per row, rows with the same key filed within ±N days (itself included).

    Partitioned by (key, 90-day bucket) with neighbouring buckets as context,
    so an attorney filing a large share of all applications is not one task.
    """
    return symmetric_range_counts(df, key, "_dn", "application_id", days, prefix)


def _first_preparer() -> Column:
    preps = F.filter("contacts", lambda c: norm_text(c["contact_type"]) == "PREPARER")
    p = F.try_element_at(preps, F.lit(1))
    return F.when(p.isNotNull(), F.concat_ws("|", F.upper(p["family_name"]), F.upper(p["given_name"])))


def filing_velocity_of(apps: DataFrame) -> DataFrame:
    filed = _filing()
    addr = _first_current_address(apps)
    a = apps.select(
        "application_id", filed.alias("d"), _day(filed).alias("_dn"),
        F.when(~_blank(F.col("atty_bar_number")), F.col("atty_bar_number")).alias("_atty"),
        _first_preparer().alias("_prep"),
        F.when(addr.isNotNull() & addr["street"].isNotNull(),
               F.concat_ws("|", F.upper(addr["street"]), F.upper(addr["city"]), F.upper(addr["state"]))).alias("_addr"),
        F.hour("created_at").alias("_hour"))
    atty = _symmetric_counts(a, "_atty", [7, 30, 90], "atty")
    prep = _symmetric_counts(a, "_prep", [7, 30], "prep")
    addr_c = _symmetric_counts(a, "_addr", [30], "addr")
    dated = a.where(F.col("d").isNotNull())
    first = dated.agg(F.min("_dn").alias("_d0"))
    weeks = (dated.crossJoin(F.broadcast(first)).withColumn("_wk", F.floor((F.col("_dn") - F.col("_d0")) / 7))
             .groupBy("_wk").agg(F.count("*").alias("_wc")))
    ww = Window.orderBy("_wk").rowsBetween(-3, 0)
    sd = F.stddev_samp("_wc").over(ww)
    sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    n_weeks = F.count("*").over(Window.partitionBy())
    weekly = weeks.select("_wk", F.when(n_weeks >= 4, F.round((F.col("_wc") - F.avg("_wc").over(ww)) / sd, 4))
                          .otherwise(F.lit(0.0)).alias("_wz"))
    per_app = (dated.crossJoin(F.broadcast(first)).select(
        "application_id", F.floor((F.col("_dn") - F.col("_d0")) / 7).alias("_wk")).join(weekly, "_wk"))
    out = (a.join(atty, "application_id", "left").join(prep, "application_id", "left")
           .join(addr_c, "application_id", "left").join(per_app.select("application_id", "_wz"), "application_id", "left"))

    def c(n: str) -> Column:
        return F.coalesce(F.col(n), F.lit(0)).cast("int")

    accel = F.when(F.col("atty_90") > 0, F.round(3.0 * F.col("atty_30") / F.col("atty_90"), 4)).otherwise(F.lit(0.0))
    return out.select(
        "application_id", c("atty_7").alias("atty_7d_rolling_count"), c("atty_30").alias("atty_30d_rolling_count"),
        c("atty_90").alias("atty_90d_rolling_count"), c("prep_7").alias("preparer_7d_rolling_count"),
        c("prep_30").alias("preparer_30d_rolling_count"), c("addr_30").alias("address_30d_filing_count"),
        accel.alias("atty_filing_acceleration"),
        _flag(((F.col("_hour") < 7) | (F.col("_hour") >= 20)) & (F.col("_hour") != 0)).alias("filing_hour_suspicious"),
        F.coalesce(F.col("_wz"), F.lit(0.0)).alias("volume_anomaly_zscore"))


def filing_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    return filing_velocity_of(read_table(spark, root, "applications"))


# ------------------------------------------------------------------ category

def categories_of(apps: DataFrame) -> DataFrame:
    g0 = norm_text("category.category_group")
    g = F.when(g0.isNull() | g0.isin("", "NONE", "NAN"), None).otherwise(g0)
    c = apps.select("application_id", "status", "category", g.alias("g"))
    sizes = key_group_sizes(c, "application_id", {"_gn": F.col("g")})
    total = c.agg(F.count("g").alias("_t"), F.count("category").alias("_has"))
    c = c.join(sizes, "application_id").crossJoin(F.broadcast(total))
    any_cat = F.col("_has") > 0

    def z(x: Column) -> Column:
        return F.when(any_cat, x).otherwise(F.lit(0))

    flag245 = norm_text("category.applying_245i").isin("TRUE", "YES", "1", "1.0")
    return c.select(
        "application_id", z(_flag(F.col("g") == "WRONG_GROUP")).alias("wrong_category_group"),
        z(_flag(F.col("g").isNull())).alias("missing_category"),
        F.when(any_cat & F.col("g").isNotNull(), F.round(F.col("_gn") / F.col("_t"), 6)).otherwise(F.lit(0.0))
        .alias("category_encoded"),
        z(_flag(F.col("g").isNotNull() & (F.col("_gn") < 100))).alias("rare_category"),
        z(_flag((norm_text("status") == "APPROVED") & (F.col("g") == "WRONG_GROUP"))).alias("status_category_mismatch"),
        z(_flag(flag245)).alias("ina_245i_flag"))


def category_features(spark: SparkSession, root: str) -> DataFrame:
    return categories_of(read_table(spark, root, "applications"))


# -------------------------------------------------------------- cross record

def cross_records_of(apps: DataFrame) -> DataFrame:
    app_c = F.try_element_at(F.filter("contacts", lambda c: norm_text(c["contact_type"]) == "APPLICANT"), F.lit(1))
    fam_a, fam_c = norm_text("applicant.family_name"), norm_text(app_c["family_name"])
    parts = {
        "orphan_application": F.col("applicant").isNull(),
        "missing_eligibility": F.col("eligibility").isNull(),
        "missing_public_charge": F.col("finances").isNull(),
        "missing_filing_category": F.col("category").isNull(),
        "missing_biographic": F.col("applicant").isNull() | (F.col("applicant.height_inches").isNull()
                                                              & F.col("applicant.weight_pounds").isNull()),
    }
    total = F.lit(0)
    for v in parts.values():
        total = total + _flag(v)
    return apps.select(
        "application_id", *[_flag(v).alias(k) for k, v in parts.items()], total.cast("int").alias("total_missing_tables"),
        F.round((5 - total) / 5.0, 4).alias("data_completeness_score"),
        _flag((fam_a != "") & (fam_c != "") & (fam_a != fam_c)).alias("name_mismatch_across_tables"))


def cross_record_features(spark: SparkSession, root: str) -> DataFrame:
    return cross_records_of(read_table(spark, root, "applications"))


# -------------------------------------------------------------------- family

def families_of(apps: DataFrame) -> DataFrame:
    """Children, marriages, parents and sponsorship signals."""
    dob = try_date("applicant.date_of_birth")
    kids = F.coalesce(F.col("children"), F.array())
    kid_days = F.filter(F.transform(kids, lambda k: _day(try_date(k["date_of_birth"]))), lambda d: d.isNotNull())
    kid_sorted = F.array_sort(kid_days)
    spacing_bad = F.exists(F.sequence(F.lit(1), F.greatest(F.size(kid_sorted) - 1, F.lit(1))),
                           lambda i: (F.size(kid_sorted) > 1)
                           & (F.try_element_at(kid_sorted, i + 1) - F.try_element_at(kid_sorted, i)).between(1, 270))
    parents = F.coalesce(F.col("parents"), F.array())
    parent_ages = F.filter(F.transform(parents, lambda p: F.datediff(dob, try_date(p["date_of_birth"])) / 365.25),
                           lambda x: x.isNotNull())
    marr = F.coalesce(F.col("marital_history"), F.array())
    spouse = F.try_element_at(F.filter(marr, lambda m: m["spouse_family_name"].isNotNull()), F.lit(-1))
    spouse_key = F.when(spouse.isNotNull(), F.concat_ws("|", F.upper(spouse["spouse_family_name"]),
                                                         F.upper(spouse["spouse_given_name"])))
    f = apps.select(
        "application_id", "a_number", F.col("category.principal_a_number").alias("_principal"),
        F.size(kids).cast("int").alias("num_children"), F.size(marr).cast("int").alias("num_marital_records"),
        F.exists(kids, lambda k: try_date(k["date_of_birth"]) <= dob).alias("_older"),
        spacing_bad.alias("_spacing"),
        F.array_min(parent_ages).alias("_min_parent_age"),
        F.exists(parent_ages, lambda x: (x < 12) | (x > 70)).alias("_parent_bad"),
        F.size(F.filter(kids, lambda k: norm_text(k["also_applying"]).isin("YES", "Y", "TRUE", "1"))).cast("int")
        .alias("also_applying_count"),
        F.exists(F.coalesce(F.col("contacts"), F.array()), lambda c: norm_text(c["contact_type"]) == "PREPARER")
        .alias("_prep"), spouse_key.alias("_spouse"),
        F.exists(marr, lambda m: norm_text(m["marital_status"]) == "SINGLE").alias("_single"))
    shared = key_group_sizes(f, "application_id", {"_spouse_n": F.col("_spouse")})
    # reciprocal sponsorship: A names B's A-number as principal and B names A's
    edges = f.where(~_blank(F.col("_principal")) & ~_blank(F.col("a_number"))).select(
        "application_id", F.col("a_number").alias("_me"), F.col("_principal").alias("_sponsor"))
    back = edges.select(F.col("_me").alias("_sponsor"), F.col("_sponsor").alias("_me"))
    circular = edges.join(back.distinct(), ["_me", "_sponsor"], "left_semi").select("application_id").distinct() \
        .withColumn("_circ", F.lit(True))
    f = f.join(shared, "application_id").join(circular, "application_id", "left")
    return f.select(
        "application_id", "num_children", _flag(F.col("num_children") > 20).alias("excessive_children"),
        "num_marital_records",
        _flag((F.col("num_children") > 0) & (F.col("num_marital_records") == 0)).alias("children_no_marriage"),
        _flag(F.col("_single") & F.col("_spouse").isNotNull()).alias("single_with_spouse_data"),
        _flag(F.col("num_marital_records") > 3).alias("serial_marriages"),
        _flag(F.col("_older")).alias("child_older_than_parent"),
        _flag(F.col("_spacing")).alias("child_spacing_impossible"),
        F.coalesce(F.round("_min_parent_age", 2), F.lit(0.0)).alias("parent_age_at_birth_min"),
        _flag(F.col("_spouse_n") > 1).alias("shared_spouse_flag"), _flag(F.col("_circ")).alias("circular_sponsorship"),
        _flag(F.col("_parent_bad")).alias("parent_age_impossible"), "also_applying_count",
        _flag(F.col("_prep")).alias("has_preparer"))


def family_features(spark: SparkSession, root: str) -> DataFrame:
    return families_of(read_table(spark, root, "applications"))


# -------------------------------------------------------------------- employment

def _job_days(j) -> tuple[Column, Column]:
    start = _day(try_date(j["start_date"]))
    end = F.coalesce(_day(try_date(j["end_date"])), F.lit((OPEN_END_DATE - EPOCH).days))
    return start, end


def employment_of(apps: DataFrame) -> DataFrame:
    jobs = F.coalesce(F.col("employment"), F.array())
    spans = F.filter(F.transform(jobs, lambda j: F.struct(_job_days(j)[0].alias("s"), _job_days(j)[1].alias("e"),
                                                          j["employer_state"].alias("st"))),
                     lambda x: x["s"].isNotNull())
    by_end = F.array_sort(spans, lambda x, y: F.when(x["e"] < y["e"], -1).when(x["e"] > y["e"], 1).otherwise(0))
    n = F.size(by_end)
    gaps = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.try_element_at(by_end, i)["s"] - F.try_element_at(by_end, i - 1)["e"])
    max_gap_days = F.when(n > 1, F.array_max(gaps))
    overlap = F.exists(spans, lambda a: F.exists(spans, lambda b: (b["s"] < a["e"]) & (a["s"] <= b["s"])
                                                 & (a["st"] != b["st"])))
    dob_day = _day(try_date("applicant.date_of_birth"))
    before14 = F.exists(spans, lambda x: x["s"] < dob_day + F.lit(int(14 * 365.25)))
    edu = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in EDUCATION_CODES.items()
                                                     for x in (F.lit(k), F.lit(v))]),
                                      norm_text("finances.education_level")), F.lit(-1))
    cur = _first_current_address(apps)
    first_job = F.try_element_at(jobs, F.lit(1))
    income = F.col("finances.household_income")
    e = apps.select(
        "application_id", F.size(jobs).cast("int").alias("num_employment_records"),
        F.coalesce(F.round(max_gap_days / 30.44, 2), F.lit(0.0)).alias("employment_gap_max_months"),
        F.coalesce(max_gap_days, F.lit(0)).cast("int").alias("employment_gap_max_days"),
        (F.size(jobs) == 0).alias("_none"), (norm_text("category.category_group") == "EMPLOYMENT").alias("_eb"),
        overlap.alias("_overlap"), before14.alias("_b14"), edu.cast("int").alias("education_level_encoded"),
        income.alias("_income"), norm_text(first_job["employer_name"]).alias("_employer"),
        norm_text(first_job["occupation"]).alias("_occupation"),
        F.when(~_blank(F.col("atty_bar_number")), F.col("atty_bar_number")).alias("_atty"),
        (F.upper(first_job["employer_state"]) != F.upper(cur["state"])).alias("_state_mismatch"))
    # education/income mismatch: advanced degree with income under the 10th percentile of positive incomes
    # or no schooling with income over the 90th
    pct = exact_percentiles(e.where(F.col("_income") > 0), "_income", [0.10, 0.90])
    employer = e.where(F.col("_employer").isNotNull()).groupBy("_employer").agg(
        F.count("*").alias("employer_app_count"), F.count_distinct("_atty").alias("_emp_attys"))
    occ = e.where(F.col("_occupation").isNotNull() & F.col("_income").isNotNull()).groupBy("_occupation").agg(
        F.avg("_income").alias("_om"), F.stddev_samp("_income").alias("_os"), F.count("*").alias("_on"))
    e = (e.crossJoin(F.broadcast(pct)).join(employer, "_employer", "left").join(occ, "_occupation", "left"))
    z = F.when((F.col("_on") >= 10) & (F.col("_os") > 0), F.round((F.col("_income") - F.col("_om")) / F.col("_os"), 4))
    emp_n = F.coalesce(F.col("employer_app_count"), F.lit(0))
    return e.select(
        "application_id", "num_employment_records", "employment_gap_max_months",
        _flag(F.col("employment_gap_max_months") > 12).alias("employment_gap_flag"),
        _flag(F.col("_none") & F.col("_eb")).alias("zero_employment_with_eb"),
        _flag(F.col("_overlap")).alias("overlapping_employment"), _flag(F.col("_b14")).alias("employment_before_14"),
        "education_level_encoded",
        _flag(((F.col("education_level_encoded") >= 3) & (F.col("_income") > 0) & (F.col("_income") < F.col("p10")))
              | ((F.col("education_level_encoded") == 0) & (F.col("_income") > F.col("p90"))))
        .alias("education_income_mismatch"),
        emp_n.cast("int").alias("employer_app_count"), _flag(emp_n > 20).alias("employer_high_volume"),
        _flag(emp_n > 100).alias("employer_extreme_volume"),
        F.when(emp_n > 0, F.round(F.col("_emp_attys") / emp_n, 4)).otherwise(F.lit(0.0)).alias("employer_atty_concentration"),
        F.coalesce(z, F.lit(0.0)).alias("salary_occupation_zscore"), "employment_gap_max_days",
        _flag(F.col("_state_mismatch")).alias("employment_state_address_mismatch"))


def employment_features(spark: SparkSession, root: str) -> DataFrame:
    return employment_of(read_table(spark, root, "applications"))


# -------------------------------------------------------------------- attorney

def attorneys_of(apps: DataFrame, employment: DataFrame | None = None, eligibility: DataFrame | None = None
                 ) -> DataFrame:
    """Attorney and preparer volume, outcome and client-similarity signals."""
    employment = employment if employment is not None else employment_of(apps)
    eligibility = eligibility if eligibility is not None else eligibility_of(apps)
    preps = F.filter(F.coalesce(F.col("contacts"), F.array()), lambda c: norm_text(c["contact_type"]) == "PREPARER")
    prep = F.try_element_at(preps, F.lit(1))
    a = apps.select(
        "application_id", F.when(~_blank(F.col("atty_bar_number")), F.col("atty_bar_number")).alias("_atty"),
        _filing().alias("_d"), (norm_text("status") == "DENIED").alias("_denied"),
        F.to_json(F.array(F.col("finances.household_income"), F.col("finances.household_assets"),
                          F.col("finances.household_liabilities"))).alias("_fin"),
        F.when(prep.isNotNull(), F.concat_ws("|", F.upper(prep["family_name"]), F.upper(prep["given_name"])))
        .alias("_prep"), F.col("applicant.country_of_citizenship").alias("_cit"),
        (F.size(preps) == 0).alias("_no_prep"),
        F.exists(F.coalesce(F.col("contacts"), F.array()), lambda c: norm_text(c["contact_type"]) == "INTERPRETER")
        .alias("_interp"))
    a = (a.join(employment.select("application_id", "num_employment_records"), "application_id")
         .join(eligibility.select("application_id", "total_yes_count"), "application_id"))
    atty = a.where(F.col("_atty").isNotNull()).groupBy("_atty").agg(
        F.count("*").alias("_an"), F.avg(F.col("_denied").cast("int")).alias("_deny"),
        F.stddev_pop("total_yes_count").alias("_elig_sd"))
    fin_mode = (a.where(F.col("_atty").isNotNull()).groupBy("_atty", "_fin").agg(F.count("*").alias("_c"))
                .groupBy("_atty").agg(F.max("_c").alias("_fin_mode")))
    emp_mode = (a.where(F.col("_atty").isNotNull()).groupBy("_atty", "num_employment_records")
                .agg(F.count("*").alias("_c")).groupBy("_atty").agg(F.max("_c").alias("_emp_mode")))
    same_day = key_group_sizes(a, "application_id", {"_atty_day": F.when(
        F.col("_atty").isNotNull() & F.col("_d").isNotNull(), F.concat_ws("|", "_atty", F.col("_d").cast("string")))})
    prep_g = a.where(F.col("_prep").isNotNull()).groupBy("_prep").agg(
        F.count("*").alias("_pn"), F.count_distinct("_cit").alias("_pcit"))
    a = (a.join(atty, "_atty", "left").join(fin_mode, "_atty", "left").join(emp_mode, "_atty", "left")
         .join(same_day, "application_id").join(prep_g, "_prep", "left"))
    n = F.coalesce(F.col("_an"), F.lit(0))
    sd = F.col("_elig_sd")
    elig_sim = F.when(n < 2, 0.0).when(sd < 1, 1.0).when(sd < 3, 1 - sd / 10.0).otherwise(0.0)
    pn = F.coalesce(F.col("_pn"), F.lit(0))
    return a.select(
        "application_id", n.cast("int").alias("attorney_app_count"),
        F.coalesce(F.round("_deny", 4), F.lit(0.0)).alias("attorney_denial_rate"),
        _flag(F.col("_atty_day") > 3).alias("attorney_same_day_burst"),
        _flag(n > 50).alias("attorney_high_volume"), _flag(n > 500).alias("attorney_extreme_volume"),
        F.coalesce(elig_sim, F.lit(0.0)).alias("attorney_elig_similarity"),
        F.when(n >= 10, F.round(F.col("_fin_mode") / n, 4)).otherwise(F.lit(0.0)).alias("attorney_financial_similarity"),
        F.when(n >= 10, F.round(F.col("_emp_mode") / n, 4)).otherwise(F.lit(0.0))
        .alias("attorney_employment_cookie_cutter"),
        pn.cast("int").alias("preparer_app_count"), _flag(F.col("_no_prep")).alias("missing_preparer_info"),
        _flag((pn >= 10) & (F.col("_pcit") / pn < 0.3)).alias("preparer_client_diversity_low"),
        _flag(F.col("_interp")).alias("has_interpreter"))


def attorney_features(spark: SparkSession, root: str) -> DataFrame:
    return attorneys_of(read_table(spark, root, "applications"))


# --------------------------------------------------------------------- address

def _address_key(a) -> Column:
    return F.when(a["street"].isNotNull(), F.concat_ws("|", norm_text(a["street"]), norm_text(a["city"]),
                                                        norm_text(a["state"]), F.trim(a["zip_code"])))


def addresses_of(apps: DataFrame) -> DataFrame:
    addrs = F.coalesce(F.col("addresses"), F.array())
    cur_all = F.filter(addrs, lambda a: norm_text(a["address_type"]) == "CURRENT_PHYSICAL")
    cur = _first_current_address(apps)
    key = _address_key(cur)
    first_job = F.try_element_at(F.coalesce(F.col("employment"), F.array()), F.lit(1))
    a = apps.select(
        "application_id", key.alias("_key"), F.upper(F.col("applicant.family_name")).alias("_fam"),
        (F.size(cur_all) == 0).alias("_missing"),
        (cur.isNotNull() & ~F.coalesce(F.trim(cur["zip_code"]).rlike(r"^\d{5}(-\d{4})?$"), F.lit(False)))
        .alias("_bad_zip"),
        (cur.isNotNull() & first_job.isNotNull() & (F.upper(cur["state"]) != F.upper(first_job["employer_state"])))
        .alias("_emp_mismatch"),
        (F.size(cur_all) > 1).alias("_multi"),
        (cur.isNotNull() & ~norm_text(cur["country"]).isin("USA", "US", "UNITED STATES")).alias("_foreign"),
        F.size(F.filter(addrs, lambda a: norm_text(a["address_type"]) == "PRIOR")).cast("int").alias("num_prior_addresses"),
        F.size(F.array_distinct(F.filter(F.transform(addrs, lambda a: F.upper(a["state"])), lambda s: s.isNotNull())))
        .cast("int").alias("address_state_count"))
    sizes = a.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count("*").alias("_kn"), F.count_distinct("_fam").alias("_kfam"))
    a = a.join(sizes, "_key", "left")
    n = F.coalesce(F.col("_kn"), F.lit(0))
    return a.select(
        "application_id", n.cast("int").alias("address_cluster_size"), _flag(n > 10).alias("extreme_address_cluster"),
        _flag(F.col("_missing")).alias("missing_address"), _flag(F.col("_bad_zip")).alias("bad_zip_format"),
        _flag(F.col("_emp_mismatch")).alias("address_employment_mismatch"),
        _flag(F.col("_multi")).alias("multiple_current_addresses"),
        _flag((n >= 5) & (F.col("_kfam") >= 3)).alias("address_unrelated_cluster"),
        _flag(F.col("_foreign")).alias("foreign_address_domestic_filing"), "num_prior_addresses",
        "address_state_count")


def address_features(spark: SparkSession, root: str) -> DataFrame:
    return addresses_of(read_table(spark, root, "applications"))


# --------------------------------------------------------------------- marriage

def marriages_of(apps: DataFrame) -> DataFrame:
    filed = _filing()
    marr = F.coalesce(F.col("marital_history"), F.array())
    dated = F.filter(F.transform(marr, lambda m: F.struct(
        _day(try_date(m["marriage_date"])).alias("s"), _day(try_date(m["marriage_end_date"])).alias("e"),
        m["spouse_country_of_birth"].alias("c"), m["sort_order"].alias("o"))), lambda x: x["s"].isNotNull())
    by_start = F.array_sort(dated, lambda x, y: F.when(x["s"] < y["s"], -1).when(x["s"] > y["s"], 1).otherwise(0))
    latest = F.try_element_at(by_start, F.lit(-1))
    n = F.size(by_start)
    remarriage_gaps = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                  lambda i: F.try_element_at(by_start, i)["s"] - F.try_element_at(by_start, i - 1)["e"])
    rapid = (n > 1) & F.exists(remarriage_gaps, lambda g: g.between(0, 90))
    gap = _day(filed) - latest["s"]
    cont = F.create_map(*[x for k, v in CONTINENTS.items() for x in (F.lit(k), F.lit(v))])
    spouse_cont = F.try_element_at(cont, latest["c"])
    own_cont = F.try_element_at(cont, F.col("applicant.country_of_citizenship"))
    m = apps.select(
        "application_id", F.coalesce(gap, F.lit(-9999)).cast("int").alias("marriage_to_filing_days"),
        gap.between(0, 90).alias("_susp"), (gap < 0).alias("_after"), rapid.alias("_rapid"),
        (spouse_cont != own_cont).alias("_cont"),
        (norm_text("category.category_group") == "FAMILY").alias("_family"),
        F.when(~_blank(F.col("category.principal_a_number")), F.col("category.principal_a_number")).alias("_principal"))
    sizes = key_group_sizes(m, "application_id", {"_sponsored": F.when(F.col("_family"), F.col("_principal"))})
    m = m.join(sizes, "application_id")
    return m.select(
        "application_id", "marriage_to_filing_days", _flag(F.col("_susp")).alias("marriage_to_filing_suspicious"),
        _flag(F.col("_after")).alias("marriage_after_filing"),
        F.col("_sponsored").cast("int").alias("serial_petitioner_count"),
        _flag(F.col("_sponsored") > 2).alias("multiple_marriage_based"),
        _flag(F.col("_rapid")).alias("rapid_remarriage"), _flag(F.col("_cont")).alias("spouse_country_mismatch"))


def marriage_features(spark: SparkSession, root: str) -> DataFrame:
    return marriages_of(read_table(spark, root, "applications"))


# --------------------------------------------------------------------- temporal

def temporal_of(apps: DataFrame) -> DataFrame:
    filed = _filing()
    digits = F.regexp_replace(F.col("a_number"), r"[^0-9]", "")
    d = F.when(digits.rlike("^0*[1-9]"), F.regexp_extract(digits, "[1-9]", 0).cast("int"))
    t = apps.select("application_id", d.alias("_digit"), filed.alias("_d"), F.col("a_number"),
                    F.datediff(filed, try_date("applicant.arrival_date")).alias("_arrival"),
                    F.datediff(try_date("interview.interview_date"), filed).alias("_interview"),
                    F.col("interview").isNotNull().alias("_has_int"),
                    (F.col("interview").isNull() & (norm_text("status") == "APPROVED")).alias("_waiver"))
    shares = (t.where(F.col("_digit").isNotNull()).groupBy("_digit").agg(F.count("*").alias("_n"))
              .withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy())))
    keyed = t.where(~_blank(F.col("a_number")) & F.col("_d").isNotNull()).withColumn("_dn", _day(F.col("_d")))
    w = Window.partitionBy("a_number").orderBy("_dn").rangeBetween(Window.unboundedPreceding, -1)
    prior = keyed.select("application_id", F.count("*").over(w).alias("_prior"))
    t = t.join(F.broadcast(shares.select("_digit", "_share")), "_digit", "left").join(prior, "application_id", "left")
    return t.select(
        "application_id",
        F.coalesce(F.abs(F.col("_share") - benford_expected(F.col("_digit"))), F.lit(0.0)).alias("benford_anum_deviation"),
        F.coalesce(F.col("_arrival"), F.lit(0)).cast("int").alias("days_since_arrival"),
        F.coalesce(F.col("_interview"), F.lit(0)).cast("int").alias("filing_to_interview_days"),
        _flag(F.col("_has_int")).alias("has_interview"), _flag(F.col("_waiver")).alias("interview_waiver"),
        F.coalesce(F.col("_prior"), F.lit(0)).cast("int").alias("prior_applications_count"))


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    return temporal_of(read_table(spark, root, "applications"))


# ------------------------------------------------------------------- geography

def geography_of(apps: DataFrame) -> DataFrame:
    cur = _first_current_address(apps)
    zip5 = F.substring(F.trim(cur["zip_code"]), 1, 5)
    key = _address_key(cur)
    states = F.array_distinct(F.filter(F.transform(F.coalesce(F.col("employment"), F.array()),
                                                   lambda j: F.upper(j["employer_state"])), lambda s: s.isNotNull()))
    g = apps.select("application_id", "is_fraud", F.when(cur.isNotNull() & (zip5 != ""), zip5).alias("_zip"),
                    key.alias("_key"), F.upper(F.col("applicant.family_name")).alias("_fam"),
                    F.coalesce(cur["street"].rlike(r"(?i)\bP\.?\s*O\.?\s*BOX\b"), F.lit(False)).alias("_po"),
                    (cur.isNotNull() & ~norm_text(cur["country"]).isin("USA", "US", "UNITED STATES")).alias("_foreign"),
                    (F.size(states) > 1).alias("_multi"))
    zips = g.where(F.col("_zip").isNotNull()).groupBy("_zip").agg(
        F.count("*").alias("_zn"), F.sum(F.coalesce(F.col("is_fraud"), F.lit(0))).alias("_zf"))
    fams = g.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count_distinct("_fam").alias("_kfam"))
    g = g.join(zips, "_zip", "left").join(fams, "_key", "left")
    return g.select(
        "application_id",
        F.when(F.col("_zip").isNotNull(), F.round((F.col("_zf") + 1) / (F.col("_zn") + 10.0), 6))
        .otherwise(F.lit(0.0)).alias("zip_fraud_rate"),
        _flag(F.col("_po")).alias("po_box_address"), F.coalesce(F.col("_zn"), F.lit(0)).cast("int").alias("zip_density_apps"),
        _flag(F.col("_foreign")).alias("foreign_address_domestic"),
        _flag(F.col("_kfam") > 5).alias("address_unrelated_families"), _flag(F.col("_multi")).alias("multi_state_employment"))


def geographic_features(spark: SparkSession, root: str) -> DataFrame:
    return geography_of(read_table(spark, root, "applications"))


# -------------------------------------------------------------------- matrix

FEATURE_GROUPS = ["identity", "demographic", "financial", "eligibility", "filing_pattern", "filing_velocity",
                  "category", "cross_record", "family", "employment", "attorney", "address", "marriage", "temporal",
                  "geographic", "text"]


def feature_groups(apps: DataFrame) -> dict[str, DataFrame]:
    """Every feature group, built in dependency order (employment and eligibility before attorney)."""
    from tideline.plans.text import text_similarity_of

    employment = employment_of(apps)
    eligibility = eligibility_of(apps)
    return {
        "identity": identity_of(apps), "demographic": demographics_of(apps), "financial": financials_of(apps),
        "eligibility": eligibility, "filing_pattern": filing_patterns_of(apps),
        "filing_velocity": filing_velocity_of(apps), "category": categories_of(apps),
        "cross_record": cross_records_of(apps), "family": families_of(apps), "employment": employment,
        "attorney": attorneys_of(apps, employment, eligibility), "address": addresses_of(apps),
        "marriage": marriages_of(apps), "temporal": temporal_of(apps), "geographic": geography_of(apps),
        "text": text_similarity_of(apps),
    }


def build_feature_matrix(apps: DataFrame) -> DataFrame:
    """One numeric row per application: all groups joined, nulls as 0, label attached."""
    out = apps.select("application_id", F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("is_fraud"),
                      "fraud_type")
    seen = {"application_id", "is_fraud", "fraud_type"}
    for name, g in feature_groups(apps).items():
        cols = [c for c in g.columns if c not in seen]
        seen.update(cols)
        out = out.join(g.select("application_id", *cols), "application_id", "left")
    numeric = [c for c in out.columns if c not in ("application_id", "is_fraud", "fraud_type")]
    return out.select("application_id", *[F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in numeric],
                      "is_fraud", "fraud_type")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return build_feature_matrix(read_table(spark, root, "applications"))


def feature_summary(matrix: DataFrame) -> DataFrame:
    """Per feature: non-zero count, mean, and the mean among labelled fraud and clean rows."""
    feats = [c for c in matrix.columns if c not in ("application_id", "is_fraud", "fraud_type")]
    stacked = matrix.select("is_fraud", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in feats])).alias("f")).select("is_fraud", "f.*")
    return stacked.groupBy("feature").agg(
        F.count_if(F.col("v") != 0).alias("non_zero"), F.avg("v").alias("mean"),
        F.avg(F.when(F.col("is_fraud") == 1, F.col("v"))).alias("mean_fraud"),
        F.avg(F.when(F.col("is_fraud") == 0, F.col("v"))).alias("mean_clean"))


def materialized_feature_matrix(apps: DataFrame) -> DataFrame:
    """The feature matrix written once to the checkpoint folder, for jobs that read it many times."""
    return build_feature_matrix(apps).checkpoint()


def feature_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature of the matrix: non-zero count and mean overall, among fraud and among clean rows."""
    return feature_summary(build_feature_matrix(read_table(spark, root, "applications")))
