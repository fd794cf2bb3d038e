"""Workspace configuration audit: profile, email domains, security checks.

Workspace configuration documents land as JSON lines (source
``workspace_config``).  Each workspace is profiled (users, admins, groups,
clusters, policies, secret scopes, shares), its user email domains are
classified, init scripts are scanned for hard-coded credentials, sixteen
security checks become finding rows, findings roll up into a score and
grade, and the configuration is evaluated against the controls of four
compliance frameworks.  Everything is expressed with array functions and
``explode`` over the parsed documents, so the audit is one Spark job however
many workspaces are collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators import latest_version
from tideline.sources.landing import bronze_source

# Consumer email providers; users on these domains are personal accounts.
PERSONAL_DOMAINS = ["gmail.com", "outlook.com", "hotmail.com", "yahoo.com", "live.com", "icloud.com",
                    "protonmail.com"]
ORG_DOMAIN_COUNT = 2

# Credential patterns checked in init scripts, in the order they are reported.
CREDENTIAL_PATTERNS = [
    ("aws_key", r"AKIA[A-Z0-9]{16}"),
    ("secret_key", r"(?i)secret[._-]?key.*=.*[\"'][^\"']{20}"),
    ("password", r"(?i)password\s*=\s*[\"'][^\"']{8}"),
    ("account_key", r"AccountKey=[A-Za-z0-9+/=]{40,}"),
    ("service_account", r"\"type\"\s*:\s*\"service_account\""),
]

SEVERITY_WEIGHTS = {"CRITICAL": 25, "HIGH": 10, "MEDIUM": 3, "LOW": 1}
ADMIN_RATIO_LIMIT = 0.2
TOKEN_DAYS_LIMIT = 90


def workspaces(config: DataFrame) -> DataFrame:
    """One configuration per workspace_url (latest delivery wins)."""
    return latest_version(config.select("workspace_url", "region", "payload", "_arrived_at", "_file_name",
                                        "_line_no"), "workspace_url", "_arrived_at")


def _size(c: str) -> F.Column:
    """Number of elements of a list field; a missing list counts 0."""
    return F.when(F.col(c).isNull(), 0).otherwise(F.size(F.col(c))).cast("int")


def _admins() -> F.Column:
    admin_groups = F.filter(F.col("payload.groups"), lambda g: g["name"] == "admins")
    members = F.flatten(F.transform(admin_groups, lambda g: F.coalesce(g["members"], F.array().cast("array<string>"))))
    return F.coalesce(F.size(members), F.lit(0)).cast("int")


def _govcloud() -> F.Column:
    r = F.lower(F.col("region"))
    return F.coalesce(r.contains("gov") | r.contains("usdod"), F.lit(False))


def profile_workspaces(ws: DataFrame) -> DataFrame:
    users = _size("payload.users")
    return ws.select(
        "workspace_url", users.alias("users"), _admins().alias("admins"),
        F.when(users > 0, F.round(100.0 * _admins() / users, 1)).alias("admin_pct"),
        _size("payload.groups").alias("groups"), _size("payload.clusters").alias("clusters"),
        _size("payload.policies").alias("policies"), _size("payload.secrets").alias("secret_scopes"),
        _size("payload.shares").alias("shares"), _size("payload.ip_lists").alias("ip_lists"),
        _size("payload.init_contents").alias("init_scripts"), _govcloud().alias("govcloud"))


def workspace_config(spark: SparkSession, root: str) -> DataFrame:
    return workspaces(bronze_source(spark, root, "workspace_config"))


def workspace_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_workspaces(workspace_config(spark, root))


def domains_of_users(ws: DataFrame) -> DataFrame:
    users = ws.select("workspace_url", F.explode("payload.users").alias("u"))
    domain = F.regexp_extract(F.col("u.userName"), r"^[^@]*@(.*)$", 1)
    counts = (users.where(F.col("u.userName").contains("@")).groupBy("workspace_url", domain.alias("domain"))
              .agg(F.count("*").cast("int").alias("users")))
    w = Window.partitionBy("workspace_url").orderBy(F.col("users").desc(), F.col("domain"))
    kind = (F.when(F.row_number().over(w) <= ORG_DOMAIN_COUNT, "org")
            .when(F.col("domain").isin(*PERSONAL_DOMAINS), "personal").otherwise("external"))
    return counts.select("workspace_url", "domain", "users", kind.alias("kind"))


def email_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    return domains_of_users(workspace_config(spark, root))


def exposed_scripts(ws: DataFrame) -> DataFrame:
    scripts = ws.select("workspace_url", F.posexplode("payload.init_contents").alias("pos", "script"))
    pattern = None
    for name, regex in reversed(CREDENTIAL_PATTERNS):
        test = F.col("script").rlike(regex)
        pattern = F.when(test, F.lit(name)) if pattern is None else F.when(test, F.lit(name)).otherwise(pattern)
    return (scripts.withColumn("pattern", pattern).where(F.col("pattern").isNotNull())
            .select("workspace_url", (F.col("pos") + 1).cast("int").alias("script_no"),
                    F.lit("CRITICAL").alias("severity"), F.lit("Credential Exposure").alias("category"), "pattern"))


def credential_exposure_scan(spark: SparkSession, root: str) -> DataFrame:
    return exposed_scripts(workspace_config(spark, root))


# ------------------------------------------------------------- findings

def _policy_mode_none(p) -> F.Column:
    d = p["definition"]
    return ((F.get_json_object(d, "$.mode") == "NONE")
            | (F.get_json_object(d, "$.data_security_mode.value") == "NONE")
            | (F.get_json_object(d, "$.data_security_mode") == "NONE"))


def _count(items: str, test) -> F.Column:
    """How many elements of a list field meet ``test``; unknown answers count."""
    return F.size(F.filter(F.coalesce(F.col(items), F.array()), lambda x: F.coalesce(test(x), F.lit(True))))


def _is(condition: F.Column) -> F.Column:
    """1 if the condition holds or the setting is missing, else 0."""
    return F.coalesce(condition, F.lit(True)).cast("int")


def configuration_measures() -> dict[str, tuple[str, F.Column, float]]:
    """For each check its severity, what it measures in a workspace, and the most that is allowed."""
    users, conf = _size("payload.users"), F.col("payload.workspace_conf")
    return {
        "scripts_with_credentials": ("CRITICAL", F.col("_scripts"), 0),
        "share_of_administrators": ("CRITICAL", F.coalesce(F.try_divide(_admins(), users), F.lit(0.0)), ADMIN_RATIO_LIMIT),
        "commercial_region": ("HIGH", _is(~_govcloud()), 0),
        "no_network_allow_list": ("HIGH", _is(_size("payload.ip_lists") == 0), 0),
        "allow_list_not_enforced": ("HIGH", _is(~conf["enableIpAccessLists"]), 0),
        "longest_token_days": ("HIGH", F.coalesce(conf["maxTokenLifetimeDays"], F.lit(0)), TOKEN_DAYS_LIMIT),
        "clusters_with_plain_disks": ("HIGH", _count("payload.clusters", lambda c: ~c["enable_local_disk_encryption"]), 0),
        "policies_without_isolation": ("HIGH", F.size(F.filter(F.coalesce(F.col("payload.policies"), F.array()), _policy_mode_none)), 0),
        "clusters_that_never_stop": ("MEDIUM", _count("payload.clusters", lambda c: c["autotermination_minutes"] == 0), 0),
        "no_cluster_policy": ("MEDIUM", _is(_size("payload.policies") == 0), 0),
        "no_secret_scope": ("MEDIUM", _is(_size("payload.secrets") == 0), 0),
        "users_with_personal_mail": ("MEDIUM", F.col("_personal"), 0),
        "users_of_other_organisations": ("LOW", F.col("_external"), 0),
        "outgoing_shares": ("LOW", _size("payload.shares"), 0),
        "notebooks_can_be_exported": ("LOW", _is(conf["enableExportNotebook"]), 0),
        "results_can_be_downloaded": ("LOW", _is(conf["enableResultsDownloading"]), 0),
    }


def measure_workspaces(ws: DataFrame) -> DataFrame:
    """One row per workspace and check: severity, observed, allowed and whether the check failed."""
    kinds = domains_of_users(ws).groupBy("workspace_url").agg(
        F.sum(F.when(F.col("kind") == "personal", F.col("users"))).alias("_personal"),
        F.sum(F.when(F.col("kind") == "external", F.col("users"))).alias("_external"))
    scripts = exposed_scripts(ws).groupBy("workspace_url").agg(F.count("*").alias("_scripts"))
    known = ws.join(kinds, "workspace_url", "left").join(scripts, "workspace_url", "left").fillna(0, ["_personal", "_external", "_scripts"])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.lit(severity).alias("severity"), observed.cast("double").alias("observed"),
                              F.lit(float(allowed)).alias("allowed"))
                     for name, (severity, observed, allowed) in configuration_measures().items()])
    return known.select("workspace_url", F.explode(rows).alias("m")).select(
        "workspace_url", "m.*", (F.col("m.observed") > F.col("m.allowed")).alias("failed"))


def security_checks(ws: DataFrame) -> DataFrame:
    """The failed checks of every workspace as finding rows."""
    return measure_workspaces(ws).where("failed").drop("failed")


def security_findings(spark: SparkSession, root: str) -> DataFrame:
    return security_checks(workspace_config(spark, root))


def score_findings(ws: DataFrame, findings: DataFrame) -> DataFrame:
    weights = F.create_map(*[x for k, v in SEVERITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    sev = F.col("severity")
    g = findings.groupBy("workspace_url").agg(
        F.sum(F.element_at(weights, sev)).alias("_penalty"), F.count("*").alias("total_findings"),
        *[F.count_if(sev == s).alias(s.lower()) for s in SEVERITY_WEIGHTS])
    base = ws.select("workspace_url").join(g, "workspace_url", "left").fillna(0)
    score = F.greatest(F.lit(100) - F.col("_penalty"), F.lit(0)).cast("int")
    base = base.withColumn("score", score)
    s = F.col("score")
    grade = (F.when(s >= 90, "A").when(s >= 75, "B").when(s >= 60, "C").when(s >= 40, "D").otherwise("F"))
    return base.select("workspace_url", "score", grade.alias("grade"), "total_findings",
                       *[s_.lower() for s_ in SEVERITY_WEIGHTS])


def security_score(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace_config(spark, root)
    return score_findings(ws, security_checks(ws))


# ----------------------------------------------------------- compliance

# What each framework asks for, and the configuration checks that answer it.
REQUIREMENTS = {
    "HIPAA": {
        "access limited to those who need it": ["share_of_administrators", "users_with_personal_mail"],
        "stored records encrypted": ["clusters_with_plain_disks"],
        "credentials kept apart from code": ["scripts_with_credentials", "no_secret_scope"],
        "records leave only on purpose": ["outgoing_shares", "notebooks_can_be_exported", "results_can_be_downloaded"],
    },
    "FedRAMP": {
        "government region": ["commercial_region"],
        "network boundary": ["no_network_allow_list", "allow_list_not_enforced"],
        "short-lived credentials": ["longest_token_days", "scripts_with_credentials"],
        "encrypted storage": ["clusters_with_plain_disks"],
        "idle sessions end": ["clusters_that_never_stop"],
    },
    "SOC2": {
        "logical access": ["share_of_administrators", "longest_token_days"],
        "system boundary": ["no_network_allow_list", "allow_list_not_enforced", "users_of_other_organisations"],
        "controlled change of compute": ["no_cluster_policy", "clusters_that_never_stop"],
        "confidential data": ["clusters_with_plain_disks", "outgoing_shares"],
    },
    "RBAC": {
        "few administrators": ["share_of_administrators"],
        "compute governed by policies": ["no_cluster_policy"],
        "users isolated from each other": ["policies_without_isolation"],
        "secrets scoped": ["no_secret_scope"],
    },
}


def framework_controls(ws: DataFrame) -> DataFrame:
    """Requirements of four frameworks per workspace; one passes when none of its checks failed."""
    failed = measure_workspaces(ws).groupBy("workspace_url").agg(
        F.collect_list(F.when(F.col("failed"), F.col("check"))).alias("_failed"))
    rows = F.array(*[F.struct(F.lit(framework).alias("framework"), F.lit(asked).alias("control"),
                              (~F.arrays_overlap("_failed", F.array(*map(F.lit, checks)))).alias("passed"))
                     for framework, asks in REQUIREMENTS.items() for asked, checks in asks.items()])
    c = failed.select("workspace_url", F.explode(rows).alias("c")).select("workspace_url", "c.*")
    share = F.avg(F.col("passed").cast("int")).over(Window.partitionBy("workspace_url", "framework"))
    score = F.round(100 * share).cast("int")
    status = F.when(score >= 80, "COMPLIANT").when(score >= 50, "PARTIAL").otherwise("NON-COMPLIANT")
    return c.select("workspace_url", "framework", "control", F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("status"),
                    score.alias("framework_score"), status.alias("framework_status"))


def compliance_controls(spark: SparkSession, root: str) -> DataFrame:
    return framework_controls(workspace_config(spark, root))
