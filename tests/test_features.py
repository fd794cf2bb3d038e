"""Feature groups against brute-force Python over the same application records."""

from __future__ import annotations

import math

import pytest

from tideline.plans import features as f
from tideline.sources import read_table

CRITICAL = [26, 27, 36, 37, 41, 42, 53]
HIGH = [22, 24, 30, 70, 74]
PAIRS = [(22, 24), (22, 26), (36, 37), (42, 43), (67, 74), (68, 70)]


@pytest.fixture(scope="module")
def apps(spark, sf001):
    return read_table(spark, sf001, "applications")


def _elig_brute(e, status):
    if e is None:
        return None
    ans = {q: e[f"q{q}"] for q in range(10, 87)}
    yes = {q: bool(v) for q, v in ans.items()}

    def count(qs):
        return sum(1 for q in qs if yes[q])

    known = sum(1 for v in ans.values() if v is not None)
    total = count(range(10, 87))
    p = total / known if known else 0.0
    ent = 0.0 if not known else round(sum(-x * math.log2(x) for x in (p, 1 - p) if x > 0), 4)
    return {
        "total_yes_count": total, "critical_yes_count": count(CRITICAL), "high_yes_count": count(HIGH),
        "criminal_yes_count": count(range(22, 42)), "security_yes_count": count(range(42, 56)),
        "immigration_yes_count": count(list(range(10, 22)) + list(range(67, 87))),
        "elig_answer_entropy": ent,
        "elig_block_contradiction": sum(1 for a, b in PAIRS if not yes[a] and yes[b]),
        "all_null_not_completed": int(known == 0),
        "approved_with_bars": int((status or "").strip().upper() == "APPROVED" and count(CRITICAL) > 0),
    }


def test_eligibility_features_match_brute_force(apps):
    got = {r["application_id"]: r for r in f.eligibility_of(apps).collect()}
    for r in apps.select("application_id", "eligibility", "status").collect():
        want = _elig_brute(r["eligibility"], r["status"])
        row = got[r["application_id"]]
        if want is None:
            assert row["all_null_not_completed"] == 1 and row["total_yes_count"] == 0
            continue
        for k, v in want.items():
            assert row[k] == pytest.approx(v), (r["application_id"], k)


def test_identity_cluster_sizes_match_counts(apps):
    got = {r["application_id"]: r for r in f.identity_of(apps).collect()}
    rows = apps.select("application_id", "applicant.ssn", "a_number").collect()
    ssn_n, anum_n = {}, {}
    for r in rows:
        if r["ssn"] is not None:
            ssn_n[r["ssn"]] = ssn_n.get(r["ssn"], 0) + 1
        if r["a_number"] is not None and r["a_number"].strip():
            anum_n[r["a_number"]] = anum_n.get(r["a_number"], 0) + 1
    for r in rows:
        g = got[r["application_id"]]
        assert g["ssn_cluster_size"] == (ssn_n.get(r["ssn"], 0) if r["ssn"] is not None else 0)
        want_anum = anum_n.get(r["a_number"], 0) if r["a_number"] is not None and r["a_number"].strip() else 0
        assert g["anum_cluster_size"] == want_anum
        assert g["dup_ssn_flag"] == int(g["ssn_cluster_size"] > 1)


def test_feature_matrix_has_one_numeric_row_per_application(apps):
    m = f.build_feature_matrix(apps)
    assert m.count() == apps.count() == m.select("application_id").distinct().count()
    numeric = [c for c, t in m.dtypes if c not in ("application_id", "is_fraud", "fraud_type")]
    assert all(t == "double" for c, t in m.dtypes if c in numeric)
    nulls = m.select(*[m[c].isNull().cast("int").alias(c) for c in numeric]).groupBy().sum().first()
    assert all(v == 0 for v in nulls)
