"""The approximate reports against exact answers computed by brute force.

Quantiles are checked by rank: the returned value belongs to the group, at
most (p + 0.01) n values lie below it and at least (p - 0.01) n at or below
it.  Distinct counts must lie within 5% of the exact count.
"""

from collections import defaultdict

import pytest

from conftest import data_dir
from featurelab.plans.labels import outcome_labels, run_approx_gpa_quartiles
from featurelab.plans.school_history import (
    SchoolHistory,
    run_approx_school_median_hs_gpa,
    run_approx_school_support,
)
from featurelab.sources.tables import SourceTables

RANK_SLACK = 0.01


def groups_of(rows):
    out = defaultdict(list)
    for key, value in rows:
        out[key].append(float(value))
    return out


def within_rank(values, v, q):
    n = len(values)
    lt = sum(x < v for x in values)
    le = sum(x <= v for x in values)
    return v in values and lt <= (q + RANK_SLACK) * n and le >= (q - RANK_SLACK) * n


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gpa_quartiles_hold_their_rank(spark, name):
    t = SourceTables(spark, data_dir(name))
    labels = outcome_labels(t.student_profile, t.term_gpa).where("first_term_term_gpa IS NOT NULL")
    exact = groups_of(
        (r[0], r[1]) for r in labels.select("profile_academic_period", "first_term_term_gpa").collect()
    )
    got = run_approx_gpa_quartiles(spark, data_dir(name)).collect()
    assert {r["profile_academic_period"] for r in got} == set(exact)
    for r in got:
        values = exact[r["profile_academic_period"]]
        assert r["graded_rows"] == len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert within_rank(values, r[col], q), (r, col)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_school_median_holds_its_rank(spark, name):
    latest = SchoolHistory(SourceTables(spark, data_dir(name))).latest
    exact = groups_of(
        (r[0], r[1]) for r in latest.where("hs_gpa IS NOT NULL").select("institution", "hs_gpa").collect()
    )
    got = run_approx_school_median_hs_gpa(spark, data_dir(name)).collect()
    assert {r["institution"] for r in got} == set(exact)
    for r in got:
        values = exact[r["institution"]]
        assert r["persons"] == len(values)
        assert within_rank(values, r["median_hs_gpa"], 0.5), r


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_school_support_is_close_to_exact(spark, name):
    history = SchoolHistory(SourceTables(spark, data_dir(name))).history
    exact = defaultdict(set)
    for school, person in history.select("institution", "person_uid").collect():
        exact[school].add(person)
    got = {r["institution"]: r["approx_persons"] for r in run_approx_school_support(spark, data_dir(name)).collect()}
    assert set(got) == set(exact)
    for school, persons in exact.items():
        n = len(persons)
        assert abs(got[school] - n) <= 0.05 * n, (school, got[school], n)
