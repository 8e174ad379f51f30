"""Property tests of the point-in-time operators on generated inputs that
include NULL groups, periods, entities and values, repeated rows and
repeated left rows, each checked against a brute-force definition."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featurelab.operators.temporal import asof_join, prior_mean

PERIODS = ["201010", "201020", "201110", "201120", "201210"]
SETTINGS = settings(
    max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

history_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.sampled_from(PERIODS + [None]),
        st.sampled_from([1, 2, 3, 4, None]),
        st.sampled_from([1.0, 2.5, 3.75, None]),
    ),
    min_size=0,
    max_size=40,
)


def brute_prior(rows):
    out = {}
    for g, p in {(g, p) for g, p, _, _ in rows if g is not None and p is not None}:
        earlier = [r for r in rows if r[0] == g and r[1] is not None and r[1] < p]
        people = {r[2] for r in earlier if r[2] is not None}
        vals = [r[3] for r in earlier if r[3] is not None]
        out[(g, p)] = (len(people), sum(vals) / len(vals) if vals else None)
    return out


@SETTINGS
@given(rows=history_rows)
def test_prior_mean_equals_pairwise_definition(spark, rows):
    df = spark.createDataFrame(rows, "g string, p string, e bigint, v double")
    got = {
        (r["g"], r["p"]): (r["n"], r["m"])
        for r in prior_mean(df, "g", "p", "e", "v", count_name="n", mean_name="m").collect()
    }
    want = brute_prior(rows)
    assert set(got) == set(want)
    for k, (n, m) in want.items():
        assert got[k][0] == n
        assert (m is None) == (got[k][1] is None)
        if m is not None:
            assert abs(got[k][1] - m) < 1e-9


right_rows = st.dictionaries(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(PERIODS + [None])),
    st.sampled_from([1.0, 2.0, None]),
    max_size=10,
)
left_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]), st.sampled_from(PERIODS + [None])),
    max_size=15,
)


@SETTINGS
@given(left=left_rows, right=right_rows)
def test_asof_join_equals_newest_earlier_row(spark, left, right):
    r_list = [(k, t, v) for (k, t), v in right.items()]
    l_df = spark.createDataFrame(left, "k string, t string")
    r_df = spark.createDataFrame(r_list, "k string, rt string, v double")
    got = sorted(
        ((r["k"], r["t"], r["v"]) for r in asof_join(l_df, r_df, ["k"], "t", "rt", ["v"]).collect()),
        key=repr,
    )
    want = []
    for k, t in left:
        cands = [
            r for r in r_list
            if k is not None and t is not None and r[0] == k and r[1] is not None and r[1] <= t
        ]
        want.append((k, t, max(cands, key=lambda r: r[1])[2] if cands else None))
    assert got == sorted(want, key=repr)
