"""Baseline revisions against the baselines of every day on its own; all rows are made up for the test."""

import random

from pyspark.sql import functions as F

from featurelab.plans.school_history import GROUP, LEVEL, PERIOD
from featurelab.streaming.baselines import DAY, baseline_revisions


def test_revisions_equal_the_baselines_of_each_day(spark):
    rng = random.Random(4)
    periods = ["201610", "201710", "201720", "201810"]
    entry = {p: rng.choice(periods) for p in range(40)}
    rows = []
    for _ in range(120):
        person = rng.randrange(40)
        rows.append(("school", "AB"[person % 2], person, entry[person], rng.choice([None, 2.0, 3.5]), f"2018-01-{rng.randrange(1, 25):02d}"))

    def known(day):
        """Each baseline as of a day: earlier entrants, and the mean of their known grades."""
        loaded = [r for r in rows if r[5] <= day]
        out = {}
        for group, period in {(r[1], r[3]) for r in loaded}:
            before = [r for r in loaded if r[1] == group and r[3] < period]
            persons, gpas = {r[2] for r in before}, [r[4] for r in before if r[4] is not None]
            if len(persons) > 3:
                out[group, period] = (len(persons), sum(gpas) / len(gpas) if gpas else None)
        return out

    expected, last = {}, {}
    for day in [f"2018-01-{d:02d}" for d in range(1, 26)]:
        now = known(day)
        for (group, period), value in now.items():
            if (group, period) not in last or any(r[1] == group and r[3] < period and r[5] == day for r in rows):
                expected[group, period, day] = value
        last = now

    df = spark.createDataFrame(rows, f"{LEVEL} string, {GROUP} string, person_uid long, {PERIOD} string, gpa double, {DAY} string")
    df = df.withColumn(DAY, F.to_date(DAY))
    sums = df.groupBy(LEVEL, GROUP, PERIOD, DAY, "person_uid").agg(F.sum("gpa").alias("total"), F.count("gpa").alias("known"))
    got = baseline_revisions(sums.drop("person_uid"), df.select(LEVEL, GROUP, PERIOD, "person_uid", DAY), above=3).collect()
    assert {(r[GROUP], r[PERIOD], str(r[DAY])): (r["number_of_students"], r["mean_gpa"]) for r in got} == expected
    assert len(got) == len(expected) > 10
