"""School, cluster and nation baselines kept current as grades arrive, with every revision.

A baseline is the mean first-term GPA of a group's earlier entrants.  Grades can
be loaded long after their term, so a published baseline may change later.  The
stream keeps sums per group, period and load day, and each person's first load
day.  A batch adds its own sums and revises the groups it has rows of, nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelab.plans.rules import MIN_PRIOR_STUDENTS
from featurelab.plans.school_history import GROUP, LEVEL, PERIOD, first_term_history, level_history
from featurelab.streaming.changelog import BATCH, ChangeLog
from featurelab.streaming.jobs import table_stream

GROUP_KEY = [LEVEL, GROUP]
DAY = "load_day"


def baseline_revisions(sums: DataFrame, firsts: DataFrame, above: int = MIN_PRIOR_STUDENTS) -> DataFrame:
    """Every value that each group's baseline of each period has had, by the day it came to hold.

    ``sums`` has ``total`` and ``known`` per group, period and load day, in any
    number of parts; ``firsts`` has a load day per group, period and person, of
    which the earliest counts.  A baseline has a row for each day on which an
    earlier entrant's grade was loaded, and for the day on which it first had
    more than ``above`` students and an entrant of its own period.
    """
    persons = firsts.groupBy(*GROUP_KEY, PERIOD, "person_uid").agg(F.min(DAY).alias(DAY))
    persons = persons.groupBy(*GROUP_KEY, PERIOD, DAY).agg(F.count(F.lit(1)).alias("new"))
    events = sums.groupBy(*GROUP_KEY, PERIOD, DAY).agg(F.sum("total").alias("total"), F.sum("known").alias("known"))
    events = events.join(persons, [*GROUP_KEY, PERIOD, DAY], "left").withColumnRenamed(PERIOD, "loaded_period")
    own = events.groupBy(*GROUP_KEY, F.col("loaded_period").alias(PERIOD)).agg(F.min(DAY).alias("begins"))
    # Events are sums of a day, and a group has few periods, so this grows with the revisions themselves.
    earlier = events.join(own, GROUP_KEY).where(F.col("loaded_period") < F.col(PERIOD))
    columns = [*GROUP_KEY, PERIOD, "begins", DAY, "total", "known", "new"]
    begin = own.select(*GROUP_KEY, PERIOD, "begins", F.col("begins").alias(DAY))
    days = earlier.select(*columns).unionByName(begin, allowMissingColumns=True)
    days = days.groupBy(*columns[:5]).agg(*[F.sum(c).alias(c) for c in columns[5:]])

    so_far = Window.partitionBy(*GROUP_KEY, PERIOD).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("known").over(so_far)
    values = days.select(
        *columns[:5],
        F.sum("new").over(so_far).alias("number_of_students"),
        F.when(known > 0, F.sum("total").over(so_far).cast("double") / known).alias("mean_gpa"),
    )
    return values.where((F.col(DAY) >= F.col("begins")) & (F.col("number_of_students") > above)).drop("begins")


def start_baseline_revisions(
    spark: SparkSession,
    latest: DataFrame,
    clusters: DataFrame,
    grades_landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the revision table under ``target`` current as grade rows arrive, in any order.

    ``latest`` has each cohort person's school and is held fixed.  A replayed
    batch writes the same folders again, so every grade counts once.
    """
    sums, firsts, revisions = (ChangeLog(spark, f"{target.rstrip('/')}/{name}") for name in ("sums", "firsts", "revisions"))

    def update(batch: DataFrame, batch_id: int) -> None:
        loaded = batch.withColumn(DAY, F.to_date("activity_date"))
        rows = level_history(first_term_history(latest, loaded, clusters, carry=[DAY]), carry=[DAY]).persist()
        by_day = rows.groupBy(*GROUP_KEY, PERIOD, DAY)
        sums.write(by_day.agg(F.sum("first_term_gpa").alias("total"), F.count("first_term_gpa").alias("known")), batch_id, key=GROUP)
        firsts.write(rows.groupBy(*GROUP_KEY, PERIOD, "person_uid").agg(F.min(DAY).alias(DAY)), batch_id, key=GROUP)
        rows.unpersist()
        touched = sums.read_version(batch_id).select(*GROUP_KEY).distinct()
        own = [log.read_changes(upto=batch_id).join(touched, GROUP_KEY, "left_semi") for log in (sums, firsts)]
        revisions.write(baseline_revisions(*own), batch_id, key=GROUP)

    grades = table_stream(spark, grades_landing, "term_gpa", files_per_batch)
    writer = grades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_revisions(spark: SparkSession, target: str) -> DataFrame:
    """The revision table: each group's rows as the last batch that touched it left them."""
    changes = ChangeLog(spark, f"{target.rstrip('/')}/revisions").read_changes()
    newest = changes.groupBy(*GROUP_KEY).agg(F.max(BATCH).alias(BATCH))
    rows = changes.join(newest, [*GROUP_KEY, BATCH], "left_semi")
    return rows.select(*GROUP_KEY, PERIOD, DAY, "number_of_students", "mean_gpa")
