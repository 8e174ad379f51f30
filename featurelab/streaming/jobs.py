"""Streaming jobs.

Each ``start_*`` function starts a query and returns the ``StreamingQuery``.
``available_now=True`` processes everything that has landed, in several
micro-batches, and stops; started again on the same checkpoint it picks up
only files that landed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelab.plans.demographics import DEMOGRAPHIC_COLUMNS
from featurelab.plans.grades import late_grade_rows, term_gpa_upsert
from featurelab.plans.labels import outcome_labels
from featurelab.plans.rules import DEMOGRAPHIC_INDICATORS
from featurelab.plans.school_history import first_term_history, school_history_features
from featurelab.sources.tables import ddl_schema
from featurelab.streaming.changelog import ChangeLog
from featurelab.streaming.versioned import VersionedTable


def table_stream(
    spark: SparkSession, landing: str, table: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream the Parquet files landing in ``landing`` with the schema of ``table``."""
    return (
        spark.readStream.schema(ddl_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append to a Parquet folder; the sink's commit log makes each batch land once."""
    w = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(w, available_now).start()


def start_label_stream(
    spark: SparkSession,
    profile: DataFrame,
    grades_landing: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append label rows as grade rows arrive; the profile table is held fixed.

    A stream-static inner join: each arriving grade row pairs with the fixed
    qualifying profile rows, so the appended rows over all batches equal the
    batch label table, however late a grade row arrives.  Both sides are
    shuffled: a broadcast would gather the profile rows on the driver anew for
    every batch.
    """
    grades = table_stream(spark, grades_landing, "term_gpa", files_per_batch)
    return _file_sink(outcome_labels(profile.hint("merge"), grades), sink, checkpoint, available_now)


def start_late_grade_alerts(
    spark: SparkSession,
    calendar: DataFrame,
    grades_landing: str,
    sink: str,
    checkpoint: str,
    days: int = 30,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert for each term-end row arriving more than ``days`` after its term.

    Lateness is measured against the calendar, not against a watermark, so
    no row is dropped for arriving late.
    """
    grades = table_stream(spark, grades_landing, "term_gpa", files_per_batch)
    return _file_sink(late_grade_rows(grades, calendar, days), sink, checkpoint, available_now)


def start_build_freshness(
    spark: SparkSession,
    log_landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Latest creation time and number of creations per table from the catalogue log.

    ``max`` and ``count`` are kept per table name in the state store, so
    entries arriving out of time order still give the greatest time; no
    watermark is set because no entry may be dropped.  The state is bounded
    by the number of table names; each batch writes the full table.
    """
    log = table_stream(spark, log_landing, "build_log", files_per_batch)
    latest = (
        log.where((F.col("action") == "CREATE") & (F.col("object_type") == "TABLE"))
        .groupBy("table_name")
        .agg(F.max("built_at").alias("last_built"), F.count(F.lit(1)).alias("creates"))
    )
    table = VersionedTable(spark, target)
    w = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: table.write(df, bid))
    )
    return _trigger(w, available_now).start()


def _due(batch_id: int, every: int | None) -> bool:
    return bool(every) and (batch_id + 1) % every == 0


def start_demographic_stream(
    spark: SparkSession,
    detail_landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep per-person indicator counts current as person_detail rows arrive.

    A streaming ``dropDuplicates`` keeps each (person, combination) once, so a
    repeated combination changes nothing; the counts per person are a
    streaming aggregation held in the state store.  In update mode each batch
    emits only the persons whose counts changed, and appends them to a change
    log; ``current_demographics`` reads the newest row per person.  With
    ``compact_every=k`` every k-th batch also writes a compacted base.
    """
    detail = table_stream(spark, detail_landing, "person_detail", files_per_batch)
    combos = detail.dropDuplicates(["person_uid", *DEMOGRAPHIC_COLUMNS])
    aggs = [
        F.count_if(F.col(c) == F.lit(v)).cast("bigint").alias(name)
        for name, (c, v) in DEMOGRAPHIC_INDICATORS.items()
    ]
    counts = combos.groupBy("person_uid").agg(*aggs)
    log = ChangeLog(spark, target)

    def append(updates: DataFrame, batch_id: int) -> None:
        log.write(updates, batch_id, key="person_uid")
        if _due(batch_id, compact_every):
            log.compact_latest(["person_uid"], batch_id)

    w = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return _trigger(w, available_now).start()


def current_demographics(spark: SparkSession, target: str) -> DataFrame:
    """The indicator counts kept by ``start_demographic_stream``: newest row per person."""
    return ChangeLog(spark, target).read_latest(["person_uid"])


def start_term_gpa_upsert(
    spark: SparkSession,
    grades_landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Merge arriving grade rows into the current-state grade table.

    Each batch is reduced to its newest version per key and appended to a
    change log; ``current_grades`` reduces the log by the same version order.
    Picking the newest version is associative, so an older row arriving late
    never replaces a newer one, the result does not depend on batch sizes,
    and a batch writes only its own rows.  With ``compact_every=k`` every
    k-th batch also writes a compacted base.
    """
    grades = table_stream(spark, grades_landing, "term_gpa", files_per_batch)
    log = ChangeLog(spark, target)

    def append(batch: DataFrame, batch_id: int) -> None:
        log.write(term_gpa_upsert(batch), batch_id, key="person_uid")
        if _due(batch_id, compact_every):
            log.compact_reduced(term_gpa_upsert, batch_id, key="person_uid")

    w = grades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(w, available_now).start()


def current_grades(spark: SparkSession, target: str) -> DataFrame:
    """The grade table kept by ``start_term_gpa_upsert``: newest version per key."""
    return ChangeLog(spark, target).read_reduced(term_gpa_upsert)


def start_school_history_stream(
    spark: SparkSession,
    latest: DataFrame,
    clusters: DataFrame,
    institution: DataFrame,
    calendar: DataFrame,
    grades_landing: str,
    history_store: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the school history features current as grade rows arrive.

    Each batch joins only its own grade rows to the (fixed) latest-school
    table, appends the resulting history rows under ``batch_id=<id>`` of the
    history store, and recomputes the features from the accumulated history,
    which holds one row per first-term grade of a cohort person rather than
    every grade row.  A batch that adds no history rows changes no feature,
    so it keeps the current version instead of recomputing it.
    """
    grades = table_stream(spark, grades_landing, "term_gpa", files_per_batch)
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    table = VersionedTable(spark, target)
    store = history_store.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = first_term_history(latest, batch, clusters)
        part = f"{store}/batch_id={batch_id:012d}"
        rows.write.mode("overwrite").parquet(part)
        added = spark.read.parquet(part).limit(1).count()
        if not added and table.latest_before(batch_id) is not None:
            # no new first-term rows: every feature is unchanged
            return
        history = (
            spark.read.parquet(store)
            .where(F.col("batch_id") <= F.lit(batch_id))
            .drop("batch_id")
        )
        feats = school_history_features(latest, history, clusters, institution, calendar)
        table.write(feats, batch_id, key="person_uid")

    w = grades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _trigger(w, available_now).start()


def run_to_end(query: StreamingQuery, timeout_sec: int | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its error, if any.

    A query that is still running after ``timeout_sec`` is stopped and raises
    TimeoutError, as its output is not complete.
    """
    if timeout_sec is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_sec):
        query.stop()
        raise TimeoutError(f"the stream did not end within {timeout_sec} s")
    if query.exception() is not None:
        raise query.exception()
    return query


__all__ = [
    "current_demographics",
    "current_grades",
    "run_to_end",
    "start_build_freshness",
    "start_demographic_stream",
    "start_label_stream",
    "start_late_grade_alerts",
    "start_school_history_stream",
    "start_term_gpa_upsert",
    "table_stream",
]
