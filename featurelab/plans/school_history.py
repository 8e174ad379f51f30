"""School history features: how students from a person's high school fared.

For each entering student, the mean first-term university GPA of *earlier*
entrants from the same high school, falling back to the school's cluster and
then its nation when the school has too little history.  Values are looked
up as of the student's entry period, so a student's own cohort never feeds
their feature.

Stages:

1. ``entering_cohort`` and ``latest_high_school``: one school per person.
2. ``first_term_history``: the first-term grade rows the means average.
3. ``level_prior_means``: for school, cluster and nation at once (rows in
   long form keyed by level and group), running totals over strictly earlier
   periods, with no pairwise self-join.
4. ``level_asof``: the newest value at or before each period for every
   level at once (a union and a carried-forward window, no spine inequality
   join), pivoted back to one column per level.
5. ``school_history_features``: fall back school -> cluster -> nation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import baseline_gap, fallback_value, parse_decimal_text
from featurelab.operators.cohorts import cohort_filter, exclude_codes, exclude_terms
from featurelab.operators.latest import latest_per_key
from featurelab.operators.sizing import broadcast_if_small
from featurelab.operators.temporal import asof_join, period_spine, prior_mean
from featurelab.plans.rules import (
    COHORT_PROFILE_RULES,
    HIGH_SCHOOL_TYPE,
    INSTITUTIONAL_TERM_END,
    MIN_PRIOR_STUDENTS,
    SUMMER_SUFFIXES,
    UNKNOWN_SCHOOL_CODES,
)
from featurelab.sources.sinks import output_root, write_keyed
from featurelab.sources.tables import SourceTables

PERIOD = "profile_academic_period"
FEATURE_SCHEMA = "features"


# ------------------------------------------------------------ stage 1


def cohort_rows(profile: DataFrame) -> DataFrame:
    """Profile rows of first-time full-time beginners at the main campus, summers left out."""
    return exclude_terms(cohort_filter(profile, COHORT_PROFILE_RULES), PERIOD, SUMMER_SUFFIXES)


def entering_cohort(profile: DataFrame) -> DataFrame:
    """One row per cohort person: earliest cohort period and number of cohort periods."""
    return cohort_rows(profile).groupBy("person_uid").agg(
        F.min(PERIOD).alias("entry_period"),
        F.count_distinct(PERIOD).alias("cohort_terms"),
    )


def known_high_schools(education: DataFrame) -> DataFrame:
    """Education rows at known high schools, with the GPA as a number."""
    return exclude_codes(
        education.where(F.col("institution_type") == F.lit(HIGH_SCHOOL_TYPE)),
        "institution",
        UNKNOWN_SCHOOL_CODES,
    ).select(
        "person_uid",
        "institution",
        "secondary_school_grad_date",
        parse_decimal_text("school_gpa").alias("hs_gpa"),
    )


def newest_school(schools: DataFrame) -> DataFrame:
    """Each person's most recently finished school among ``schools``; see ``latest_high_school`` for ties."""
    return latest_per_key(
        schools,
        ["person_uid"],
        [
            F.col("secondary_school_grad_date").desc_nulls_first(),
            F.col("institution").desc_nulls_last(),
            F.col("hs_gpa").desc_nulls_last(),
        ],
    )


def latest_high_school(
    profile: DataFrame, education: DataFrame, institution: DataFrame
) -> DataFrame:
    """Each cohort person's most recently finished known high school.

    An undated school ranks above every dated one; ties go to the greater
    school code, then the greater high-school GPA (NULL last).
    """
    cohort = cohort_rows(profile).groupBy("person_uid").agg(F.min(PERIOD).alias(PERIOD))
    top = newest_school(known_high_schools(education).join(cohort, "person_uid", "inner"))
    nations = broadcast_if_small(
        institution.select("institution", F.col("nation").alias("hs_nation"))
    )
    return top.join(nations, "institution", "left").select(
        "person_uid", "institution", "hs_nation", "hs_gpa", PERIOD
    )


# ------------------------------------------------------------ stage 2


def first_term_history(
    latest: DataFrame, grades: DataFrame, clusters: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """First-term institutional term-end grade rows of cohort persons, with school,
    cluster and nation.  Repeated grade rows and a school's several clusters
    each give extra rows; persons without such a grade row are absent.  ``carry``
    names columns of the grade rows to keep."""
    g = cohort_filter(grades, INSTITUTIONAL_TERM_END).select(
        "person_uid", F.col("academic_period").alias(PERIOD), F.col("gpa").alias("first_term_gpa"), *carry
    )
    h = latest.join(g, ["person_uid", PERIOD], "inner")
    cl = broadcast_if_small(clusters.select("institution", "cluster"))
    return h.join(cl, "institution", "left").select(
        "person_uid", "institution", "cluster", "hs_nation", PERIOD, "first_term_gpa", *carry
    )


def school_cohort_stats(history: DataFrame) -> DataFrame:
    """Size and mean first-term GPA of each school's own entering cohort per period.

    Two-level aggregation (per person, then per school and period) gives both
    distinct counts without expanding the rows.
    """
    per_person = history.groupBy("institution", PERIOD, "person_uid").agg(
        F.sum("first_term_gpa").alias("__s"), F.count("first_term_gpa").alias("__n")
    )
    return per_person.groupBy("institution", PERIOD).agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count_if(F.col("__n") > 0).alias("graded_entrants"),
        F.when(F.sum("__n") > 0, F.sum("__s").cast("double") / F.sum("__n")).alias(
            "mean_first_term_gpa"
        ),
    )


# ------------------------------------------------------------ stage 3

# Levels of the fallback hierarchy and the history column naming each group.
LEVEL_COLUMNS = {"school": "institution", "cluster": "cluster", "nation": "hs_nation"}
LEVELS = tuple(LEVEL_COLUMNS)
LEVEL = "level"
GROUP = "group_code"


def level_history(history: DataFrame, levels=LEVELS, carry: Sequence[str] = ()) -> DataFrame:
    """History rows in long form, once per level: (level, group_code, person, period, gpa, and ``carry``).

    Each history row is read once and gives its rows of all levels, so the joins behind it run once.
    """
    groups = F.array(*[F.struct(F.lit(lv).alias(LEVEL), F.col(LEVEL_COLUMNS[lv]).alias(GROUP)) for lv in levels])
    rows = history.select(F.inline(groups), "person_uid", PERIOD, "first_term_gpa", *carry)
    return rows.where(F.col(GROUP).isNotNull())


def level_prior_means(
    history: DataFrame, levels=LEVELS, above: int | None = MIN_PRIOR_STUDENTS
) -> DataFrame:
    """Prior count and mean per (level, group_code, period), all levels in one pass."""
    return prior_mean(
        level_history(history, levels),
        [LEVEL, GROUP],
        PERIOD,
        "person_uid",
        "first_term_gpa",
        count_name="number_of_students",
        mean_name="mean_gpa",
        above=above,
    )


def _one_level(history: DataFrame, level: str, mean_name: str, above) -> DataFrame:
    return level_prior_means(history, [level], above).select(
        PERIOD,
        F.col(GROUP).alias(LEVEL_COLUMNS[level]),
        "number_of_students",
        F.col("mean_gpa").alias(mean_name),
    )


def school_prior_mean(history: DataFrame, above: int | None = MIN_PRIOR_STUDENTS) -> DataFrame:
    """Count and mean first-term GPA of earlier entrants per school and period."""
    return _one_level(history, "school", "hs_inst_gpa", above)


def cluster_prior_mean(history: DataFrame, above: int | None = MIN_PRIOR_STUDENTS) -> DataFrame:
    """As ``school_prior_mean`` per cluster; small schools still count here."""
    return _one_level(history, "cluster", "cluster_inst_gpa", above)


def nation_prior_mean(history: DataFrame, above: int | None = MIN_PRIOR_STUDENTS) -> DataFrame:
    """As ``school_prior_mean`` per high-school nation."""
    return _one_level(history, "nation", "nation_inst_gpa", above)


def school_prior_stats_unfiltered(history: DataFrame) -> DataFrame:
    """Prior support and mean per school and period with no threshold (0 when none)."""
    return school_prior_mean(history, above=None)


# ------------------------------------------------------------ stage 4


def school_period_spine(calendar: DataFrame, institution: DataFrame) -> DataFrame:
    """Every calendar period with every known school code."""
    return period_spine(
        calendar.select("academic_period").where(F.col("academic_period").isNotNull()),
        institution.select("institution").where(F.col("institution").isNotNull()),
    ).select("academic_period", "institution")


def level_mapping(pairs: DataFrame, clusters: DataFrame, institution: DataFrame, levels=LEVELS) -> DataFrame:
    """Each (institution, academic_period) pair with the groups it belongs to at
    each level: itself, each of its clusters (repeats once), its nation."""
    keys = pairs.select("institution", "academic_period")
    parts = []
    if "school" in levels:
        parts.append(keys.select(
            "institution", "academic_period", F.lit("school").alias(LEVEL), F.col("institution").alias(GROUP)
        ))
    maps = []
    if "cluster" in levels:
        maps.append(clusters.select("institution", F.lit("cluster").alias(LEVEL), F.col("cluster").alias(GROUP)))
    if "nation" in levels:
        maps.append(institution.select("institution", F.lit("nation").alias(LEVEL), F.col("nation").alias(GROUP)))
    if maps:
        m = maps[0]
        for x in maps[1:]:
            m = m.unionByName(x)
        m = broadcast_if_small(m.where(F.col(GROUP).isNotNull() & F.col("institution").isNotNull()).distinct())
        parts.append(keys.join(m, "institution", "inner").select(
            "institution", "academic_period", LEVEL, GROUP
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def level_asof(
    pairs: DataFrame,
    history: DataFrame,
    clusters: DataFrame,
    institution: DataFrame,
    levels=LEVELS,
) -> DataFrame:
    """For each pair and level, the newest prior mean of its groups at or before
    the period (ties between a school's clusters go to the smallest code).

    The as-of step runs on distinct (level, group, period) points, so a nation
    holding most schools adds one row per period to its window; the answer is
    joined back to the schools by equality.  Output: institution,
    academic_period, level, group_code, number_of_students, mean_gpa (the
    mean may be NULL when the newest row has no known GPA), and
    baseline_period, the period of that prior mean.
    """
    means = level_prior_means(history, levels)
    mapped = level_mapping(pairs, clusters, institution, levels)
    points = mapped.select(LEVEL, GROUP, "academic_period").distinct()
    looked = asof_join(
        points, means, [LEVEL, GROUP], "academic_period", PERIOD,
        ["number_of_students", "mean_gpa"], matched_time="__matched",
    ).where(F.col("__matched").isNotNull())
    return newest_of_groups(mapped, looked)


def newest_of_groups(mapped: DataFrame, looked: DataFrame) -> DataFrame:
    """For each pair and level, the newest of its groups' prior means; see ``level_asof`` for ties and columns.

    ``looked`` has one row per (level, group, period) point, with the period of
    its prior mean in ``__matched``; adaptive execution broadcasts it when small
    and otherwise splits the hot (nation, period) keys of ``mapped`` in a skew join.
    """
    joined = mapped.join(looked, [LEVEL, GROUP, "academic_period"], "inner")
    best = latest_per_key(
        joined,
        ["institution", "academic_period", LEVEL],
        [F.col("__matched").desc(), F.col(GROUP).asc()],
    )
    return best.select(
        "institution", "academic_period", LEVEL, GROUP, "number_of_students", "mean_gpa", F.col("__matched").alias("baseline_period")
    )


def _level_values(pairs, history, clusters, institution, level: str) -> DataFrame:
    return level_asof(pairs, history, clusters, institution, [level]).where(
        F.col("mean_gpa").isNotNull()
    )


def school_gpa_asof(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Newest school-level prior mean at or before each (institution, academic_period)."""
    return _level_values(pairs, history, None, None, "school").select(
        "institution", "academic_period", F.col("mean_gpa").alias("hs_inst_gpa"), "number_of_students"
    )


def cluster_gpa_asof(pairs: DataFrame, history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Newest cluster-level prior mean among the school's clusters (ties: smallest code)."""
    return _level_values(pairs, history, clusters, None, "cluster").select(
        "institution", "academic_period", F.col("mean_gpa").alias("cluster_inst_gpa")
    )


def nation_gpa_asof(pairs: DataFrame, history: DataFrame, institution: DataFrame) -> DataFrame:
    """Newest nation-level prior mean of the school's nation."""
    return _level_values(pairs, history, None, institution, "nation").select(
        "institution", "academic_period", F.col("mean_gpa").alias("nation_inst_gpa")
    )


def baseline_values(
    pairs: DataFrame,
    history: DataFrame,
    clusters: DataFrame,
    institution: DataFrame,
) -> DataFrame:
    """School, cluster and nation values for each (institution, academic_period) pair."""
    return level_columns(pairs, level_asof(pairs, history, clusters, institution))


def level_columns(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The values that ``found`` has per level, one column each, for every pair; NULL where it has none."""
    is_level = {lv: F.col(LEVEL) == F.lit(lv) for lv in LEVELS}
    wide = found.groupBy("institution", "academic_period").agg(
        F.max(F.when(is_level["school"], F.col("mean_gpa"))).alias("hs_inst_gpa"),
        F.max(
            F.when(is_level["school"] & F.col("mean_gpa").isNotNull(), F.col("number_of_students"))
        ).alias("number_of_students"),
        F.max(F.when(is_level["cluster"], F.col("mean_gpa"))).alias("cluster_inst_gpa"),
        F.max(F.when(is_level["nation"], F.col("mean_gpa"))).alias("nation_inst_gpa"),
    )
    return pairs.select("institution", "academic_period").join(
        wide, ["institution", "academic_period"], "left"
    )


def with_fallback(values: DataFrame) -> DataFrame:
    """Add ``hs_inst_gpa`` (first of school, cluster, nation) and its source level."""
    return values.select(
        "institution",
        "academic_period",
        fallback_value("hs_inst_gpa", "cluster_inst_gpa", "nation_inst_gpa").alias("hs_inst_gpa"),
        F.col("number_of_students").alias("num_students_for_inst_gpa"),
        F.when(F.col("hs_inst_gpa").isNotNull(), F.lit("school"))
        .when(F.col("cluster_inst_gpa").isNotNull(), F.lit("cluster"))
        .when(F.col("nation_inst_gpa").isNotNull(), F.lit("nation"))
        .alias("source_level"),
    )


# ------------------------------------------------------------ stage 5


def person_pairs(latest: DataFrame, calendar: DataFrame, institution: DataFrame) -> DataFrame:
    """Distinct (institution, period) pairs of persons, restricted to the spine:
    a school missing from the school list or a period missing from the
    calendar gets no baseline at any level."""
    pairs = latest.select("institution", F.col(PERIOD).alias("academic_period")).distinct()
    known_schools = broadcast_if_small(institution.select("institution").distinct())
    known_periods = broadcast_if_small(calendar.select("academic_period").distinct())
    return pairs.join(known_schools, "institution", "left_semi").join(
        known_periods, "academic_period", "left_semi"
    )


def school_history_features(
    latest: DataFrame,
    history: DataFrame,
    clusters: DataFrame,
    institution: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """One row per person of ``latest`` with the fallback baseline, its school
    support and the person's high-school GPA minus the baseline."""
    pairs = person_pairs(latest, calendar, institution)
    values = with_fallback(baseline_values(pairs, history, clusters, institution))
    lookup = values.select(
        "institution",
        F.col("academic_period").alias(PERIOD),
        "hs_inst_gpa",
        "num_students_for_inst_gpa",
    )
    # One lookup row per (school, period): adaptive execution broadcasts it,
    # or splits a feeder school's persons across tasks in a skew join.
    joined = latest.join(lookup, ["institution", PERIOD], "left")
    return joined.select(
        "person_uid",
        PERIOD,
        "institution",
        "hs_inst_gpa",
        "num_students_for_inst_gpa",
        baseline_gap("hs_gpa", "hs_inst_gpa").alias("hs_gpa_vs_hs_inst_gpa_diff"),
    )


def school_baseline_all_periods(
    history: DataFrame, clusters: DataFrame, institution: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Serving table: the fallback baseline for every known school and calendar period."""
    spine = school_period_spine(calendar, institution)
    values = with_fallback(baseline_values(spine, history, clusters, institution))
    return values.where(F.col("source_level").isNotNull()).select(
        "institution", "academic_period", "hs_inst_gpa", "num_students_for_inst_gpa", "source_level"
    )


def fallback_level_mix(
    latest: DataFrame,
    history: DataFrame,
    clusters: DataFrame,
    institution: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Per entry period: cohort persons, and how many take their school
    baseline from the school itself, its cluster, its nation, or get none.

    The baseline is looked up once per (school, period), as in
    ``school_history_features``, and counted per person by one grouped pass.
    """
    pairs = person_pairs(latest, calendar, institution)
    levels = with_fallback(baseline_values(pairs, history, clusters, institution)).select(
        "institution", F.col("academic_period").alias(PERIOD), "source_level"
    )
    lvl = F.col("source_level")
    return (
        latest.join(levels, ["institution", PERIOD], "left")
        .groupBy(PERIOD)
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_if(lvl == F.lit("school")).alias("from_school"),
            F.count_if(lvl == F.lit("cluster")).alias("from_cluster"),
            F.count_if(lvl == F.lit("nation")).alias("from_nation"),
            F.count_if(lvl.isNull()).alias("no_baseline"),
        )
    )


def school_baseline_drift(baseline: DataFrame) -> DataFrame:
    """Calendar periods where a school's fallback baseline, or the level it
    comes from, differs from the school's previous period with a baseline.

    ``baseline`` is the serving table of ``school_baseline_all_periods``.  A
    window partition holds one row per period of a school, so its size is
    bounded by the calendar, however many students the school sends.
    """
    w = Window.partitionBy("institution").orderBy("academic_period")
    prev = baseline.select(
        "institution",
        "academic_period",
        "hs_inst_gpa",
        "source_level",
        F.lag("academic_period").over(w).alias("previous_period"),
        F.lag("hs_inst_gpa").over(w).alias("previous_hs_inst_gpa"),
        F.lag("source_level").over(w).alias("previous_source_level"),
    )
    changed = ~F.col("hs_inst_gpa").eqNullSafe(F.col("previous_hs_inst_gpa")) | ~F.col(
        "source_level"
    ).eqNullSafe(F.col("previous_source_level"))
    return prev.where(F.col("previous_period").isNotNull() & changed).select(
        "institution",
        "academic_period",
        "previous_period",
        "source_level",
        "previous_source_level",
        "hs_inst_gpa",
        "previous_hs_inst_gpa",
        (F.col("hs_inst_gpa") - F.col("previous_hs_inst_gpa")).alias("change"),
    )


# ------------------------------------------------------------ reports


def approx_school_support(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per school, for a quick size view."""
    return history.groupBy("institution").agg(
        F.approx_count_distinct("person_uid", rsd).cast("double").alias("approx_persons")
    )


def approx_school_median_hs_gpa(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median high-school GPA per school of its cohort persons."""
    rows = latest.where(F.col("hs_gpa").isNotNull())
    return rows.groupBy("institution").agg(
        F.count(F.lit(1)).alias("persons"),
        F.percentile_approx(F.col("hs_gpa").cast("double"), 0.5, accuracy).alias("median_hs_gpa"),
    )


def school_feeder_report(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Per feeder school: persons, persons with history, mean high-school and first-term GPA."""
    has_history = history.select("person_uid").distinct().withColumn("__has", F.lit(1))
    per_school = (
        latest.join(has_history, "person_uid", "left")
        .groupBy("institution")
        .agg(
            F.max("hs_nation").alias("nation"),
            F.count(F.lit(1)).alias("persons"),
            F.count("__has").alias("with_history"),
            F.when(F.count("hs_gpa") > 0, F.sum("hs_gpa").cast("double") / F.count("hs_gpa")).alias(
                "mean_hs_gpa"
            ),
        )
    )
    first_terms = history.groupBy("institution").agg(
        F.when(
            F.count("first_term_gpa") > 0,
            F.sum("first_term_gpa").cast("double") / F.count("first_term_gpa"),
        ).alias("mean_first_term_gpa")
    )
    return per_school.join(first_terms, "institution", "left").select(
        "institution", "nation", "persons", "with_history", "mean_hs_gpa", "mean_first_term_gpa"
    )


def schools_without_cluster(
    latest: DataFrame, clusters: DataFrame, institution: DataFrame
) -> DataFrame:
    """Feeder schools of cohort persons with no cluster row."""
    per_school = latest.groupBy("institution").agg(F.count(F.lit(1)).alias("persons"))
    no_cluster = per_school.join(
        broadcast_if_small(clusters.select("institution").distinct()), "institution", "left_anti"
    )
    listed = broadcast_if_small(
        institution.select("institution").distinct().withColumn("__listed", F.lit(True))
    )
    return no_cluster.join(listed, "institution", "left").select(
        "institution", "persons", F.coalesce("__listed", F.lit(False)).alias("in_institution")
    )


# ------------------------------------------------------------ wiring


class SchoolHistory:
    """The stages of the school history job over one set of source tables.

    ``latest`` and ``history`` are persisted (memory and disk) because several
    stages read them; a lost block is recomputed from its lineage.
    """

    def __init__(self, tables: SourceTables):
        self.t = tables

    @property
    def latest(self) -> DataFrame:
        if not hasattr(self, "_latest"):
            t = self.t
            self._latest = latest_high_school(
                t.student_profile, t.previous_education, t.institution
            ).persist(StorageLevel.MEMORY_AND_DISK)
        return self._latest

    @property
    def history(self) -> DataFrame:
        if not hasattr(self, "_history"):
            h = first_term_history(self.latest, self.t.term_gpa, self.t.school_cluster)
            self._history = h.persist(StorageLevel.MEMORY_AND_DISK)
        return self._history

    def spine(self) -> DataFrame:
        return school_period_spine(self.t.academic_calendar, self.t.institution)

    def features(self) -> DataFrame:
        t = self.t
        return school_history_features(
            self.latest, self.history, t.school_cluster, t.institution, t.academic_calendar
        )


def _job(spark: SparkSession, root: str) -> SchoolHistory:
    return SchoolHistory(SourceTables(spark, root))


def run_entering_cohort(spark: SparkSession, root: str) -> DataFrame:
    return entering_cohort(SourceTables(spark, root).student_profile)


def run_latest_high_school(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root).latest


def run_first_term_history(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root).history


def run_school_cohort_stats(spark: SparkSession, root: str) -> DataFrame:
    return school_cohort_stats(_job(spark, root).history)


def run_school_prior_mean(spark: SparkSession, root: str) -> DataFrame:
    return school_prior_mean(_job(spark, root).history)


def run_cluster_prior_mean(spark: SparkSession, root: str) -> DataFrame:
    return cluster_prior_mean(_job(spark, root).history)


def run_nation_prior_mean(spark: SparkSession, root: str) -> DataFrame:
    return nation_prior_mean(_job(spark, root).history)


def run_school_prior_stats_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    return school_prior_stats_unfiltered(_job(spark, root).history)


def run_school_period_spine(spark: SparkSession, root: str) -> DataFrame:
    return _job(spark, root).spine()


def run_school_gpa_asof(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    return school_gpa_asof(j.spine(), j.history)


def run_cluster_gpa_asof(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    return cluster_gpa_asof(j.spine(), j.history, j.t.school_cluster)


def run_nation_gpa_asof(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    return nation_gpa_asof(j.spine(), j.history, j.t.institution)


def run_school_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Replace the school history feature table, grouped by person, and return it."""
    feats = _job(spark, root).features()
    path = write_keyed(
        feats, output_root(spark), FEATURE_SCHEMA, "school_history_features", "person_uid"
    )
    return spark.read.parquet(path)


def run_fallback_level_mix(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    t = j.t
    return fallback_level_mix(j.latest, j.history, t.school_cluster, t.institution, t.academic_calendar)


def run_school_baseline_drift(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    t = j.t
    return school_baseline_drift(
        school_baseline_all_periods(j.history, t.school_cluster, t.institution, t.academic_calendar)
    )


def run_school_baseline_all_periods(spark: SparkSession, root: str) -> DataFrame:
    """Write the serving baseline keyed by institution and period, and return it."""
    j = _job(spark, root)
    t = j.t
    out = school_baseline_all_periods(j.history, t.school_cluster, t.institution, t.academic_calendar)
    path = write_keyed(
        out, output_root(spark), FEATURE_SCHEMA, "school_baseline", ["institution", "academic_period"]
    )
    return spark.read.parquet(path)


def run_approx_school_support(spark: SparkSession, root: str) -> DataFrame:
    return approx_school_support(_job(spark, root).history)


def run_approx_school_median_hs_gpa(spark: SparkSession, root: str) -> DataFrame:
    return approx_school_median_hs_gpa(_job(spark, root).latest)


def run_school_feeder_report(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    return school_feeder_report(j.latest, j.history)


def run_schools_without_cluster(spark: SparkSession, root: str) -> DataFrame:
    j = _job(spark, root)
    return schools_without_cluster(j.latest, j.t.school_cluster, j.t.institution)
