-- grade_change_log: reference definition in DuckDB SQL over the source tables.
WITH k AS (
  SELECT *,
    row_number() OVER (PARTITION BY person_uid, academic_period, gpa_type, freeze_event, academic_study_value
                       ORDER BY activity_date ASC, gpa ASC NULLS LAST) AS first_rn,
    row_number() OVER (PARTITION BY person_uid, academic_period, gpa_type, freeze_event, academic_study_value
                       ORDER BY activity_date DESC, gpa DESC NULLS LAST) AS last_rn
  FROM term_gpa
)
SELECT person_uid, academic_period, gpa_type, freeze_event, academic_study_value,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT gpa) AS BIGINT) AS distinct_gpas,
       max(gpa) FILTER (WHERE first_rn = 1) AS first_gpa,
       max(gpa) FILTER (WHERE last_rn = 1) AS last_gpa,
       min(activity_date) AS first_activity,
       max(activity_date) AS last_activity
FROM k
GROUP BY person_uid, academic_period, gpa_type, freeze_event, academic_study_value
HAVING count(DISTINCT gpa) >= 2
