-- course_model_input: reference definition in DuckDB SQL over the source tables.
WITH labels AS (
  SELECT DISTINCT p.person_uid, p.profile_academic_period
  FROM student_profile p
  JOIN term_gpa g ON g.person_uid = p.person_uid AND g.academic_period = p.profile_academic_period
  WHERE p.profile_level = 'UG' AND p.profile_firstime_fulltime_ind = 'Y' AND p.profile_reporting_campus = 'PWL'
    AND g.freeze_event = 'TERM_END' AND g.academic_study_value = 'UG' AND g.gpa_type = 'I'
),
r AS (
  SELECT l.person_uid, l.profile_academic_period, s.subject AS course_identification,
         CASE WHEN regexp_full_match(trim(s.gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(s.gpa) AS DECIMAL(9,4)) END AS gpa
  FROM labels l JOIN school_subject s ON s.person_uid = l.person_uid
)
SELECT DISTINCT person_uid, profile_academic_period, course_identification,
  CAST(sum(gpa) OVER (PARTITION BY person_uid) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY person_uid), 0) AS mean_person,
  CAST(sum(gpa) OVER (PARTITION BY profile_academic_period) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY profile_academic_period), 0) AS mean_period,
  CAST(sum(gpa) OVER (PARTITION BY course_identification) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY course_identification), 0) AS mean_course,
  CAST(sum(gpa) OVER (PARTITION BY person_uid, profile_academic_period) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY person_uid, profile_academic_period), 0) AS mean_person_period,
  CAST(sum(gpa) OVER (PARTITION BY person_uid, course_identification) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY person_uid, course_identification), 0) AS mean_person_course,
  CAST(sum(gpa) OVER (PARTITION BY profile_academic_period, course_identification) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY profile_academic_period, course_identification), 0) AS mean_period_course,
  CAST(sum(gpa) OVER (PARTITION BY person_uid, profile_academic_period, course_identification) AS DOUBLE) / nullif(count(gpa) OVER (PARTITION BY person_uid, profile_academic_period, course_identification), 0) AS mean_person_period_course
FROM r
