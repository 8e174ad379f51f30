-- entering_cohort: reference definition in DuckDB SQL over the source tables.
SELECT person_uid, min(profile_academic_period) AS entry_period,
       CAST(count(DISTINCT profile_academic_period) AS BIGINT) AS cohort_terms
FROM student_profile
WHERE profile_level = 'UG' AND profile_reporting_campus = 'PWL'
  AND profile_admissions_population IN ('B', 'SB') AND profile_firstime_fulltime_ind = 'Y'
  AND substr(profile_academic_period, 5, 2) <> '30'
GROUP BY person_uid
