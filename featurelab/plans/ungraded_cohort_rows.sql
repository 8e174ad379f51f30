-- ungraded_cohort_rows: reference definition in DuckDB SQL over the source tables.
SELECT p.person_uid, p.profile_academic_period, p.profile_admissions_population
FROM student_profile p
WHERE p.profile_level = 'UG' AND p.profile_firstime_fulltime_ind = 'Y' AND p.profile_reporting_campus = 'PWL'
  AND NOT EXISTS (
    SELECT 1 FROM term_gpa g
    WHERE g.person_uid = p.person_uid AND g.academic_period = p.profile_academic_period
      AND g.freeze_event = 'TERM_END' AND g.academic_study_value = 'UG' AND g.gpa_type = 'I')
