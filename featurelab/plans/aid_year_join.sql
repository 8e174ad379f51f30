-- aid_year_join: reference definition in DuckDB SQL over the source tables.
WITH labels AS (
SELECT
  p.person_uid,
  g.id AS puid,
  p.profile_academic_period,
  g.id || p.profile_academic_period AS pk1,
  g.gpa AS first_term_term_gpa,
  CAST(CASE WHEN g.gpa <= 2.0 THEN 1 WHEN g.gpa > 2.0 THEN 0 END AS INTEGER) AS probation_ind,
  CAST(CASE WHEN g.gpa < 2.25 THEN 1 ELSE 0 END AS INTEGER) AS gpa_225_ind,
  CAST(CASE WHEN g.gpa < 2.5 THEN 1 ELSE 0 END AS INTEGER) AS gpa_25_ind,
  CAST(CASE WHEN g.gpa < 2.75 THEN 1 ELSE 0 END AS INTEGER) AS gpa_275_ind,
  CAST(CASE WHEN g.gpa < 3 THEN 1 ELSE 0 END AS INTEGER) AS gpa_3_ind,
  CAST(CASE WHEN g.gpa < 3.25 THEN 1 ELSE 0 END AS INTEGER) AS gpa_325_ind,
  CAST(CASE WHEN g.gpa < 3.5 THEN 1 ELSE 0 END AS INTEGER) AS gpa_35_ind,
  CAST(CASE WHEN g.gpa < 3.75 THEN 1 ELSE 0 END AS INTEGER) AS gpa_375_ind,
  CAST(CASE WHEN g.gpa < 4 THEN 1 ELSE 0 END AS INTEGER) AS gpa_4_ind
FROM student_profile p
JOIN term_gpa g
  ON g.person_uid = p.person_uid AND g.academic_period = p.profile_academic_period
WHERE p.profile_level = 'UG' AND p.profile_firstime_fulltime_ind = 'Y' AND p.profile_reporting_campus = 'PWL'
  AND g.freeze_event = 'TERM_END' AND g.academic_study_value = 'UG' AND g.gpa_type = 'I'
)
SELECT b.*, a.aid_year, a.total_offered, a.total_accepted, a.pell_eligible_ind, a.expected_family_contribution
FROM labels b LEFT JOIN fin_aid_year a
  ON a.person_uid = b.person_uid AND substr(a.aid_year, 3, 2) = substr(b.profile_academic_period, 3, 2)
