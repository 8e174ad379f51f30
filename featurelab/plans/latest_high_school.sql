-- latest_high_school: reference definition in DuckDB SQL over the source tables.
WITH cohort AS (
  SELECT person_uid, min(profile_academic_period) AS profile_academic_period
  FROM student_profile
  WHERE profile_level = 'UG' AND profile_reporting_campus = 'PWL'
    AND profile_admissions_population IN ('B', 'SB') AND profile_firstime_fulltime_ind = 'Y'
    AND substr(profile_academic_period, 5, 2) <> '30'
  GROUP BY person_uid
),
candidates AS (
  SELECT e.person_uid, e.institution, e.secondary_school_grad_date,
         CASE WHEN regexp_full_match(trim(e.school_gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(e.school_gpa) AS DECIMAL(9,4)) END AS hs_gpa,
         c.profile_academic_period
  FROM previous_education e JOIN cohort c ON c.person_uid = e.person_uid
  WHERE e.institution_type = 'H' AND e.institution IS NOT NULL
    AND e.institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')
),
lhs AS (
  SELECT r.person_uid, r.institution, i.nation AS hs_nation, r.hs_gpa, r.profile_academic_period
  FROM (
    SELECT *, row_number() OVER (PARTITION BY person_uid
      ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC, hs_gpa DESC NULLS LAST) AS rn
    FROM candidates) r
  LEFT JOIN institution i ON i.institution = r.institution
  WHERE r.rn = 1
)
SELECT * FROM lhs
