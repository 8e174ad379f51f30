-- core_gpa_feature: reference definition in DuckDB SQL over the source tables.
WITH hs_rows AS (
  SELECT DISTINCT person_uid, institution, secondary_school_grad_date
  FROM previous_education WHERE institution_type = 'H'
),
latest_date AS (
  SELECT person_uid, max(secondary_school_grad_date) AS d FROM hs_rows GROUP BY person_uid
),
kept AS (
  SELECT h.* FROM hs_rows h JOIN latest_date l ON l.person_uid = h.person_uid
  WHERE h.secondary_school_grad_date = l.d OR l.d IS NULL
),
choice AS (
  SELECT person_uid,
         CASE WHEN count(*) FILTER (WHERE institution IS NULL) > 0 THEN NULL ELSE max(institution) END AS institution
  FROM kept GROUP BY person_uid
),
core AS (
  SELECT c.person_uid, max(CASE WHEN regexp_full_match(trim(s.gpa), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(s.gpa) AS DECIMAL(9,4)) END) AS hs_core_gpa
  FROM choice c
  JOIN school_subject s ON s.person_uid = c.person_uid AND s.institution = c.institution AND s.subject = 'CORE'
  GROUP BY c.person_uid
)
SELECT person_uid, hs_core_gpa FROM core
