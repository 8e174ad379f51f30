-- hs_admit_rate: reference definition in DuckDB SQL over the source tables.
WITH schools AS (
  SELECT person_uid, institution FROM (
    SELECT person_uid, institution, row_number() OVER (PARTITION BY person_uid
      ORDER BY secondary_school_grad_date DESC NULLS FIRST, institution DESC) AS rn
    FROM previous_education
    WHERE institution_type = 'H' AND institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3'))
  WHERE rn = 1
),
applications AS (
  SELECT a.person_uid, s.institution, a.academic_period,
         coalesce(bool_or(decision = 'A'), false) AS admitted, coalesce(bool_or(decision = 'D'), false) AS denied
  FROM application a JOIN schools s USING (person_uid)
  GROUP BY ALL
),
persons AS (
  SELECT person_uid, institution, max(academic_period) AS profile_academic_period FROM applications GROUP BY ALL
)
SELECT p.person_uid, p.profile_academic_period,
       count(*) FILTER (WHERE a.admitted OR a.denied) AS hs_decided_applications,
       count(*) FILTER (WHERE a.admitted) / nullif(count(*) FILTER (WHERE a.admitted OR a.denied), 0) AS hs_admit_rate
FROM persons p
LEFT JOIN applications a ON a.institution = p.institution AND a.academic_period < p.profile_academic_period
GROUP BY ALL
