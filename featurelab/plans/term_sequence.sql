-- term_sequence: reference definition in DuckDB SQL over the source tables.
WITH q AS (
  SELECT DISTINCT person_uid, academic_period FROM term_gpa
  WHERE gpa_type = 'I' AND freeze_event = 'TERM_END' AND substr(academic_period, 5, 2) <> '30'
)
SELECT q.person_uid, q.academic_period,
       CAST(1 + (SELECT count(*) FROM q q2 WHERE q2.person_uid = q.person_uid
                 AND q2.academic_period < q.academic_period) AS INTEGER) AS term_number
FROM q
