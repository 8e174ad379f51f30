-- auto_key_join: reference definition in DuckDB SQL over the source tables.
WITH g AS (SELECT * FROM term_gpa WHERE gpa_type = 'I' AND freeze_event = 'TERM_END'),
base AS (SELECT DISTINCT person_uid, academic_period FROM g),
by_person AS (SELECT person_uid, CAST(count(DISTINCT academic_period) FILTER (WHERE gpa IS NOT NULL) AS BIGINT) AS graded_terms
              FROM g GROUP BY person_uid),
by_period AS (SELECT academic_period, CAST(sum(gpa) AS DOUBLE) / nullif(count(gpa), 0) AS period_mean_gpa
              FROM g GROUP BY academic_period),
by_both AS (SELECT person_uid, academic_period, max(gpa) AS term_max_gpa FROM g GROUP BY person_uid, academic_period)
SELECT b.person_uid, b.academic_period, p.graded_terms, q.period_mean_gpa, r.term_max_gpa
FROM base b
LEFT JOIN by_person p ON p.person_uid = b.person_uid
LEFT JOIN by_period q ON q.academic_period = b.academic_period
LEFT JOIN by_both r ON r.person_uid = b.person_uid AND r.academic_period = b.academic_period
