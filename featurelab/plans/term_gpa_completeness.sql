-- term_gpa_completeness: reference definition in DuckDB SQL over the source tables.
SELECT academic_period,
       CAST(count(DISTINCT person_uid) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE freeze_event = 'CENSUS') AS BIGINT) AS census_rows,
       CAST(count(*) FILTER (WHERE freeze_event = 'TERM_END') AS BIGINT) AS term_end_rows,
       CAST(count(*) FILTER (WHERE freeze_event = 'TERM_END' AND gpa IS NOT NULL) AS BIGINT) AS graded_term_end_rows,
       CAST(count(*) FILTER (WHERE freeze_event = 'TERM_END' AND gpa IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE freeze_event = 'TERM_END'), 0) AS graded_share
FROM term_gpa GROUP BY academic_period
