-- orphan_school_codes: reference definition in DuckDB SQL over the source tables.
WITH uses AS (
  SELECT institution, person_uid, 1 AS e, 0 AS s FROM previous_education
  UNION ALL
  SELECT institution, person_uid, 0, 1 FROM school_subject
)
SELECT institution, CAST(sum(e) AS BIGINT) AS education_rows, CAST(sum(s) AS BIGINT) AS subject_rows,
       CAST(count(DISTINCT person_uid) AS BIGINT) AS persons
FROM uses
WHERE institution IS NOT NULL AND institution NOT IN (SELECT institution FROM institution)
GROUP BY institution
