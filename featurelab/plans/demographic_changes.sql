-- demographic_changes: reference definition in DuckDB SQL over the source tables.
SELECT person_uid,
       CAST(count(DISTINCT (citizenship_ind, gender, reporting_ethnicity_code)) AS BIGINT) AS combinations,
       CAST(count(*) AS BIGINT) AS row_count
FROM person_detail GROUP BY person_uid
HAVING count(DISTINCT (citizenship_ind, gender, reporting_ethnicity_code)) >= 2
