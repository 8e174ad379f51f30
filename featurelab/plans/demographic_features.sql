-- demographic_features: reference definition in DuckDB SQL over the source tables.
WITH demo AS (
  SELECT person_uid,
    CAST(count(*) FILTER (WHERE citizenship_ind = 'N') AS BIGINT) AS citizenship_ind_n,
    CAST(count(*) FILTER (WHERE citizenship_ind = 'Y') AS BIGINT) AS citizenship_ind_y,
    CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS gender_m,
    CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS gender_f,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'A') AS BIGINT) AS race_amind,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'B') AS BIGINT) AS race_white,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'C') AS BIGINT) AS race_black,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'D') AS BIGINT) AS race_asian,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'F') AS BIGINT) AS race_nathaw,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'I') AS BIGINT) AS race_int,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'X') AS BIGINT) AS race_2more,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'Y') AS BIGINT) AS race_hisplat,
    CAST(count(*) FILTER (WHERE reporting_ethnicity_code = 'Z') AS BIGINT) AS race_unk
  FROM (SELECT DISTINCT person_uid, citizenship_ind, gender, reporting_ethnicity_code FROM person_detail) d
  GROUP BY person_uid
)
SELECT * FROM demo
