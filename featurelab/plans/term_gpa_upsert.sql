-- term_gpa_upsert: reference definition in DuckDB SQL over the source tables.
WITH upsert AS (
  SELECT person_uid, id, academic_period, gpa, gpa_type, freeze_event, academic_study_value, activity_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY person_uid, academic_period, gpa_type, freeze_event, academic_study_value
      ORDER BY activity_date DESC NULLS LAST, gpa DESC NULLS LAST, id ASC NULLS LAST) AS rn
    FROM term_gpa) v
  WHERE rn = 1
)
SELECT * FROM upsert
